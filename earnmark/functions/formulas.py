"""Commission formulas: integer arithmetic over daily measures, stored as text in the deals.

Formulas use 64-bit integers and ``/`` truncates toward zero. A null operand, division by zero or
overflow returns null rather than raising. For that reason, and because ``--`` starts a comment in
SQL, the text is not passed directly to ``expr``.

Each source has its own formula, but they differ mostly in their numeric literals. Replacing those
with placeholders leaves a few *templates*, such as ``raw_earnings+clicks*#``. Common templates are
compiled to SQL; any other formula is interpreted by a fold over its *tokens*. Both paths run in
the JVM and return the same values, and the plan size does not depend on the number of deals.
"""

import ast
import itertools
import re
import string

MEASURES = ("raw_earnings", "visits", "signups", "clicks")

# Prefix of the formula in a deal's comment. The misspelling matches the source files.
FORMULA_PREFIX = "total commision="

# Limit the size of the code generated for one template.
MAX_TEMPLATE_LENGTH = 200
MAX_TEMPLATE_OPERATORS = 16

_OPERAND_PATTERN = r"[-+( ]*+(?:[0-9]{1,18}+|" + "|".join(MEASURES) + r")[ )]*+"
_EXPRESSION_PATTERN = rf"(?i)\A{_OPERAND_PATTERN}(?:[-+*/]{_OPERAND_PATTERN})*+\z"

# Spark has no try_ form of integer division. The decimal quotient of two 64-bit integers has
# enough precision that truncating it is exact.
_OPERATIONS = {
    "+": "try_add({}, {})",
    "-": "try_subtract({}, {})",
    "*": "try_multiply({}, {})",
    "/": "try_cast(try_divide(cast({} AS decimal(19)), cast({} AS decimal(19))) AS bigint)",
}
_SYMBOLS = {ast.Add: "+", ast.Sub: "-", ast.Mult: "*", ast.Div: "/"}


def extract_formula(comments: str) -> str:
    """Extract the formula from a deal's comment without trimming whitespace."""
    return f"replace({comments}, '{FORMULA_PREFIX}')"


def is_valid_formula(formula: str) -> str:
    """Check that the text is one complete arithmetic expression over the measures; never null."""
    paren_depth = f"""aggregate(
        regexp_extract_all({formula}, '[()]', 0),
        0,
        (depth, bracket) ->
            CASE WHEN bracket = '(' THEN depth + 1 WHEN depth > 0 THEN depth - 1 END)"""
    return f"({formula} RLIKE r'{_EXPRESSION_PATTERN}' AND {paren_depth} = 0) IS TRUE"


def shape_of(formula: str) -> str:
    """Return a valid formula's template: lowercase, without spaces, with ``#`` for each literal."""
    return f"regexp_replace({_normalize_formula(formula)}, '[0-9]+', '#')"


def numbers_of(formula: str) -> str:
    """Extract the numeric literals of a valid formula, from left to right."""
    return f"cast(regexp_extract_all({formula}, '[0-9]+', 0) AS array<bigint>)"


def is_within_template_limits(template: str) -> str:
    """Check that a template is within the size limits for ``evaluate_template``."""
    return f"""(length({template}) <= {MAX_TEMPLATE_LENGTH}
        AND regexp_count({template}, '[-+*/]') <= {MAX_TEMPLATE_OPERATORS})"""


def evaluate_template(template: str, literals: str) -> str:
    """Compile a template to SQL, binding the ``literals`` array to its ``#`` placeholders."""

    def compile_node(node: ast.expr) -> str:
        if isinstance(node, ast.Name):
            return node.id
        if isinstance(node, ast.Constant):
            return f"get({literals}, {node.value})"
        if isinstance(node, ast.UnaryOp):
            # Don't emit +x as 0 + x: Spark reassociates sums with constants, changing overflows.
            operand = compile_node(node.operand)
            return (
                _OPERATIONS["-"].format("0L", operand)
                if isinstance(node.op, ast.USub)
                else operand
            )
        operation = _OPERATIONS[_SYMBOLS[type(node.op)]]
        if isinstance(node.op, ast.Div) and isinstance(node.right, ast.Constant):
            # Dividing by an unsigned literal cannot overflow, so no decimal cast is needed.
            operation = "({} div nullif({}, 0L))"
        return operation.format(compile_node(node.left), compile_node(node.right))

    indices = itertools.count()
    indexed_template = re.sub("#", lambda _: str(next(indices)), template)
    return compile_node(ast.parse(indexed_template, mode="eval").body)


def tokenize_formula(formula: str) -> str:
    """Tokenize a valid formula into operands, each with its next operator and precedence rank.

    ``;`` terminates the last operand. A unary sign is an operator after an empty operand. A higher
    ``rank`` binds tighter, and each level of parentheses takes precedence over all operators.
    """
    operand = "btrim(piece, '()+-*/;')"
    depth = """coalesce(try_element_at(steps, -1).depth, 0)
        + regexp_count(piece, '[(]') - regexp_count(piece, '[)]')"""
    precedence = f"""4 * ({depth}) + CASE
        WHEN {operand} = '' THEN 3
        WHEN right(piece, 1) IN ('*', '/') THEN 2
        WHEN right(piece, 1) IN ('+', '-') THEN 1
        ELSE 0 END"""
    return f"""aggregate(
        regexp_extract_all({_normalize_formula(formula)} || ';', '[^-+*/;]*+[-+*/;]', 0),
        cast(array() AS array<struct<operand string, operator string, rank int, depth int>>),
        (steps, piece) -> steps || array(named_struct(
            'operand', {operand},
            'operator', right(piece, 1),
            'rank', {precedence},
            'depth', {depth})))"""


def evaluate_tokens(tokens: str) -> str:
    """Evaluate a formula of any length from the output of ``tokenize_formula``.

    Each operator stays on a stack with its left operand until an operator of equal or lower
    precedence follows. The top of the stack is the first array element.
    """
    measure_cases = " ".join(f"WHEN '{measure}' THEN {measure}" for measure in MEASURES)
    operand = f"CASE step.operand {measure_cases} WHEN '' THEN 0L ELSE bigint(step.operand) END"
    should_pop = "earlier.rank >= step.rank AND step.operand != ''"
    operator_cases = " ".join(
        f"WHEN '{symbol}' THEN {operation.format('earlier.value', 'value')}"
        for symbol, operation in _OPERATIONS.items()
    )
    reduced_value = f"""aggregate(
        filter(waiting, earlier -> {should_pop}),
        {operand},
        (value, earlier) -> CASE earlier.operator {operator_cases} END)"""
    return f"""aggregate(
        {tokens},
        cast(array() AS array<struct<value bigint, operator string, rank int>>),
        (waiting, step) ->
            array(named_struct('value', {reduced_value}, 'operator', step.operator, 'rank', step.rank))
            || filter(waiting, earlier -> NOT ({should_pop})),
        waiting -> waiting[0].value)"""


def _normalize_formula(formula: str) -> str:
    return (
        f"translate({formula}, '{string.ascii_uppercase} ', '{string.ascii_lowercase}')"
    )
