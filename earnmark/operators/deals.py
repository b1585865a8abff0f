"""Resolve the deal for each marketing source and calculate its commission."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, desc

from earnmark.functions import formulas
from earnmark.operators.frames import aggregate, broadcast_lookup, with_columns
from earnmark.operators.versions import rows_with_load_time

# Marketing sources without their own deal fall back to this source's deal.
DEFAULT_SOURCE = "Default"

# Maximum number of formula templates to compile. The rest are interpreted from their tokens.
COMPILED_SHAPES = 32

# Negative formula values are clamped to 0. Null falls back to the raw earnings, even if negative.
COMMISSION = "if(formula_value IS NULL, raw_earnings, greatest(formula_value, 0))"


def current_deals(raw_deals: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows of the current deals file with their formula and a ``usable`` flag."""
    formula = formulas.extract_formula("comments")
    return rows_with_load_time(raw_deals, versions).selectExpr(
        "marketing_source",
        "deal",
        f"{formula} AS calc_formula",
        f"{formulas.is_valid_formula(formula)} AS usable",
        "file_id",
        "loaded_at",
    )


class DealResolver:
    """Resolves each source's effective deal from rows with the ``current_deals`` schema.

    Selects each source's first usable deal, ordered by formula and then label. Null sources and
    sources without a usable deal fall back to the default. Invalid formulas are never evaluated.
    """

    def __init__(self, deals: DataFrame):
        self._usable = deals.filter(
            "usable AND marketing_source IS NOT NULL"
        ).selectExpr(
            "marketing_source", "struct(calc_formula AS formula, deal) AS terms"
        )
        deduplicated = aggregate(self._usable, ["marketing_source"], terms="min(terms)")
        self._own = deduplicated.selectExpr("marketing_source", "terms.*")

    def with_deal(self, rows: DataFrame, **derived: Callable[[str], str]) -> DataFrame:
        """Add the effective ``deal`` label and ``formula``. Both are null if no deal applies.

        ``derived`` adds columns that are functions of the formula, computed once per deal. The
        default deal is inlined as a literal instead of joined: a large share of rows use it, so
        as a join key it would skew them into one task.
        """
        lookup = broadcast_lookup(self._own).selectExpr(
            "*",
            *(
                f"{build_sql('formula')} AS {name}"
                for name, build_sql in derived.items()
            ),
        )
        default = {"deal": self._default("deal"), "formula": self._default("formula")}
        default.update(
            {name: build_sql(default["formula"]) for name, build_sql in derived.items()}
        )
        exprs = [
            f"if(formula IS NULL, {sql}, {name}) AS {name}"
            for name, sql in default.items()
        ]
        return rows.join(lookup, "marketing_source", "left").selectExpr(
            *rows.columns, *exprs
        )

    def with_commission(self, days: DataFrame) -> DataFrame:
        """Add ``deal``, ``formula``, ``formula_value`` and ``commission`` to bigint measures."""
        templates = [row.shape for row in self._common_shapes if row.shape]
        in_list = ", ".join(f"'{template}'" for template in ["", *templates])
        branches = " ".join(
            f"WHEN '{t}' THEN {formulas.evaluate_template(t, 'numbers')}"
            for t in templates
        )

        def tokenize_if_uncompiled(formula: str) -> str:
            tokens = formulas.tokenize_formula(formula)
            if formula == self._default("formula"):
                # Spark cannot constant-fold this, but it evaluates a scalar subquery only once.
                tokens = f"(SELECT {tokens} FROM range(1))"
            return (
                f"if({formulas.shape_of(formula)} NOT IN ({in_list}), {tokens}, NULL)"
            )

        derived = {"shape": formulas.shape_of, "numbers": formulas.numbers_of}
        # The interpreter's fold disables codegen for the whole projection, so add it only if needed.
        if (
            len(templates) < len(self._common_shapes)
            or len(templates) == COMPILED_SHAPES
        ):
            derived["steps"] = tokenize_if_uncompiled
            branches += f" ELSE {formulas.evaluate_tokens('steps')}"
        enriched = self.with_deal(days, **derived)
        value_sql = f"CASE shape WHEN '' THEN bigint(NULL) {branches} END"
        evaluated = enriched.selectExpr(
            *days.columns, "deal", "formula", f"{value_sql} AS formula_value"
        )
        return with_columns(evaluated, commission=COMMISSION)

    def _default(self, field: str) -> str:
        """Return a field of the default deal as a SQL literal, hex-encoded to avoid escaping."""
        values = [
            row.default_terms[field] for row in self._common_shapes if row.default_terms
        ]
        has_value = values and values[0] is not None
        return f"string(X'{values[0].encode().hex()}')" if has_value else "string(NULL)"

    @cached_property
    def _common_shapes(self) -> list[Row]:
        """The default deal and its template, then the most frequent templates within size limits."""
        templated = with_columns(self._usable, shape=formulas.shape_of("terms.formula"))
        ranked = aggregate(
            templated,
            [
                f"if({formulas.is_within_template_limits('shape')}, shape, NULL) AS shape"
            ],
            default_terms=f"min(terms) FILTER (WHERE marketing_source = '{DEFAULT_SOURCE}')",
            deals="count(*)",
        ).orderBy(asc_nulls_last("default_terms"), desc("deals"), "shape")
        return ranked.take(COMPILED_SHAPES)
