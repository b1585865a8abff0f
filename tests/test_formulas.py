"""Compare commission formulas with direct evaluation of random expression trees."""

import random

import pytest

from earnmark.functions.formulas import MEASURES, is_valid_formula
from earnmark.operators import deals
from earnmark.operators.deals import DealResolver
from tests.support import to_multiset, make_df

DAYS_SCHEMA = "marketing_source string, " + ", ".join(
    f"{measure} bigint" for measure in MEASURES
)
VALUES = [None, 0, 1, -1, 2, -7, 100, 10**9, 2**63 - 1, -(2**63)]


def make_deal_book(spark, rows) -> DealResolver:
    deals_df = make_df(
        spark, "marketing_source string, deal string, calc_formula string", rows
    )
    return DealResolver(
        deals_df.selectExpr("*", f"{is_valid_formula('calc_formula')} AS usable")
    )


def apply(operator, left, right):
    if left is None or right is None or (operator == "/" and right == 0):
        return None
    if operator == "/":
        value = abs(left) // abs(right) * (1 if (left < 0) == (right < 0) else -1)
    else:
        value = {"+": left + right, "-": left - right, "*": left * right}[operator]
    return value if -(2**63) <= value < 2**63 else None


def random_formula(rng, depth):
    """Generate a random formula and return its text, precedence and evaluation function."""
    if depth == 0 or rng.random() < 0.15:
        if rng.random() < 0.6:
            name = rng.choice(MEASURES)
            return rng.choice([name, name.upper()]), 3, lambda metrics: metrics[name]
        number = rng.choice([0, 1, 2, 3, 10, 10**18 - 1])
        return f"{number:02d}", 3, lambda metrics: number

    def generate_operand(min_precedence):
        text, precedence, evaluate = random_formula(rng, depth - 1)
        return (
            f"( {text})" if precedence < min_precedence or rng.random() < 0.1 else text
        ), evaluate

    operator = rng.choice("+-*/")
    if operator in "+-" and rng.random() < 0.3:
        text, evaluate = generate_operand(3)
        return operator + text, 3, lambda metrics: apply(operator, 0, evaluate(metrics))
    precedence = 1 if operator in "+-" else 2
    (left_text, left), (right_text, right) = generate_operand(
        precedence
    ), generate_operand(precedence + 1)
    text = f"{left_text} {operator}{right_text}"
    return (
        text,
        precedence,
        lambda metrics: apply(operator, left(metrics), right(metrics)),
    )


@pytest.mark.parametrize("compiled_shapes", [1, 120])
def test_compiled_and_interpreted_formulas_match_direct_evaluation(
    spark, monkeypatch, compiled_shapes
):
    monkeypatch.setattr(deals, "COMPILED_SHAPES", compiled_shapes)
    rng = random.Random(5)
    deal_rows, expected = [], []
    for source in map(str, range(150)):
        text, _, evaluate = random_formula(rng, depth=rng.randint(1, 5))
        deal_rows.append((source, None, text))
        for values in [VALUES] * 6 + [VALUES[1:7]] * 6:
            metrics = {measure: rng.choice(values) for measure in MEASURES}
            expected.append((source, *metrics.values(), evaluate(metrics)))
    daily_df = make_df(spark, DAYS_SCHEMA, [row[:-1] for row in expected])
    priced_df = make_deal_book(spark, deal_rows).with_commission(daily_df)
    assert to_multiset(
        priced_df.select(*daily_df.columns, "formula_value")
    ) == to_multiset(expected)


def test_supports_long_and_deeply_nested_formulas(spark):
    deal_rows = [
        ("Default", None, "visits" + " + 1" * 2000),
        ("nested", None, "(1 + " * 400 + "visits" + ")" * 400),
        ("signs", None, "-" * 400 + "visits"),
    ]
    daily_df = make_df(
        spark,
        DAYS_SCHEMA,
        [(source, 0, 5, 0, 0) for source in ("other", "nested", "signs")],
    )
    priced_df = (
        make_deal_book(spark, deal_rows)
        .with_commission(daily_df)
        .select("marketing_source", "commission")
    )
    assert dict(priced_df.collect()) == {"other": 2005, "nested": 405, "signs": 5}


def test_rejects_formulas_other_than_integer_arithmetic(spark):
    # Synthetic malicious and malformed formulas.
    formulas = [
        None,
        "",
        " ",
        "1.5",
        "abs(visits)",
        "(1",
        "1)+(2",
        "1 2",
        "2**3",
        "2(3)",
        "1+",
        "()",
    ]
    formulas += [
        "visits2",
        "deposits",
        "1" * 19,
        "1\n",
        "1; select 1",
        "clic\u212as",
        "1/*2*/",
    ]
    df = make_df(spark, "text string", [(text,) for text in formulas])
    assert dict(
        df.selectExpr("text", is_valid_formula("text")).collect()
    ) == dict.fromkeys(formulas, False)


def test_resolves_effective_deal_and_applies_commission_floor(spark):
    deal_rows = [
        ("Default", "fallback", "raw_earnings + 1"),
        ("two", "z", "2"),
        ("two", "y", "10"),
        ("two", None, "10"),
        ("broken", "x", "1.5"),
        ("fee", "x", "raw_earnings - 50"),
        ("per click", "x", "visits / clicks"),
        (None, "nobody's", "99"),
    ]
    earnings = {"two": 20, "broken": 20, "fee": 20, "per click": -1, None: 20}
    daily_df = make_df(
        spark,
        DAYS_SCHEMA,
        [(source, amount, 3, 0, 0) for source, amount in earnings.items()],
    )
    priced_df = make_deal_book(spark, deal_rows).with_commission(daily_df)
    assert to_multiset(
        priced_df.select("marketing_source", "deal", "commission")
    ) == to_multiset(
        [
            ("two", None, 10),
            ("broken", "fallback", 21),
            ("fee", "x", 0),
            ("per click", "x", -1),
            (None, "fallback", 21),
        ]
    )


def test_commission_falls_back_to_raw_earnings_without_deals(spark):
    priced_df = make_deal_book(spark, []).with_commission(
        make_df(spark, DAYS_SCHEMA, [("a", -4, 0, 0, 0)])
    )
    assert to_multiset(priced_df.select("formula", "commission")) == to_multiset(
        [(None, -4)]
    )
