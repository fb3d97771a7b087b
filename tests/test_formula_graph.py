"""Tests for the formula dependency graph, checked against the same expressions in Python."""

import math
from itertools import product

import pytest

from hearthline.functions.arithmetic import ExpressionError, translate
from hearthline.operators.distribution import create_small_df
from hearthline.operators.formula_graph import FormulaGraph, merge_definitions
from tests import toy
from tests.support import collect_records

DEFINITIONS_SCHEMA = (
    "formula_name string, kind string, inputs array<string>, expression string"
)
ROWS = [
    (1.5, -2.0, 0.0),
    (0.0, 4.0, 3.0),
    (-1.0, 0.5, None),
    (toy.NAN, 1.0, 1.0),
    (2.0, 2.0, 2.0),
]


def make_expression_formulas(spark, **expressions):
    return create_small_df(
        spark, expressions.items(), "formula_name string, expression string"
    )


@pytest.fixture(scope="module")
def lots(spark):
    rows = [(row_id, "L", "train", 0.0, *row) for row_id, row in enumerate(ROWS)]
    return create_small_df(spark, rows, toy.LOTS_SCHEMA)


def test_expressions_match_python_and_return_null_when_undefined(spark, lots):
    expressions = [
        *(
            "a - -b * +2",
            "a / c",
            "b ** 0.5",
            "ln(a) + exp(b)",
            "sqrt(b) - log10(abs(a))",
            "3",
        ),
        *("a if c > 1 else b", "1 if 0 <= a < b else 0", "(a > 0 or b == 4) + (not c)"),
        *(
            "a != 0 and c >= 2",
            "min(a, b / c, 1)",
            "max(a / c, b)",
            "1 if a / c > 0 else 2",
        ),
    ]
    functions = {
        "ln": math.log,
        "exp": math.exp,
        "sqrt": math.sqrt,
        "log10": math.log10,
    }

    def evaluate_in_python(expression, row):
        values = {
            name: value
            for name, value in zip("abc", row)
            if value not in (None, toy.NAN)
        }
        if not values.keys() >= {*translate(expression)[1]}:
            return None
        try:
            return pytest.approx(float(eval(expression, functions, values)))
        except (ZeroDivisionError, ValueError, TypeError):
            return None

    graph = FormulaGraph.resolve(
        make_expression_formulas(spark, **{expr: expr for expr in expressions}), "abc"
    )
    actual = collect_records(
        graph.long_values(lots, ["row_id"]), "row_id", "formula_name", "value"
    )
    cases = product(enumerate(ROWS), sorted(expressions))
    assert actual == [
        (row_id, expr, evaluate_in_python(expr, row)) for (row_id, row), expr in cases
    ]


@pytest.mark.parametrize(
    "text",
    ["", "a +", "reflect('x')", "a.b", "[a]", "a is b", "abs(a, b)", "a; b", "9" * 400],
)
def test_translate_rejects_invalid_or_unsupported_expressions(text):
    with pytest.raises(ExpressionError):
        translate(text)


def test_deep_dependency_chain_avoids_exponential_sql_growth(spark, lots):
    chain = {f"f{n}": f"(f{n - 1} + f{n - 1}) / 2 + 1" for n in range(1, 600)}
    graph = FormulaGraph.resolve(
        make_expression_formulas(spark, f0="a", **chain), "abc"
    )
    assert graph.usable[-1].depth == 600
    actual = collect_records(
        graph.add_columns(lots).filter("f599 > 599"), "row_id", "f599"
    )
    assert actual == [(0, 600.5), (4, 601.0)]


def test_newer_definitions_override_by_name_and_empty_graph_yields_no_values(
    spark, lots
):
    original_df = create_small_df(
        spark, [("gap", "difference", ["a", "b"], None)], DEFINITIONS_SCHEMA
    )
    graph = FormulaGraph.resolve(
        merge_definitions(
            original_df.drop("expression"), make_expression_formulas(spark, gap="c")
        ),
        "abc",
    )
    assert [formula.inputs for formula in graph.formulas] == [["c"]]
    assert FormulaGraph.from_json(graph.to_json()) == graph
    empty_graph = FormulaGraph.resolve(original_df.limit(0), "abc")
    assert empty_graph.long_values(lots, ["row_id"]).isEmpty()
    assert empty_graph.add_columns(lots).columns == lots.columns
