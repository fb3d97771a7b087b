"""Tests for formulas, tunable features and feature ranges."""

import pytest

from hearthline.operators import features
from hearthline.operators.distribution import create_small_df
from tests.support import collect_records
from tests.toy import LOTS_SCHEMA, NAN

FORMULAS_SCHEMA = "formula_name string, kind string, inputs array<string>"


@pytest.fixture
def lots(spark):
    rows = [(1, "A", "train", 0.0, 6.0, 3.0, 0.0), (2, "B", "test", 0.0, 1.0, NAN, 2.0)]
    return create_small_df(spark, rows, LOTS_SCHEMA)


def test_selects_tunable_features_by_list_or_keyword():
    names = ["a_temp", "cp", "b_op", "c_temp"]
    assert features.select_tunable_features(names, ["cp", "belt", "a_temp"]) == [
        "cp",
        "a_temp",
    ]
    assert features.select_tunable_features(names, first=2) == ["a_temp", "b_op"]
    with pytest.raises(ValueError, match="no setting"):
        features.select_tunable_features(names, ["belt"])


def test_search_bounds_require_non_missing_values(lots):
    assert features.get_search_bounds(lots, ["b", "a"]) == {"b": (3, 3), "a": (1, 6)}
    with pytest.raises(ValueError, match="train range: b"):
        features.get_search_bounds(lots.filter("row_id = 2"), ["a", "b"])


def test_out_of_range_check_ignores_missing_and_boundary_values(lots):
    out_of_range_df = features.find_out_of_range_values(
        lots, {"a": (2.0, 6.0), "b": (0.0, 1.0)}, ["row_id"]
    )
    actual = collect_records(out_of_range_df, "row_id", "feature", "side", "excess")
    assert actual == [(1, "b", "above", 2), (2, "a", "below", 1)]
    assert features.find_out_of_range_values(lots, {}, ["row_id"]).isEmpty()
