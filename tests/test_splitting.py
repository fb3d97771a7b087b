"""Tests for strata, splits, samples and quantile sketches: size, balance and determinism."""

import math

import numpy as np
import pytest

from hearthline.operators import splitting
from hearthline.operators.distribution import create_small_df
from hearthline.queries import datasets
from hearthline.queries.inputs import read_lot_archive
from tests.support import (
    assert_balanced_split,
    assert_same_rows,
    read_archive,
    collect_records,
)


def make_defect_rates_df(spark, values):
    return create_small_df(
        spark, enumerate(map(float, values)), "row_id bigint, defect_rate double"
    )


@pytest.mark.parametrize(
    ("values", "strata"),
    [
        ([1, 2, 3, 4, 5], [0, 0, 1, 2, 3]),
        ([0, 0, 0, 0, 0, 1, 2, 3], [0, 0, 0, 0, 0, 0, 1, 1]),
        ([0, 1, 2, 3, 3, 3, 3, 3], [0, 0, 1, 1, 1, 1, 1, 1]),
        ([1, 1, 2, 3, 3], [0, 0, 0, 0, 0]),
        ([7], [0]),
        ([], []),
    ],
)
def test_strata_are_right_closed_and_merge_duplicate_edges(spark, values, strata):
    actual = collect_records(
        splitting.with_strata(make_defect_rates_df(spark, values)), "row_id", "stratum"
    )
    assert [stratum for _, stratum in actual] == strata


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [
        (33, [("test", 7), ("train", 19), ("validation", 7)]),
        (1, [("test", 1)]),
        (0, []),
    ],
)
def test_split_sizes_are_rounded_up(spark, n_rows, sizes):
    assignments = splitting.stratified_split(
        make_defect_rates_df(spark, range(n_rows)), "row_id"
    )
    assert collect_records(assignments.groupBy("new_split").count()) == sizes


def test_stratified_split_is_complete_and_balanced(spark, tables):
    assignments = datasets.stratified_split(spark, tables).toArrow().to_pandas()
    lots = read_archive(tables).merge(
        assignments, on=["row_id", "lot_no"], validate="1:1"
    )
    assert len(lots) == len(assignments) == len(read_archive(tables))
    assert_balanced_split(lots.defect_rate, lots.new_split)


def test_stratified_split_is_uncorrelated_with_row_order_and_defect_rate(spark, medium):
    assignments = datasets.stratified_split(spark, medium).toArrow().to_pandas()
    lots = read_archive(medium).merge(assignments, on="row_id")
    for ranks in (lots.row_id.rank(), lots.groupby("stratum").defect_rate.rank()):
        for name in ("test", "validation"):
            assert abs(
                np.corrcoef(ranks, lots.new_split == name)[0, 1]
            ) < 4 / math.sqrt(len(lots))


@pytest.mark.parametrize(
    "deal",
    [
        lambda lots: splitting.stratified_split(lots, "row_id"),
        lambda lots: splitting.capped_sample(lots, max_rows=100),
        lambda lots: splitting.with_folds(lots, 5),
        splitting.stable_split,
    ],
    ids=["stratified", "sample", "folds", "stable"],
)
def test_random_assignment_is_independent_of_row_order_and_partitioning(
    spark, small, deal
):
    lots = read_lot_archive(spark, small).select("row_id", "lot_no", "defect_rate")
    assert_same_rows(deal(lots.orderBy("defect_rate").repartition(7)), deal(lots))


def test_stable_split_assigns_each_lot_to_one_consistent_split(spark, medium):
    assignments = datasets.stable_lot_split(spark, medium)
    lots = assignments.toArrow().to_pandas()[["lot_no", "new_split"]].drop_duplicates()
    assert lots.lot_no.is_unique
    for name, fraction in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert (
            abs((lots.new_split == name).sum() - fraction * len(lots))
            <= 2.5 * len(lots) ** 0.5
        )
    subset_assignments = splitting.stable_split(
        assignments.drop("new_split").where("row_id % 3 = 0")
    )
    assert subset_assignments.exceptAll(assignments).isEmpty()


def test_sample_keeps_all_rows_below_cap_and_is_unbiased_above_cap(
    spark, small, medium
):
    assert datasets.capped_sample(spark, small).count() == len(
        read_archive(small, "train")
    )
    train = read_archive(medium, "train")
    is_sampled = train.row_id.isin(
        datasets.capped_sample(spark, medium).toArrow()["row_id"].to_numpy()
    )
    assert is_sampled.sum() == 2_000
    for values in (train.defect_rate, train.row_id.rank()):
        assert abs(values[is_sampled].mean() - values.mean()) < 5 * values.std(
            ddof=0
        ) / math.sqrt(2_000)


def test_approximate_medians_are_within_rank_error_bound(spark, medium):
    lots_by_split = dict(list(read_archive(medium).groupby("split_name")))
    medians = datasets.approx_feature_medians(spark, medium).collect()
    assert len(medians) == 3 * 51
    for split, feature, n_values, median in medians:
        values = lots_by_split[split][feature].dropna()
        assert n_values == len(values)
        assert max((values < median).mean(), (values > median).mean()) <= 0.501


def test_approximate_strata_are_within_rank_error_bound(spark, medium):
    strata = datasets.approx_target_strata(spark, medium).toArrow().to_pandas()
    (edges,) = strata[["edge_25", "edge_50", "edge_75"]].drop_duplicates().to_numpy()
    for quantile, edge in zip((0.25, 0.5, 0.75), edges):
        assert (strata.defect_rate < edge).mean() <= quantile + 0.005
        assert (strata.defect_rate <= edge).mean() >= quantile - 0.005
    assert (
        strata.stratum == np.searchsorted(np.unique(edges), strata.defect_rate)
    ).all()
