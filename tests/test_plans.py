"""Tests for physical query plans and the storage of intermediate results."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hearthline.queries import explanations, intake, models, settings
from hearthline.session import (
    materialize,
    checkpoint_frame,
    run_concurrently,
    scratch_scope,
    get_checkpoint_dir,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_scoring_needs_no_shuffle(spark, tiny, capsys):
    assert (
        count_operators(
            "Exchange", get_query_plan(models.score_lots(spark, tiny), capsys)
        )
        == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        models.compare_experiments,
        models.learning_curve,
        explanations.driver_stability,
        explanations.lot_top_drivers,
        explanations.most_affected_lots,
        explanations.top_interactions,
        explanations.lot_top_pairs,
        settings.grid_search,
        settings.what_if_scenarios,
    ],
)
def test_model_queries_use_one_arrow_operator_and_no_cross_join(
    spark, tiny, capsys, query
):
    plan = get_query_plan(query(spark, tiny), capsys)
    assert (
        count_operators("(?:ArrowEvalPython|MapInArrow|FlatMapCoGroupsInArrow)", plan)
        == 1
    )
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


def test_filter_is_pushed_down_through_scoring_to_scan(spark, tiny, capsys):
    plan = get_query_plan(models.score_lots(spark, tiny).filter("row_id = 5"), capsys)
    assert "EqualTo(row_id,5)" in plan and count_operators("ArrowEvalPython", plan) == 1


@pytest.mark.parametrize(
    "query",
    [
        explanations.interaction_strength,
        explanations.interaction_direction,
        models.learning_curve,
    ],
)
def test_row_values_are_aggregated_map_side_without_explode(spark, tiny, capsys, query):
    assert count_operators("Generate", get_query_plan(query(spark, tiny), capsys)) == 0


def test_rejected_readings_report_does_not_revalidate_readings(spark, tiny, capsys):
    plan = get_query_plan(intake.rejected_readings(spark, tiny), capsys)
    assert "tag_min" not in plan and "quench_cp" not in plan


def test_base_row_per_lot_is_selected_before_shuffle(spark, tiny, capsys):
    assert "row_number(), 1, Partial" in get_query_plan(
        settings.grid_search(spark, tiny), capsys
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    paths_before = set(unscoped_file.parent.parent.iterdir())
    with scratch_scope(spark):
        assert checkpoint_frame(spark.range(3)).count() == 3
    assert set(unscoped_file.parent.parent.iterdir()) == paths_before
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
