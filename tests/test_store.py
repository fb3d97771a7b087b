"""Tests for persisting models, reports and stage markers, and resuming interrupted experiments."""

from dataclasses import replace
from datetime import datetime

import pytest

from hearthline.operators import scoring
from hearthline.operators.distribution import create_small_df
from hearthline.plans import evaluate, experiment, explain
from hearthline.plans.publish import publish_reports
from hearthline.plans.recommend import SearchOptions, recommend
from hearthline.queries import explanations_sql, models_sql, settings_sql
from hearthline.queries.inputs import read_lot_archive
from hearthline.sources.registry import ModelRegistry, ModelNotFoundError
from hearthline.sources.store import REPORT_KEYS, ExperimentStore
from hearthline.sources.tables import read_table
from tests import toy
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_file_mtimes,
    collect_records,
)


def test_models_round_trip_through_store(spark, small, tmp_path):
    source = ModelRegistry.from_tables(spark, small)
    store = ExperimentStore(spark, str(tmp_path))
    store.import_models(source)
    assert store.registry().load_all() == source.load_all()
    model_with_formulas = toy.TWO_BY_TWO._replace(
        formulas={"c": "a - b"}, experiment_id="0042"
    )
    store.publish(model_with_formulas, datetime(2025, 1, 1))
    assert store.registry().load() == model_with_formulas
    assert store.registry().load(source.load().experiment_id) == source.load()


def test_registry_loads_only_finished_experiments_with_trees(spark, small, tmp_path):
    registry = ModelRegistry.from_tables(spark, small)
    unfinished_id = (
        registry.experiments.filter("finished_at IS NULL").first().experiment_id
    )
    for missing_id in (unfinished_id, "latest", ""):
        with pytest.raises(ModelNotFoundError):
            registry.load(missing_id)
    *_, previous, current = registry.load_all()
    remaining_nodes = registry.nodes.filter(
        f"experiment_id != '{current.experiment_id}'"
    )
    assert ModelRegistry(registry.experiments, remaining_nodes).load() == previous
    empty_registry = ExperimentStore(spark, str(tmp_path)).registry()
    for load in (empty_registry.load, empty_registry.load_all):
        with pytest.raises(ModelNotFoundError):
            load()


def test_report_overwrite_replaces_only_matching_keys_for_arbitrary_ids(
    spark, tmp_path
):
    first, second = (
        toy.TWO_BY_TWO._replace(experiment_id=name) for name in ("../a*: 재", "007")
    )
    store = toy.make_store(spark, tmp_path, first, second)
    lots = toy.make_lot_per_leaf(spark)
    evaluate.write_error_reports(lots, [first, second], store, ["val", "test"])
    subset = lots.filter("a < 100")
    evaluate.evaluate(
        subset, store.registry(), store, first.experiment_id, with_drivers=False
    )
    row_counts = (
        store.read_all_reports("lot_errors")
        .groupBy("experiment_id", "split_name")
        .count()
    )
    expected = [("../a*: 재", "test", 4), ("../a*: 재", "validation", 2)]
    expected += [("007", "test", 4), ("007", "validation", 4)]
    assert collect_records(row_counts) == expected
    metrics = store.read_all_reports("metrics")
    assert collect_records(metrics, "experiment_id", "split_name", "n_rows") == expected
    assert (
        collect_records(store.read_report("metrics"), "experiment_id") == [("007",)] * 2
    )
    for name, experiment_id in (
        ("metrics", "unknown"),
        ("top_drivers", first.experiment_id),
    ):
        with pytest.raises(LookupError):
            store.read_report(name, experiment_id)


def test_restart_reruns_only_the_interrupted_stage(spark, tmp_path, monkeypatch):
    store = toy.make_store(spark, tmp_path, toy.TWO_BY_TWO)
    lots = toy.make_lot_per_leaf(spark)

    def run_remaining_stages():
        config = experiment.ExperimentConfig(search=SearchOptions(settings=["a", "b"]))
        return experiment.finish_experiment(
            lots, store.registry(), store, config=config
        )

    def fail_after_partial_write(lots, *args):
        evaluate.evaluate(lots.filter("a < 100"), *args, with_drivers=False)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(experiment, "evaluate", fail_after_partial_write)
        run_remaining_stages()
    recommendation_mtimes = get_file_mtimes(tmp_path / "reports/recommendations")
    totals = experiment.compute_control_totals(store, run_remaining_stages())
    assert [n_rows for _, n_rows in collect_records(totals, "report", "n_rows")] == [
        3,
        12,
        4,
        1,
        4,
        12,
    ]
    assert recommendation_mtimes == get_file_mtimes(
        tmp_path / "reports/recommendations"
    )
    all_mtimes = get_file_mtimes(tmp_path)
    run_remaining_stages()
    assert all_mtimes == get_file_mtimes(tmp_path)


def test_auxiliary_explanation_reports_match_reference_sql(spark, tiny, tmp_path):
    store = ExperimentStore(spark, str(tmp_path))
    explain.explain(
        read_lot_archive(spark, tiny), ModelRegistry.from_tables(spark, tiny), store
    )
    for name, sql in {
        "summary_points": explanations_sql.SUMMARY_POINTS,
        "dependence_points": explanations_sql.DEPENDENCE_POINTS,
        "interaction_matrix": explanations_sql.INTERACTION_MATRIX,
        "lot_drivers": explanations_sql.LOT_DRIVER_TABLE,
        "most_affected_lots": explanations_sql.TOP_LOTS_BY_ATTRIBUTION,
        "response_surface": explanations_sql.RESPONSE_SURFACE,
    }.items():
        assert_same_rows(
            store.read_all_reports(name).drop(*REPORT_KEYS), run_duckdb_query(tiny, sql)
        )
    drivers = (
        store.read_all_reports("lot_drivers")
        .selectExpr("*", "_metadata.file_name")
        .collect()
    )
    drivers.sort(key=lambda row: row.file_name)
    sort_keys = [(row.lot_no, -row.mean_abs_phi) for row in drivers]
    assert sort_keys == sorted(sort_keys)


def test_csv_reports_are_complete_and_ordered_after_republishing(
    spark, tables, tmp_path
):
    inputs = read_lot_archive(spark, tables), read_table(spark, tables, "search_trials")
    for _ in range(2):
        published = publish_reports(
            *inputs, ModelRegistry.from_tables(spark, tables), str(tmp_path)
        )
    experiment_filter = f"experiment_id = '{published.first().experiment_id}'"
    importances_sql = f"FROM ({models_sql.GAIN_IMPORTANCE}) WHERE {experiment_filter}"
    driver_columns = "lot_no, feature, mean_abs_phi"
    for name, (sql, columns, order_by) in {
        "importances": (importances_sql, "'', feature, importance", "rank"),
        "feature_ranking": (
            explanations_sql.FEATURE_RANKING,
            "'', feature, mean_abs_phi",
            "rank",
        ),
        "top_drivers": (
            explanations_sql.LOT_TOP_DRIVERS,
            driver_columns,
            "lot_no, rank",
        ),
        "lot_drivers": (
            explanations_sql.LOT_DRIVER_TABLE,
            driver_columns,
            "1, 3 DESC, 2",
        ),
        "recommendations": (
            settings_sql.BEST_TRIALS,
            "lot_no, '', predicted_defect_rate",
            "1",
        ),
    }.items():
        report = published.filter(f"report = '{name}'")
        rows = [
            row[1:]
            for row in collect_records(report, "position", "lot_no", "feature", "value")
        ]
        assert collect_records(report, "position") == [
            (i + 1,) for i in range(len(rows))
        ]
        if name == "recommendations":
            assert rows == sorted(rows, key=lambda row: row[2])
            rows.sort()
        expected = run_duckdb_query(
            tables, f"SELECT {columns} FROM ({sql}) ORDER BY {order_by}"
        )
        *keys, values = (column.to_pylist() for column in expected.columns)
        assert [row[:2] for row in rows] == list(zip(*keys))
        assert [row[2] for row in rows] == pytest.approx(values, rel=1e-9, abs=1e-15)


def test_recommendations_can_be_stored_as_csv(spark, tmp_path):
    store = replace(toy.make_store(spark, tmp_path, toy.TWO_BY_TWO), csv_reports=True)
    options = SearchOptions(settings=["a", "b"])
    recommendations = recommend(
        toy.make_lot_per_leaf(spark), store.registry(), store, options=options
    )
    assert {path[-4:] for path in recommendations.inputFiles()} == {".csv"}
    assert_same_rows(
        ExperimentStore(spark, store.root).read_report("recommendations"),
        recommendations,
    )


def test_r2_is_null_when_defect_rate_is_constant(spark):
    lots = toy.make_lot_per_leaf(spark).selectExpr(
        "* EXCEPT (defect_rate)", "0.1D AS defect_rate"
    )
    assert (
        scoring.regression_metrics(scoring.lot_errors(lots, [toy.TWO_BY_TWO]))
        .first()
        .r2
        is None
    )


@pytest.mark.parametrize(
    ("errors", "last_reached", "chosen"),
    [([5, 4, 4, 6, 1], 4, 2), ([5, 6, 4, 6, 3], 5, 5), ([None] * 5, 5, 5)],
)
def test_early_stopping_ignores_rounds_after_stopping_point(
    spark, errors, last_reached, chosen
):
    rows = [("e", round_no, error) for round_no, error in enumerate(errors, start=1)]
    curve = create_small_df(
        spark, rows, "experiment_id string, round_no int, validation_rmse double"
    )
    actual = collect_records(
        scoring.with_early_stopping(curve, 2), "round_no", "reached", "chosen"
    )
    assert actual == [
        (round_no, round_no <= last_reached, round_no == chosen)
        for round_no in range(1, 6)
    ]


def test_learning_curve_lists_every_tree_for_empty_input(spark):
    curve = scoring.learning_curves(
        toy.make_lot_per_leaf(spark).limit(0), [toy.TWO_BY_TWO]
    )
    assert collect_records(curve) == [("toy", 1, None, None)]
