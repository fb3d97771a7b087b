"""Tests for settings searches, verified by rescoring results with a reference tree traversal."""

import random
import re

import numpy as np
import pytest

from hearthline.columns import LINE_CHANNELS
from hearthline.operators import distribution, recipe, search, what_if
from hearthline.operators.distribution import create_small_df
from hearthline.plans.recommend import (
    SearchOptions,
    recommend,
    record_trials,
    resume_search,
    select_lots,
    serve_requests,
)
from hearthline.queries import settings, settings_sql
from hearthline.queries.inputs import read_lot_archive, load_current_model
from hearthline.session import materialize
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.tables import read_table
from tests import toy
from tests.support import run_duckdb_query, to_pandas, read_archive, collect_records

SETTINGS = list(LINE_CHANNELS.settings)
REQUESTS_SCHEMA = (
    "request_id bigint, experiment_id string, split_name string, "
    "lot_nos array<string>, max_lots int"
)
SCORED_TRIALS_SCHEMA = (
    "lot_no string, trial_id bigint, trial_no int, "
    "predicted_defect_rate double, settings array<double>"
)


def get_first_row_per_lot(lots):
    return lots.sort_values("row_id").drop_duplicates("lot_no").set_index("lot_no")


def assert_predictions_match_model(results, base_rows, model):
    """Assert that predictions match the model on each base row, with and without new settings."""
    for row, base in zip(
        results.to_dict("records"), base_rows.to_dict("records"), strict=True
    ):
        assert row["predicted_defect_rate"] == pytest.approx(
            toy.coalition_value(model, base | row), rel=1e-9
        )
        if "baseline_prediction" in row:
            assert row["baseline_prediction"] == pytest.approx(
                toy.coalition_value(model, base), rel=1e-9
            )


def assert_within_train_range(results, data_dir):
    train = read_archive(data_dir, "train")[SETTINGS]
    assert (
        (results[SETTINGS] >= train.min()) & (results[SETTINGS] <= train.max())
    ).all(axis=None)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return toy.make_store(spark, tmp_path_factory.mktemp("store"), toy.TWO_BY_TWO)


def run_recommend(spark, store, lots=None, **options):
    options = SearchOptions(**{"settings": ["a", "b"], **options})
    return recommend(
        lots or toy.make_lot_per_leaf(spark), store.registry(), store, options=options
    )


def test_recommend_optimizes_every_lot(spark, store):
    results = collect_records(
        run_recommend(spark, store), "lot_no", "predicted_defect_rate", "improvement"
    )
    assert [row[1:] for row in results] == [(10, 0), (10, 20), (10, 10), (10, 50)]


def test_requested_lots_are_selected_in_order_up_to_max_lots(spark, store):
    requested_lots = ["test-3", "train-0", "nowhere", "test-1", "test-0"]
    results = run_recommend(
        spark, store, split="TEST", lot_nos=requested_lots, max_lots=2
    )
    assert collect_records(results, "lot_no") == [("test-1",), ("test-3",)]
    assert collect_records(run_recommend(spark, store, max_lots=1), "lot_no") == [
        ("validation-0",)
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"lot_nos": ["nowhere"]}, "no lot"),
        ({"max_lots": 0}, "no lot"),
        ({"settings": ["belt"]}, "no setting"),
        ({"split": "holdout"}, "unknown split"),
    ],
)
def test_search_rejects_empty_or_invalid_selection(spark, store, options, message):
    with pytest.raises(ValueError, match=message):
        run_recommend(spark, store, **options)


def test_search_requires_train_ranges(spark, store):
    with pytest.raises(ValueError, match="train range"):
        run_recommend(
            spark, store, toy.make_lot_per_leaf(spark).where("split_name != 'train'")
        )


def test_trials_depend_on_seed_and_not_on_other_lots(spark):
    lots = toy.make_lot_per_leaf(spark)
    bounds = {"a": (99.0, 101.0), "b": (859.0, 861.0), "c": (0.0, 0.0)}

    def run_trials(df, seed=1):
        results = search.search_lots(df, toy.TWO_BY_TWO, bounds, n_trials=23, seed=seed)
        return collect_records(
            search.trial_history(results, list(bounds)).where("lot_no = 'test-2'")
        )

    assert (
        run_trials(lots.where("row_id = 22"))
        == run_trials(lots.repartition(5))
        != run_trials(lots, seed=2)
    )


def test_recommendations_are_in_bounds_and_match_model_predictions(spark, tables):
    results = to_pandas(settings.recommend_settings(spark, tables))
    base_rows = get_first_row_per_lot(read_archive(tables, "validation"))
    assert sorted(results.lot_no) == sorted(base_rows.index)
    assert results.predicted_defect_rate.is_monotonic_increasing
    assert_within_train_range(results, tables)
    assert_predictions_match_model(
        results, base_rows.loc[results.lot_no], load_current_model(spark, tables)
    )
    assert (
        results.improvement
        == results.baseline_prediction - results.predicted_defect_rate
    ).all()


def test_recommendations_substantially_improve_on_baseline(spark, small):
    results = to_pandas(settings.recommend_settings(spark, small))
    assert (
        results.predicted_defect_rate.mean() < 0.8 * results.baseline_prediction.mean()
    )


def test_recommended_temperature_statistics_are_mutually_consistent(spark, small):
    results = to_pandas(settings.recommend_temperatures(spark, small))
    assert sorted(results.columns[4:]) == sorted(
        name for name in LINE_CHANNELS.features if "temp" in name
    )
    for channel in (name for name in LINE_CHANNELS.required if "temp" in name):
        statistics = ("mean", "std", "min", "max", "range")
        mean, std, low, high, span = (
            results[f"{channel}_{stat}"] for stat in statistics
        )
        assert ((low <= mean) & (mean <= high) & (span == high - low)).all()
        assert (std**2 <= (high - mean) * (mean - low) + 1e-9).all()
    base_rows = get_first_row_per_lot(read_archive(small, "validation"))
    assert_predictions_match_model(
        results, base_rows.loc[results.lot_no], load_current_model(spark, small)
    )
    assert len(results) == len(base_rows) and results.improvement.mean() > 0


def test_trials_are_in_bounds_and_match_model_predictions(spark, tables):
    trials = to_pandas(
        settings.adaptive_search_trials(spark, tables).orderBy("lot_no", "trial_no")
    )
    base_rows = get_first_row_per_lot(read_archive(tables, "test"))
    assert trials.trial_no.tolist() == list(range(1, 61)) * len(base_rows)
    assert (
        trials.best_so_far == trials.groupby("lot_no").predicted_defect_rate.cummin()
    ).all()
    assert_within_train_range(trials, tables)
    assert_predictions_match_model(
        trials, base_rows.loc[trials.lot_no], load_current_model(spark, tables)
    )


def test_early_trials_are_uniform_and_later_trials_improve(spark, small):
    trials = to_pandas(settings.adaptive_search_trials(spark, small))
    train = read_archive(small, "train")[SETTINGS]
    early = trials[trials.trial_no <= 10]
    late = trials[trials.trial_no > 40]
    normalized = (
        ((early[SETTINGS] - train.min()) / (train.max() - train.min()))
        .to_numpy()
        .ravel()
    )
    assert np.quantile(normalized, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.02
    )
    assert late.predicted_defect_rate.mean() < 0.95 * early.predicted_defect_rate.mean()


def test_each_request_is_served_by_its_resolved_model(spark, tables):
    responses = to_pandas(settings.serve_search_requests(spark, tables))
    selected = run_duckdb_query(tables, settings_sql.REQUESTED_LOTS).to_pandas()
    resolved = run_duckdb_query(tables, settings_sql.RESOLVED_REQUESTS).to_pandas()
    joined = responses.merge(selected.merge(resolved), validate="1:1")
    assert len(joined) == len(responses) == len(selected)
    assert_within_train_range(joined, tables)
    assert (
        joined.groupby(["experiment_id", "base_row_id"])[SETTINGS]
        .nunique()
        .max(axis=None)
        == 1
    )
    assert joined.improvement.mean() > 0
    lots = read_archive(tables).set_index("row_id")
    for model in ModelRegistry.from_tables(spark, tables).load_all():
        model_responses = joined[joined.experiment_id == model.experiment_id]
        assert_predictions_match_model(
            model_responses, lots.loc[model_responses.base_row_id], model
        )


def test_rejected_requests_are_recorded_with_reason(spark, store):
    request_rows = [
        (
            1,
            None,
            None,
            ["validation-2", None, "train-0", "validation-2", "validation-0"],
            2,
        ),
        (2, "toy", "Training", [], 1),
        (2, "toy", "Training", [], 1),
        (3, "latest", "nowhere", None, None),
        (4, None, "val ", None, None),
        (5, None, "test", ["TEST-0"], None),
        (6, None, "test", None, 0),
    ]
    requests = create_small_df(spark, request_rows, REQUESTS_SCHEMA)
    selected = select_lots(
        requests, toy.make_lot_per_leaf(spark), store.registry(), store
    )
    actual = collect_records(selected, "request_id", "position", "lot_no")
    assert actual == [(1, 1, "validation-2"), (1, 2, "validation-2"), (2, 1, "train-0")]
    rejected = collect_records(
        spark.read.parquet(f"{store.root}/refused_requests"), "request_id", "reason"
    )
    assert rejected == [(3, "no_model"), (4, "bad_split"), (5, "no_lot"), (6, "no_lot")]


def test_all_requests_are_rejected_when_registry_is_empty(spark, tiny, tmp_path):
    store = toy.make_store(spark, tmp_path)
    requests = read_table(spark, tiny, "search_requests")
    responses = serve_requests(
        requests, read_lot_archive(spark, tiny), store.registry(), store
    )
    assert responses.isEmpty() and responses.columns[-24:] == SETTINGS
    rejected = spark.read.parquet(f"{tmp_path}/refused_requests")
    assert set(collect_records(rejected, "reason")) == {("no_model",)}


def test_resumed_search_backfills_missing_trials_idempotently(spark, tables, tmp_path):
    log = read_table(spark, tables, "search_trials")
    path = f"{tmp_path}/log"
    log.write.parquet(path)
    lots = read_lot_archive(spark, tables)
    model = load_current_model(spark, tables)
    results = (
        to_pandas(resume_search(path, lots, model)).set_index("lot_no").sort_index()
    )
    logged_best = (
        run_duckdb_query(tables, settings_sql.BEST_TRIALS)
        .to_pandas()
        .set_index("lot_no")
        .sort_index()
    )
    trial_counts = (
        to_pandas(log.where("trial_no BETWEEN 1 AND 60"))
        .groupby("lot_no")
        .trial_no.nunique()
    )
    assert (
        results.n_new == 60 - trial_counts.reindex(results.index, fill_value=0)
    ).all()
    assert results.logged_best.tolist() == pytest.approx(
        logged_best.predicted_defect_rate.tolist()
    )
    assert (
        results.from_new
        == (results.predicted_defect_rate < results.logged_best - 1e-12)
    ).all()
    assert results[~results.from_new][SETTINGS].equals(
        logged_best[~results.from_new][SETTINGS]
    )
    assert results.from_new.any()
    assert_predictions_match_model(
        results, get_first_row_per_lot(read_archive(tables)).loc[results.index], model
    )

    rerun = to_pandas(resume_search(path, lots, model)).set_index("lot_no").sort_index()
    assert rerun.n_new.sum() == 0
    assert rerun.logged_best.tolist() == pytest.approx(
        results.predicted_defect_rate.tolist()
    )
    stored = spark.read.parquet(path)
    assert (
        stored.select("trial_id").distinct().count()
        == log.count() + results.n_new.sum()
    )
    assert_within_train_range(to_pandas(stored.join(log, "trial_id", "anti")), tables)


def test_resuming_recorded_trials_produces_no_duplicate_candidates(
    spark, store, tmp_path
):
    lots = toy.make_lot_per_leaf(spark)
    options = SearchOptions(settings=["a", "b"], n_trials=5)
    initial_trials = record_trials(lots, store.registry(), store, options=options)
    columns = ("lot_no", "trial_no", "a", "b", "localtimestamp() AS loaded_at")
    path = f"{tmp_path}/log"
    initial_trials.selectExpr(
        "monotonically_increasing_id() AS trial_id", *columns
    ).write.parquet(path)
    assert set(
        collect_records(resume_search(path, lots, toy.TWO_BY_TWO, "ab"), "n_new")
    ) == {(55,)}
    log = spark.read.parquet(path)
    assert (
        len(set(collect_records(log, "a", "b")))
        == len(set(collect_records(log, "lot_no", "trial_no")))
        == 240
    )


def test_only_pending_trials_are_scored(spark):
    lots = toy.make_lot_per_leaf(spark)
    bounds = {"a": (99.0, 101.0), "b": (859.0, 861.0)}
    logged = {"test-0": [1, 2, 4, 5, 6, 7, 8], "test-1": [60], "test-2": range(1, 10)}
    rows = [
        (lot, n, n, 10.0, [99.0, None])
        for lot, trial_nos in logged.items()
        for n in trial_nos
    ]
    history = search.summarize_trial_history(
        create_small_df(spark, rows, SCORED_TRIALS_SCHEMA), 9
    )

    def run_trials(base_rows):
        results = search.search_lots(base_rows, toy.TWO_BY_TWO, bounds, 9)
        return collect_records(search.trial_history(results, "ab").drop("best_so_far"))

    resumed = run_trials(lots.join(history, "lot_no"))
    pending = [("test-0", 3), ("test-0", 9), *(("test-1", n) for n in range(1, 10))]
    assert [row[:2] for row in resumed] == pending and set(resumed) < set(
        run_trials(lots)
    )


def test_resumed_search_is_guided_by_logged_scores(spark):
    rows = [
        ("test-3", n, n, abs(n - 130.0), [99 + (n - 100) / 20]) for n in range(100, 140)
    ]
    logged = create_small_df(spark, rows, SCORED_TRIALS_SCHEMA)
    bounds = {"a": (99, 101)}
    lots_with_history = toy.make_lot_per_leaf(spark).join(
        search.summarize_trial_history(logged, 10), "lot_no"
    )
    (result,) = search.search_lots(
        lots_with_history, toy.TWO_BY_TWO, bounds, 10
    ).collect()
    assert np.mean([abs(trial.settings[0] - 100.5) for trial in result.trials]) < 0.25


def test_trial_batch_shuffles_only_by_lot_and_uses_python_only_for_scoring(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(search, "materialize", explain_and_materialize)
    monkeypatch.setattr(distribution, "_MIN_COSTLY_ROWS", 1)
    search.search_lots(
        toy.make_lot_per_leaf(spark), toy.TWO_BY_TWO, {"a": (99.0, 101.0)}, 20
    )
    plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert plan.count("EvalPython") == 1
    assert plan.count("Exchange") == len(
        re.findall(r"hashpartitioning\(_lot#\d+L, \d+\)", plan)
    )


def test_responses_accumulate_across_request_batches_without_duplicates(
    spark, tmp_path, monkeypatch
):
    unused_model = toy.TWO_BY_TWO._replace(experiment_id="unasked")
    store = toy.make_store(spark, tmp_path, unused_model, toy.TWO_BY_TWO)
    loaded_ids = []
    load_group = ModelRegistry._load_group

    def spy_load_group(registry, experiments):
        loaded_ids.extend(row["experiment_id"] for row in experiments)
        return load_group(registry, experiments)

    monkeypatch.setattr(ModelRegistry, "_load_group", spy_load_group)
    first, second = [(1, 2), (2, 0)], [(3, 1), (4, 0)]
    for batch in (first, second, first):
        requests = create_small_df(
            spark, [(i, None, None, None, n) for i, n in batch], REQUESTS_SCHEMA
        )
        serve_requests(
            requests,
            toy.make_lot_per_leaf(spark),
            store.registry(),
            store,
            settings="ab",
        )
    responses = store.read_all_reports("requested_recommendations")
    assert collect_records(responses, "request_id", "position") == [
        (1, 1),
        (1, 2),
        (3, 1),
    ]
    assert collect_records(
        spark.read.parquet(f"{tmp_path}/refused_requests"), "request_id"
    ) == [(2,), (4,)]
    assert set(loaded_ids) == {"toy"}


def test_line_recipe_is_local_minimum_for_random_model(spark):
    model = toy.make_random_model(5, features="abcd", depth=4, n_trees=8)
    rng = random.Random(2)
    rows = [
        {x: rng.choice([None, rng.random(), rng.random()]) for x in "abcd"}
        for _ in range(60)
    ]
    base_rows = create_small_df(
        spark, map(dict.values, rows), "a double, b double, c double, d double"
    )
    results = recipe.optimize_line_recipe(
        base_rows, model, {"a": (0.0, 1.0), "b": (0.0, 1.0)}
    ).collect()
    best_settings = {row.feature: row.value for row in results}

    def compute_cost(overrides):
        return np.mean([toy.coalition_value(model, row | overrides) for row in rows])

    assert results[0][-2:] == pytest.approx(
        (compute_cost(best_settings), compute_cost({}))
    )
    assert compute_cost(best_settings) < compute_cost({"a": 0.5, "b": 0.5})
    neighbours = (best_settings | {name: k / 4} for name in "ab" for k in range(5))
    assert min(map(compute_cost, neighbours)) > compute_cost(best_settings) - 1e-12


def test_line_recipe_is_local_minimum_on_source_tables(spark, tables):
    results = settings.line_recipe_search(spark, tables).collect()
    model = load_current_model(spark, tables)
    base_rows = get_first_row_per_lot(read_archive(tables, "validation"))
    best_settings = {row.feature: row.value for row in results}

    def compute_cost(overrides):
        updated = base_rows.assign(**overrides)
        return model.predict(
            {name: updated[name].to_numpy() for name in model.features}
        ).mean()

    assert results[0][-2:] == pytest.approx(
        (compute_cost(best_settings), compute_cost({})), rel=1e-9
    )
    for feature, lo, hi, value, best_cost, _ in results:
        levels = [lo + k * (hi - lo) / 4 for k in range(5)]
        assert value in levels
        assert (
            min(compute_cost(best_settings | {feature: level}) for level in levels)
            > best_cost - 1e-9
        )


def test_grid_search_rejects_oversized_grid(spark):
    bounds = dict.fromkeys("abc", (0, 1))
    with pytest.raises(ValueError, match="at most"):
        what_if.grid_search(
            toy.make_lot_per_leaf(spark), toy.TWO_BY_TWO, bounds, n_levels=99
        )


def test_materialized_trials_are_never_shuffled(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(search, "materialize", explain_and_materialize)
    monkeypatch.setattr(distribution, "_MIN_COSTLY_ROWS", 1)
    tables_before = spark.catalog.listTables()
    results = search.search_lots(
        toy.make_lot_per_leaf(spark), toy.TWO_BY_TWO, {"a": (99.0, 101.0)}, 30
    )
    results.explain()
    plans = [
        p
        for p in capsys.readouterr().out.split("== Physical Plan ==")
        if "EvalPython" in p
    ]
    assert len(plans) == 4 and not any("Exchange" in plan for plan in plans)
    assert collect_records(results, "trials.trial_no") == [(list(range(1, 31)),)] * 12
    assert spark.catalog.listTables() == tables_before
