"""Tests for concurrent writes to a shared store and recovery from interrupted writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Barrier

import pytest
from pyspark.errors import SparkRuntimeException

from hearthline.plans import experiment, promotion
from hearthline.sources.claims import ClaimLog, LatestModelSnapshot
from hearthline.sources.registry import ModelNotFoundError
from hearthline.sources.store import ExperimentStore
from tests import toy
from tests.support import get_file_mtimes, collect_records


def make_biased_model(experiment_id, bias):
    return toy.TWO_BY_TWO._replace(experiment_id=experiment_id, base_score=float(bias))


def test_concurrent_claims_are_all_logged_and_exactly_one_is_accepted(spark, tmp_path):
    claims = ClaimLog(spark, str(tmp_path))
    n_writers = 8
    n_versions = 10
    barrier = Barrier(n_writers)

    def submit_claim(writer):
        snapshot = claims.latest()
        barrier.wait()
        return claims.claim(f"writer {writer}", "m", snapshot)

    assert claims.latest() == LatestModelSnapshot() and claims.log().isEmpty()
    winners, expected = [None], []
    with ThreadPoolExecutor(n_writers) as pool:
        for version in range(1, n_versions + 1):
            outcomes = list(pool.map(submit_claim, range(n_writers)))
            assert outcomes.count(True) == 1
            expected += [
                (version, f"writer {w}", winners[-1], won)
                for w, won in enumerate(outcomes)
            ]
            winners.append(f"writer {outcomes.index(True)}")
            assert claims.latest() == (version, winners[-1], "m")
    logged = collect_records(
        claims.log(), "seat", "experiment_id", "replaces_experiment_id", "accepted"
    )
    assert logged == expected


def test_promotion_with_stale_snapshot_does_not_replace_better_model(spark, tmp_path):
    store = ExperimentStore(spark, str(tmp_path))
    lots = toy.make_lot_per_leaf(spark)
    poor, fair, good = (
        promotion.publish_candidate(lots, make_biased_model(name, bias), store)
        for name, bias in (("poor", 90), ("fair", 40), ("good", 0))
    )
    assert store.registry().find() is None
    assert promotion.promote_if_better(lots, store, poor)
    stale_snapshot = store.claims.latest()
    assert promotion.promote_if_better(lots, store, good, stale_snapshot)
    assert not promotion.promote_if_better(lots, store, fair, stale_snapshot)
    assert store.registry().load().experiment_id == "good"
    assert collect_records(store.read_report("metrics"), "experiment_id") == [("good",)]
    assert promotion.count_promotion_claims(store, stale_snapshot.seat) == {
        "n_accepted": 1,
        "n_refused": 1,
    }
    with pytest.raises(ModelNotFoundError):
        promotion.promote_if_better(lots, store, ("unpublished", "m"))


def test_best_candidate_is_promoted_with_ties_broken_by_lowest_id(spark, tmp_path):
    models = (
        make_biased_model("b", 0),
        make_biased_model("a", 0),
        make_biased_model("c", 50),
    )
    candidates = toy.make_store(spark, tmp_path / "rivals", *models).registry()
    store = ExperimentStore(spark, f"{tmp_path}/shared")
    lots = toy.make_lot_per_leaf(spark)
    with pytest.raises(ValueError, match="no validation rows"):
        promotion.run_concurrent_promotions(
            lots.filter("split_name = 'train'"), candidates, store
        )
    with pytest.raises(ModelNotFoundError):
        promotion.run_concurrent_promotions(lots, store.registry(), store)
    promotion.run_concurrent_promotions(lots, candidates, store)
    leaderboard = collect_records(
        promotion.build_leaderboard(store), "rank", "experiment_id", "is_latest"
    )
    assert leaderboard == [(1, "a", True), (2, "b", False), (3, "c", False)]
    assert promotion.count_promotion_claims(store, 1) == {
        "n_accepted": 1,
        "n_refused": 1,
    }


@pytest.mark.parametrize("keyed", [False, True])
def test_report_overwrite_is_atomic(spark, tmp_path, keyed):
    store = ExperimentStore(spark, str(tmp_path))

    def write_report(value_expr):
        df = spark.range(0, 5_000, 1, 1).selectExpr(f"{value_expr} AS value")
        if keyed:
            keys = (
                "'toy' AS experiment_id",
                "'m' AS model_name",
                "'test' AS split_name",
            )
            store.write_keyed_report("figures", df.selectExpr("*", *keys))
        else:
            store.write_reports(toy.TWO_BY_TWO, "test", {"figures": df})

    def count_by_value(report):
        return collect_records(report.groupBy("value").count())

    write_report("1")
    original_report = store.read_report("figures", "toy")
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(SparkRuntimeException, match="stopped by the test"):
        write_report("if(id < 4999, 2, raise_error('stopped by the test'))")
    assert get_file_mtimes(tmp_path) == original_mtimes
    assert count_by_value(store.read_report("figures", "toy")) == [(1, 5_000)]
    write_report("3")
    assert count_by_value(store.read_all_reports("figures")) == [(3, 5_000)]
    assert count_by_value(original_report) == [(1, 5_000)]


def test_restart_completes_pending_claim_of_interrupted_publish(
    spark, tmp_path, monkeypatch
):
    store = toy.make_store(spark, tmp_path, make_biased_model("old", 0))

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ClaimLog, "take_over", simulate_crash)
        store.publish(make_biased_model("new", 1), datetime(2025, 1, 2))
    assert store.registry().load().experiment_id == "old"
    for experiment_id in ("new", "old"):
        experiment.run_experiment(
            toy.make_lot_per_leaf(spark), store, experiment_id, "m", stages=[]
        )
    assert store.claims.latest() == (2, "new", "m")


@pytest.mark.parametrize("partitions", [[], ["kind"]])
def test_concurrent_appends_lose_no_rows_when_one_writer_fails(
    spark, tmp_path, partitions
):
    store = ExperimentStore(spark, str(tmp_path))
    row_counts = [10, 300_000, 20, 30]
    barrier = Barrier(len(row_counts))

    def append_rows(writer):
        kind_expr = (
            "concat('a/', id % 2)"
            if writer
            else "string(raise_error('stopped by the test'))"
        )
        df = spark.range(0, row_counts[writer], 1, 2)
        df = df.selectExpr(f"{writer} AS writer", "id", f"{kind_expr} AS kind")
        barrier.wait()
        store.add_new_rows("answers", df, ["writer", "id"], partitions)

    for _ in range(2):
        with ThreadPoolExecutor(len(row_counts)) as pool:
            futures = [
                pool.submit(append_rows, writer) for writer in range(len(row_counts))
            ]
        assert [future.exception() is None for future in futures] == [
            False,
            True,
            True,
            True,
        ]
        stored = spark.read.parquet(f"{tmp_path}/answers").filter(
            "kind = concat('a/', id % 2)"
        )
        assert (
            collect_records(stored.groupBy("writer").count())
            == list(enumerate(row_counts))[1:]
        )
