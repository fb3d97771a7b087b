"""Promote models to latest in a store with concurrent writers, using optimistic concurrency.

A writer first stores its model and reports, reachable only by model id. It then compares the model
with the latest one and claims its place with a compare-and-swap. If another writer promoted first,
the store rejects the claim and the comparison is retried, so no decision uses a stale model.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hearthline.functions.ensemble import Model
from hearthline.functions.sql import literal
from hearthline.operators import scoring
from hearthline.operators.distribution import collect_small
from hearthline.operators.ranking import with_rank
from hearthline.operators.splitting import filter_by_split
from hearthline.plans.evaluate import write_error_reports
from hearthline.session import run_concurrently
from hearthline.sources.claims import LatestModelSnapshot
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.store import MODEL_KEYS, ExperimentStore, utc_now

# (experiment_id, model_name)
ModelKey = tuple[str, str]

# Round the RMSE so that identical models tie: its last digits depend on summation order.
_ROUNDED_RMSE = "double(format_string('%.11e', coalesce(rmse, double('inf'))))"


def promote(
    store: ExperimentStore,
    names: ModelKey,
    is_better: Callable[[LatestModelSnapshot], bool],
    snapshot: LatestModelSnapshot | None = None,
) -> bool:
    """Promote a stored model if it ``is_better`` than the current latest, retrying on conflict."""
    snapshot = snapshot or store.claims.latest()
    while is_better(snapshot):
        if store.claims.claim(*names, snapshot):
            return True
        snapshot = store.claims.latest()
    return False


def publish_candidate(
    lots: DataFrame, model: Model, store: ExperimentStore
) -> ModelKey:
    """Store a model with its validation errors and metrics, without promoting it."""
    write_error_reports(_get_validation_rows(lots), [model], store, ["validation"])
    store.publish(model, utc_now(), held_back=True)
    return model.experiment_id, model.model_name


def promote_if_better(
    lots: DataFrame,
    store: ExperimentStore,
    names: ModelKey,
    snapshot: LatestModelSnapshot | None = None,
) -> bool:
    """Promote a stored model if it has the lower validation RMSE; ties go to the lower id.

    The current latest model is rescored on the same rows, regardless of its stored reports.
    """
    model = store.registry().load(*names)

    def is_better(latest: LatestModelSnapshot) -> bool:
        current_model = store.registry().find(*latest.names)
        if current_model is None or current_model == model:
            return current_model is None
        ranked = _rank_models(
            scoring.lot_errors(_get_validation_rows(lots), [model, current_model])
        )
        return tuple(ranked.filter("rank = 1").select(*MODEL_KEYS).first()) == names

    return promote(store, names, is_better, snapshot)


def run_concurrent_promotions(
    lots: DataFrame, registry: ModelRegistry, store: ExperimentStore
) -> None:
    """Publish and try to promote every model in a registry, with one concurrent writer per model.

    If the store has no latest model, the worst-ranked one is promoted first. The writers share only
    the store, and the best model ends up as the latest regardless of execution order.
    """
    candidates = []
    for models in registry.load_groups():
        publish_tasks = (
            partial(publish_candidate, lots, model, store) for model in models
        )
        candidates += run_concurrently(store.spark, publish_tasks)
    if store.registry().find() is None:
        worst = build_leaderboard(store).orderBy("rank", ascending=False).first()
        promote_if_better(lots, store, (worst.experiment_id, worst.model_name))
    attempts = [(names, store.claims.latest()) for names in candidates]
    run_concurrently(
        store.spark,
        (partial(promote_if_better, lots, store, *args) for args in attempts),
    )


def build_leaderboard(store: ExperimentStore) -> DataFrame:
    """Return metrics, ``rank`` and ``is_latest`` for each model with stored validation errors."""
    ranked = _rank_models(
        store.read_all_reports("lot_errors").filter("split_name = 'validation'")
    )
    latest_key = literal([name or "" for name in store.claims.latest().names])
    return ranked.selectExpr(
        "*", f"array({', '.join(MODEL_KEYS)}) = {latest_key} AS is_latest"
    )


def count_promotion_claims(store: ExperimentStore, version: int) -> dict[str, int]:
    """Count accepted and rejected claims to replace the model at ``version`` (its ``seat``)."""
    count_exprs = (
        "count_if(accepted) AS n_accepted",
        "count_if(NOT accepted) AS n_refused",
    )
    counts = store.claims.log().filter(f"seat = {version + 1}").selectExpr(*count_exprs)
    return collect_small(counts, "the count of claims")[0]


def _get_validation_rows(lots: DataFrame) -> DataFrame:
    rows = filter_by_split(lots, "validation")
    if rows.isEmpty():
        raise ValueError("there are no validation rows to judge a model by")
    return rows


def _rank_models(errors: DataFrame) -> DataFrame:
    metrics = scoring.regression_metrics(errors, MODEL_KEYS)
    return with_rank(metrics, [], f"{_ROUNDED_RMSE}, {', '.join(MODEL_KEYS)}")
