"""Bayesian optimization of the settings that minimize each lot's predicted defect rate.

All lots are searched together in waves (batches) of ten trials. Each wave ranks a lot's previous
trials, proposes candidates from them, applies the candidates to the lot's base row and scores them.
Every wave is materialized, so losing an executor costs at most one wave. Lots and waves share the
same bucketing, so a trial is written once and never shuffled. The trial budget per lot is fixed,
so no lot becomes a hot key, and a lot's random draws depend only on the seed and the lot.

Results are model-based what-if estimates: changing a mean or std leaves the lot's min and max
features unchanged unless they are listed in ``dependent_extremes``.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from hearthline.functions import extremes, model_columns
from hearthline.functions.ensemble import Model
from hearthline.functions.model_columns import Bounds
from hearthline.functions.sql import (
    array_expr,
    to_columns,
    literal,
    quote_identifier,
    unpack_array,
)
from hearthline.operators import parzen
from hearthline.operators.distribution import estimate_task_count, join_salted
from hearthline.operators.ranking import top_per_group
from hearthline.operators.what_if import IMPROVEMENT_EXPR, OUTCOME_COLUMNS
from hearthline.session import with_bucketing, materialize, run_concurrently

N_TRIALS = 60
SEARCH_SEED = 2024
TRIALS_PER_WAVE = parzen.UNIFORM_TRIALS

# State needed to resume a lot's search: the pending trial numbers and the best logged trials.
HISTORY_COLUMNS = ("_open", "_logged")

# Approximate cap on trials per bucket, since a task holds all of a bucket's trials in memory.
_TRIALS_PER_BUCKET = 300_000

_TRIAL_STRUCT_EXPR = "struct(predicted_defect_rate, trial_no, settings)"
_TRIAL_ARRAY_TYPE = "array<struct<predicted_defect_rate: double, trial_no: int, settings: array<double>>>"


def search_lots(
    base_rows: DataFrame,
    model: Model,
    bounds: Bounds,
    n_trials: int = N_TRIALS,
    seed: int = SEARCH_SEED,
    dependent_extremes: Sequence[str] = (),
) -> DataFrame:
    """Add ``baseline_prediction`` and an array of new ``trials``, in trial order, to base rows.

    Rows with ``HISTORY_COLUMNS`` resume a previous search. ``dependent_extremes`` lists the min and
    max features that track their channel's mean and std; each trial appends them to its settings.
    """
    if n_trials < 1:
        raise ValueError("a search needs at least one trial")
    if not set(HISTORY_COLUMNS) <= set(base_rows.columns):
        empty_history_exprs = (
            f"sequence(1, {n_trials}) AS _open",
            f"CAST(array() AS {_TRIAL_ARRAY_TYPE}) AS _logged",
        )
        base_rows = base_rows.selectExpr("*", *empty_history_exprs)
    lots = materialize(
        base_rows.selectExpr("*", "monotonically_increasing_id() AS _lot")
    )
    n_buckets = estimate_task_count(
        lots.sparkSession, lots.count(), _lots_per_bucket(n_trials)
    )

    def materialize_bucketed(df: DataFrame) -> DataFrame:
        return materialize(with_bucketing(df, "_lot", n_buckets))

    lots = materialize_bucketed(lots.repartition(n_buckets, "_lot"))
    setting_exprs = {
        name: f"settings[{i}]" for i, name in enumerate([*bounds, *dependent_extremes])
    }
    extremes_expr = array_expr(
        extremes.dependent_extreme_expr(name, model.features, setting_exprs)
        for name in dependent_extremes
    )
    prediction_col = model_columns.prediction_column(
        model._replace(formulas={**model.formulas, **setting_exprs})
    )
    initial_state_df = lots.selectExpr(
        "_lot", *HISTORY_COLUMNS, f"xxhash64({seed}L, lot_no) AS seed"
    )
    waves = []
    for start in range(1, n_trials + 1, TRIALS_PER_WAVE):
        pending_trials_df = (
            _with_trials(initial_state_df, waves)
            .selectExpr(
                "_lot",
                "_open",
                "seed",
                "sort_array(concat(_logged, trials)) AS ranking",
            )
            .selectExpr(
                "*", f"explode(slice(_open, {start}, {TRIALS_PER_WAVE})) AS trial_no"
            )
        )
        scored_df = (
            parzen.propose_settings(pending_trials_df, bounds, "_lot")
            .join(lots.hint("shuffle_hash"), "_lot")
            .withColumn("settings", *to_columns(f"concat(settings, {extremes_expr})"))
            .withColumn("predicted_defect_rate", prediction_col)
        )
        waves.append(
            materialize_bucketed(
                scored_df.select(
                    "_lot", "predicted_defect_rate", "trial_no", "settings"
                )
            )
        )

    search_results = _with_trials(
        lots.filter("size(_open) > 0").drop(*HISTORY_COLUMNS), waves
    ).drop("_lot")
    return search_results.withColumn(
        "baseline_prediction", model_columns.prediction_column(model)
    )


def summarize_trial_history(
    logged_trials: DataFrame, n_trials: int = N_TRIALS
) -> DataFrame:
    """Build ``HISTORY_COLUMNS`` from scored trials, for lots missing any of trials 1..``n_trials``.

    Only each lot's best ``N_TRIALS`` trials (the size of a full search) are kept to guide the
    search, regardless of how many were logged.
    """
    completed_expr = (
        f"collect_set(trial_no) FILTER (WHERE trial_no BETWEEN 1 AND {n_trials})"
    )
    pending_expr = f"array_except(sequence(1, {n_trials}), {completed_expr}) AS _open"
    incomplete_df = (
        logged_trials.groupBy("lot_no")
        .agg(*to_columns(pending_expr))
        .filter("size(_open) > 0")
    )
    best_trials_df = top_per_group(
        logged_trials, ["lot_no"], "predicted_defect_rate, trial_no, trial_id", N_TRIALS
    )
    trials_expr = f"collect_list({_TRIAL_STRUCT_EXPR}) AS _logged"
    return incomplete_df.join(
        best_trials_df.groupBy("lot_no").agg(*to_columns(trials_expr)), "lot_no"
    )


def recommendations(
    search_results: DataFrame,
    settings: Sequence[str],
    keep: Sequence[str] = ("lot_no",),
) -> DataFrame:
    """Return each lot's best trial with its improvement and settings. Ties go to the earliest."""
    return (
        search_results.selectExpr(
            *keep, "baseline_prediction", "inline(array(array_min(trials)))"
        )
        .select(*keep, "predicted_defect_rate", "baseline_prediction", "settings")
        .selectExpr(
            "* EXCEPT (settings)", IMPROVEMENT_EXPR, *unpack_array("settings", settings)
        )
    )


def trial_history(search_results: DataFrame, settings: Sequence[str]) -> DataFrame:
    """Return one row per lot and trial with its settings, prediction and ``best_so_far``."""
    scores_expr = "trials.predicted_defect_rate"
    running_min_expr = f"transform({scores_expr}, (score, i) -> array_min(slice({scores_expr}, 1, i + 1)))"
    return search_results.selectExpr(
        "lot_no",
        "baseline_prediction",
        f"inline(arrays_zip(trials, {running_min_expr})) AS (trial, best_so_far)",
    ).selectExpr(
        "lot_no",
        "trial.trial_no",
        "baseline_prediction",
        "trial.predicted_defect_rate",
        "best_so_far",
        *unpack_array("trial.settings", settings),
    )


def recommend_for_requests(
    selected_lots: DataFrame, lots: DataFrame, models: Iterable[Model], bounds: Bounds
) -> DataFrame:
    """Add a recommendation to each ``selection.select_requested_lots`` row, using its own model.

    Each distinct pair of model and base row is searched once, however many requests refer to it.
    """
    join_keys = ["experiment_id", "model_name", "base_row_id"]
    distinct_keys_df = selected_lots.select(*join_keys).distinct()
    base_rows = materialize(
        distinct_keys_df.join(
            lots.withColumnRenamed("row_id", "base_row_id"), "base_row_id"
        )
    )

    def recommend_for_model(model: Model) -> DataFrame:
        model_filter = f"experiment_id = {literal(model.experiment_id)}"
        model_filter += f" AND model_name = {literal(model.model_name)}"
        return recommendations(
            search_lots(base_rows.filter(model_filter), model, bounds),
            list(bounds),
            join_keys,
        )

    null_exprs = (
        f"double(NULL) AS {quote_identifier(name)}"
        for name in (*OUTCOME_COLUMNS, *bounds)
    )
    empty_df = base_rows.limit(0).selectExpr(*join_keys, *null_exprs)
    per_model_dfs = run_concurrently(
        lots.sparkSession, (partial(recommend_for_model, model) for model in models)
    )
    recommendations_df = reduce(DataFrame.union, per_model_dfs, empty_df)
    return join_salted(selected_lots, materialize(recommendations_df), join_keys)


def _lots_per_bucket(n_trials: int) -> int:
    """Return how many lots fit in one bucket, counting both new and logged trials."""
    return 1 + _TRIALS_PER_BUCKET // (n_trials + N_TRIALS)


def _with_trials(lots: DataFrame, waves: Sequence[DataFrame]) -> DataFrame:
    """Add each lot's ordered ``trials`` from the materialized ``waves`` using bucketed joins."""
    sorted_trials_expr = f"sort_array(collect_list(struct(trial_no, {_TRIAL_STRUCT_EXPR} AS trial))).trial"
    empty_array_expr = f"CAST(array() AS {_TRIAL_ARRAY_TYPE})"
    wave_cols = [f"_wave_{n}" for n in range(len(waves))]
    for name, wave in zip(wave_cols, waves):
        wave_trials_df = wave.groupBy("_lot").agg(
            *to_columns(f"{sorted_trials_expr} AS {name}")
        )
        lots = lots.join(wave_trials_df.hint("shuffle_hash"), "_lot", "left")
    concat_args = ", ".join(
        [
            empty_array_expr,
            *(f"coalesce({name}, {empty_array_expr})" for name in wave_cols),
        ]
    )
    return lots.selectExpr("*", f"concat({concat_args}) AS trials").drop(*wave_cols)
