"""Streaming aggregations of the sensor log. State is a fixed-size summary per run or hour."""

from pyspark.sql import DataFrame

from hearthline.columns import TARGET
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import literal
from hearthline.operators import runs, scoring
from hearthline.operators.quantiles import column_quantiles
from hearthline.operators.readings import filter_usable_readings
from hearthline.operators.splitting import filter_by_split
from hearthline.streaming.job import StreamJob


def run_profiles(readings_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts channel statistics for each run."""
    return StreamJob.upserting(
        runs.run_profiles(filter_usable_readings(readings_df)), output_dir, ["run_id"]
    )


def hourly_exceedance(readings_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that tracks hourly quench zone exceedance; late readings update their event hour."""
    hourly_df = runs.hourly_exceedance(filter_usable_readings(readings_df))
    return StreamJob.upserting(hourly_df, output_dir, ["hour_start", "channel"])


def run_scores(
    readings_df: DataFrame,
    model: Model,
    lots_df: DataFrame,
    output_dir: str,
    risk_quantile: float = 0.75,
) -> StreamJob:
    """Build a job that rescores each run as its readings arrive.

    A run is ``at_risk`` if its prediction exceeds the ``risk_quantile`` quantile of the defect
    rates in the train split of ``lots_df``.
    """
    (threshold,) = column_quantiles(
        filter_by_split(lots_df, "train"), TARGET, [risk_quantile]
    ) or [None]
    scores_df = scoring.score_lots(
        runs.run_profiles(filter_usable_readings(readings_df)), model
    ).selectExpr(
        "run_id",
        "n_readings",
        "predicted_defect_rate",
        f"coalesce(predicted_defect_rate > {literal(threshold)}, false) AS at_risk",
    )
    return StreamJob.upserting(scores_df, output_dir, ["run_id"])
