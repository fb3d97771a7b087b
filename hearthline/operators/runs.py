"""Per-run statistics computed from valid sensor readings.

Each operator is a single aggregation with fixed-size buffers. Spark partially aggregates each
partition before the shuffle, so a run shuffles one row per partition regardless of its length.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.columns import LINE_CHANNELS, QUENCH_TEMPS, SensorChannels
from hearthline.functions.sql import (
    array_expr,
    to_columns,
    literal,
    quote_identifier,
    unpivot_arrays,
)

QUENCH_LIMIT = 850
QUENCH_CHANNELS = tuple(
    channel for channel in LINE_CHANNELS.every if channel.startswith("quench_")
)


class Contrast(NamedTuple):
    """The difference between two channel means, divided by the number of steps between them."""

    first: str
    second: str
    steps: int = 1


ZONE_CONTRASTS = {
    "dryer_op_diff": Contrast("dryer_op_1", "dryer_op_2"),
    "quench_op_outer_diff": Contrast("quench_op_1", "quench_op_4"),
    "quench_op_inner_diff": Contrast("quench_op_2", "quench_op_3"),
    "quench_temp_diff": Contrast("quench_temp_1", "quench_temp_4"),
    "bath_temp_diff": Contrast("bath_temp_1", "bath_temp_2"),
    "quench_temp_gradient": Contrast("quench_temp_4", "quench_temp_1", steps=3),
}

# SQL aggregate template for each channel statistic.
_STATISTIC_TEMPLATES = {
    "n": "count({0})",
    "mean": "try_divide(sum({0}), count({0}))",
    "std": "coalesce(stddev_samp({0}), 0D)",
    "max": "max({0})",
    "min": "min({0})",
    "range": "max({0}) - min({0})",
    "cv": "try_divide(coalesce(stddev_samp({0}), 0D), try_divide(sum({0}), count({0})))",
}

_DURATION_SECONDS_EXPR = "timestampdiff(SECOND, min(ts), max(ts))"
_CADENCE_EXPRS = (
    "count(*) AS record_count",
    f"{_DURATION_SECONDS_EXPR} / 60 AS duration_minutes",
    f"try_divide({_DURATION_SECONDS_EXPR}, count(*) - 1) AS avg_interval_seconds",
)


def run_profiles(
    readings: DataFrame, channels: SensorChannels = LINE_CHANNELS
) -> DataFrame:
    """Compute ``n_readings``, ``last_seen`` and the features per run. Supports streaming input."""
    return _aggregate_by_run(readings, _statistic_exprs(channels.statistics))


def run_moments(
    readings: DataFrame, channels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each channel's count, mean, std, max and min per run and optional ``by`` group.

    These partial aggregates can be merged without rereading the input; see ``pooled_stat_expr``.
    """
    statistics = product(channels, ("n", "mean", "std", "max", "min"))
    return _aggregate_by_run(readings, _statistic_exprs(statistics), by)


def pooled_stat_expr(channel: str, stat: str, over_clause: str = "") -> str:
    """Build the SQL aggregate that pools a statistic across rows of ``run_moments``.

    The std requires the pooled mean on each row as ``<channel>_centre``. Summing squared
    deviations from it avoids the precision loss of raw sums of squares at furnace temperatures.
    ``over_clause`` turns the mean into a window function.
    """
    n, mean, std, maximum, minimum, pooled_mean = (
        quote_identifier(f"{channel}_{suffix}")
        for suffix in ("n", "mean", "std", "max", "min", "centre")
    )
    sum_of_squares = f"sum(({n} - 1) * {std} * {std} + {n} * ({mean} - {pooled_mean}) * ({mean} - {pooled_mean}))"
    return {
        "mean": f"try_divide(sum({n} * {mean}) {over_clause}, sum({n}) {over_clause})",
        "std": f"coalesce(sqrt(try_divide({sum_of_squares}, sum({n}) - 1)), 0D)",
        "max": f"max({maximum})",
        "min": f"min({minimum})",
        "range": f"max({maximum}) - min({minimum})",
    }[stat]


def merge_partial_profiles(
    partial_moments: DataFrame, channels: SensorChannels = LINE_CHANNELS
) -> DataFrame:
    """Merge per-batch moments into ``run_profiles`` output. Assumes few batches per run."""
    pooled_mean_exprs = (
        f"{pooled_stat_expr(channel, 'mean', 'OVER (PARTITION BY run_id)')} AS {quote_identifier(f'{channel}_centre')}"
        for channel in channels.measured
    )
    feature_exprs = (
        f"{pooled_stat_expr(c, stat)} AS {quote_identifier(f'{c}_{stat}')}"
        for c, stat in channels.statistics
    )
    summary_exprs = ("sum(n_readings) AS n_readings", "max(last_seen) AS last_seen")
    return (
        partial_moments.selectExpr("*", *pooled_mean_exprs)
        .groupBy("run_id")
        .agg(*to_columns(*summary_exprs, *feature_exprs))
    )


def run_variation(
    readings: DataFrame, channels: Sequence[str] = LINE_CHANNELS.every
) -> DataFrame:
    """Compute the coefficient of variation (std / mean) per run and channel."""
    stat_by_column = {"n_values": "n", "mean": "mean", "std": "std"}
    agg_templates = {
        name: _STATISTIC_TEMPLATES[stat] for name, stat in stat_by_column.items()
    }
    return _aggregate_by_channel(
        readings, "run_id", channels, agg_templates
    ).selectExpr("*", "try_divide(std, mean) AS cv")


def run_cadence(readings: DataFrame) -> DataFrame:
    """Compute each run's first and last timestamp, reading count, duration and mean interval."""
    time_range_exprs = ("min(ts) AS first_seen", "max(ts) AS last_seen")
    return readings.groupBy("run_id").agg(
        *to_columns(*time_range_exprs, *_CADENCE_EXPRS)
    )


def exceedance_ratio(
    readings: DataFrame,
    channels: Sequence[str] = QUENCH_CHANNELS,
    threshold: float = QUENCH_LIMIT,
) -> DataFrame:
    """Compute the fraction of all readings strictly above ``threshold`` per run and channel."""
    agg_templates = {
        "n_readings": "count(*)",
        "n_above": _count_above_template(threshold),
    }
    return _aggregate_by_channel(
        readings, "run_id", channels, agg_templates
    ).selectExpr(
        "*", f"n_above / n_readings AS {quote_identifier(_ratio_name(threshold))}"
    )


def hourly_exceedance(
    readings: DataFrame,
    channels: Sequence[str] = QUENCH_TEMPS,
    threshold: float = QUENCH_LIMIT,
) -> DataFrame:
    """Compute mean, min, max and exceedance ratio per clock hour and channel, across all runs."""
    agg_templates = {
        "n_readings": "count(*)",
        "mean_value": _STATISTIC_TEMPLATES["mean"],
        "min_value": _STATISTIC_TEMPLATES["min"],
        "max_value": _STATISTIC_TEMPLATES["max"],
        quote_identifier(
            _ratio_name(threshold)
        ): f"{_count_above_template(threshold)} / count(*)",
    }
    # Avoid date_trunc, which converts through the session time zone and is affected by DST gaps.
    hour_expr = (
        "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start"
    )
    return _aggregate_by_channel(
        readings.selectExpr("*", hour_expr), "hour_start", channels, agg_templates
    )


def zone_contrasts(
    readings: DataFrame, contrasts: Mapping[str, Contrast] = ZONE_CONTRASTS
) -> DataFrame:
    """Compute differences and gradients between furnace zone means for each run."""
    return readings.groupBy("run_id").agg(*to_columns(*_contrast_exprs(contrasts)))


def extended_profiles(readings: DataFrame) -> DataFrame:
    """Compute six statistics per channel, cadence, exceedance and zone contrasts for each run."""
    statistics = product(
        LINE_CHANNELS.every, ("mean", "std", "min", "max", "range", "cv")
    )
    ratio_template = f"{_count_above_template(QUENCH_LIMIT)} / count(*) AS {{0}}_{_ratio_name(QUENCH_LIMIT)}"
    agg_exprs = (
        *_statistic_exprs(statistics),
        *_CADENCE_EXPRS,
        *map(ratio_template.format, QUENCH_CHANNELS),
        *_contrast_exprs(ZONE_CONTRASTS),
    )
    return _aggregate_by_run(readings, agg_exprs)


def _aggregate_by_run(
    readings: DataFrame, agg_exprs: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    summary_exprs = ("count(*) AS n_readings", "max(ts) AS last_seen")
    return readings.groupBy("run_id", *by).agg(*to_columns(*summary_exprs, *agg_exprs))


def _aggregate_by_channel(
    readings: DataFrame,
    key: str,
    channels: Sequence[str],
    agg_templates: Mapping[str, str],
) -> DataFrame:
    """Return one row per key and channel, aggregating before the unpivot to reduce shuffle size."""
    array_exprs = (
        f"{array_expr(template.format(quote_identifier(channel)) for channel in channels)} AS {name}"
        for name, template in agg_templates.items()
    )
    unpivot_expr = unpivot_arrays(
        channel=literal(channels), **{name: name for name in agg_templates}
    )
    return (
        readings.groupBy(key)
        .agg(*to_columns(*array_exprs))
        .selectExpr(key, unpivot_expr)
    )


def _statistic_exprs(statistics: Iterable[tuple[str, str]]) -> list[str]:
    return [
        f"{_STATISTIC_TEMPLATES[stat].format(quote_identifier(channel))} AS {quote_identifier(f'{channel}_{stat}')}"
        for channel, stat in statistics
    ]


def _contrast_exprs(contrasts: Mapping[str, Contrast]) -> list[str]:
    return [
        f"(avg({quote_identifier(first)}) - avg({quote_identifier(second)})) / {steps} AS {quote_identifier(name)}"
        for name, (first, second, steps) in contrasts.items()
    ]


def _count_above_template(threshold: float) -> str:
    return f"count_if({{0}} > {literal(threshold)})"


def _ratio_name(threshold: float) -> str:
    return f"gt{threshold:g}_ratio"
