"""DuckDB reference SQL for the queries in ``production``."""

from collections.abc import Iterable, Sequence
from itertools import product

from hearthline.columns import COUNT_COLUMNS, LINE_CHANNELS
from hearthline.queries.inputs_sql import (
    USABLE_READINGS_CTES,
    format_each,
    unpivot_sql,
    parse_timestamp_sql,
)
from hearthline.queries.intake_sql import EXPORT_CTES

_STATISTIC_TEMPLATES = {
    "mean": "avg({0})",
    "std": "coalesce(stddev_samp({0}), 0)",
    "max": "max({0})",
    "min": "min({0})",
    "range": "max({0}) - min({0})",
    "cv": "coalesce(stddev_samp({0}), 0) / nullif(avg({0}), 0)",
}
_QUENCH_CHANNELS = [
    channel for channel in LINE_CHANNELS.every if channel.startswith("quench")
]
_CADENCE_AGGS = {
    "record_count": "count(*)",
    "duration_minutes": "date_diff('second', min(ts), max(ts)) / 60",
    "avg_interval_seconds": "date_diff('second', min(ts), max(ts)) / nullif(count(*) - 1, 0)",
}
_CONTRAST_AGGS = {
    "dryer_op_diff": "avg(dryer_op_1) - avg(dryer_op_2)",
    "quench_op_outer_diff": "avg(quench_op_1) - avg(quench_op_4)",
    "quench_op_inner_diff": "avg(quench_op_2) - avg(quench_op_3)",
    "quench_temp_diff": "avg(quench_temp_1) - avg(quench_temp_4)",
    "bath_temp_diff": "avg(bath_temp_1) - avg(bath_temp_2)",
    "quench_temp_gradient": "(avg(quench_temp_4) - avg(quench_temp_1)) / 3",
}


def _build_statistic_aggs(channel_stats: Iterable[tuple[str, str]]) -> dict[str, str]:
    return {
        f"{channel}_{stat}": _STATISTIC_TEMPLATES[stat].format(channel)
        for channel, stat in channel_stats
    }


def _build_select_list(aggs: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {alias}" for alias, expr in aggs.items())


def _build_profiles_cte(aggs: dict[str, str], readings_table: str = "usable") -> str:
    return f"""
profiles AS (
    SELECT run_id, count(*) AS n_readings, max(ts) AS last_seen, {_build_select_list(aggs)}
    FROM {readings_table} GROUP BY run_id
)"""


def _lots(features: Sequence[str], inspections_table: str = "inspections") -> str:
    return f"""
pairs AS (
    SELECT * REPLACE (({parse_timestamp_sql("work_date::VARCHAR")})::DATE AS work_date),
        coalesce(nullif(total_qty, 0),
            median(nullif(total_qty, 0)::DOUBLE) OVER (PARTITION BY lot_no), 1) AS weight
    FROM {inspections_table} JOIN profiles USING (run_id) WHERE lot_no IS NOT NULL
),
built_lots AS (
    SELECT lot_no, min(work_date) AS work_date, max(last_seen) AS last_seen,
        {format_each("coalesce(sum({0}), 0)::BIGINT AS {0}", COUNT_COLUMNS)},
        coalesce(sum(defect_qty) / nullif(sum(total_qty), 0), 0) AS defect_rate,
        {format_each("coalesce(sum(weight * {0}), 0) / sum(weight) AS {0}", features)}
    FROM pairs GROUP BY lot_no
)"""


PROFILE_CTES = f"{USABLE_READINGS_CTES}, {_build_profiles_cte(_build_statistic_aggs(LINE_CHANNELS.statistics))}"
LOT_TABLE_CTES = f"{PROFILE_CTES}, {_lots(LINE_CHANNELS.features)}"

RUN_PROFILES = f"WITH {PROFILE_CTES} SELECT * FROM profiles"

RUN_VARIATION = f"""WITH {USABLE_READINGS_CTES}
SELECT run_id, channel, count(value) AS n_values, avg(value) AS mean,
    coalesce(stddev_samp(value), 0) AS std, std / nullif(mean, 0) AS cv
FROM {unpivot_sql("usable", LINE_CHANNELS.every, "channel")} GROUP BY run_id, channel"""

RUN_CADENCE = f"""WITH {USABLE_READINGS_CTES}
SELECT run_id, min(ts) AS first_seen, max(ts) AS last_seen, {_build_select_list(_CADENCE_AGGS)}
FROM usable GROUP BY run_id"""

EXCEEDANCE_RATIO = f"""WITH {USABLE_READINGS_CTES}
SELECT run_id, channel, count(*) AS n_readings, count(*) FILTER (value > 850) AS n_above,
    n_above / n_readings AS gt850_ratio
FROM {unpivot_sql("usable", _QUENCH_CHANNELS, "channel")} GROUP BY run_id, channel"""

ZONE_CONTRASTS = f"WITH {USABLE_READINGS_CTES} SELECT run_id, {_build_select_list(_CONTRAST_AGGS)} FROM usable GROUP BY run_id"

PAIR_WEIGHTS = f"""WITH {LOT_TABLE_CTES}
SELECT lot_no, run_id, total_qty, n_readings, weight, nullif(total_qty, 0) IS NULL AS imputed,
    weight / sum(weight) OVER (PARTITION BY lot_no) AS weight_share
FROM pairs"""

LOT_ROLLUP = f"""WITH {LOT_TABLE_CTES}
SELECT lot_no, feature, coalesce(sum(weight * value), 0) / sum(weight) AS value,
    sum(weight * value) / sum(weight) FILTER (value IS NOT NULL) AS value_skipping,
    count(*) - count(value) AS n_missing
FROM {unpivot_sql("pairs", LINE_CHANNELS.features)} GROUP BY lot_no, feature"""

LOT_DEFECT_RATES = f"""WITH {LOT_TABLE_CTES}
SELECT lot_no, n_runs, {", ".join(COUNT_COLUMNS)}, defect_rate,
    strftime(work_date, '%Y-%m-%d') AS work_date,
    strftime(last_seen, '%Y-%m-%d %H:%M:%S') AS last_seen
FROM built_lots
JOIN (SELECT lot_no, count(DISTINCT run_id) AS n_runs FROM pairs GROUP BY lot_no) USING (lot_no)"""

POOLED_LOT_STATISTICS = f"""WITH {LOT_TABLE_CTES},
lot_readings AS (FROM (SELECT DISTINCT lot_no, run_id FROM pairs) JOIN usable USING (run_id)),
pooled AS (
    SELECT lot_no, channel, count(*) AS n_readings, avg(value) AS pooled_mean,
        coalesce(stddev_samp(value), 0) AS pooled_std,
        min(value) AS true_min, max(value) AS true_max
    FROM {unpivot_sql("lot_readings", LINE_CHANNELS.required, "channel")} GROUP BY lot_no, channel
),
weighted AS (SELECT lot_no, feature, value FROM {unpivot_sql("built_lots", LINE_CHANNELS.features)})
SELECT pooled.*, low.value AS weighted_min, high.value AS weighted_max
FROM pooled
JOIN weighted low ON low.lot_no = pooled.lot_no AND low.feature = channel || '_min'
JOIN weighted high ON high.lot_no = pooled.lot_no AND high.feature = channel || '_max'"""

_EXTENDED_AGGS = {
    **_build_statistic_aggs(
        product(LINE_CHANNELS.every, ("mean", "std", "min", "max", "range", "cv"))
    ),
    **_CADENCE_AGGS,
    **{
        f"{channel}_gt850_ratio": f"avg(if({channel} > 850, 1, 0))"
        for channel in _QUENCH_CHANNELS
    },
    **_CONTRAST_AGGS,
}

EXTENDED_LOT_TABLE = f"""WITH {USABLE_READINGS_CTES}, {_build_profiles_cte(_EXTENDED_AGGS)}, {_lots(list(_EXTENDED_AGGS))}
SELECT * FROM built_lots"""

UNSPLIT_LOT_TABLE = f"WITH {LOT_TABLE_CTES} SELECT * FROM built_lots"

UNSPLIT_LOTS_FROM_EXPORTS = f"""WITH {EXPORT_CTES},
{_build_profiles_cte(_build_statistic_aggs(LINE_CHANNELS.statistics), "exported_readings")},
{_lots(LINE_CHANNELS.features, "exported_inspections")}
SELECT * FROM built_lots"""

LOTS_WITH_LAST_BATCH = f"""WITH {LOT_TABLE_CTES},
arrivals AS (
    SELECT lot_no,
        date_trunc('month', max(greatest(pairs.loaded_at, usable.loaded_at)))::DATE AS last_batch
    FROM pairs JOIN usable USING (run_id) GROUP BY lot_no
)
SELECT * FROM built_lots JOIN arrivals USING (lot_no)"""
