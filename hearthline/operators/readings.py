"""Clean the raw sensor log.

A reading is usable if it has a run, a parseable timestamp and every required channel. Readings are
not deduplicated: the log has no key to distinguish a resent record from a steady furnace reading.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.columns import LINE_CHANNELS, SensorChannels, require_columns
from hearthline.functions.parsing import parse_timestamp
from hearthline.functions.sql import to_columns, literal, nan_to_null, quote_identifier
from hearthline.operators.distribution import collect_small, find_hot_keys, join_salted
from hearthline.operators.ranking import with_rows_before
from hearthline.session import materialize

_BLOCK_ROWS = 100_000


def filter_usable_readings(
    log_df: DataFrame,
    channels: SensorChannels = LINE_CHANNELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the usable readings as ``run_id``, ``ts`` and every channel, with missing values as null.

    Optional and output channels that are absent from the log are returned as null columns.
    """
    require_columns(log_df, ("tag_min", "run_id", *channels.required), "the sensor log")
    log_columns = set(log_df.columns)

    def channel_expr(channel: str) -> str:
        if channel in channels.required:
            return f"double({quote_identifier(channel)})"
        return nan_to_null(channel) if channel in log_columns else "double(NULL)"

    # The generator blocks predicate pushdown, so the timestamp is parsed once instead of twice.
    ts_expr = f"explode(array({parse_timestamp('string(tag_min)')})) AS ts"
    value_exprs = (
        f"{channel_expr(channel)} AS {quote_identifier(channel)}"
        for channel in channels.every
    )
    return (
        log_df.filter(f"run_id IS NOT NULL AND {_is_complete_expr(channels)}")
        .selectExpr("run_id", ts_expr, *value_exprs, *keep)
        .filter("ts IS NOT NULL")
    )


def outcome_expr(
    channels: SensorChannels = LINE_CHANNELS,
    time: str = parse_timestamp("string(tag_min)"),
) -> str:
    """Build a SQL expression for a reading's first rejection reason, or ``'usable'``."""
    return f"""CASE
        WHEN run_id IS NULL THEN 'no_run'
        WHEN tag_min IS NULL THEN 'no_time'
        WHEN NOT ({_is_complete_expr(channels)}) THEN 'missing_channel'
        WHEN {time} IS NULL THEN 'bad_time'
        ELSE 'usable'
    END"""


def with_outcome(
    log_df: DataFrame, channels: SensorChannels = LINE_CHANNELS
) -> DataFrame:
    """Add each reading's validation ``outcome`` to the log."""
    require_columns(log_df, ("tag_min", "run_id", *channels.required), "the sensor log")
    return log_df.selectExpr("*", f"{outcome_expr(channels)} AS outcome")


def summarize_daily_load(log_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the reading count, distinct runs and share of the daily load per load date and outcome.

    ``rejected_df`` holds the log's unusable readings with their ``outcome``. Usable readings are
    counted by subtraction, so only two log columns are read and no timestamps are parsed.
    """
    key_exprs = ("date(loaded_at) AS load_date", "run_id")
    adjustments_df = rejected_df.selectExpr(
        *key_exprs, "stack(2, outcome, 1, 'usable', -1) AS (outcome, n)"
    )
    return (
        log_df.selectExpr(*key_exprs, "'usable' AS outcome", "1 AS n")
        .union(adjustments_df)
        .groupBy("load_date", "outcome", "run_id")
        .agg(*to_columns("sum(n) AS n"))
        .filter("n > 0")
        .groupBy("load_date", "outcome")
        .agg(*to_columns("sum(n) AS n_readings", "count(run_id) AS n_runs"))
        .selectExpr(
            "*", "n_readings / sum(n_readings) OVER (PARTITION BY load_date) AS share"
        )
    )


def sort_and_rank_readings(
    log_df: DataFrame, channels: SensorChannels = LINE_CHANNELS
) -> DataFrame:
    """Return the usable readings sorted by run and time, with their ``time_rank`` within the run.

    The rank is 1 plus the number of strictly earlier readings in the run. One range shuffle sorts
    and ranks ordinary runs. Skewed (hot) runs are materialized once, then ranked and sorted in blocks.
    """
    readings_df = filter_usable_readings(log_df, channels).drop(*channels.outputs)
    hot_runs = collect_small(
        find_hot_keys(log_df.filter("run_id IS NOT NULL"), ["run_id"]), "hot runs"
    )
    blocks_df = readings_df.selectExpr("*", "0L AS block", "bigint(NULL) AS known_rank")
    if hot_runs:
        is_hot = f"run_id IN ({', '.join(literal(run['run_id']) for run in hot_runs)})"
        hot_readings_df = materialize(readings_df.filter(is_hot))
        blocks_df = blocks_df.filter(f"NOT ({is_hot})").unionByName(
            _assign_time_blocks(hot_readings_df)
        )
    rank_expr = "coalesce(known_rank, rank() OVER (PARTITION BY run_id, block ORDER BY ts)) AS time_rank"
    return blocks_df.repartitionByRange("run_id", "block").selectExpr(
        "run_id", "ts", rank_expr, *map(quote_identifier, channels.measured)
    )


def _assign_time_blocks(readings_df: DataFrame) -> DataFrame:
    """Add ``known_rank`` and a ``block`` number that splits each run into bounded, time-ordered blocks.

    Ranks are computed over distinct timestamps, bucketed by day. Readings with the same timestamp
    are salted across their tied positions, so even a large tie is spread over several blocks.
    """
    ts_counts_df = materialize(readings_df.groupBy("run_id", "ts").count())
    ranked_df = materialize(
        with_rows_before(ts_counts_df, ["run_id"], "ts", bucket="date(ts)")
    )
    salted_df = readings_df.selectExpr("*", "xxhash64(spark_partition_id(), *) AS draw")
    return join_salted(salted_df, ranked_df, ["run_id", "ts"]).selectExpr(
        *map(quote_identifier, readings_df.columns),
        f"(n_before + pmod(draw, count)) DIV {_BLOCK_ROWS} AS block",
        "n_before + 1 AS known_rank",
    )


def _is_complete_expr(channels: SensorChannels) -> str:
    names = map(quote_identifier, channels.required)
    return " AND ".join(f"({name} IS NOT NULL AND NOT isnan({name}))" for name in names)
