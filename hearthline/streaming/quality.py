"""Streaming jobs for per-lot defect rates and model error on incoming labelled lots."""

from pyspark.sql import DataFrame

from hearthline.functions.ensemble import Model
from hearthline.functions.parsing import parse_date
from hearthline.functions.sql import to_columns
from hearthline.operators import scoring
from hearthline.operators.distribution import join_salted
from hearthline.operators.inspections import get_run_lot_assignments
from hearthline.operators.lots import LOT_DEFECT_RATE
from hearthline.operators.readings import filter_usable_readings
from hearthline.session import materialize
from hearthline.sources.batch_tables import AppendTable, UpsertTable
from hearthline.streaming.job import StreamJob

_INSPECTION_TOTAL_COLUMNS = ("n_inspections", "defect_qty", "total_qty")
_LOT_AGGS = (
    *(f"coalesce(sum({name}), 0) AS {name}" for name in _INSPECTION_TOTAL_COLUMNS),
    "max(last_seen) AS last_seen",
)


def lot_defect_rates(
    readings_df: DataFrame,
    inspections_df: DataFrame,
    output_dir: str,
    n_buckets: int = 16,
) -> StreamJob:
    """Build a job that computes lot defect rates, counting an inspection once its run has a reading.

    A stream-stream join without a watermark would keep every reading in state. Instead, readings
    are aggregated per run and inspections per run and lot, and each micro-batch joins the stored
    aggregates only for lots whose runs changed. The aggregates are stored twice, bucketed by run
    and by lot, so only the affected buckets are read. For a long history, set ``n_buckets`` higher
    than the number of runs in a micro-batch.
    """
    spark = readings_df.sparkSession
    by_run_table = UpsertTable(
        spark, f"{output_dir}/by_run", ["run_id", "lot_no"], n_buckets=n_buckets
    )
    by_lot_table = UpsertTable(
        spark, f"{output_dir}/by_lot", ["lot_no", "run_id"], n_buckets=n_buckets
    )
    rates_table = UpsertTable(
        spark, f"{output_dir}/table", ["lot_no"], n_buckets=n_buckets
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_run_table.upsert(batch_df, batch_id)
        updated_df = by_run_table.changed_in(batch_id)
        by_lot_table.upsert(
            updated_df.filter("lot_no IS NOT NULL").drop("last_seen"), batch_id
        )
        affected_lots_df = materialize(
            by_run_table.read(batch_id, among=updated_df).select("lot_no").dropna()
        )
        inspection_totals_df = materialize(
            by_lot_table.read(batch_id, among=affected_lots_df)
        )
        runs_with_readings_df = by_run_table.read(
            batch_id, among=inspection_totals_df
        ).filter("lot_no IS NULL")
        matched_df = join_salted(
            inspection_totals_df,
            runs_with_readings_df.select("run_id", "last_seen"),
            ["run_id"],
        )
        lots_df = matched_df.groupBy("lot_no").agg(*to_columns(*_LOT_AGGS))
        rates_table.upsert(
            lots_df.selectExpr(
                "lot_no", *_INSPECTION_TOTAL_COLUMNS, LOT_DEFECT_RATE, "last_seen"
            ),
            batch_id,
        )

    reading_events_df = filter_usable_readings(readings_df).selectExpr(
        "run_id", "ts AS last_seen"
    )
    inspection_events_df = get_run_lot_assignments(inspections_df).selectExpr(
        "*", "1L AS n_inspections"
    )
    events_df = reading_events_df.unionByName(
        inspection_events_df, allowMissingColumns=True
    )
    changes_df = events_df.groupBy("run_id", "lot_no").agg(*to_columns(*_LOT_AGGS))
    return StreamJob(changes_df, output_dir, write_batch, rates_table.read)


def model_errors(lots_df: DataFrame, model: Model, output_dir: str) -> StreamJob:
    """Build a job that appends per-lot errors to ``errors`` and tracks bias, MAE and RMSE by work month.

    The monthly sums are only a few rows, so each micro-batch writes a full snapshot: its own sums
    added to the previous batch's running totals.
    """
    errors_table = AppendTable(lots_df.sparkSession, f"{output_dir}/errors")
    monthly_table = AppendTable(lots_df.sparkSession, f"{output_dir}/monthly_sums")
    sum_columns = ("n_rows", "error", "absolute_error", "squared_error")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors_table.write(batch_df, batch_id)
        terms_df = errors_table.read([batch_id]).selectExpr(
            "work_month", "1L AS n_rows", *sum_columns[1:]
        )
        if batch_id > 0:
            terms_df = terms_df.union(
                monthly_table.read([batch_id - 1]).select("work_month", *sum_columns)
            )
        sums_df = terms_df.groupBy("work_month").agg(
            *to_columns(*(f"sum({c}) AS {c}" for c in sum_columns))
        )
        monthly_table.write(sums_df, batch_id)

    def read_monthly_metrics() -> DataFrame:
        return monthly_table.read(monthly_table.batch_ids()[-1:]).selectExpr(
            "work_month",
            "n_rows",
            "error / n_rows AS bias",
            "absolute_error / n_rows AS mae",
            "sqrt(squared_error / n_rows) AS rmse",
        )

    work_month_expr = (
        f"coalesce(left(string({parse_date('work_date')}), 7), 'unknown') AS work_month"
    )
    scored_df = scoring.lot_errors(
        lots_df.selectExpr("*", work_month_expr),
        [model],
        ("row_id", "lot_no", "work_month"),
    ).selectExpr("*", "predicted_defect_rate - actual_defect_rate AS error")
    return StreamJob(scored_df, output_dir, write_batch, read_monthly_metrics)
