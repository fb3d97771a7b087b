"""Parse and audit the inspection piece counts recorded per run and lot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.columns import COUNT_COLUMNS, require_columns
from hearthline.functions.parsing import parse_date
from hearthline.functions.sql import array_expr, to_columns
from hearthline.operators.distribution import join_salted

FIELDS = ("run_id", "lot_no", "work_date", *COUNT_COLUMNS)

# If the inspection table has this salt bath run column, it is the run key instead of ``run_id``.
BATH_RUN = "bath_run_1"

_AUDIT_CHECKS = {
    "no_run": "run_id IS NULL",
    "no_lot": "lot_no IS NULL",
    "bad_date": f"{parse_date('work_date')} IS NULL",
    "no_weight": "coalesce(total_qty, 0) = 0",
    "count_mismatch": "good_qty != total_qty - defect_qty",
    "repeated": "is_repeated",
    "shared_run": "is_shared",
}


def parse_inspections(inspections_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``work_date``, cast the counts and add a ``defect_rate`` to every inspection row."""
    run_key = BATH_RUN if BATH_RUN in inspections_df.columns else "run_id"
    require_columns(inspections_df, (run_key, *FIELDS[1:]), "the inspection table")
    return inspections_df.selectExpr(
        f"{run_key} AS run_id",
        "lot_no",
        f"{parse_date('string(work_date)')} AS work_date",
        *(f"bigint({column}) AS {column}" for column in COUNT_COLUMNS),
        "try_divide(defect_qty, total_qty) AS defect_rate",
        *keep,
    )


def get_run_lot_assignments(
    inspections_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed inspection rows that have both a run and a lot."""
    parsed_df = parse_inspections(inspections_df, keep).drop("defect_rate")
    return parsed_df.filter("run_id IS NOT NULL AND lot_no IS NOT NULL")


def audit_inspections(inspections_df: DataFrame) -> DataFrame:
    """Return one row per record and ``problem`` that would drop, duplicate or misweight it."""
    records_df = inspections_df.select(*FIELDS)
    # Struct comparison is null-safe per field, which duplicate detection requires.
    keyed_df = records_df.selectExpr("struct(*) AS fields")
    duplicates_df = (
        keyed_df.groupBy("fields")
        .agg(*to_columns("count(*) > 1 AS is_repeated"))
        .filter("is_repeated")
    )
    multi_lot_runs_df = (
        records_df.groupBy("run_id")
        .agg(*to_columns("min(lot_no) != max(lot_no) AS is_shared"))
        .filter("is_shared")
    )
    flagged_df = join_salted(
        records_df, multi_lot_runs_df, ["run_id"], "left"
    ).selectExpr(f"struct({', '.join(FIELDS)}) AS fields", "is_shared")
    problems_expr = array_expr(
        f"if({condition}, '{name}', NULL)" for name, condition in _AUDIT_CHECKS.items()
    )
    return (
        join_salted(flagged_df, duplicates_df, ["fields"], "left")
        .select("fields.*", "is_shared", "is_repeated")
        .selectExpr(*FIELDS, f"explode({problems_expr}) AS problem")
        .filter("problem IS NOT NULL")
    )


def find_unmatched_runs(outcomes_df: DataFrame, inspections_df: DataFrame) -> DataFrame:
    """Return the runs that contribute to no lot, with the first matching ``reason`` and lost quantity.

    ``outcomes_df`` is the sensor log with each reading's ``outcome``.
    """
    reading_counts_df = (
        outcomes_df.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            *to_columns(
                "count(*) AS n_readings", "count_if(outcome = 'usable') AS n_usable"
            )
        )
    )
    agg_exprs = (
        "count(*) AS n_inspections",
        "count(lot_no) AS n_lots",
        "sum(total_qty) AS lost_qty",
    )
    inspection_counts_df = (
        inspections_df.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(*to_columns(*agg_exprs))
    )
    reason_expr = """CASE
        WHEN n_readings = 0 THEN 'no_readings'
        WHEN n_usable = 0 THEN 'no_usable_readings'
        WHEN n_inspections = 0 THEN 'no_inspection'
        WHEN n_lots = 0 THEN 'no_lot'
    END AS reason"""
    return (
        reading_counts_df.join(inspection_counts_df, "run_id", "full")
        .fillna(0)
        .selectExpr(
            "run_id", reason_expr, "n_readings", "n_usable", "n_inspections", "lost_qty"
        )
        .filter("reason IS NOT NULL")
    )
