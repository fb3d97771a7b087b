"""Read the plant's CSV files into a sensor log and an inspection table.

Each file is parsed using its own header, with either the plant's Korean column names or the
library's, so files in a feed may differ in column order and selection. File size is not limited.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import COUNT_COLUMNS, LINE_CHANNELS, MissingColumnsError
from hearthline.functions.parsing import clean_name_expr, parse_double, parse_bigint
from hearthline.functions.sql import literal
from hearthline.sources import exports
from hearthline.sources.csv_files import PLANT_COLUMN_ALIASES
from hearthline.sources.csv_scan import CsvScan
from hearthline.sources.file_order import ORIGIN, plain_path

LINEAGE_COLUMNS = ("file", "line_no")


class ParsedFeed(NamedTuple):
    """Typed ``rows`` from a feed's valid files, with ``LINEAGE_COLUMNS``, and the rejected files.

    Each file in ``refused`` has a ``status`` of empty, clash, missing_columns or torn (truncated
    inside a quoted field), and lists any missing required columns in ``missing_names``.
    """

    rows: DataFrame
    refused: DataFrame

    def whole(self) -> DataFrame:
        """Return the rows, raising an error if any file was rejected."""
        for rejected in self.refused.orderBy("file").take(1):
            if rejected.status == "missing_columns":
                raise MissingColumnsError(
                    rejected.file, rejected.missing_names.split(",")
                )
            raise ValueError(f"{rejected.file} cannot be loaded: {rejected.status}")
        return self.rows


def read_sensor_files(
    spark: SparkSession, path: str, block_bytes: int | None = None
) -> ParsedFeed:
    """Read a file or directory of sensor readings into the raw log schema, without dropping records.

    Optional or output channels missing from a file are null in that file's rows.
    """
    header_exprs = {
        name: literal(name) for name in ("run_id", "tag_min", *LINE_CHANNELS.every)
    }
    cast_exprs = {"run_id": parse_bigint("run_id")} | {
        name: parse_double(name) for name in LINE_CHANNELS.every
    }
    return _read_feed(
        CsvScan(spark, path, block_bytes), "sensor", header_exprs, cast_exprs
    )


def read_inspection_files(
    spark: SparkSession, path: str, block_bytes: int | None = None
) -> ParsedFeed:
    """Read a file or directory of inspections, using the salt bath run column as the run id if present."""
    other_columns = ("lot_no", "work_date", *COUNT_COLUMNS, "remark")
    header_exprs = {"run_id": "key_name"} | {
        name: literal(name) for name in other_columns
    }
    cast_exprs = {name: parse_bigint(name) for name in ("run_id", *COUNT_COLUMNS)}
    return _read_feed(
        CsvScan(spark, path, block_bytes), "inspection", header_exprs, cast_exprs
    )


def _read_feed(
    scan: CsvScan,
    kind: str,
    header_exprs: Mapping[str, str],
    cast_exprs: Mapping[str, str],
) -> ParsedFeed:
    """Parse a feed, locating columns by ``header_exprs`` and casting them with ``cast_exprs``."""
    alias_map = f"map_from_arrays({literal([*PLANT_COLUMN_ALIASES])}, {literal([*PLANT_COLUMN_ALIASES.values()])})"
    name_expr = (
        f"coalesce({alias_map}[{clean_name_expr('raw')}], {clean_name_expr('raw')})"
    )
    headers_df = scan.headers.selectExpr(
        "*", f"'{kind}' AS kind", f"transform(raw_names, raw -> {name_expr}) AS names"
    )
    status_df = exports.with_header_status(headers_df).selectExpr(
        "* EXCEPT (status)", "if(torn, 'torn', status) AS status"
    )
    positions_df = status_df.filter("status = 'ok'").selectExpr(
        "file", f"{exports.column_positions_sql(header_exprs)} slots"
    )
    lineage_exprs = (f"{plain_path(f'{ORIGIN}.file')} AS file", f"{ORIGIN}.line_no")
    parsed_df = (
        scan.columns(positions_df, list(header_exprs))
        .selectExpr(
            *lineage_exprs, *(f"nullif({name}, '') AS {name}" for name in header_exprs)
        )
        .selectExpr(
            *LINEAGE_COLUMNS,
            *(f"{cast_exprs.get(name, name)} AS {name}" for name in header_exprs),
        )
    )
    rejection_exprs = (
        f"{plain_path('file')} AS file",
        "kind",
        "status",
        "missing_names",
    )
    return ParsedFeed(
        parsed_df, status_df.filter("status != 'ok'").selectExpr(*rejection_exprs)
    )
