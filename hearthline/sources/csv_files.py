"""Column name normalization and type parsing for CSV files with headers, and the lot table reader."""

from collections import Counter
from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.columns import COUNT_COLUMNS, LotLayout
from hearthline.functions.parsing import (
    clean_name,
    parse_date,
    parse_timestamp,
    parse_bigint,
)
from hearthline.functions.sql import quote_identifier
from hearthline.operators.distribution import collect_small, create_small_df
from hearthline.operators.inspections import BATH_RUN
from hearthline.sources.csv_scan import CsvScan
from hearthline.sources.file_order import ORIGIN

# These options let any string round-trip, including surrounding whitespace, quotes, newlines and
# the empty string, which the reader would parse as null without a different null marker.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}

# Maps the cleaned Korean column names in the plant's source files to the library's canonical names.
PLANT_COLUMN_ALIASES = {
    "TAG_MIN": "tag_min",
    "배정번호": "run_id",
    "열처리_염욕_1": BATH_RUN,
    "LOT_NO": "lot_no",
    "작업일": "work_date",
    "작업일_최신": "last_seen",
    "양품수량": "good_qty",
    "불량수량": "defect_qty",
    "총수량": "total_qty",
    "불량률": "defect_rate",
    "비고": "remark",
    "건조로_온도_1_Zone": "dryer_temp_1",
    "건조로_온도_2_Zone": "dryer_temp_2",
    "소입로_온도_1_Zone": "quench_temp_1",
    "소입로_온도_2_Zone": "quench_temp_2",
    "소입로_온도_3_Zone": "quench_temp_3",
    "소입로_온도_4_Zone": "quench_temp_4",
    "소입로_CP_값": "quench_cp",
    "솔트조_온도_1_Zone": "bath_temp_1",
    "솔트조_온도_2_Zone": "bath_temp_2",
    "솔트_컨베이어_온도_1_Zone": "conveyor_temp_1",
    "솔트_컨베이어_온도_2_Zone": "conveyor_temp_2",
    "세정기": "washer",
    "건조_1존_OP": "dryer_op_1",
    "건조_2존_OP": "dryer_op_2",
    "소입1존_OP": "quench_op_1",
    "소입2존_OP": "quench_op_2",
    "소입3존_OP": "quench_op_3",
    "소입4존_OP": "quench_op_4",
}

_STRING_COLUMNS = (
    "tag_min",
    "lot_no",
    "split_name",
    "remark",
    "start_time",
    "end_time",
)

# The parser for each known column; unlisted columns are parsed as doubles.
_COLUMN_PARSERS = {
    **dict.fromkeys(_STRING_COLUMNS, str),
    **dict.fromkeys(("row_id", "run_id", BATH_RUN, *COUNT_COLUMNS), parse_bigint),
    **dict.fromkeys(("work_date", "last_batch"), parse_date),
    **dict.fromkeys(("last_seen", "loaded_at"), parse_timestamp),
}


def normalize_column_names(
    raw_names: Sequence[str],
    aliases: Mapping[str, str] = PLANT_COLUMN_ALIASES,
    keep: Container[str] = (),
) -> list[str]:
    """Clean column names and apply aliases, including to names with a ``_<statistic>`` suffix.

    Names in ``keep`` are left unchanged.
    """

    def normalize(raw_name: str) -> str:
        if raw_name in keep:
            return raw_name
        name = clean_name(raw_name)
        stem, _, statistic = name.rpartition("_")
        return aliases.get(name) or (
            f"{aliases[stem]}_{statistic}" if stem in aliases else name
        )

    names = [
        normalize(raw_name or f"_c{index}") for index, raw_name in enumerate(raw_names)
    ]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return names


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] = PLANT_COLUMN_ALIASES
) -> DataFrame:
    """Rename the columns of ``df`` using ``normalize_column_names``."""
    return df.toDF(*normalize_column_names(df.columns, aliases))


def read_csv(
    spark: SparkSession,
    path: str,
    layout: LotLayout = LotLayout(),
    include_origin: bool = False,
    block_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file or directory with headers into typed columns with normalized names.

    Large files are split across tasks, even if quoted fields contain newlines. All files must have
    the same columns; the first file determines their order. Columns named in ``layout`` are not
    renamed. Its lot column is read as a string, as are excluded columns without a known parser.
    ``include_origin`` adds the ``file_order.ORIGIN`` column.
    """
    scan = CsvScan(spark, path, block_bytes)
    keep = {layout.label, layout.lot, *layout.excluded}
    distinct_headers = scan.headers.groupBy("raw_names", "torn").agg(
        F.min("file").alias("file")
    )
    headers = sorted(
        collect_small(distinct_headers, "the list of headers"),
        key=lambda row: row["file"],
    )
    names = (
        normalize_column_names(headers[0]["raw_names"], keep=keep) if headers else []
    )

    def get_column_positions(header: dict) -> list[int]:
        header_names = normalize_column_names(header["raw_names"], keep=keep)
        if header["torn"]:
            raise ValueError(f"{header['file']} ends inside a quoted field")
        if mismatched := ", ".join(sorted({*header_names} ^ {*names})):
            raise ValueError(
                f"{header['file']} and {headers[0]['file']} differ in {mismatched}"
            )
        return [header_names.index(name) for name in names]

    position_rows = [
        (header["raw_names"], get_column_positions(header)) for header in headers
    ]
    positions_df = create_small_df(
        spark, position_rows, "raw_names array<string>, slots array<int>"
    )
    raw_df = scan.columns(
        scan.headers.join(positions_df, "raw_names").select("file", "slots"), names
    )
    parsers = dict.fromkeys(layout.excluded, str) | _COLUMN_PARSERS | {layout.lot: str}
    parsers.pop(layout.label, None)
    parse_exprs = [
        f"{parsers.get(name, _parse_double_sql)(quote_identifier(name))} AS {quote_identifier(name)}"
        for name in names
    ]
    return raw_df.selectExpr(*parse_exprs, *[ORIGIN] * include_origin)


def _parse_double_sql(text: str) -> str:
    return f"nanvl(try_cast({text} AS double), NULL)"
