"""Parse CSV exports whose headers vary from file to file.

An export is a row of ``file_id``, ``kind`` and ``content``. Spark's CSV reader applies one header
to all files, but these files differ in column order, spelling and selection. Each file's header
is therefore resolved to field positions once, and its lines are parsed using those positions.
Quoted fields are not supported here; ``plant_files`` reads exports from directories, quoted or not.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length

from hearthline.columns import COUNT_COLUMNS, LINE_CHANNELS
from hearthline.functions.parsing import (
    clean_name_expr,
    parse_date,
    parse_double,
    parse_timestamp,
    parse_bigint,
)
from hearthline.functions.sql import array_expr, to_columns, literal
from hearthline.operators.distribution import needs_repartition, repartition_if_needed
from hearthline.operators.inspections import BATH_RUN, FIELDS
from hearthline.operators.readings import outcome_expr
from hearthline.session import materialize

# Files above this size are split into blocks of lines that are parsed by separate tasks.
LONG_FILE_BYTES = 4 * 1024**2
BLOCK_LINES = 20_000

_LINE_END_PATTERN = r"r'\r?\n'"
_FIRST_LINE_EXPR = rf"split(substring_index(content, '\n', 2), {_LINE_END_PATTERN})[0]"
_HEADER_EXPR = rf"regexp_replace({_FIRST_LINE_EXPR}, r'^\x{{FEFF}}', '')"
_RAW_NAMES_EXPR = (
    f"coalesce(split(nullif({_HEADER_EXPR}, ''), ','), array()) AS raw_names"
)
_CLEAN_NAMES_EXPR = f"transform(raw_names, name -> {clean_name_expr('name')}) AS names"


class ParsedExports(NamedTuple):
    """The outputs of loading a set of exports. Every data line is either loaded or rejected."""

    readings: DataFrame
    inspections: DataFrame
    refused_files: DataFrame
    dropped_lines: DataFrame
    ledger: DataFrame


def summarize_header_spellings(files: DataFrame) -> DataFrame:
    """Return the clean name, file count and name collision count per kind and raw header field."""
    return (
        files.selectExpr("kind", _RAW_NAMES_EXPR)
        .selectExpr(
            "kind", _CLEAN_NAMES_EXPR, "explode(array_distinct(raw_names)) AS raw_name"
        )
        .selectExpr("*", f"{clean_name_expr('raw_name')} AS clean_name")
        .selectExpr(
            "*", "size(names) - size(array_remove(names, clean_name)) > 1 AS clashes"
        )
        .groupBy("kind", "raw_name", "clean_name")
        .agg(*to_columns("count(*) AS n_files", "count_if(clashes) AS n_clashes"))
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Return sensor and inspection files with clean ``names``, checked by ``with_header_status``."""
    # The explode keeps predicate pushdown from repeating the name cleaning in every status filter.
    names_expr = (
        f"explode(array(transform(raw_names, name -> {clean_name_expr('name')})))"
    )
    return with_header_status(
        files.filter("kind IN ('sensor', 'inspection')")
        .selectExpr("*", _RAW_NAMES_EXPR)
        .selectExpr("* EXCEPT (raw_names)", f"{names_expr} AS names")
    )


def with_header_status(headers: DataFrame) -> DataFrame:
    """Validate each file's clean header ``names`` against the columns required for its ``kind``.

    Adds ``status`` (empty, clash, missing_columns or ok), ``missing_names``, ``n_optional`` and
    ``key_name``, the name of the column that holds the run ID.
    """
    key_name_expr = f"""CASE
        WHEN kind = 'inspection' AND array_contains(names, '{BATH_RUN}') THEN '{BATH_RUN}'
        WHEN array_contains(names, 'run_id') THEN 'run_id'
    END"""
    required_by_kind = f"if(kind = 'sensor', {literal(('tag_min', *LINE_CHANNELS.required))}, {literal(FIELDS[1:])})"
    required_names = (
        f"concat({required_by_kind}, array(coalesce({key_name_expr}, 'run_id')))"
    )
    status_expr = """CASE
        WHEN size(names) = 0 THEN 'empty'
        WHEN size(array_distinct(names)) < size(names) THEN 'clash'
        WHEN missing_names != '' THEN 'missing_columns'
        ELSE 'ok'
    END AS status"""
    return headers.selectExpr(
        "*",
        f"array_join(sort_array(array_except({required_names}, names)), ',') AS missing_names",
        f"size(array_intersect(names, {literal(LINE_CHANNELS.optional)})) AS n_optional",
        f"{key_name_expr} AS key_name",
    ).selectExpr("*", status_expr)


def column_positions_sql(header_names: Mapping[str, str]) -> str:
    """Build a SQL array of each requested column's zero-based index in ``names``, -1 if absent."""
    return array_expr(
        f"int(array_position(names, {name})) - 1" for name in header_names.values()
    )


def refused_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their content and rejection reason."""
    return checked_files.filter("status != 'ok'").drop(
        "names", "n_optional", "key_name"
    )


def parse_sensor_lines(checked_files: DataFrame) -> DataFrame:
    """Parse every data line of the valid sensor files into typed columns and an ``outcome``.

    The raw text is retained in ``line`` only for rejected lines.
    """
    header_names = {
        name: literal(name) for name in ("run_id", "tag_min", *LINE_CHANNELS.measured)
    }
    return (
        _fields(checked_files, "sensor", header_names)
        .selectExpr(
            "file_id",
            "line_no",
            f"{parse_bigint('run_id')} AS run_id",
            f"{parse_timestamp('tag_min')} AS ts",
            *(
                f"{parse_double(channel)} AS {channel}"
                for channel in LINE_CHANNELS.measured
            ),
            "tag_min",
            "line",
        )
        .selectExpr(
            "* EXCEPT (tag_min)",
            f"explode(array({outcome_expr(time='ts')})) AS outcome",
        )
        .selectExpr("* EXCEPT (line)", "if(outcome = 'usable', NULL, line) AS line")
    )


def get_usable_readings(lines: DataFrame) -> DataFrame:
    """Return the usable readings from the output of ``parse_sensor_lines``."""
    return lines.filter("outcome = 'usable'").drop("outcome", "line")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_sensor_lines``, with their raw text and reason."""
    return lines.filter("outcome != 'usable'").select(
        "file_id", "line_no", "outcome", "line"
    )


def parse_inspection_lines(checked_files: DataFrame) -> DataFrame:
    """Parse every data line of the valid inspection files into typed columns."""
    header_names = {
        "run_id": "key_name",
        **{name: literal(name) for name in FIELDS[1:]},
    }
    return (
        _fields(checked_files, "inspection", header_names)
        .selectExpr(
            "file_id",
            "line_no",
            f"{parse_bigint('run_id')} AS run_id",
            "lot_no",
            f"{parse_date('work_date')} AS work_date",
            *(f"{parse_bigint(column)} AS {column}" for column in COUNT_COLUMNS),
        )
        .selectExpr("*", "try_divide(defect_qty, total_qty) AS defect_rate")
    )


def load_exports(files: DataFrame) -> ParsedExports:
    """Parse sensor and inspection exports once, counting loaded and rejected lines per file."""
    checked_files = materialize(check_headers(files))
    lines = materialize(parse_sensor_lines(checked_files))
    readings = get_usable_readings(lines)
    inspections = parse_inspection_lines(checked_files)
    loaded_counts = (
        readings.select("file_id")
        .union(inspections.select("file_id"))
        .groupBy("file_id")
        .count()
    )
    body_expr = f"coalesce(get(split(content, {_LINE_END_PATTERN}, 2), 1), '')"
    n_lines_expr = f"bigint(size(array_remove(split({body_expr}, {_LINE_END_PATTERN}), ''))) AS n_lines"
    ledger = (
        checked_files.selectExpr("file_id", "kind", "status", n_lines_expr)
        .join(loaded_counts, "file_id", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS n_loaded")
        .selectExpr("*", "n_lines - n_loaded AS n_rejected")
    )
    return ParsedExports(
        readings,
        inspections,
        refused_files(checked_files),
        get_rejected_lines(lines),
        ledger,
    )


def _fields(
    checked_files: DataFrame, kind: str, header_names: Mapping[str, str]
) -> DataFrame:
    """Split the non-empty data lines of valid ``kind`` files into the requested string columns."""
    positions_expr = column_positions_sql(header_names)
    valid_files = checked_files.filter(f"kind = '{kind}' AND status = 'ok'")

    def explode_lines(files: DataFrame) -> DataFrame:
        numbered_lines_expr = (
            f"posexplode(split(content, {_LINE_END_PATTERN})) AS (place, line)"
        )
        return (
            files.selectExpr(
                "file_id", "content", f"explode(array({positions_expr})) AS slots"
            )
            .selectExpr("file_id", "slots", numbered_lines_expr)
            .filter("place > 0 AND line != ''")
        )

    if needs_repartition(valid_files):
        lines = repartition_if_needed(explode_lines(valid_files))
    else:
        is_large = octet_length("content") > LONG_FILE_BYTES
        block_id = expr(f"place DIV {BLOCK_LINES}")
        large_file_lines = explode_lines(valid_files.filter(is_large)).repartition(
            "file_id", block_id
        )
        lines = explode_lines(valid_files.filter(~is_large)).union(large_file_lines)
    field_exprs = (
        f"nullif(get(fields, slots[{index}]), '') AS {name}"
        for index, name in enumerate(header_names)
    )
    return lines.selectExpr("*", "split(line, ',') AS fields").selectExpr(
        "file_id", "place + 1 AS line_no", "line", *field_exprs
    )
