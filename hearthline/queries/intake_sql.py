"""DuckDB reference SQL for the queries in ``intake``."""

from hearthline.columns import COUNT_COLUMNS, LINE_CHANNELS
from hearthline.queries.inputs_sql import (
    USABLE_READINGS_CTES,
    format_each,
    parse_timestamp_sql,
)

_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _field_sql(name_expr: str) -> str:
    return f"nullif(fields[list_position(names, {name_expr})], '')"


def _parse_double_sql(name_expr: str) -> str:
    field_expr = _field_sql(name_expr)
    return f"if(regexp_full_match({field_expr}, {_DECIMAL_PATTERN}), try_cast({field_expr} AS DOUBLE), NULL)"


def _parse_bigint_sql(name_expr: str) -> str:
    return f"if({_parse_double_sql(name_expr)} % 1 = 0, try_cast({_field_sql(name_expr)} AS BIGINT), NULL)"


_FILE_CTES = f"""
split_files AS (
    SELECT file_id, kind, regexp_replace(coalesce(content, ''), '^' || chr(65279), '') AS body,
        string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM export_files
),
headers AS (
    SELECT *, if(lines[1] = '', [], string_split(lines[1], ',')) AS raw_names,
        [regexp_replace(regexp_replace(x, '[ /]', '_', 'g'), '[.()]', '', 'g')
            FOR x IN raw_names] AS names
    FROM split_files
),
needs AS (
    SELECT *,
        CASE WHEN kind = 'inspection' AND 'bath_run_1' IN names THEN 'bath_run_1'
            WHEN 'run_id' IN names THEN 'run_id' END AS key_name,
        if(kind = 'sensor', ['tag_min', 'run_id', {format_each("'{}'", LINE_CHANNELS.required)}],
            ['lot_no', 'work_date', {format_each("'{}'", COUNT_COLUMNS)}, coalesce(key_name, 'run_id')]) AS needed
    FROM headers WHERE kind IN ('sensor', 'inspection')
),
checked AS (
    SELECT *,
        list_sort([x FOR x IN needed IF x NOT IN names]) AS lacking,
        coalesce(array_to_string(lacking, ','), '') AS missing_names,
        len([x FOR x IN [{format_each("'{}'", LINE_CHANNELS.optional)}] IF x IN names])::INT AS n_optional,
        CASE WHEN len(names) = 0 THEN 'empty'
            WHEN list_unique(names) < len(names) THEN 'clash'
            WHEN missing_names != '' THEN 'missing_columns'
            ELSE 'ok' END AS status
    FROM needs
)"""

EXPORT_CTES = f"""{_FILE_CTES},
data_lines AS (
    SELECT *, string_split(line, ',') AS fields FROM (
        SELECT file_id, kind, status, names, key_name, unnest(lines) AS line,
            generate_subscripts(lines, 1)::INT AS line_no
        FROM checked
    ) WHERE line_no > 1 AND line != ''
),
exported_readings AS (
    SELECT * FROM (
        SELECT file_id, line_no, {_parse_bigint_sql("'run_id'")} AS run_id,
            {parse_timestamp_sql(_field_sql("'tag_min'"))} AS ts,
            {", ".join(f"{_parse_double_sql(repr(channel))} AS {channel}" for channel in LINE_CHANNELS.measured)}
        FROM data_lines WHERE kind = 'sensor' AND status = 'ok'
    ) WHERE {format_each("{} IS NOT NULL", ("run_id", "ts", *LINE_CHANNELS.required), " AND ")}
),
exported_inspections AS (
    SELECT file_id, line_no, {_parse_bigint_sql("key_name")} AS run_id, {_field_sql("'lot_no'")} AS lot_no,
        ({parse_timestamp_sql(_field_sql("'work_date'"))})::DATE AS work_date,
        {", ".join(f"{_parse_bigint_sql(repr(column))} AS {column}" for column in COUNT_COLUMNS)},
        defect_qty / nullif(total_qty, 0) AS defect_rate
    FROM data_lines WHERE kind = 'inspection' AND status = 'ok'
)"""

HEADER_SPELLINGS = f"""WITH {_FILE_CTES}
SELECT kind, raw_name, clean_name, count(DISTINCT file_id) AS n_files,
    count(DISTINCT file_id) FILTER (len([x FOR x IN names IF x = clean_name]) > 1) AS n_clashes
FROM (SELECT *, unnest(raw_names) AS raw_name, unnest(names) AS clean_name FROM headers)
GROUP BY ALL"""

HEADER_VALIDATION = f"""WITH {_FILE_CTES}
SELECT file_id, kind, status, missing_names, n_optional, key_name FROM checked"""

EXPORTED_READINGS = f"WITH {EXPORT_CTES} SELECT * FROM exported_readings"

EXPORTED_INSPECTIONS = f"WITH {EXPORT_CTES} SELECT * FROM exported_inspections"

CLEAN_READINGS = f"""WITH {USABLE_READINGS_CTES}
SELECT run_id, ts, rank() OVER (PARTITION BY run_id ORDER BY ts) AS time_rank,
    {", ".join(LINE_CHANNELS.measured)}
FROM usable"""

DAILY_LOAD_SUMMARY = f"""WITH {USABLE_READINGS_CTES}
SELECT loaded_at::DATE AS load_date, outcome, count(*) AS n_readings,
    count(DISTINCT run_id) AS n_runs,
    count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS share
FROM judged GROUP BY load_date, outcome"""

LABEL_DEFECT_RATES = f"""
SELECT run_id, lot_no, ({parse_timestamp_sql("work_date")})::DATE AS work_date, {", ".join(COUNT_COLUMNS)},
    defect_qty / nullif(total_qty, 0) AS defect_rate
FROM inspections"""

_INSPECTION_COLUMNS = "run_id, lot_no, work_date, good_qty, defect_qty, total_qty"

INSPECTION_PROBLEMS = f"""WITH tested AS (
    SELECT {_INSPECTION_COLUMNS},
        run_id IS NULL AS no_run,
        lot_no IS NULL AS no_lot,
        ({parse_timestamp_sql("work_date")}) IS NULL AS bad_date,
        total_qty IS NULL OR total_qty = 0 AS no_weight,
        good_qty + defect_qty != total_qty AS count_mismatch,
        count(*) OVER (PARTITION BY {_INSPECTION_COLUMNS}) > 1 AS repeated,
        run_id IS NOT NULL AND count(DISTINCT lot_no) OVER (PARTITION BY run_id) > 1 AS shared_run
    FROM inspections
)
SELECT {_INSPECTION_COLUMNS}, problem FROM tested UNPIVOT (
    applies FOR problem
    IN (no_run, no_lot, bad_date, no_weight, count_mismatch, repeated, shared_run)
) WHERE applies"""

UNMATCHED_RUNS = f"""WITH {USABLE_READINGS_CTES},
mentions AS (
    SELECT run_id, outcome FROM judged
    UNION ALL BY NAME SELECT run_id, lot_no, total_qty, 1 AS inspected FROM inspections
),
runs AS (
    SELECT run_id, count(outcome) AS n_readings, count(*) FILTER (outcome = 'usable') AS n_usable,
        count(inspected) AS n_inspections, count(lot_no) AS n_lots,
        coalesce(sum(total_qty), 0)::BIGINT AS lost_qty
    FROM mentions WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT run_id,
    CASE 0 WHEN n_readings THEN 'no_readings' WHEN n_usable THEN 'no_usable_readings'
        WHEN n_inspections THEN 'no_inspection' WHEN n_lots THEN 'no_lot' END AS reason,
    n_readings, n_usable, n_inspections, lost_qty
FROM runs WHERE reason IS NOT NULL"""
