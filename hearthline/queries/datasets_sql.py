"""DuckDB SQL equivalents of the queries in ``datasets``."""

from hearthline.columns import LINE_CHANNELS, SPLITS
from hearthline.queries.inputs_sql import (
    ARCHIVE_CTES,
    FEATURE_LIST,
    SETTING_LIST,
    format_each,
    parse_timestamp_sql,
)

_FEATURE_COLUMNS_SQL = ", ".join(LINE_CHANNELS.features)

DERIVED_FEATURES = f"""WITH {ARCHIVE_CTES},
valid AS (
    SELECT * FROM feature_formulas
    WHERE len([x FOR x IN inputs IF x IN {FEATURE_LIST}]) = len(inputs) AND CASE kind
        WHEN 'difference' THEN len(inputs) = 2 WHEN 'ratio' THEN len(inputs) = 2
        WHEN 'mean' THEN len(inputs) >= 1 WHEN 'gradient' THEN len(inputs) >= 2 END
),
operands AS (
    SELECT row_id, lot_no, formula_name, kind, list(value ORDER BY place) AS x
    FROM (SELECT *, unnest(inputs) AS feature, generate_subscripts(inputs, 1) AS place FROM valid)
    JOIN lot_cells USING (feature) GROUP BY ALL
)
SELECT row_id, lot_no, formula_name, CASE
    WHEN list_count(x) < len(x) THEN NULL
    WHEN kind = 'difference' THEN x[1] - x[2]
    WHEN kind = 'ratio' THEN x[1] / nullif(x[2], 0)
    WHEN kind = 'mean' THEN list_avg(x)
    ELSE (x[-1] - x[1]) / (len(x) - 1) END AS value
FROM operands"""

TARGET_STRATA = """WITH cuts AS (
    SELECT if(count(DISTINCT defect_rate) < 4, [min(defect_rate), max(defect_rate)],
        list_sort(list_distinct(quantile_cont(defect_rate, [0, 0.25, 0.5, 0.75, 1])))) AS edges
    FROM lot_archive
)
SELECT row_id, lot_no, defect_rate,
    greatest(len([x FOR x IN edges IF x < defect_rate]) - 1, 0)::INT AS stratum,
    edges[stratum + 1] AS lower_edge, edges[stratum + 2] AS upper_edge
FROM lot_archive, cuts"""

RELOADED_SPLITS = f"""WITH {ARCHIVE_CTES}
SELECT row_id, requested, lot_no,
    strftime({parse_timestamp_sql("work_date")}, '%Y-%m-%d') AS work_date,
    strftime({parse_timestamp_sql("last_seen")}, '%Y-%m-%d %H:%M:%S') AS last_seen,
    defect_rate, {len(LINE_CHANNELS.features)} AS n_features, {_FEATURE_COLUMNS_SQL}
FROM lots JOIN (
    VALUES ('train', 'Training'), ('validation', 'VAL'), ('test', 'test')
) asked(split_name, requested) USING (split_name)"""

TUNABLE_VALUES = f"""WITH {ARCHIVE_CTES},
by_keyword AS (SELECT [x FOR x IN {FEATURE_LIST} IF x LIKE '%temp%' OR x LIKE '%op%'] AS names),
selections AS (
    SELECT 'listed' AS selection, {SETTING_LIST} AS names
    UNION ALL SELECT 'keyword', names FROM by_keyword
    UNION ALL SELECT 'first_five', names[:5] FROM by_keyword
)
SELECT row_id, lot_no, selection, feature, position, value
FROM (
    SELECT selection, unnest(names) AS feature, generate_subscripts(names, 1)::INT AS position
    FROM selections
) JOIN lot_cells USING (feature) WHERE split_name = 'validation'"""

FEATURE_RANGES = f"""WITH {ARCHIVE_CTES}
SELECT feature, feature IN {SETTING_LIST} AS is_setting, n_values, lo, hi FROM train_stats"""

FEATURE_MEDIANS = f"""WITH {ARCHIVE_CTES}
SELECT split_name, feature, count(value) AS n_values, quantile_cont(value, 0.5) AS median_value
FROM lot_cells GROUP BY ALL"""

SPLIT_LEAKAGE = f"""WITH {ARCHIVE_CTES},
marked AS (
    SELECT lot_no, split_name,
        bool_or(split_name = 'train') OVER (PARTITION BY lot_no, {_FEATURE_COLUMNS_SQL}) AS in_train
    FROM lots WHERE split_name IN {SPLITS}
)
SELECT lot_no, {format_each("count(*) FILTER (split_name = '{0}') AS n_{0}", SPLITS)},
    count(*) FILTER (in_train AND split_name != 'train') AS n_copied
FROM marked GROUP BY lot_no HAVING count(DISTINCT split_name) > 1"""

OUT_OF_RANGE_FEATURES = f"""WITH {ARCHIVE_CTES}
SELECT row_id, lot_no, split_name, feature, value, lo, hi, if(value > hi, 'above', 'below') AS side,
    if(value > hi, value - hi, lo - value) AS excess
FROM lot_cells JOIN train_stats USING (feature)
WHERE split_name IN ('validation', 'test') AND value NOT BETWEEN lo AND hi"""

LOT_BASE_ROWS = f"""WITH {ARCHIVE_CTES},
firsts AS (SELECT min(row_id) AS row_id, count(*) AS n_rows FROM lots GROUP BY split_name, lot_no)
SELECT split_name, lot_no, row_number() OVER (PARTITION BY split_name ORDER BY row_id) AS position,
    row_id, n_rows, {_FEATURE_COLUMNS_SQL}
FROM firsts JOIN lots USING (row_id)"""
