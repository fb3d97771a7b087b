"""DuckDB fragments shared by the reference SQL for the queries.

The SQL is written for clarity on small data and shares no logic with the Spark code it validates.
The ``*_CTES`` constants hold common table expressions, to be listed after ``WITH RECURSIVE``.
"""

from collections.abc import Iterable

from hearthline.columns import LINE_CHANNELS


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def parse_timestamp_sql(string_expr: str) -> str:
    """Build a SQL expression that parses a string as a timestamp, yielding null if invalid."""
    pattern = (
        r"[0-9]{4}[-.][0-9]{1,2}[-.][0-9]{1,2}( ([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2})?"
    )
    formats = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']"
    return f"""CASE WHEN regexp_full_match(trim({string_expr}, ' '), '{pattern}')
        THEN try_strptime(replace(trim({string_expr}, ' '), '.', '-'), {formats}) END"""


def unpivot_sql(
    table: str, columns: Iterable[str], name_column: str = "feature"
) -> str:
    """Build SQL that unpivots ``columns`` into (``name_column``, value) rows, including nulls."""
    return f"{table} UNPIVOT INCLUDE NULLS (value FOR {name_column} IN ({', '.join(columns)}))"


FINITE_OR_NULL_TEMPLATE = "if(isfinite({0}), {0}, NULL) AS {0}"
FEATURE_LIST = "[" + format_each("'{}'", LINE_CHANNELS.features) + "]"
SETTING_LIST = "[" + format_each("'{}'", LINE_CHANNELS.settings) + "]"

USABLE_READINGS_CTES = f"""
log AS (
    SELECT run_id, tag_min, loaded_at, {parse_timestamp_sql("tag_min")} AS ts, {format_each(FINITE_OR_NULL_TEMPLATE, LINE_CHANNELS.every)}
    FROM sensor_readings
),
judged AS (
    SELECT *, CASE
        WHEN run_id IS NULL THEN 'no_run'
        WHEN tag_min IS NULL THEN 'no_time'
        WHEN {format_each("{} IS NULL", LINE_CHANNELS.required, " OR ")} THEN 'missing_channel'
        WHEN ts IS NULL THEN 'bad_time'
        ELSE 'usable' END AS outcome
    FROM log
),
usable AS (SELECT * FROM judged WHERE outcome = 'usable')"""

ARCHIVE_CTES = f"""
lots AS (SELECT * REPLACE ({format_each(FINITE_OR_NULL_TEMPLATE, LINE_CHANNELS.features)}) FROM lot_archive),
lot_cells AS (SELECT * FROM {unpivot_sql("lots", LINE_CHANNELS.features)}),
train_stats AS (
    SELECT feature, count(value) AS n_values, min(value) AS lo, max(value) AS hi,
        quantile_cont(value, 0.5) AS middle
    FROM lot_cells WHERE split_name = 'train' GROUP BY feature
)"""

MODEL_CTES = """
stored AS (
    SELECT *, row_number() OVER (ORDER BY finished_at DESC, experiment_id DESC) = 1 AS is_current
    FROM experiments
    WHERE finished_at IS NOT NULL AND experiment_id IN (SELECT experiment_id FROM model_trees)
),
tree_nodes AS (
    SELECT * FROM (
        SELECT experiment_id, tree_id, round_no, unnest(nodes, recursive := true) FROM model_trees
    ) JOIN stored USING (experiment_id)
)"""


def build_prediction_ctes(models: str = "is_current", cells: str = "cells") -> str:
    """Build the CTEs that score a table of (item, feature, value) into ``predicted``.

    Supports trees up to depth 6. ``reached`` holds each item's leaf in each tree, and ``walk``
    holds the nodes on its decision path.
    """
    level_ctes = "".join(f"""
level_{depth + 1} AS NOT MATERIALIZED (
    SELECT item, tree_id, coalesce(
        if(coalesce(value <= threshold, missing_left), left_id, right_id), node_id) AS node_id
    FROM level_{depth}
    LEFT JOIN tree_nodes USING (tree_id, node_id) LEFT JOIN {cells} USING (item, feature)
),""" for depth in range(6))
    return f"""
level_0 AS NOT MATERIALIZED (
    SELECT item, tree_id, node_id
    FROM (SELECT DISTINCT item FROM {cells}), (FROM tree_nodes WHERE node_id = 0 AND {models})
), {level_ctes}
reached AS NOT MATERIALIZED (FROM level_6),
walk AS ({format_each("FROM level_{}", range(6), " UNION ALL ")}),
predicted AS (
    SELECT item, experiment_id, model_name, is_current, scale_factor,
        base_score + sum(leaf_value) AS scaled_score,
        scaled_score / scale_factor AS predicted_defect_rate
    FROM reached LEFT JOIN tree_nodes USING (tree_id, node_id)
    GROUP BY item, experiment_id, model_name, is_current, scale_factor, base_score
)"""


def build_archive_ctes(condition: str = "true") -> str:
    """Build the archive and model CTEs, plus ``cells`` for archive rows matching ``condition``."""
    return f"""{ARCHIVE_CTES}, {MODEL_CTES},
cells AS (SELECT row_id AS item, * FROM lot_cells WHERE {condition})"""
