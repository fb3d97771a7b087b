"""DuckDB reference SQL for the queries in ``models``."""

from hearthline.columns import LINE_CHANNELS
from hearthline.queries.explanations_sql import shapley_value_ctes
from hearthline.queries.inputs_sql import (
    ARCHIVE_CTES,
    MODEL_CTES,
    build_archive_ctes,
    unpivot_sql,
    build_prediction_ctes,
)
from hearthline.queries.production_sql import LOT_TABLE_CTES


def build_archive_error_ctes(models: str = "is_current") -> str:
    """Build a ``WITH`` clause defining ``errors``, with one row per archive row and model.

    ``models`` is a SQL predicate that selects the models to score with.
    """
    return f"""WITH RECURSIVE {build_archive_ctes()}, {build_prediction_ctes(models)},
errors AS (
    SELECT *, defect_rate AS actual_defect_rate, predicted_defect_rate - defect_rate AS error
    FROM predicted JOIN lots ON item = row_id
)"""


_METRICS_SQL = """count(*) AS n_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN count(DISTINCT defect_rate) > 1
        THEN 1 - avg(error * error) / var_pop(defect_rate) END AS r2"""

LOT_SCORES = f"""{build_archive_error_ctes()}
SELECT row_id, lot_no, experiment_id, defect_rate * scale_factor AS scaled_actual, scaled_score,
    predicted_defect_rate
FROM errors"""

NEW_LOT_SCORES = f"""WITH RECURSIVE {LOT_TABLE_CTES}, {MODEL_CTES},
cells AS (SELECT lot_no AS item, feature, value FROM {unpivot_sql("built_lots", LINE_CHANNELS.features)}),
{build_prediction_ctes()}, {shapley_value_ctes()}
SELECT lot_no, defect_rate AS actual_defect_rate, predicted_defect_rate,
    abs(defect_rate - predicted_defect_rate) AS absolute_error,
    feature AS top_driver, phi AS top_phi
FROM predicted JOIN phis USING (item) JOIN built_lots ON item = lot_no
QUALIFY row_number() OVER (PARTITION BY item ORDER BY abs(phi) DESC, feature) = 1"""

SPLIT_METRICS = f"{build_archive_error_ctes()} SELECT split_name, {_METRICS_SQL} FROM errors GROUP BY split_name"

VALIDATION_ERRORS = f"""{build_archive_error_ctes()}
SELECT row_id, lot_no, experiment_id, actual_defect_rate, predicted_defect_rate,
    abs(error) AS absolute_error, error * error AS squared_error
FROM errors WHERE split_name = 'validation'"""

ACTUAL_VS_PREDICTED = f"""{build_archive_error_ctes()}
SELECT row_number() OVER (ORDER BY defect_rate, lot_no, row_id) AS position, row_id, lot_no,
    actual_defect_rate, predicted_defect_rate
FROM errors WHERE split_name = 'validation'"""

MODEL_COMPARISON = f"""{build_archive_error_ctes(models="true")}
SELECT experiment_id, split_name, {_METRICS_SQL},
    rmse - max(rmse) FILTER (is_current) OVER (PARTITION BY split_name) AS rmse_gap,
    row_number() OVER (PARTITION BY split_name ORDER BY rmse, experiment_id)::INT AS rank
FROM errors
WHERE split_name IN ('validation', 'test')
    AND lot_no NOT IN (SELECT lot_no FROM lots WHERE split_name = 'train')
GROUP BY experiment_id, is_current, split_name"""

LEARNING_CURVES = f"""{build_archive_error_ctes(models="true")},
staged AS (
    SELECT item, experiment_id, round_no, (base_score + sum(sum(leaf_value)) OVER (
        PARTITION BY item, experiment_id ORDER BY round_no)) / scale_factor AS so_far
    FROM reached JOIN tree_nodes USING (tree_id, node_id)
    GROUP BY item, experiment_id, round_no, base_score, scale_factor
),
curves AS (
    SELECT experiment_id, round_no,
        sqrt(avg((so_far - defect_rate) ** 2) FILTER (split_name = 'train')) AS train_rmse,
        sqrt(avg((so_far - defect_rate) ** 2) FILTER (split_name = 'validation')) AS validation_rmse
    FROM staged JOIN lots ON item = row_id GROUP BY ALL
),
bests AS (
    SELECT experiment_id, now.round_no,
        first(past.round_no ORDER BY past.validation_rmse, past.round_no) AS best
    FROM curves now JOIN curves past USING (experiment_id)
    WHERE past.round_no <= now.round_no GROUP BY ALL
),
stops AS (
    SELECT experiment_id,
        coalesce(min(round_no) FILTER (round_no >= best + 50), max(round_no)) AS round_no
    FROM bests GROUP BY experiment_id
)
SELECT curves.*, curves.round_no <= stops.round_no AS reached, curves.round_no = best AS chosen
FROM stops JOIN bests USING (experiment_id, round_no) JOIN curves USING (experiment_id)"""

GAIN_IMPORTANCE = f"""WITH {MODEL_CTES}
SELECT experiment_id, feature, count(*) AS n_splits, avg(gain) AS importance,
    importance / sum(importance) OVER (PARTITION BY experiment_id) AS share,
    row_number() OVER (PARTITION BY experiment_id ORDER BY importance DESC, feature)::INT AS rank
FROM tree_nodes WHERE feature IS NOT NULL GROUP BY experiment_id, feature"""

NODE_TABLE = f"""WITH RECURSIVE {MODEL_CTES},
placed AS (
    SELECT tree_id, node_id, NULL::INT AS parent_id, 0 AS depth, NULL::BOOLEAN AS is_left,
        cover AS root_cover
    FROM tree_nodes WHERE node_id = 0
    UNION ALL
    SELECT tree_id, unnest([left_id, right_id]), node_id, depth + 1, unnest([true, false]),
        root_cover
    FROM placed JOIN tree_nodes USING (tree_id, node_id) WHERE feature IS NOT NULL
)
SELECT experiment_id, tree_id, node_id, parent_id, depth, is_left, feature, threshold, missing_left,
    leaf_value / scale_factor AS leaf_rate, cover / root_cover AS cover_share
FROM placed JOIN tree_nodes USING (tree_id, node_id)"""

STORED_ERROR_REPORTS = f"""{build_archive_error_ctes(models="true")}
SELECT experiment_id, model_name, split_name, count(*) AS n_rows, avg(abs(error)) AS mae,
    is_current AS is_latest
FROM errors WHERE split_name IN ('validation', 'test') GROUP BY ALL"""

_SCORED_COLUMNS = ", ".join(["defect_rate", *LINE_CHANNELS.features])

SPLIT_SHIFTS = f"""WITH RECURSIVE {LOT_TABLE_CTES}, {ARCHIVE_CTES}, {MODEL_CTES},
both_splits AS (
    SELECT 'old ' || row_id AS item, split_name, {_SCORED_COLUMNS}
    FROM lots WHERE split_name = 'validation'
    UNION ALL SELECT 'new ' || lot_no, 'test', {_SCORED_COLUMNS} FROM built_lots
),
cells AS (FROM {unpivot_sql("both_splits", LINE_CHANNELS.features)}),
{build_prediction_ctes()}, {shapley_value_ctes()},
metrics AS (
    SELECT split_name, {_METRICS_SQL}, avg(predicted_defect_rate) AS mean_predicted
    FROM (
        SELECT *, predicted_defect_rate - defect_rate AS error
        FROM predicted JOIN both_splits USING (item)
    ) GROUP BY split_name
),
means AS (
    SELECT split_name, feature, avg(value) AS mean_value, avg(phi) AS mean_phi,
        avg(abs(phi)) AS mean_abs_phi
    FROM phis GROUP BY split_name, feature
)
SELECT split_name, feature, n_rows, mae, rmse, r2, mean_predicted, mean_value, mean_phi,
    mean_abs_phi,
    mean_phi - max(mean_phi) FILTER (split_name = 'validation') OVER (PARTITION BY feature)
        AS phi_shift
FROM metrics JOIN means USING (split_name)"""
