"""DuckDB SQL equivalents of the queries in ``settings``."""

from hearthline.columns import LINE_CHANNELS
from hearthline.queries.inputs_sql import (
    ARCHIVE_CTES,
    FEATURE_LIST,
    MODEL_CTES,
    SETTING_LIST,
    format_each,
    build_prediction_ctes,
)
from hearthline.queries.settings import GRID_SETTINGS

_RESOLVED_REQUEST_CTES = f"""{MODEL_CTES},
resolved AS (
    SELECT request_id, stored.experiment_id, model_name, lot_nos, max_lots, CASE
        WHEN lower(split_name) IN ('train', 'training') THEN 'train'
        WHEN split_name IS NULL OR lower(split_name) IN ('val', 'validation') THEN 'validation'
        WHEN lower(split_name) = 'test' THEN 'test' END AS split_name
    FROM (SELECT DISTINCT * FROM search_requests) calls
    LEFT JOIN stored ON coalesce(calls.experiment_id = stored.experiment_id, is_current)
)"""

RESOLVED_REQUESTS = f"""WITH {_RESOLVED_REQUEST_CTES}
SELECT request_id, experiment_id, model_name, split_name,
    if(experiment_id IS NULL, 'no_model', if(split_name IS NULL, 'bad_split', 'ok')) AS status
FROM resolved"""

REQUESTED_LOTS = f"""WITH {_RESOLVED_REQUEST_CTES},
firsts AS (SELECT split_name, lot_no, min(row_id) AS base_row_id FROM lot_archive GROUP BY ALL),
kept AS (
    FROM (
        SELECT *, unnest(lot_nos) AS lot_no, generate_subscripts(lot_nos, 1) AS place FROM resolved
    )
    JOIN firsts USING (split_name, lot_no)
    UNION ALL BY NAME
    SELECT *, base_row_id AS place FROM resolved JOIN firsts USING (split_name)
    WHERE coalesce(len(lot_nos), 0) = 0
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place) AS position, lot_no,
    split_name, base_row_id
FROM kept WHERE experiment_id IS NOT NULL QUALIFY position <= coalesce(max_lots, position)"""


def _build_outcome_ctes(base_filter: str, variants_sql: str) -> str:
    """Build the WITH clause for ``outcomes``: base rows scored with each variant's ``changes``.

    ``variants_sql`` must select from ``bases`` and add a ``variant`` struct and a ``changes`` map.
    """
    return f"""WITH RECURSIVE {ARCHIVE_CTES}, {MODEL_CTES},
bases AS (SELECT lot_no, min(row_id) AS row_id FROM lots WHERE {base_filter} GROUP BY lot_no),
candidates AS (
    SELECT row_number() OVER (ORDER BY row_id, variant) AS item, *
    FROM (({variants_sql}) UNION ALL BY NAME FROM bases)
),
cells AS (
    SELECT item, feature, coalesce(changes[feature], value) AS value
    FROM candidates JOIN lot_cells USING (row_id)
),
{build_prediction_ctes()},
outcomes AS (
    SELECT item, lot_no, row_id, changes, variant.*, predicted_defect_rate,
        max(predicted_defect_rate) FILTER (variant IS NULL) OVER lot AS baseline_prediction,
        min(predicted_defect_rate) FILTER (variant IS NOT NULL) OVER lot AS lowest,
        count(variant) OVER lot AS n_variants,
        baseline_prediction - predicted_defect_rate AS improvement
    FROM candidates JOIN predicted USING (item)
    WINDOW lot AS (PARTITION BY lot_no) QUALIFY variant IS NOT NULL
),
winners AS (
    FROM outcomes WHERE predicted_defect_rate <= lowest + 1e-12
    QUALIFY item = min(item) OVER (PARTITION BY lot_no)
)"""


_VALIDATION_FILTER = "split_name = 'validation'"
_OUTCOME_COLUMNS = "predicted_defect_rate, baseline_prediction, improvement"

_SCENARIO_VARIANTS = f"""
    SELECT bases.*, {{'scenario_id': scenario_id}} AS variant, changes
    FROM bases, scenarios LEFT JOIN (
        SELECT scenario_id, map(list(feature), list(value)) AS changes FROM (
            SELECT scenario_id, feature, arg_max(value, place) AS value FROM (
                SELECT scenario_id, unnest(overrides, recursive := true),
                    generate_subscripts(overrides, 1) AS place
                FROM scenarios
            ) WHERE feature IN {FEATURE_LIST} AND isfinite(value) GROUP BY ALL
        ) GROUP BY ALL
    ) USING (scenario_id)"""

SCENARIO_OUTCOMES = f"""{_build_outcome_ctes(_VALIDATION_FILTER, _SCENARIO_VARIANTS)}
SELECT lot_no, scenario_id, coalesce(cardinality(changes), 0)::INT AS n_overrides,
    baseline_prediction, predicted_defect_rate, improvement
FROM outcomes"""

_GRID_SETTING_LIST = "[" + format_each("'{}'", GRID_SETTINGS) + "]"
_GRID_VARIANTS = f"""
    FROM bases, (
        SELECT {{'point': point}} AS variant,
            map(list(feature), list(lo + k * (hi - lo) / 4)) AS changes
        FROM (
            SELECT *, point // [125, 25, 5, 1][list_position({_GRID_SETTING_LIST}, feature)] % 5 AS k
            FROM range(625) points(point), train_stats WHERE feature IN {_GRID_SETTING_LIST}
        ) GROUP BY point
    )"""

BEST_GRID_POINTS = f"""{_build_outcome_ctes(_VALIDATION_FILTER, _GRID_VARIANTS)}
SELECT lot_no, {_OUTCOME_COLUMNS}, {format_each("changes['{0}'] AS {0}", GRID_SETTINGS)} FROM winners"""

_SINGLE_CHANGE_VARIANTS = f"""
    SELECT bases.*, {{'feature': feature, 'k': k}} AS variant,
        map([feature], [lo + k * (hi - lo) / 10]) AS changes
    FROM bases, train_stats, range(11) levels(k) WHERE feature IN {SETTING_LIST} AND n_values > 0"""

BEST_SINGLE_CHANGES = f"""{_build_outcome_ctes(_VALIDATION_FILTER, _SINGLE_CHANGE_VARIANTS)}
SELECT lot_no, feature, value AS current_value, changes[feature] AS new_value, {_OUTCOME_COLUMNS}
FROM winners JOIN lot_cells USING (row_id, lot_no, feature)"""

_TRIAL_CTES = _build_outcome_ctes(
    "lot_no IN (SELECT lot_no FROM search_trials)",
    f"""SELECT bases.*, {{'trial_no': trial_no, 'trial_id': trial_id}} AS variant,
        map({SETTING_LIST}, [{format_each("if(isfinite({0}), {0}, NULL)", LINE_CHANNELS.settings)}]) AS changes
    FROM bases JOIN search_trials USING (lot_no)""",
)

BEST_TRIALS = f"""{_TRIAL_CTES}
SELECT lot_no, n_variants AS n_trials, trial_id, trial_no, {_OUTCOME_COLUMNS},
    {format_each("max(value) FILTER (feature = '{0}') AS {0}", LINE_CHANNELS.settings)}
FROM winners JOIN cells USING (item) GROUP BY ALL"""

NEAR_BEST_RANGES = f"""{_TRIAL_CTES}
SELECT lot_no, feature, min(value) AS lo, max(value) AS hi, count(*) AS n_trials,
    lowest AS best_prediction
FROM outcomes JOIN cells USING (item)
WHERE predicted_defect_rate <= lowest + 0.00005 AND feature IN {SETTING_LIST} GROUP BY ALL"""

SETTING_WINDOWS = f"""{_TRIAL_CTES},
passed AS (SELECT item, feature, threshold FROM walk JOIN tree_nodes USING (tree_id, node_id))
SELECT lot_no, feature, value, max(threshold) FILTER (value > threshold) AS above,
    min(threshold) FILTER (value <= threshold) AS up_to, predicted_defect_rate
FROM winners JOIN cells USING (item) LEFT JOIN passed USING (item, feature)
WHERE feature IN {SETTING_LIST} GROUP BY ALL"""

_RECIPE_VARIANTS = f"""
    SELECT bases.*, {{'source': best.lot_no, 'trial_id': trial_id,
            'own_prediction': predicted_defect_rate}} AS variant,
        map({SETTING_LIST}, [{", ".join(LINE_CHANNELS.settings)}]) AS changes
    FROM bases, best"""

RECIPE_MEANS = f"""WITH best AS MATERIALIZED ({BEST_TRIALS}),
pairs AS ({_build_outcome_ctes(_VALIDATION_FILTER, _RECIPE_VARIANTS)} FROM outcomes)
SELECT source AS lot_no, trial_id, own_prediction, count(*) AS n_targets,
    avg(predicted_defect_rate) AS mean_predicted, avg(baseline_prediction) AS mean_baseline,
    mean_baseline - mean_predicted AS mean_improvement,
    mean_predicted <= min(mean_predicted) OVER () + 1e-12 AS is_best
FROM pairs GROUP BY source, trial_id, own_prediction"""
