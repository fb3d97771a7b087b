"""DuckDB reference SQL for the queries in ``explanations``.

SHAP values are summed per leaf using three-point Gauss-Legendre quadrature, which is exact for
trees up to depth 6.
"""

from hearthline.queries.inputs_sql import (
    SETTING_LIST,
    build_archive_ctes,
    build_prediction_ctes,
)


def shapley_value_ctes(models: str = "is_current") -> str:
    """Build the CTEs for SHAP values (``phis``) and SHAP interaction values (``pair_phis``).

    Expects a ``cells`` table of (item, feature, value). ``models`` is a SQL predicate that selects
    the models to explain.
    """
    return f"""
descents AS (
    SELECT tree_id, node_id, cover, []::INT[] AS way FROM tree_nodes WHERE node_id = 0 AND {models}
    UNION ALL
    SELECT child.tree_id, child.node_id, child.cover, list_append(way, child.node_id)
    FROM descents JOIN tree_nodes parent USING (tree_id, node_id)
    JOIN tree_nodes child
        ON child.tree_id = parent.tree_id AND child.node_id IN (parent.left_id, parent.right_id)
),
leaves AS (
    SELECT experiment_id, tree_id, node_id AS leaf_id, leaf_value / scale_factor AS worth, way
    FROM descents JOIN tree_nodes USING (tree_id, node_id) WHERE feature IS NULL
),
steps AS (
    SELECT leaf.* EXCLUDE (way), parent.feature, parent.threshold, parent.missing_left,
        parent.left_id = child.node_id AS turns_left, child.cover / parent.cover AS share
    FROM (SELECT *, unnest(way) AS node_id FROM leaves) leaf
    JOIN tree_nodes child USING (tree_id, node_id)
    JOIN tree_nodes parent
        ON parent.tree_id = child.tree_id AND child.node_id IN (parent.left_id, parent.right_id)
),
factors AS (
    SELECT item, experiment_id, tree_id, leaf_id, worth, feature, product(share) AS z,
        bool_and(coalesce(value <= threshold, missing_left) = turns_left)::INT - z AS rise,
        z + (0.5 - sqrt(0.15)) * rise AS g1, z + 0.5 * rise AS g2,
        z + (0.5 + sqrt(0.15)) * rise AS g3
    FROM steps JOIN cells USING (feature)
    GROUP BY item, experiment_id, tree_id, leaf_id, worth, feature
),
terms AS (
    FROM factors JOIN (
        SELECT item, tree_id, leaf_id, product(g1) AS p1, product(g2) AS p2, product(g3) AS p3
        FROM factors GROUP BY ALL
    ) USING (item, tree_id, leaf_id)
),
phis AS (
    SELECT * REPLACE (coalesce(phi, 0) AS phi)
    FROM (FROM cells, (SELECT experiment_id, is_current FROM stored WHERE {models}))
    LEFT JOIN (
        SELECT item, experiment_id, feature,
            sum(worth * rise * (5 * p1 / g1 + 8 * p2 / g2 + 5 * p3 / g3) / 18) AS phi
        FROM terms GROUP BY ALL
    ) USING (item, experiment_id, feature)
),
pair_phis AS (
    SELECT item, a.feature AS feature_a, b.feature AS feature_b,
        sum(a.worth * a.rise * b.rise * (
            5 * p1 / a.g1 / b.g1 + 8 * p2 / a.g2 / b.g2 + 5 * p3 / a.g3 / b.g3) / 36) AS phi
    FROM terms a JOIN factors b USING (item, tree_id, leaf_id)
    WHERE a.feature < b.feature GROUP BY ALL
)"""


def _explanation_ctes(split: str, models: str = "is_current") -> str:
    return f"""WITH RECURSIVE {build_archive_ctes(f"split_name = '{split}'")}, {shapley_value_ctes(models)},
ranking AS (
    SELECT experiment_id, is_current, feature, avg(abs(phi)) AS mean_abs_phi,
        row_number() OVER (
            PARTITION BY experiment_id ORDER BY mean_abs_phi DESC, feature)::INT AS rank
    FROM phis GROUP BY experiment_id, is_current, feature
),
lot_phis AS (
    SELECT lot_no, feature, count(*) AS n_rows, avg(abs(phi)) AS mean_abs_phi,
        sum(mean_abs_phi) OVER (PARTITION BY lot_no) AS lot_score,
        row_number() OVER (PARTITION BY lot_no ORDER BY mean_abs_phi DESC, feature)::INT AS rank
    FROM phis GROUP BY lot_no, feature
),
all_pairs AS (
    SELECT * REPLACE (coalesce(phi, 0) AS phi) FROM (
        SELECT item, a.lot_no, a.defect_rate, a.feature AS feature_a, b.feature AS feature_b,
            a.value AS value_a, b.value AS value_b
        FROM cells a JOIN cells b USING (item) WHERE a.feature < b.feature
    ) LEFT JOIN pair_phis USING (item, feature_a, feature_b)
),
strengths AS (SELECT feature_a, feature_b, avg(abs(phi)) AS strength FROM all_pairs GROUP BY ALL),
mirrored AS (FROM strengths UNION ALL SELECT feature_b, feature_a, strength FROM strengths)"""


_TRAIN = _explanation_ctes("train")
_VALIDATION = _explanation_ctes("validation")

FEATURE_RANKING = (
    f"{_TRAIN} SELECT experiment_id, feature, mean_abs_phi, rank FROM ranking"
)

ATTRIBUTIONS = f"""{_TRAIN}
SELECT row_id, lot_no, feature, value, phi, (
    SELECT (root.base_score + sum(leaf.leaf_value * leaf.cover / root.cover)) / root.scale_factor
    FROM tree_nodes leaf JOIN tree_nodes root USING (tree_id)
    WHERE root.node_id = 0 AND root.is_current GROUP BY root.base_score, root.scale_factor
) AS base_value
FROM phis"""

SUMMARY_POINTS = f"""{_TRAIN}
SELECT row_id, lot_no, feature, rank AS feature_rank, value, phi
FROM phis JOIN ranking USING (feature) WHERE rank <= 15"""

LOT_ATTRIBUTION = f"""{_VALIDATION}
SELECT lot_no, feature, n_rows, mean_abs_phi, mean_abs_phi / nullif(lot_score, 0) AS share
FROM lot_phis"""

LOT_TOP_DRIVERS = f"""{_VALIDATION}
SELECT lot_no, rank, feature, mean_abs_phi FROM lot_phis WHERE rank <= 5"""

LOT_DRIVER_TABLE = (
    f"{_TRAIN} SELECT lot_no, feature, mean_abs_phi FROM lot_phis WHERE rank <= 10"
)

TOP_LOTS_BY_ATTRIBUTION = f"""{_TRAIN}
SELECT lot_no, dense_rank() OVER (ORDER BY lot_score DESC, lot_no)::INT AS lot_rank, lot_score,
    feature, rank AS feature_rank, mean_abs_phi
FROM lot_phis WHERE rank <= 10 QUALIFY lot_rank <= 5"""

DRIVER_STABILITY = f"""{_explanation_ctes("validation", models="true")}
SELECT experiment_id, feature, mean_abs_phi, rank,
    rank - max(rank) FILTER (is_current) OVER (PARTITION BY feature) AS rank_shift,
    count(*) FILTER (rank <= 15) OVER (PARTITION BY feature) AS n_models_top15
FROM ranking"""

RESPONSE_SURFACE = f"""{_TRAIN},
axes AS (FROM ranking JOIN train_stats USING (feature)),
grid AS (
    SELECT item, (item // 40)::INT AS i, (item % 40)::INT AS j,
        a.feature AS feature_a, b.feature AS feature_b,
        a.lo + i * (a.hi - a.lo) / 39 AS value_a, b.lo + j * (b.hi - b.lo) / 39 AS value_b
    FROM range(1600) points(item), axes a, axes b WHERE a.rank = 1 AND b.rank = 2
),
grid_cells AS (
    SELECT item, feature,
        CASE feature WHEN feature_a THEN value_a WHEN feature_b THEN value_b
            ELSE middle END AS value
    FROM grid, train_stats
),
{build_prediction_ctes(cells="grid_cells")}
SELECT grid.* EXCLUDE (item), predicted_defect_rate FROM grid JOIN predicted USING (item)"""

INTERACTIONS = f"""{_explanation_ctes("test")},
shared AS (
    SELECT item, unnest([feature_a, feature_b]) AS feature, phi AS pair_phi FROM pair_phis
)
SELECT item AS row_id, feature_a, feature_b, phi FROM pair_phis
UNION ALL
SELECT item, feature, feature, phi - coalesce(sum(pair_phi), 0)
FROM phis LEFT JOIN shared USING (item, feature)
WHERE feature IN (SELECT feature FROM steps) GROUP BY item, feature, phi"""

INTERACTION_STRENGTH = f"""{_TRAIN}
SELECT *, row_number() OVER (ORDER BY strength DESC, feature_a, feature_b)::INT AS rank
FROM strengths"""

INTERACTION_MATRIX = f"""{_TRAIN},
kept AS (
    SELECT feature_a AS feature, sum(strength) AS total,
        row_number() OVER (ORDER BY total DESC, feature)::INT AS place
    FROM mirrored GROUP BY feature_a QUALIFY place <= 10
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.place AS rank_a, b.place AS rank_b,
    a.total AS total_a, coalesce(strength, 0) AS strength
FROM kept a CROSS JOIN kept b
LEFT JOIN mirrored ON mirrored.feature_a = a.feature AND mirrored.feature_b = b.feature"""

DEPENDENCE_POINTS = f"""{_TRAIN},
partners AS (
    SELECT feature, first(feature_b ORDER BY strength DESC, feature_b) AS partner
    FROM ranking JOIN mirrored ON feature_a = feature WHERE rank <= 5 GROUP BY feature
)
SELECT phis.row_id, phis.feature, phis.value, phi, partner, other.value AS partner_value
FROM phis JOIN partners USING (feature)
JOIN cells other ON other.item = phis.item AND other.feature = partner"""

INTERACTION_DIRECTION = f"""{_TRAIN}
SELECT feature_a, feature_b,
    if(value_a > a.middle, 'high', 'low') AS side_a,
    if(value_b > b.middle, 'high', 'low') AS side_b,
    count(*) AS n_rows, avg(phi) AS mean_interaction, avg(defect_rate) AS mean_defect_rate,
    CASE WHEN abs(mean_interaction) <= 1e-12 THEN 'none'
        WHEN mean_interaction > 0 THEN 'raises' ELSE 'lowers' END AS direction
FROM all_pairs
JOIN train_stats a ON a.feature = feature_a JOIN train_stats b ON b.feature = feature_b
WHERE feature_a IN {SETTING_LIST} AND feature_b IN {SETTING_LIST} AND value_a + value_b IS NOT NULL
GROUP BY feature_a, feature_b, side_a, side_b"""

LOT_TOP_PAIRS = f"""{_VALIDATION}
SELECT lot_no,
    row_number() OVER (
        PARTITION BY lot_no ORDER BY avg(abs(phi)) DESC, feature_a, feature_b)::INT AS rank,
    feature_a, feature_b, avg(abs(phi)) AS mean_abs_interaction, avg(phi) AS mean_interaction
FROM all_pairs WHERE feature_a LIKE '%temp%' AND feature_b LIKE '%temp%'
GROUP BY lot_no, feature_a, feature_b QUALIFY rank <= 5"""

SETTING_BANDS = f"""{_explanation_ctes("train")},
present AS (FROM lot_cells WHERE value IS NOT NULL AND list_contains({SETTING_LIST}, feature)),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS ascending
    FROM present WHERE split_name = 'train' GROUP BY feature
),
edges AS (
    SELECT DISTINCT feature, ascending[(k * len(ascending) + 9) // 10] AS edge
    FROM sorted, range(1, 10) deciles(k)
),
banded AS (
    SELECT *, split_name = 'train' AS fitted,
        (SELECT count(*) FROM edges WHERE feature = present.feature AND edge < value)::INT AS band
    FROM present WHERE split_name IN ('train', 'validation', 'test')
),
bands AS (
    SELECT feature, band, min(value) FILTER (fitted) AS lo, max(value) FILTER (fitted) AS hi,
        count(*) FILTER (fitted) AS n_train, avg(phi) AS mean_phi,
        avg(defect_rate) FILTER (fitted) AS train_rate, count(*) FILTER (NOT fitted) AS n_held_out,
        avg(defect_rate) FILTER (NOT fitted) AS held_out_rate,
        mean_phi <= min(mean_phi) OVER (PARTITION BY feature) + 1e-12 AS lowest
    FROM banded LEFT JOIN (SELECT row_id, feature, phi FROM phis) USING (row_id, feature)
    GROUP BY feature, band HAVING n_train > 0
)
SELECT * EXCLUDE (lowest), band = min(band) FILTER (lowest) OVER (PARTITION BY feature) AS is_best
FROM bands"""
