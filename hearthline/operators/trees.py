"""Tree structure and feature importance queries over the flattened node table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.ensemble import Model
from hearthline.functions.sql import to_columns
from hearthline.operators.distribution import create_small_df
from hearthline.operators.ranking import with_rank

NODE_FIELDS_SCHEMA = (
    "node_id int, feature string, threshold double, left_id int, right_id int, "
    "missing_left boolean, leaf_value double, cover double, gain double"
)
NODE_TABLE_SCHEMA = f"experiment_id string, model_name string, tree_id bigint, round_no int, {NODE_FIELDS_SCHEMA}"


def to_node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Flatten a model into a DataFrame with one row per node."""
    rows = (
        (model.experiment_id, model.model_name, tree_id, tree.round_no, node_id, *node)
        for tree_id, tree in enumerate(model.trees, start=1)
        for node_id, node in enumerate(tree.nodes)
    )
    return create_small_df(spark, rows, NODE_TABLE_SCHEMA)


def gain_importance(
    nodes: DataFrame, by: Sequence[str] = ("experiment_id",)
) -> DataFrame:
    """Compute each used feature's mean split gain per model, with its share of the total and rank."""
    total_expr = f"sum(importance) OVER (PARTITION BY {', '.join(by)})"
    importance_df = (
        nodes.filter("feature IS NOT NULL")
        .groupBy(*by, "feature")
        .agg(*to_columns("count(*) AS n_splits", "avg(gain) AS importance"))
        .selectExpr("*", f"importance / {total_expr} AS share")
    )
    return with_rank(importance_df, by, "importance DESC, feature")


def describe_nodes(nodes: DataFrame) -> DataFrame:
    """Return each node with its parent, depth, unscaled leaf value and share of the root's cover.

    ``nodes`` must include the model's ``scale_factor``. Window functions are partitioned by tree.
    """
    tree_window = "OVER (PARTITION BY experiment_id, model_name, tree_id)"
    edges_expr = "if(feature IS NULL, NULL, array((left_id, node_id), (right_id AS left_id, node_id)))"
    step_to_parent = "(at, step) -> if(at.node = 0, at, (parents[at.node] AS node, at.depth + 1 AS depth))"
    depth_expr = f"aggregate(map_keys(parents), (node_id AS node, 0 AS depth), {step_to_parent}).depth"
    return nodes.selectExpr(
        "*",
        f"map_from_entries(flatten(collect_list({edges_expr}) {tree_window})) AS parents",
        f"collect_list(left_id) {tree_window} AS left_ids",
        f"max(if(node_id = 0, cover, NULL)) {tree_window} AS root_cover",
    ).selectExpr(
        "experiment_id",
        "tree_id",
        "node_id",
        "parents[node_id] AS parent_id",
        f"{depth_expr} AS depth",
        "if(node_id = 0, NULL, array_contains(left_ids, node_id)) AS is_left",
        "feature",
        "threshold",
        "missing_left",
        "leaf_value / scale_factor AS leaf_rate",
        "cover / root_cover AS cover_share",
    )
