"""Find the connected components of a graph stored as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from hearthline.llm.batches import rebatch_by_key
from hearthline.session import materialize

EDGE_SCHEMA = "node long, parent long"


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def find_connected_components(
    edges_df: DataFrame, task_edges: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges_df`` has columns ``node`` and ``parent``, with ``parent < node``. Each iteration applies
    pointer jumping and then contracts the edges within each batch. It stops when only stars remain,
    or at most ``task_edges`` edges, which a single task then contracts. Edges are partitioned by
    their larger endpoint, so the many edges into one root are not concentrated in one task. They
    only look the root up, in a join of two materialized tables where Spark splits skewed partitions.
    """
    while (edges_df := materialize(edges_df)).count() > task_edges:
        has_multiple_parents = (count("parent") > 1).alias("forked")
        nodes_df = materialize(
            edges_df.groupBy("node").agg(
                F.min("parent").alias("root"), has_multiple_parents
            )
        )
        joined_df = edges_df.join(
            nodes_df.select(col("node").alias("parent"), "root"), "parent", "left"
        )
        if (
            nodes_df.filter("forked").isEmpty()
            and joined_df.filter("root IS NOT NULL").isEmpty()
        ):
            return nodes_df.select("node", "root")
        edges_df = (
            joined_df.select("node", coalesce("root", "parent").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(
                lambda batches: map(_contract_edges, rebatch_by_key(batches, "node")),
                EDGE_SCHEMA,
            )
        )
    star_edges_df = edges_df.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
    return materialize(star_edges_df.toDF("node", "root"))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    star_edges = compute_star_edges(
        edges["node"].to_numpy(), edges["parent"].to_numpy()
    )
    return pa.record_batch(list(star_edges), ["node", "parent"])


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield _contract_edges(pa.concat_batches(all_batches))
