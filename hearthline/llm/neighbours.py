"""Exact top-k search over a table of vectors, with one KD-tree per shard.

Vectors are hash-partitioned into shards, so clusters and duplicates cannot cause skew, and the
trees are stored as a table with one row per node. Queries search the shards in rounds: one shard
each at first, then several times as many as in all previous rounds. After each round Spark merges
the candidates, and each query's kth score becomes a bound for the next round, pruning bounding
boxes and keeping rows that cannot reach the top k out of the shuffle. A task holds only one tree
and one block of queries at a time.

Pruning efficiency depends on the data. On clustered or low-dimensional vectors a query scans a few
leaves; on uniformly distributed high-dimensional vectors it scans nearly all of them, at the cost
of a blocked matrix product.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    monotonically_increasing_id,
    struct,
)

from hearthline.llm.kdtree import (
    NEGATIVE_INNER_PRODUCT,
    SQUARED_EUCLIDEAN,
    KDTree,
    Metric,
    TopKNeighbours,
    build_tree,
    search_tree,
)
from hearthline.llm.vectors import has_integer_elements, is_finite, to_padded_matrix
from hearthline.operators.distribution import replicate_rows, create_small_df
from hearthline.operators.ranking import top_per_group
from hearthline.session import materialize

LEAF_ROWS = 256
SHARD_ROWS = 65_536
BLOCK_QUERIES = 32_768

# Maps each measure to its distance metric and the sign that converts a distance to a score.
MEASURES = {
    "inner_product": (NEGATIVE_INNER_PRODUCT, -1),
    "euclidean": (SQUARED_EUCLIDEAN, 1),
}

_TREE_SCHEMA = (
    "shard int, node int, first_id long, box binary, ids binary, points binary"
)
_WAVE_GROWTH_FACTOR = 8
# Maximum vector components per shard or query block; higher dimensions mean fewer rows in each.
_MAX_COMPONENTS = 1 << 23
_QUERIES_PER_STEP = 4_096
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Forest:
    """An index with one KD-tree per shard. ``nodes`` has one row per node; leaves store points."""

    nodes: DataFrame
    n_shards: int
    integral: bool


def build_forest(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> Forest:
    """Build a KD-tree index over ``vectors``, with up to roughly ``shard_rows`` rows per shard.

    Rows with a null id or vector, or a null, NaN or infinite component, are dropped. Duplicate rows
    are all indexed, and other columns are ignored. Vectors may differ in length: shorter ones,
    including empty ones, are zero-padded. Empty input produces no trees.
    """
    if leaf_rows < 2 or shard_rows < 1:
        raise ValueError("a leaf must hold at least two rows, and a shard at least one")
    valid_df, n_rows, max_task_rows = _prepare_vectors(
        vectors, id_column, vector_column
    )
    min_shards = min(
        vectors.sparkSession.sparkContext.defaultParallelism, n_rows // leaf_rows
    )
    n_shards = max(-(-n_rows // min(shard_rows, max_task_rows)), min_shards, 1)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(
            shard["id"].to_numpy(), to_padded_matrix(shard["vector"]), leaf_rows
        )
        n_nodes = len(tree.lows)
        internal_nulls = [None] * (len(tree.ids) - 1)
        columns = {
            "shard": pa.repeat(shard["shard"][0], n_nodes),
            "node": np.arange(n_nodes, dtype=np.int32),
            "first_id": tree.first_ids,
            "box": [
                _serialize_array(np.stack(corners))
                for corners in zip(tree.lows, tree.highs)
            ],
            "ids": internal_nulls + [_serialize_array(ids) for ids in tree.ids],
            "points": internal_nulls
            + [_serialize_array(points) for points in tree.points],
        }
        return pa.table(columns)

    sharded_df = valid_df.selectExpr(
        f"int(pmod(xxhash64(id, serial), {n_shards})) AS shard", "id", "vector"
    )
    nodes_df = materialize(
        sharded_df.groupBy("shard").applyInArrow(build_shard_tree, _TREE_SCHEMA)
    )
    return Forest(nodes_df, n_shards, has_integer_elements(valid_df, "vector"))


def search_forest(
    forest: Forest,
    queries: DataFrame,
    k: int = 20,
    measure: str = "inner_product",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's exact top ``k`` as ``query_id``, ``rank``, ``id_column`` and ``score``.

    The score is the inner product (descending), or the squared distance (ascending) when
    ``measure`` is 'euclidean'. Ties are broken by the smaller id. For integer vectors the score is
    an exact long, clamped to that type's range. Otherwise it is a double summed directly from the
    pair's own terms, so duplicates tie and vectors far from the origin are ranked correctly.

    A query with fewer than ``k`` candidates returns all of them, so an empty forest or query table
    returns no rows. Queries are validated as in ``build_forest`` and deduplicated by id, keeping
    the smallest vector. With ``skip_own_id``, rows with the same id as the query are excluded.
    """
    if k < 1 or measure not in MEASURES:
        raise ValueError(
            f"k must be positive and the measure one of {', '.join(MEASURES)}"
        )
    metric, sign = MEASURES[measure]
    valid_df, n_queries, max_task_rows = _prepare_vectors(
        queries, id_column, vector_column
    )
    deduped_df = valid_df.groupBy(col("id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )
    is_integral = forest.integral and has_integer_elements(valid_df, "vector")
    result_schema = (
        f"query_id long, id long, distance {'long' if is_integral else 'double'}"
    )

    def search_tile(block: pa.Table, nodes: pa.Table) -> pa.Table:
        return _search_tile(block, nodes, metric, k, skip_own_id, is_integral)

    top_k_df = create_small_df(queries.sparkSession, [], f"{result_schema}, rank int")
    n_visited = 0
    start_shard = f"pmod(xxhash64(query_id), {forest.n_shards})"
    while n_visited < forest.n_shards:
        shard_offsets = range(
            n_visited, min(max(_WAVE_GROWTH_FACTOR * n_visited, 1), forest.n_shards)
        )
        queries_per_shard = n_queries * len(shard_offsets) // forest.n_shards
        n_blocks = 1 + queries_per_shard // min(block_queries, max_task_rows)
        bounds_df = top_k_df.filter(f"rank = {k}").drop("rank")
        routed_df = replicate_rows(
            deduped_df.join(bounds_df, "query_id", "left"), shard_offsets, "step"
        ).selectExpr(
            "*",
            f"int(({start_shard} + step) % {forest.n_shards}) AS shard",
            f"int(pmod(xxhash64(query_id, 'block'), {n_blocks})) AS block",
        )
        trees_df = replicate_rows(forest.nodes, range(n_blocks), "block")
        tiles = routed_df.groupBy("shard", "block").cogroup(
            trees_df.groupBy("shard", "block")
        )
        merged_df = top_k_df.drop("rank").union(
            tiles.applyInArrow(search_tile, result_schema)
        )
        top_k_df = materialize(
            top_per_group(merged_df, ["query_id"], "distance, id", k)
        )
        n_visited = shard_offsets.stop
    score = (sign * col("distance")).alias("score")
    return top_k_df.select("query_id", "rank", col("id").alias(id_column), score)


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Return the materialized valid rows, their count and the maximum number of rows per task.

    The maximum is based on the longest vector. The ``serial`` column distinguishes duplicate rows.
    """
    record = struct(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # The generator blocks predicate pushdown, so the filter does not recompute a derived vector.
    vectors_df = df.select(inline(array(record)))
    vectors_df = vectors_df.filter(col("id").isNotNull() & is_finite(col("vector")))
    vectors_df = materialize(
        vectors_df.withColumn("serial", monotonically_increasing_id())
    )
    n_rows, max_dim = vectors_df.selectExpr("count(*)", "max(size(vector))").first()
    return vectors_df, n_rows, max(_MAX_COMPONENTS // (max_dim or 1), 1)


def _search_tile(
    block: pa.Table,
    nodes: pa.Table,
    metric: Metric,
    k: int,
    skip_own_id: bool,
    is_integral: bool,
) -> pa.Table:
    """Search one tree for candidates that improve on each query's kth ``distance`` and ``id``."""
    dtype = np.int64 if is_integral else np.float64
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))]
    if len(block) and len(nodes):
        tree, queries = _align_tree_and_queries(
            nodes.sort_by("node"), to_padded_matrix(block["vector"]), is_integral
        )
        metric = _clamp_metric_to_int64(metric, queries)
        query_ids = block["query_id"].to_numpy()
        kth_distances = block["distance"].fill_null(0).to_numpy().astype(queries.dtype)
        kth_distances[np.asarray(block["distance"].is_null())] = np.inf
        kth_ids = block["id"].fill_null(_INT64_INFO.max).to_numpy()
        for start in range(0, len(block), _QUERIES_PER_STEP):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            top_k = TopKNeighbours(kth_distances[chunk], kth_ids[chunk], k)
            excluded_ids = query_ids[chunk] if skip_own_id else None
            search_tree(tree, metric, queries[chunk], excluded_ids, top_k, is_integral)
            query_idx, distances, ids = top_k.found()
            results.append((query_ids[chunk][query_idx], ids, distances.astype(dtype)))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "distance"]
    )


def _align_tree_and_queries(
    nodes: pa.Table, queries: np.ndarray, is_integral: bool
) -> tuple[KDTree, np.ndarray]:
    """Deserialize a tree and pad it and the queries to the same dimension.

    Both are cast to a dtype that keeps integer sums exact.
    """
    boxes = np.stack([_deserialize_array(box) for box in nodes["box"]])
    n_dims = max(boxes.shape[2], queries.shape[1])
    max_abs = max(np.abs(values.astype(float)).max() for values in (boxes, queries))
    dtype = (
        np.longdouble
        if is_integral and 4 * n_dims * max_abs**2 >= 2**53
        else np.float64
    )

    def cast_and_pad(matrix: np.ndarray) -> np.ndarray:
        return np.pad(matrix.astype(dtype), ((0, 0), (0, n_dims - matrix.shape[1])))

    ids = [_deserialize_array(ids).astype(np.int64) for ids in nodes["ids"].drop_null()]
    points = [
        cast_and_pad(_deserialize_array(points))
        for points in nodes["points"].drop_null()
    ]
    corners = cast_and_pad(boxes[:, 0]), cast_and_pad(boxes[:, 1])
    return KDTree(*corners, nodes["first_id"].to_numpy(), ids, points), cast_and_pad(
        queries
    )


def _clamp_metric_to_int64(metric: Metric, queries: np.ndarray) -> Metric:
    """Clamp the metric to the int64 range if the inputs are large enough to risk overflow."""
    if queries.dtype == np.float64:
        return metric
    return Metric(
        lambda *args: metric.to_points(*args).clip(-_INT64_INFO.max, _INT64_INFO.max),
        lambda *args: metric.to_boxes(*args).clip(-_INT64_INFO.max, _INT64_INFO.max),
    )


def _serialize_array(values: np.ndarray) -> bytes:
    """Serialize an array to bytes, downcasting integers to the smallest dtype that fits."""
    if values.dtype.kind == "i":
        values = values.astype(np.min_scalar_type(min(values.min(), ~values.max())))
    stream = io.BytesIO()
    np.save(stream, values)
    return stream.getvalue()


def _deserialize_array(serialized: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(serialized.as_py()))
