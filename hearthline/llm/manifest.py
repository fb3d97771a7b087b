"""A Merkle tree manifest of a dataset, with inclusion proofs for individual rows.

Every row is a leaf. Each source's leaves, ordered by id, form a tree whose root is that source's
subroot. The subroots, ordered by source, form tree 0, whose root is the dataset root. Each node is
the SHA-256 of up to 16 consecutive nodes of the level below, all encoded as lowercase hex. Nodes
are keyed by ``tree``, ``level`` (0 for leaves) and ``place`` (the index within the level).

Proofs use the Octopus algorithm of Aumasson and Endignoux, "Improving Stateless Hash-Based
Signatures" (2018). The leaves to prove are partitioned into parts of bounded size. Each part
requests only the nodes it cannot derive from its own leaves, fetches them in one join, computes the
hashes up to the root once, and extracts every leaf's proof from the result. This avoids shuffling
the proofs, which are larger than most documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from hearthline.llm.batches import sizes_to_offsets
from hearthline.operators.distribution import join_salted, join_broadcast_or_salted
from hearthline.operators.ranking import with_position
from hearthline.session import materialize

FAN_OUT = 16
LEAVES_PER_PART = FAN_OUT**3
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE_ID = 0
_DIGEST_LENGTH = 64
_EMPTY_DIGEST = "0" * _DIGEST_LENGTH
_NODE_KEYS = ["tree", "level", "place"]
_LEAF_ADDRESS_COLUMNS = ["position", "tree", "place", "n_leaves"]
_PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<before: string, after: string>>"
)

# Nodes that share a parent, as (tree, level, indices within the level).
_SiblingGroup = tuple[int, int, range]


@dataclass(frozen=True)
class Manifest:
    """The leaf and node tables of a Merkle manifest.

    ``leaves`` has one row per dataset row: its ``id``, the ``keep`` columns in ``entry``, the ``leaf``
    digest, its global ``position``, its ``tree``, its index there (``place``) and ``n_leaves``.
    ``nodes`` has the ``digest`` of every internal node and of the leaves of tree 0.
    """

    leaves: DataFrame
    nodes: DataFrame

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if the dataset is empty."""
        top_tree = self.nodes.filter(col("tree") == _TOP_TREE_ID)
        return top_tree.select(max_by("digest", "level")).first()[0]

    def save(self, path: str) -> None:
        """Write both tables as Parquet under ``path``, which must not already contain a manifest."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/nodes")
        )


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""

    def encode_field(field: Column | str) -> Iterator[Column]:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        yield coalesce(concat(octet_length(text).cast("string"), lit(":")), lit("-"))
        yield text

    return sha2(
        concat_ws("", *(part for field in fields for part in encode_field(field))), 256
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    source_column: str = "source",
    id_column: str = "doc_id",
    keep: Sequence[Column | str] = ("doc_id", "source"),
) -> Manifest:
    """Hash the ``fields`` of every row in a single scan and build Merkle trees over the digests.

    Null sources and ids sort first, and strings sort by their UTF-8 bytes. Null and empty fields
    hash differently, and long strings are never truncated. Duplicate rows each get a leaf, and
    rows with the same id are ordered by digest. Columns outside ``fields`` and ``keep`` are
    ignored, regardless of their names. Empty input yields a manifest with no leaves or root.
    """
    hashed = materialize(
        docs.select(
            # Wrap the source in a struct to make the join key null-safe.
            struct(col(source_column).alias("name")).alias("source"),
            col(id_column).alias("id"),
            leaf_digest(*fields).alias("leaf"),
            monotonically_increasing_id().alias("serial"),
            struct(*keep).alias("entry"),
        )
    )
    ordered = with_position(hashed, [], ["source", "id", "leaf", "serial"])
    source_ranges = ordered.groupBy("source").agg(
        F.min("position").alias("first"), count("*").alias("n_leaves")
    )
    trees = with_position(materialize(source_ranges), [], ["first"], "tree")
    indexed = join_broadcast_or_salted(ordered, trees, ["source"]).selectExpr(
        "*", "position - first AS place"
    )
    leaves = indexed.select("id", "entry", "leaf", *_LEAF_ADDRESS_COLUMNS)
    return Manifest(leaves, _build_nodes(leaves, trees))


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, part_leaves: int = LEAVES_PER_PART
) -> DataFrame:
    """Return the minimal set of proof nodes for each ``part`` of a subset of ``manifest.leaves``.

    A part holds the leaves within a range of ``part_leaves`` consecutive positions. A node is needed
    if it is a sibling of a node on a leaf's path to the root and is not on any such path itself.
    """
    n_trees = _count_trees(manifest)

    def find_missing_nodes(part: pa.Table) -> pa.Table:
        trees, indices, widths = (
            part[name].to_pylist() for name in _LEAF_ADDRESS_COLUMNS[1:]
        )
        known = {(tree, 0, index) for tree, index in zip(trees, indices)}
        known |= {(_TOP_TREE_ID, 0, tree - 1) for tree in trees}
        missing = []
        for tree, level, siblings in _iter_sibling_groups(
            trees, indices, widths, n_trees
        ):
            missing += [
                (tree, level, index)
                for index in siblings
                if (tree, level, index) not in known
            ]
            known.add((tree, level + 1, siblings.start // FAN_OUT))
        columns = dict(zip(_NODE_KEYS, np.array(missing, np.int64).reshape(-1, 3).T))
        return pa.table({"part": pa.repeat(part["part"][0], len(missing)), **columns})

    parts = _with_part_id(leaves.select(*_LEAF_ADDRESS_COLUMNS), part_leaves).groupBy(
        "part"
    )
    required_keys = parts.applyInArrow(
        find_missing_nodes, "part long, tree long, level long, place long"
    )
    leaf_nodes = manifest.leaves.selectExpr(
        "tree", "0L AS level", "place", "leaf AS digest"
    )
    proof_nodes = join_salted(
        materialize(required_keys), leaf_nodes.union(manifest.nodes), _NODE_KEYS
    )
    return proof_nodes.select("part", *_NODE_KEYS, "digest")


def build_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    part_leaves: int = LEAVES_PER_PART,
) -> DataFrame:
    """Build an inclusion proof for each row of ``leaves``, which defaults to ``manifest.leaves``.

    Returns ``entry``, ``leaf``, ``subroot``, ``root`` and ``proof``. A proof has one step per level,
    passing through the subroot, with the concatenated sibling digests ``before`` and ``after`` the
    path node. A single leaf is its own subroot and a single subroot is the root; neither adds a step.
    """
    leaves = manifest.leaves if leaves is None else leaves
    n_trees = _count_trees(manifest)

    def expand_multiproof(part: pa.Table, proof_nodes: pa.Table) -> pa.Table:
        trees, indices, widths = (
            part[name].to_pylist() for name in _LEAF_ADDRESS_COLUMNS[1:]
        )
        node_keys = zip(*(proof_nodes[name].to_pylist() for name in _NODE_KEYS))
        digests = dict(zip(node_keys, proof_nodes["digest"].to_pylist()))
        digests |= {
            (t, 0, i): leaf
            for t, i, leaf in zip(trees, indices, part["leaf"].to_pylist())
        }
        proof_tree = _MultiproofTree(
            digests, dict(zip(trees, widths)) | {_TOP_TREE_ID: n_trees}
        )
        for group in _iter_sibling_groups(trees, indices, widths, n_trees):
            proof_tree.derive(*group)
        results = {
            "subroot": pa.array(map(proof_tree.top, trees), pa.string()),
            "root": pa.repeat(proof_tree.top(_TOP_TREE_ID), len(part)),
            "proof": proof_tree.proofs(trees, indices),
        }
        return pa.table({"entry": part["entry"], "leaf": part["leaf"], **results})

    schema = StructType(
        [*leaves.select("entry", "leaf").schema, *StructType.fromDDL(_PROOF_SCHEMA)]
    )
    parts = _with_part_id(
        leaves.select("entry", "leaf", *_LEAF_ADDRESS_COLUMNS), part_leaves
    ).groupBy("part")
    multiproofs = build_multiproofs(manifest, leaves, part_leaves).groupBy("part")
    return parts.cogroup(multiproofs).applyInArrow(expand_multiproof, schema)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof. Only the original row gives the true root."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


def audit_dataset(
    manifest: Manifest,
    docs: DataFrame,
    trusted_root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Verify a copy of the dataset against an independently published Merkle root.

    Returns a ``status`` for every id in the copy or the manifest: ``verified`` if its rows hash to
    the trusted root, ``changed`` if they do not or the row count differs, ``missing`` if absent from
    the copy, or ``unknown`` if absent from the manifest. Null ids are grouped as one id.

    The manifest itself need not be trusted. Its nodes are recomputed from its leaves, because a
    stored node could hide rows that were deleted from both the copy and the leaves. If any leaf
    is forged or missing, no row is ``verified``.
    """
    manifest = Manifest(manifest.leaves, _build_nodes(manifest.leaves, manifest.leaves))
    key = struct(col(id_column).alias("id")).alias("key")
    actual_counts = docs.groupBy(key, leaf_digest(*fields).alias("leaf")).count()
    keyed_leaves = manifest.leaves.withColumn("entry", struct("id"))
    matches_root = compute_root_from_proof(col("leaf"), col("proof")).eqNullSafe(
        trusted_root
    )
    grouped_proofs = build_proofs(manifest, keyed_leaves).groupBy(
        col("entry").alias("key"), "leaf"
    )
    status = """CASE
        WHEN count(count) = 0 THEN 'missing'
        WHEN count(n_proven) = 0 THEN 'unknown'
        WHEN every(count <=> n_proven) THEN 'verified'
        ELSE 'changed'
    END AS status"""
    return (
        actual_counts.join(
            grouped_proofs.agg(count_if(matches_root).alias("n_proven")),
            ["key", "leaf"],
            "full",
        )
        .groupBy(col("key.id").alias(id_column))
        .agg(expr(status))
    )


class _MultiproofTree:
    """A partial Merkle tree holding one part's leaf-to-root paths and their sibling nodes."""

    def __init__(
        self, digests: dict[tuple[int, int, int], str], widths: dict[int, int]
    ):
        self._digests, self._joined_runs = digests, {}
        self._heights = {tree: _tree_height(width) for tree, width in widths.items()}

    def digest(self, tree: int, level: int, index: int) -> str:
        """Return a fetched or derived digest. Subroots of this part's trees come from ``top``.

        A node missing from a corrupt manifest defaults to all zeros, so any proof using it fails.
        """
        if (tree, level) == (_TOP_TREE_ID, 0) and index + 1 in self._heights:
            return self.top(index + 1)
        return self._digests.get((tree, level, index), _EMPTY_DIGEST)

    def top(self, tree: int) -> str:
        return self.digest(tree, self._heights[tree], 0)

    def derive(self, tree: int, level: int, siblings: range) -> None:
        """Compute and store the parent digest of a sibling group."""
        parent = (tree, level + 1, siblings.start // FAN_OUT)
        self._joined_runs[parent] = "".join(
            self.digest(tree, level, index) for index in siblings
        )
        self._digests[parent] = sha256(self._joined_runs[parent].encode()).hexdigest()

    def proofs(self, trees: Sequence[int], indices: Sequence[int]) -> pa.Array:
        """Return the proof for each leaf. Steps shared by several leaves are built only once."""

        def get_path(tree: int, index: int) -> list[tuple[int, int, int]]:
            return [
                (tree, level, index // FAN_OUT**level)
                for level in range(self._heights[tree])
            ]

        def build_step(tree: int, level: int, index: int) -> dict[str, str]:
            sibling_digests = self._joined_runs[tree, level + 1, index // FAN_OUT]
            start = index % FAN_OUT * _DIGEST_LENGTH
            return {
                "before": sibling_digests[:start],
                "after": sibling_digests[start + _DIGEST_LENGTH :],
            }

        paths = [
            get_path(tree, index) + get_path(_TOP_TREE_ID, tree - 1)
            for tree, index in zip(trees, indices)
        ]
        node_to_step = {}
        step_indices = [
            node_to_step.setdefault(node, len(node_to_step))
            for path in paths
            for node in path
        ]
        step_type = pa.struct({"before": pa.string(), "after": pa.string()})
        steps = pa.array([build_step(*node) for node in node_to_step], step_type).take(
            pa.array(step_indices, pa.int32())
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, paths))).astype(np.int32), steps
        )


def _iter_sibling_groups(
    trees: Sequence[int], indices: Sequence[int], widths: Sequence[int], n_trees: int
) -> Iterator[_SiblingGroup]:
    """Yield each sibling group on the leaves' paths to the root once, children before parents."""

    def iter_tree_groups(
        tree: int, width: int, path_indices: set[int]
    ) -> Iterator[_SiblingGroup]:
        for level in range(_tree_height(width)):
            path_indices = {index // FAN_OUT for index in path_indices}
            for parent in path_indices:
                yield tree, level, range(
                    FAN_OUT * parent, min(FAN_OUT * (parent + 1), width)
                )
            width = -(-width // FAN_OUT)

    for (tree, width), tree_leaves in groupby(
        sorted(zip(trees, widths, indices)), lambda leaf: leaf[:2]
    ):
        yield from iter_tree_groups(tree, width, {index for _, _, index in tree_leaves})
    yield from iter_tree_groups(_TOP_TREE_ID, n_trees, {tree - 1 for tree in trees})


def _build_nodes(leaves: DataFrame, trees: DataFrame) -> DataFrame:
    """Build a manifest's ``nodes`` table. ``trees`` must list each ``tree`` with its ``n_leaves``."""
    max_exprs = ("coalesce(max(tree), 0)", "coalesce(max(n_leaves), 0)")
    n_trees, max_leaves = trees.selectExpr(*max_exprs).first()
    levels = _build_levels(
        leaves.selectExpr("tree", "place", "leaf", "n_leaves"), max_leaves
    )
    tree_roots = reduce(DataFrame.union, levels).filter("width = 1")
    subroots = tree_roots.selectExpr(
        f"{_TOP_TREE_ID}L", "tree - 1", "digest", f"{n_trees}L"
    )
    nodes = reduce(DataFrame.union, levels[1:] + _build_levels(subroots, n_trees))
    return materialize(nodes.drop("width"))


def _build_levels(leaves: DataFrame, max_width: int) -> list[DataFrame]:
    """Build one DataFrame per level, including its ``width``, from (tree, place, digest, width) rows."""
    leaves = leaves.toDF("tree", "place", "digest", "width")
    levels = [leaves.selectExpr("tree", "0L AS level", "place", "digest", "width")]
    child_digests = (
        "array_join(sort_array(collect_list(struct(place, digest))).digest, '')"
    )
    for level in range(1, _tree_height(max_width) + 1):
        parents = (
            levels[-1]
            .filter("width > 1")
            .groupBy("tree", "width", expr(f"place DIV {FAN_OUT} AS parent"))
            .agg(expr(f"sha2({child_digests}, 256) AS digest"))
        )
        parent_width = f"(width - 1) DIV {FAN_OUT} + 1 AS width"
        columns = (
            "tree",
            f"{level}L AS level",
            "parent AS place",
            "digest",
            parent_width,
        )
        levels.append(materialize(parents.selectExpr(*columns)))
    return levels


def _tree_height(width: int) -> int:
    """Return the number of levels above a level of ``width`` nodes."""
    return 0 if width <= 1 else 1 + _tree_height(-(-width // FAN_OUT))


def _count_trees(manifest: Manifest) -> int:
    return manifest.nodes.filter(f"tree = {_TOP_TREE_ID} AND level = 0").count()


def _with_part_id(leaves: DataFrame, part_leaves: int) -> DataFrame:
    return leaves.selectExpr("*", f"(position - 1) DIV {part_leaves} AS part")
