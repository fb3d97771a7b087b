"""Test Merkle manifests and inclusion proofs against an in-memory reference implementation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, sha2

from hearthline.llm import manifest
from hearthline.operators.distribution import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.llm.merkle import digest, reference_proofs
from tests.support import collect_records

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"

# Cover a skewed source, sources that exactly fill a tree level or overflow it by one, and enough
# sources to need two levels above the subroots.
SOURCE_SIZES = {
    "hot": 600,
    "full": 256,
    "over": 257,
    "run": 16,
    "seventeen": 17,
    None: 3,
    "": 2,
}
SOURCE_SIZES |= dict.fromkeys(["\uffff", "😀", "é", "Z", *"abcdefgh"], 1)
ROWS = [
    (7 * i - 40, source, "en", 5, f"Text {i}")
    for source, size in SOURCE_SIZES.items()
    for i in range(size)
]


def assert_proofs_match(proofs_df, expected):
    actual = [
        (row.entry.doc_id, row.leaf, row.subroot, row.root, *map(tuple, row.proof))
        for row in proofs_df.collect()
    ]
    assert Counter(actual) == Counter(
        (row[0], *hashes, *proof) for row, *hashes, proof in expected
    )


@pytest.fixture(scope="module")
def built(spark):
    return manifest.build_manifest(
        create_small_df(spark, ROWS[::-1], DOCS_SCHEMA).repartition(5)
    )


@pytest.mark.parametrize("part_leaves", [37, manifest.LEAVES_PER_PART])
def test_proofs_match_reference_for_any_partition_size(built, part_leaves):
    expected = reference_proofs(ROWS)
    assert built.root() == expected[0][3]
    assert_proofs_match(manifest.build_proofs(built, part_leaves=part_leaves), expected)


def test_saved_manifest_proves_selected_rows_without_dataset(spark, built, tmp_path):
    built.save(str(tmp_path))
    loaded = manifest.Manifest.load(spark, str(tmp_path))
    proofs_df = manifest.build_proofs(
        loaded, loaded.leaves.filter("entry.doc_id % 9 = 0"), 100
    )
    assert_proofs_match(
        proofs_df, [proof for proof in reference_proofs(ROWS) if proof[0][0] % 9 == 0]
    )


def test_multiproof_contains_only_non_derivable_siblings(built):
    selected_proofs = [
        proof for proof in reference_proofs(ROWS) if proof[0][0] in (2, 9, 1962)
    ]
    siblings, derivable = set(), set()
    for _, node, _, _, proof in selected_proofs:
        for left, right in proof:
            sibling_hashes = left + right
            siblings |= {
                sibling_hashes[start : start + 64]
                for start in range(0, len(sibling_hashes), 64)
            }
            derivable.add(node)
            node = digest(left, node, right)
    multiproofs_df = manifest.build_multiproofs(
        built, built.leaves.filter("entry.doc_id IN (2, 9, 1962)")
    )
    assert [node for (node,) in collect_records(multiproofs_df, "digest")] == sorted(
        siblings - derivable
    )
    assert manifest.build_multiproofs(built, built.leaves).isEmpty()


def test_proof_verifies_original_leaf_and_rejects_forged_leaf(built):
    proofs_df = manifest.build_proofs(built)
    original_verifies = manifest.compute_root_from_proof(
        col("leaf"), col("proof")
    ) == col("root")
    forged_verifies = manifest.compute_root_from_proof(
        sha2("leaf", 256), col("proof")
    ) == col("root")
    assert collect_records(
        proofs_df.select(original_verifies, forged_verifies).distinct()
    ) == [(True, False)]


def test_audit_reports_mismatches_and_verifies_manifest_against_root(spark):
    rows = [(i, "web", "en", 1, str(i)) for i in [None, 1, 2, 3, 4, 4, *range(5, 40)]]
    original_manifest = manifest.build_manifest(
        create_small_df(spark, rows, DOCS_SCHEMA)
    )
    # Deliberately corrupt the data: edit 2, delete 3, drop one duplicate of 4 and insert 99.
    tampered_rows = [
        *rows[:2],
        (2, "web", "en", 1, "?"),
        *rows[5:],
        (99, None, None, None, None),
    ]
    audit_df = manifest.audit_dataset(
        original_manifest,
        create_small_df(spark, tampered_rows, DOCS_SCHEMA),
        original_manifest.root(),
    )
    expected_mismatches = [
        (2, "changed"),
        (3, "missing"),
        (4, "changed"),
        (99, "unknown"),
    ]
    assert [
        row for row in collect_records(audit_df) if row[1] != "verified"
    ] == expected_mismatches
    wrong_root_df = manifest.audit_dataset(
        original_manifest,
        create_small_df(spark, rows, DOCS_SCHEMA),
        digest("another root"),
    )
    assert {status for _, status in collect_records(wrong_root_df)} == {"changed"}


@pytest.mark.parametrize("hidden", ["id = 7", "id >= 30"], ids=["a row", "a source"])
def test_audit_detects_rows_removed_from_both_dataset_and_leaves(spark, hidden):
    rows = [(i, "web" if i < 30 else "books", "en", 1, str(i)) for i in range(35)]
    original_manifest = manifest.build_manifest(
        docs_df := create_small_df(spark, rows, DOCS_SCHEMA)
    )
    # Deliberate forgery: store the removed leaves as nodes so all remaining proofs still verify.
    forged_nodes_df = original_manifest.leaves.filter(hidden).selectExpr(
        "tree", "0L", "place", "leaf"
    )
    forged_manifest = manifest.Manifest(
        original_manifest.leaves.filter(f"NOT {hidden}"),
        original_manifest.nodes.union(forged_nodes_df),
    )
    audit_df = manifest.audit_dataset(
        forged_manifest, docs_df.filter(f"NOT doc_{hidden}"), original_manifest.root()
    )
    assert {status for _, status in collect_records(audit_df)} == {"changed"}


def test_proofs_match_reference_for_edge_case_rows(spark):
    rows = [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [(None,) * 5, *[(1, "odd", "en", 0, "")] * 40]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, DOCS_SCHEMA),
        "leaf",
        "entry",
        "position",
        "tree",
        "id",
    )
    assert_proofs_match(
        manifest.build_proofs(manifest.build_manifest(docs_df)), reference_proofs(rows)
    )


def test_single_row_root_equals_leaf_hash(spark):
    single_row_manifest = manifest.build_manifest(
        create_small_df(spark, ROWS[:1], DOCS_SCHEMA)
    )
    (row,) = manifest.build_proofs(single_row_manifest).collect()
    assert (
        row.leaf == row.subroot == row.root == single_row_manifest.root()
        and row.proof == []
    )


def test_empty_table_has_no_root_or_proofs(spark):
    empty_manifest = manifest.build_manifest(create_small_df(spark, [], DOCS_SCHEMA))
    assert (
        empty_manifest.root() is None
        and manifest.build_proofs(empty_manifest).isEmpty()
    )
