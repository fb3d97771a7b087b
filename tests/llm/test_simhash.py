"""Test SimHash grouping and the pigeonhole search against brute-force pairwise comparison."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from hearthline.llm import pigeonhole, queries
from hearthline.llm.components import EDGE_SCHEMA, find_connected_components
from hearthline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from hearthline.operators.distribution import create_small_df
from hearthline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    sort_records,
    generate_text,
)
from tests.support import collect_records


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in product(values, values)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(
        fingerprints, find_near_pairs(set(fingerprints), 3)
    )
    group_ids = {}
    for doc_id, fingerprint in sorted(
        (i, v) for (i, _), v in zip(rows, fingerprints) if i is not None
    ):
        group_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, group_ids.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def make_clustered_fingerprints():
    """Generate fingerprints by random bit-flip walks; half start with the same upper 32 bits."""
    rng, fingerprints = random.Random(2), set()
    for cluster in range(12):
        fingerprint = rng.getrandbits(32 if cluster % 2 else 64)
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints | set(range(100)))


ROWS = [
    *(
        (i, replace_random_words(generate_text(i % 4, 400), i, i % 5))
        for i in range(40)
    ),
    *(
        (50, "Two WORDS"),
        (51, "two\n\nwords "),
        (52, "ÄB"),
        (53, "äb"),
        (None, generate_text(1, 400)),
    ),
    *EDGE_CASE_ROWS,
]


def test_groups_match_brute_force(spark):
    actual = collect_records(
        near_duplicate_groups(make_documents_df(spark, ROWS, "fingerprint", "root"))
    )
    assert sort_records(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == sort_records(reference_groups(ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(spark, ROWS, "id", "HASH", "row_hash", "first")
    deduplicated_df = drop_near_duplicates(docs_df)
    group_ids = [
        (group_id,)
        for group_id in {group_id for _, _, group_id in reference_groups(ROWS)}
    ]
    # Two unrelated texts share the id 905.
    assert collect_records(deduplicated_df, "doc_id") == sort_records(
        [*group_ids, (905,)]
    )
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_deduplication_shuffles_texts_once(spark, tiny, capsys):
    deduplicated_df = drop_near_duplicates(
        read_table(spark, tiny, "documents").hint("merge")
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(("distance", "n_partitions"), [(3, 4), (3, 2), (5, 3), (0, 1)])
def test_partitioning_and_tiling_preserve_connected_components(
    spark, monkeypatch, distance, n_partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: n_partitions)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_records(
        pigeonhole.find_hamming_edges(fingerprints_df, distance, tile=9)
    )
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_distributed_passes_find_connected_components(spark):
    chain = random.Random(3).sample(range(-40, 40), 80)
    edges = [sorted(edge, reverse=True) for edge in zip(chain[:60], chain[1:60])]
    edges += [(100 + leaf, 99) for leaf in range(50)] * 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_records(
            find_connected_components(
                create_small_df(spark, edges, EDGE_SCHEMA), task_edges=0
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_threshold_allocation_has_minimum_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(4).random((3, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query, query_thresholds in enumerate(thresholds.T):
        min_cost = min(
            costs[range(3), allocation, query].sum() for allocation in allocations
        )
        assert costs[range(3), query_thresholds + 1, query].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_partition_and_partition_count_decreases_with_corpus_size():
    same_class = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4)
    groups = pigeonhole.group_correlated_bits(-0.8 * same_class, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]
    assert [pigeonhole.partition_count(10**power, 3) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


def test_query_matches_brute_force(spark, tiny):
    rows = collect_records(read_table(spark, tiny, "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(rows)
    ]
    assert collect_records(queries.simhash_groups(spark, tiny)) == expected


def test_duplicate_rows_are_dropped_before_single_text_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            session, [(1, generate_text(1))] * 50 + [(2, generate_text(2))]
        )
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    # Expect one exchange per join side. Plans are printed in reverse execution order.
    assert plan.count("Exchange") == 2 and plan.index("Exchange") < plan.index(
        "partial_first"
    )
    assert collect_records(deduplicated_df) == [
        (1, generate_text(1)),
        (2, generate_text(2)),
    ]
