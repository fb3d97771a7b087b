"""Test repeated substring removal against a reference that tracks all previously seen substrings."""

import hashlib
import os
import random
import re
from collections import Counter
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from hearthline.llm import queries
from hearthline.llm.batches import Texts
from hearthline.llm.repeats import remove_repeats
from hearthline.llm.suffixes import (
    find_anchored_runs,
    longest_previous_factors,
    previous_smaller_indices,
)
from hearthline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    sort_records,
    generate_text,
)
from tests.support import collect_records


def reference_remove_repeats(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = (
            len(data),
            spans,
            bytes(b for b, removed in zip(data, removal_mask) if not removed),
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in rows]


def assert_matches_reference(spark, rows, length, **options):
    docs_df = make_documents_df(spark, rows, "data", "place", "start")
    assert collect_records(remove_repeats(docs_df, length, **options)) == sort_records(
        reference_remove_repeats(rows, length)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=70))
def test_previous_smaller_indices_match_brute_force(values):
    expected = [
        max([-1, *(j for j in range(i) if values[j] < v)]) for i, v in enumerate(values)
    ]
    assert previous_smaller_indices(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60))
def test_longest_previous_factors_match_brute_force(data):
    prefixes = sliding_window_view(np.array(data, np.uint8), 6).copy()
    rows = prefixes.tolist()
    expected = [
        max(
            [
                0,
                *(
                    len(os.path.commonprefix([row, earlier_row]))
                    for earlier_row in rows[:i]
                ),
            ]
        )
        for i, row in enumerate(rows)
    ]
    assert longest_previous_factors(prefixes, np.arange(len(rows))).tolist() == expected


_REPEATED_TEXT_STRATEGY = st.lists(
    st.builds(mul, st.text("abc", max_size=9), st.integers(1, 40))
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(_REPEATED_TEXT_STRATEGY.map("".join), max_size=3),
    st.sampled_from([8, 20, 50, 100]),
)
def test_runs_cover_all_suffixes_and_matching_suffixes_share_anchor(texts, length):
    runs = list(
        zip(*find_anchored_runs(Texts.of(pa.array(texts, pa.string())), length, 128))
    )
    suffixes = [
        (text_index, start + i, anchor)
        for text_index, start, size, anchor in runs
        for i in range(size)
    ]
    assert [suffix[:2] for suffix in suffixes] == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]
    anchor_by_prefix = {}
    run_counts = Counter(anchor for *_, anchor in runs)
    for text_index, start, anchor in suffixes:
        if (prefix := texts[text_index][start : start + length]) in anchor_by_prefix:
            assert anchor_by_prefix[prefix] == anchor and run_counts[anchor] > 1
        anchor_by_prefix[prefix] = anchor


@pytest.mark.parametrize(
    "bucket_runs", [2_000, 3], ids=["whole buckets", "split buckets"]
)
def test_removes_repeats_and_keeps_first_occurrence(spark, bucket_runs):
    passage = generate_text(0, 60)
    min_length_text = "".join(random.Random(1).choices("xyzw", k=100))
    rows = [
        (80 - i, f"{generate_text(i, 20 + i)} {passage} {generate_text(-i - 99, i)}")
        for i in range(1, 30)
    ]
    rows += [
        (100 + i, replace_random_words(generate_text(500, 200), i, i % 3))
        for i in range(9)
    ]
    rows += [(200, "a" * 700), (201, "é漢" * 90), (202, "a" * 99), (203, "loop " * 22)]
    rows += [
        (300, min_length_text[:50]),
        (301, min_length_text[50:]),
        (302, min_length_text),
        (303, min_length_text),
        (304, min_length_text[:99]),
    ]
    assert_matches_reference(spark, rows + EDGE_CASE_ROWS, 100, bucket_runs=bucket_runs)


def test_texts_with_null_ids_stay_distinct_despite_32_bit_hash_collisions(spark):
    texts_df = spark.range(300_000).selectExpr(
        "repeat(sha2(string(id), 256), 2 + id % 3) AS text"
    )
    hash_counts_df = texts_df.selectExpr(
        "text", "count(*) OVER (PARTITION BY hash(binary(text))) AS n"
    )
    rows = [(None, row.text) for row in hash_counts_df.filter("n > 1").collect()]
    assert len(rows) > 4
    assert_matches_reference(spark, rows, 100)


def test_removes_short_repeats_with_small_alphabet(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("ab\0", k=rng.randrange(200)))) for i in range(40)]
    assert_matches_reference(spark, rows + rows[:5], 9, bucket_runs=2)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_handles_empty_input(spark, rows):
    assert_matches_reference(spark, rows, 100)


def test_query_matches_reference(spark, tiny):
    rows = collect_records(read_table(spark, tiny, "documents"), "doc_id", "text")
    assert collect_records(queries.repeat_removal(spark, tiny)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(rows, 100)
    ]
