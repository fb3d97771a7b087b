"""Test latent retrieval against dense linear algebra and brute-force search on synthetic items."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import decontamination, latent, queries
from hearthline.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    lcs_length,
)
from hearthline.llm.words import Words
from hearthline.operators import distribution
from hearthline.operators.distribution import create_small_df
from hearthline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_records

ITEMS_SCHEMA = "item_id long, text string, answer string"
QUESTIONS = [
    generate_text(5_000 + i, size) for i, size in enumerate([40, 40, 12, 300, 25])
]
BENCHMARK = [
    (i, text, "forty two" if i == 1 else None) for i, text in enumerate(QUESTIONS)
]
BENCHMARK += [BENCHMARK[0], (8, None, None), (9, "?!", "x"), (None, QUESTIONS[4], None)]

CONTAMINATION_CASES = {
    0: (QUESTIONS[0], [0]),
    1: (QUESTIONS[0].upper().replace(" ", "\u2014\n"), [0]),
    2: (replace_random_words(QUESTIONS[0], 1, 6), [0]),
    3: (replace_random_words(QUESTIONS[1], 2, 13) + "? Forty-two.", [1]),
    4: (replace_random_words(QUESTIONS[1], 2, 13) + "? Who knows.", []),
    5: (" ".join(sorted(QUESTIONS[1].split())) + " forty two", []),
    6: (f"{QUESTIONS[2]} {generate_text(6, 80_000)} {QUESTIONS[3]}", [2, 3]),
    7: (QUESTIONS[4], [None, 4]),
}
ROWS = [
    (i, f"{generate_text(i, 7 * i)} {text} {generate_text(-i - 9, i)}")
    for i, (text, _) in CONTAMINATION_CASES.items()
]
ROWS += [(i, generate_text(i, 200)) for i in range(10, 200)] + EDGE_CASE_ROWS


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAé漢1 .\n\u00a0\u2014", max_size=40).map(lambda t: t * 2), max_size=5
    )
)
def test_words_map_one_to_one_to_hashes(texts):
    words = Words.of_strings(texts)
    expected_words = [re.findall(r"\w+", text.lower()) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected_words]
    pairs = set(zip(sum(expected_words, []), words.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=80)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1
                if pattern_word == text_word
                else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(pattern, text) == row[-1]


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [generate_text(i, 100) for i in range(100)]
    params = latent.LatentParams(dimensions=12, columns=300, passes=4)
    texts_df = make_documents_df(spark, enumerate(texts)).select("text")
    words = Words.of_strings(texts)
    vocabulary = latent.fit_vocabulary(texts_df, params)
    basis = latent.compute_singular_vectors(texts_df, vocabulary, params)

    passages = vocabulary.tf_idf(
        latent.hash_terms(words), latent.split_evenly(words.counts, 32)[1]
    )
    matrix = np.zeros(passages.shape)
    np.add.at(matrix, (passages.rows, passages.columns), passages.values)
    assert passages @ basis == pytest.approx(matrix @ basis, abs=1e-4)
    exact_energy = (
        np.linalg.svd(latent.normalize_rows(matrix), compute_uv=False)[:12] ** 2
    ).sum()
    assert ((matrix @ basis) ** 2).sum() > 0.95 * exact_energy


@pytest.mark.parametrize(
    "broadcast_bytes", [2 << 20, 2_000], ids=["broadcast", "joined"]
)
def test_detects_copies_and_paraphrases_with_answers(spark, broadcast_bytes):
    docs_df = make_documents_df(spark, ROWS, "leaks")
    rules = LeakRules(broadcast_bytes=broadcast_bytes)
    actual = find_leaks(docs_df, create_small_df(spark, BENCHMARK, ITEMS_SCHEMA), rules)
    actual = actual.select("doc_id", "leaks.item_id", "contaminated").collect()
    assert len(actual) == len(ROWS)
    for doc_id, item_ids, contaminated in actual:
        assert (doc_id, item_ids) == (
            doc_id,
            CONTAMINATION_CASES.get(doc_id, ("", []))[1],
        )
        assert contaminated == bool(item_ids)


def test_join_strategy_matches_broadcast_and_handles_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(distribution, "SMALL_BYTES", 0)
    monkeypatch.setattr(distribution, "HOT_KEY_ROWS", 10)
    clean_rows = [(i, generate_text(i % 2 and i)) for i in range(100, 160)] + [
        (160, None)
    ] * 20
    docs_df = make_documents_df(
        spark,
        [ROWS[0]] * 40 + [ROWS[7]] + clean_rows,
        "row",
        "digest",
        "leaks",
        "_salt",
    )
    benchmark_df = create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    monkeypatch.setattr(decontamination, "_BYTES_PER_GROUP", 200)
    rule_sets = LeakRules(broadcast_bytes=2_000), LeakRules()
    clean_df = drop_contaminated(docs_df, benchmark_df, rule_sets[0])
    assert (collect_records(clean_df, "doc_id", "text"), clean_df.dtypes) == (
        clean_rows,
        docs_df.dtypes,
    )
    joined_df, broadcast_df = (
        find_leaks(make_documents_df(spark, ROWS[:6]), benchmark_df, rules)
        for rules in rule_sets
    )
    assert collect_records(joined_df) == collect_records(broadcast_df)


def test_candidates_come_only_from_cosine_search(spark):
    benchmark_df = create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    no_match_rules = LeakRules(min_cosine=1.01)
    assert (
        drop_contaminated(
            make_documents_df(spark, ROWS[:4]), benchmark_df, no_match_rules
        ).count()
        == 4
    )


def test_full_recall_for_copies_of_varying_length_in_large_benchmark(spark):
    lengths = [8, 12, 16, 20, 24, 32, 48, 64, 100]
    items = [
        (i, generate_text(10_000 + i, lengths[i % len(lengths)]), None)
        for i in range(3_600)
    ]
    texts = [
        f"{generate_text(i, 20 + i % 37)} {items[i][1]} {generate_text(-i - 1_000, 60)}"
        for i in range(900)
    ]
    actual = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, items, ITEMS_SCHEMA),
    )
    actual = collect_records(
        actual.selectExpr("doc_id", "array_contains(leaks.item_id, doc_id) AS hit")
    )
    recall = np.reshape([hit for _, hit in actual], (-1, len(lengths))).mean(axis=0)
    assert recall.min() == 1, dict(zip(lengths, recall))


def test_detects_very_short_items_at_any_offset(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n)), None) for n in range(1, 13)]
    templates = [
        f"{generate_text(offset, offset)} {{}} {generate_text(9, offset % 2 * 9)}"
        for offset in range(6)
    ]
    rows = [
        (n, template.format(text)) for n, text, _ in items for template in templates
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows), create_small_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_records(leaks_df.select("doc_id", "leaks.item_id")) == [
        (n, [n]) for n, _ in rows
    ]


def test_recalls_all_copies_and_most_paraphrases_of_many_short_items(spark):
    """Every injected text meets the LCS threshold, so brute-force search would find them all."""
    items = [(i, generate_text(10_000 + i, 15 + i % 6), None) for i in range(8_500)]
    variants = [replace_random_words(items[i][1], i, i % 4) for i in range(600)]
    for variant, (_, item, _) in zip(variants, items):
        assert lcs_length(item.split(), variant.split()) >= 0.75 * len(item.split())
    texts = [
        f"{generate_text(i, 20 + i % 37)} {variant} {generate_text(-i - 700)}"
        for i, variant in enumerate(variants)
    ]
    actual = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, items, ITEMS_SCHEMA),
    )
    actual = collect_records(actual.select("doc_id", "leaks.item_id"))
    assert all(leaks in ([], [doc_id]) for doc_id, leaks in actual)
    recall = np.reshape([len(leaks) for _, leaks in actual], (-1, 4)).mean(axis=0)
    assert recall[0] == 1 and recall.min() >= 0.95, recall


def test_detects_item_in_text_without_spaces(spark):
    item = "哪一条河流经三个国家的首都"
    texts = [
        None,
        f"老师问{item}但是没有人回答",
        "老师问哪一座山最高但是没有人回答",
        f"x{item}",
    ]
    benchmark_df = create_small_df(spark, [(7, item, None)], ITEMS_SCHEMA)
    leaks_df = find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df)
    assert collect_records(leaks_df.select("doc_id", "leaks.item_id")) == [
        *enumerate([[], [7], [], [7]])
    ]


def test_long_verbatim_excerpt_is_a_leak_even_without_answer(spark):
    items = [(0, generate_text(6_000, 59), None), (1, generate_text(6_001, 300), None)]
    short_item_words, long_item_words = (text.split() for _, text, _ in items)
    excerpts = [
        short_item_words[:44],
        long_item_words[100:113],
        long_item_words[100:112],
    ]
    texts = [
        f"{generate_text(i)} before {' '.join(excerpt)} after {generate_text(9)}"
        for i, excerpt in enumerate(excerpts)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, items, ITEMS_SCHEMA),
    )
    assert collect_records(leaks_df.select("doc_id", "leaks.item_id")) == [
        (0, [0]),
        (1, [1]),
        (2, []),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, "leaks")
    benchmark_df = create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df.limit(0))
    assert (clean_df.count(), clean_df.dtypes) == (len(EDGE_CASE_ROWS), docs_df.dtypes)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
    assert drop_contaminated(docs_df.filter("text IS NULL"), benchmark_df).count() == 2


def test_benchmark_leaks_query_finds_all_substring_matches(spark, small):
    texts = dict(
        collect_records(read_table(spark, small, "documents"), "doc_id", "text")
    )
    items = collect_records(read_table(spark, small, "benchmark"))
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item_text in items
        if item_text in text
    }
    rows = queries.benchmark_leaks(spark, small).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.1 * len(exact_matches)
    )
