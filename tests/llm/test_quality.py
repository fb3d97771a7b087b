"""Test quality rules against reference counts and direct compression. Junk texts are synthetic."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from hearthline.llm import queries, queries_sql
from hearthline.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_bands,
    evaluate_quality,
)
from hearthline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_records,
    generate_text,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_records

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_base64_text(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def generate_listing_text(n_words):
    return " ".join(
        f"special-offer-of-the-week-number-{number}" for number in range(n_words)
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    tokens = ["a", "b", "é", "|", " ", " ", "\n", "\r\n", "\t"]
    rows = [(i, "".join(rng.choices(tokens, k=i))) for i in range(120)] + EDGE_CASE_ROWS
    result_df = evaluate_quality(
        make_documents_df(spark, rows, "N_WORDS", "kept", "fields", "ratio")
    )
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert collect_records(result_df, "doc_id", *COUNT_COLUMNS) == sort_records(
        expected
    )


def test_low_quality_texts_get_expected_rejection_reason(spark):
    cases = [
        (generate_text(1, 50), None),
        (generate_text(2, 3_000), None),
        (generate_text(3, 49), "too_short"),
        (None, "too_short"),
        ("buy it now " * 40, "repeated_words"),
        (generate_listing_text(200), "repetitive"),
        (generate_base64_text(200), "incompressible"),
        (f"{generate_listing_text(100)} {generate_base64_text(250)}", "odd_chunks"),
    ]
    result_df = evaluate_quality(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    actual = collect_records(result_df, "doc_id", "reason", "kept", "ratio")
    assert [row[1:3] for row in actual] == [
        (reason, reason is None) for _, reason in cases
    ]
    data = cases[1][0].encode()
    compressed_size = len(
        zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
    )
    assert (actual[1][3], actual[3][3]) == (
        pytest.approx(compressed_size / len(data)),
        None,
    )


def test_verdicts_match_direct_compression(spark, small):
    docs_df = read_table(spark, small, "documents")
    rules = fit_bands(docs_df, read_table(spark, small, "labels"))
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress

    def compare_to_band(data):
        low, high = rules.limits(len(data))
        return int(len(compress(data)) > high * len(data)) - (
            len(compress(data)) < low * len(data)
        )

    columns = ("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks", "kept")
    for text, *actual in collect_records(
        evaluate_quality(docs_df, rules), "text", *columns
    ):
        data, (n_words, *_, n_repeats) = text.encode(), reference_counts(text)
        chunk_ends = range(1024, len(data) + 1024, 1024) if len(data) >= 1024 else ()
        comparisons = [compare_to_band(data[:end][-1024:]) for end in chunk_ends]
        within_bands = compare_to_band(data) == 0 and sum(
            map(abs, comparisons)
        ) <= 0.3 * len(comparisons)
        should_keep = n_words >= 50 and 2 * n_repeats <= n_words and within_bands
        assert actual == [
            len(comparisons),
            comparisons.count(-1),
            comparisons.count(1),
            should_keep,
        ]


def test_symbol_heavy_text_within_bands_is_flagged_but_kept(spark):
    result_df = evaluate_quality(
        make_documents_df(spark, [(1, generate_text(1, 100).replace(" ", " # ", 15))])
    )
    assert collect_records(result_df, "symbol_heavy", "kept") == [(True, True)]


def test_limits_decrease_with_text_length():
    (low_short, high_short), (low_long, high_long) = map(
        QualityRules().limits, (300, 30_000)
    )
    assert low_long < low_short and high_long < high_short


def test_drop_low_quality_preserves_schema(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, "kept", "row", "a.b")
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_records(filtered_df, "doc_id") == [
        (None,),
        (-3,),
        (905,),
        (905,),
        (905,),
    ]
    assert drop_low_quality(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_and_keeps_high_quality_documents(spark, small):
    result_df = queries.compression_quality(spark, small)
    counts_df = result_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert_same_rows(counts_df, run_duckdb_query(small, queries_sql.WORD_COUNTS_SQL))
    high_quality_df = result_df.join(
        read_table(spark, small, "labels").filter("quality = 1"), "doc_id"
    )
    assert high_quality_df.filter("NOT base_failed AND NOT kept").isEmpty()


def test_drops_held_out_low_quality_texts_and_keeps_long_clean_texts(spark, medium):
    docs_df, labels_df = (
        read_table(spark, medium, name) for name in ("documents", "labels")
    )
    rows = []
    for fold in (0, 1):
        evaluated_df = evaluate_quality(
            docs_df, fit_bands(docs_df, labels_df.filter(f"doc_id % 2 != {fold}"))
        )
        held_out_df = evaluated_df.filter(
            f"doc_id % 2 = {fold} AND NOT base_failed"
        ).join(labels_df, "doc_id")
        rows += collect_records(held_out_df, "quality", "n_chunks", "kept")

    def retention_rate(label, min_chunks=0):
        verdicts = [
            kept for quality, n, kept in rows if quality == label and n >= min_chunks
        ]
        return sum(verdicts) / len(verdicts)

    assert retention_rate(0) < 0.25 and retention_rate(0, min_chunks=4) == 0
    assert retention_rate(1) > 0.99 and retention_rate(1, min_chunks=4) > 0.99
    pipeline_df = corpus_pipeline.filter_by_quality(spark, docs_df, medium)
    query_df = queries.compression_quality(spark, medium)
    assert collect_records(pipeline_df, "doc_id") == collect_records(
        query_df.filter("kept"), "doc_id"
    )


def test_fit_bands_adapts_to_corpus_and_ignores_duplicates(spark):
    docs_df = make_documents_df(
        spark,
        [(i, generate_text(i, 200)) for i in range(60)]
        + [(-1, generate_text(1, 20_000))],
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "1 AS quality")
    rules = fit_bands(docs_df, labels_df)
    assert rules.limits(1_700)[0] > QualityRules().limits(1_700)[0]
    assert drop_low_quality(docs_df, rules).count() == 61
    assert (
        fit_bands(
            make_documents_df(spark, enumerate([generate_text(1)] * 40)), labels_df
        )
        == QualityRules()
    )
    assert (
        fit_bands(docs_df, labels_df.filter("doc_id < 19"))
        == fit_bands(docs_df.limit(0), labels_df)
        != rules
    )


def test_fit_bands_uses_all_clean_texts_regardless_of_label_count(spark):
    texts = [generate_text(i, 100 + 2 * i) for i in range(200)]
    labels_df = spark.range(400_000).selectExpr("id AS doc_id", "1 AS quality")
    rules = fit_bands(make_documents_df(spark, enumerate(texts)), labels_df)

    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    sizes, compressed_sizes = np.array(
        [(len(t.encode()), len(compress(t.encode()))) for t in texts]
    ).T
    log_sizes = np.log2(sizes)
    ratios = compressed_sizes / sizes
    bins = np.floor(2 * log_sizes)
    bin_masks = [mask for mask in bins == np.unique(bins)[:, None] if mask.sum() >= 20]
    centres, means = (
        [values[mask].mean() for mask in bin_masks] for values in (log_sizes, ratios)
    )
    residuals = ratios - np.interp(log_sizes, centres, means)
    assert len(bin_masks) > 2 and rules != QualityRules()
    for mask, centre, mean in zip(bin_masks, centres, means):
        length = round(2**centre)
        adjusted_std = residuals[mask].std() * (1 + 10 / mask.sum())
        lower_bound = max(mean - 2.5 * adjusted_std, QualityRules().limits(length)[0])
        assert rules.limits(length)[0] == pytest.approx(lower_bound)
