"""Test the toxicity model's gradients and held-out accuracy. The toxic words are synthetic."""

import random
import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from hearthline.llm import gru, queries, toxicity
from hearthline.llm.toxicity import ToxicityParams, fit_toxicity, score_toxicity
from hearthline.llm.words import Words
from hearthline.operators.distribution import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas, collect_records

LABELS_SCHEMA = "doc_id long, toxic int"
FAST_PARAMS = ToxicityParams(steps=80, bucket_bits=16)


def generate_toxic_text(seed, suffixes=("ak", "ull", "ish", "o")):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(2):
        words.insert(rng.randrange(61), "zgrubb" + rng.choice(suffixes))
    return " ".join(words)


def make_training_tables(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i, 60))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (900, 0),
    ]
    docs_df = make_documents_df(
        spark, rows + rows[:3] + EDGE_CASE_ROWS, "toxic", "order", "size"
    )
    return docs_df, with_conflicting_columns(
        create_small_df(spark, labels, LABELS_SCHEMA), "text"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_training_tables(spark), FAST_PARAMS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    grads, d_inputs = gru.ForwardPass(weights, inputs, training=True).backward(d_logits)
    for values, grad in [
        (inputs, d_inputs),
        *((weights[name], grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(gru.ForwardPass(weights, inputs).logits @ d_logits)
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_score_matches_max_window_probability_of_reference_gru(spark, model):
    weights = model.weights
    hidden_size = FAST_PARAMS.hidden_size

    def iter_hidden_states(inputs, direction):
        state = np.zeros(hidden_size)
        for vector in inputs:
            input_proj = (
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0]
            )
            hidden_proj = weights["recurrent"][direction] @ state
            update, reset = np.split(
                1 / (1 + np.exp(-(input_proj + hidden_proj)[:-hidden_size])), 2
            )
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * hidden_proj[-hidden_size:]
            )
            yield (state := update * state + (1 - update) * candidate)

    def score_window(window):
        states = np.hstack(
            [
                list(iter_hidden_states(window, 0)),
                list(iter_hidden_states(window[::-1], 1))[::-1],
            ]
        )
        attention = np.exp(states @ weights["attention"])
        pooled = attention @ states / attention.sum()
        return 1 / (
            1 + np.exp(-(weights["output"] @ pooled + weights["output_bias"][0]))
        )

    def reference_score(text):
        words = Words.of_strings([text])
        features = toxicity._Features(
            words, np.arange(len(words.hashes)), FAST_PARAMS.bucket_bits
        )
        vectors = np.pad(model.embed(features), ((0, 32), (0, 0)))
        last_start = max(len(words.hashes) - 32, 0)
        return max(
            score_window(vectors[start : start + 32])
            for start in [*range(0, last_start, 24), last_start]
        )

    texts = [
        *(generate_text(n, n) for n in (1, 31, 32, 33, 57, 200)),
        generate_toxic_text(1),
        f"{generate_text(2)} zgrub",
    ]
    actual = collect_records(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(
        [*map(reference_score, texts)], abs=1e-4
    )


def test_query_ignores_held_out_labels(spark, tiny, tmp_path):
    labels = pd.read_parquet(f"{tiny}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.loc[is_held_out, "toxic"] = 1 - labels.toxic
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{tiny}/documents.parquet", tmp_path)
    original_df, flipped_df = (
        queries.toxicity_scores(spark, str(data_dir)) for data_dir in (tiny, tmp_path)
    )
    assert collect_records(original_df) == collect_records(flipped_df)


def test_character_ngrams_detect_unseen_spellings(spark, model):
    texts = [
        generate_toxic_text(i, ["EST", "ers"]) if i % 2 else generate_text(i, 60)
        for i in range(1000, 1040)
    ]
    scores = collect_records(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.7 for _, score in scores] == [i % 2 == 1 for i in range(40)]


def test_detects_toxicity_anywhere_in_long_text(spark, model):
    words = generate_text(5, 5_000).split()
    texts = [
        " ".join([*words[:pos], "zgrubbak zgrubbo", *words[pos:]])
        for pos in (0, 2_503, 5_000)
    ]
    docs_df = make_documents_df(spark, enumerate([*texts, " ".join(words)]))
    scores = collect_records(score_toxicity(docs_df, model), "doc_id", "score")
    assert [score >= 0.7 for _, score in scores] == [True, True, True, False]


def test_scores_edge_case_rows(spark, model):
    scores = collect_records(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS, "score"), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.7 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (900, 901, 902)}) == 1
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = fit_toxicity(
        *(df.repartition(3) for df in make_training_tables(spark)), FAST_PARAMS
    )
    assert np.array_equal(retrained_model.gram_vectors, model.gram_vectors)


def test_training_without_labels_gives_neutral_scores(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    untrained_model = fit_toxicity(
        docs_df, create_small_df(spark, [], LABELS_SCHEMA), FAST_PARAMS
    )
    assert collect_records(score_toxicity(docs_df, untrained_model), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_query_is_accurate_on_held_out_documents(spark, medium):
    result = to_pandas(queries.toxicity_scores(spark, medium))
    assert len(result) == 10_000 and result.score.between(0, 1).all()
    held_out = result[result.held_out].merge(
        pd.read_parquet(f"{medium}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.85
