"""Toxicity scoring with a bidirectional GRU and attention over word and character embeddings.

Each text is split into overlapping windows and takes the maximum window score, so one abusive
sentence is not diluted by a long clean text. Labels are per document, so training uses the same
max pooling and learns from each document's highest-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from hearthline.llm import gru
from hearthline.llm.batches import (
    Texts,
    sizes_to_offsets,
    expand_runs,
    broadcast_model,
    make_text_udf,
)
from hearthline.llm.words import Words, hash_to_bucket, read_packed_bytes
from hearthline.session import materialize

_FOLDS = 5
_GRAM_BYTES = 4
_STEM_BYTES = range(4, 9)
_WINDOW_BATCH_SIZE = 384


@dataclass(frozen=True)
class ToxicityParams:
    """Model and training hyperparameters, and size limits for the training sample.

    Up to ``max_documents`` labelled documents per class are sampled by hash, and the shortest are
    kept, up to ``max_bytes``. Short texts make it easier to attribute a label to specific words.
    """

    max_documents: int = 4000
    max_bytes: int = 4 << 20
    window_words: int = 32
    stride_words: int = 24
    bucket_bits: int = 18
    embedding_size: int = 8
    hidden_size: int = 8
    steps: int = 200
    batch_toxic: int = 12
    batch_clean: int = 36
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.stride_words <= self.window_words:
            raise ValueError("stride_words must lie between 1 and window_words")


class _Windows:
    """Overlapping sliding windows over a batch of texts, with words dictionary-encoded as ids."""

    def __init__(self, words: Words, params: ToxicityParams):
        self.words = words
        self._width = params.window_words
        encoded = pc.dictionary_encode(pa.array(words.hashes))
        self.n_distinct = len(encoded.dictionary)
        self._numbers = np.append(encoded.indices.to_numpy(), self.n_distinct)
        # Position of one occurrence of each distinct word.
        self.places = np.empty(self.n_distinct, np.int64)
        self.places[self._numbers[:-1]] = np.arange(len(words.hashes))
        max_start = np.maximum(words.counts - params.window_words, 0)
        self.counts = 1 + -(-max_start // params.stride_words)
        text_idx, window_idx = expand_runs(self.counts)
        self._starts = words.bounds[text_idx] + np.minimum(
            window_idx * params.stride_words, max_start[text_idx]
        )
        self._ends = words.bounds[text_idx + 1]

    def numbers(self, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return word ids of shape (steps, windows), padding short texts with ``n_distinct``."""
        positions = self._starts[window_ids] + np.arange(self._width)[:, None]
        return self._numbers[
            np.where(positions < self._ends[window_ids], positions, -1)
        ]


class _Features:
    """Embedding table indices for a set of words: one per word and one per byte n-gram.

    The n-grams are all byte 4-grams plus the prefixes with lengths in ``_STEM_BYTES``. Prefixes
    let the model recognise an unseen inflection or compound by its stem.
    """

    def __init__(self, words: Words, positions: np.ndarray, bits: int):
        self.word_rows = hash_to_bucket(words.hashes[positions], bits)
        starts = words.starts[positions]
        sizes = words.sizes[positions]
        n_stems = np.searchsorted(_STEM_BYTES, sizes, "right")
        # N-grams include the zero bytes around a word, which act as boundary markers.
        self.n_grams = n_stems + np.maximum(sizes + 3 - _GRAM_BYTES, 1)
        self.owner, gram_idx = expand_runs(self.n_grams)
        offset = gram_idx - n_stems[self.owner]
        is_stem = offset < 0
        width = np.minimum(sizes + 2, _GRAM_BYTES)[self.owner]
        gram_starts = starts[self.owner] + np.where(is_stem, 0, offset - 1)
        grams = read_packed_bytes(
            words.letters,
            gram_starts,
            np.where(is_stem, _STEM_BYTES.start + gram_idx, width),
        )
        # Invert the bits of a stem so it hashes differently from the same bytes inside a word.
        self.gram_rows = hash_to_bucket(np.where(is_stem, ~grams, grams), bits)
        self.gram_weight = (self.n_grams**-0.5).astype(np.float32)[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and character n-gram embeddings, plus the GRU weights."""

    params: ToxicityParams
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: gru.Weights

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        windows = _Windows(Words.of(texts), self.params)
        embeddings = self.embed(
            _Features(windows.words, windows.places, self.params.bucket_bits)
        )
        logits = [
            self.logits(
                embeddings, windows.numbers(slice(start, start + _WINDOW_BATCH_SIZE))
            )
            for start in range(0, windows.counts.sum(), _WINDOW_BATCH_SIZE)
        ]
        max_logits = np.maximum.reduceat(
            np.concatenate(logits), sizes_to_offsets(windows.counts)[:-1]
        )
        return gru.sigmoid(max_logits.astype(np.float64))

    def embed(self, features: _Features) -> np.ndarray:
        """Concatenate word and pooled n-gram embeddings, and append a zero row for padding."""
        gram_embeddings = self.gram_vectors.take(features.gram_rows, axis=0)
        pooled = (
            np.add.reduceat(gram_embeddings, sizes_to_offsets(features.n_grams)[:-1])
            * features.gram_weight
        )
        embeddings = np.hstack(
            [self.word_vectors.take(features.word_rows, axis=0), pooled]
        )
        return np.pad(embeddings, ((0, 1), (0, 0)))

    def logits(self, embeddings: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return gru.ForwardPass(self.weights, embeddings.take(word_ids, axis=0)).logits


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Train on a bounded sample of document ``text``, joined to ``toxic`` labels on ``doc_id``.

    Null ids and labels are ignored, an id with conflicting labels counts as toxic, and texts are
    deduplicated within each class. If either class is missing, the model scores every text 0.5.
    """
    sample = _sample_training_docs(docs, labels, params).toArrow().sort_by("order")
    words = Words.of_strings(sample["text"].to_pylist())
    return train(words, sample["toxic"].to_numpy(), params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column: the maximum toxicity, from 0 to 1, over all windows of ``text``.

    Rows are scored independently from ``text`` alone, without a shuffle, so duplicate rows get the
    same score and other columns have no effect. A text that is null or has no words is scored as
    one empty window. Empty input returns no rows.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(get_model().scores(texts).round(4)), "double"
    )
    return docs.withColumn("score", score_udf("text"))


def train(words: Words, is_toxic: np.ndarray, params: ToxicityParams) -> ToxicityModel:
    """Minimise the log loss of each text's highest-scoring window, using stratified batches."""
    rng = np.random.default_rng(params.seed)
    embedding_tables = np.zeros(
        (2, 1 << params.bucket_bits, params.embedding_size), np.float32
    )
    weights = gru.init_weights(2 * params.embedding_size, params.hidden_size, rng)
    model = ToxicityModel(params, *embedding_tables, weights)
    if is_toxic.all() or not is_toxic.any():
        weights["output"][:] = 0
        return model

    windows = _Windows(words, params)
    optimiser = gru.Adam(weights)
    n_folds = min(_FOLDS, is_toxic.sum(), (~is_toxic).sum())
    folds = np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()) % n_folds
    prior = _FeatureToxicityPrior(words, is_toxic, folds, params.bucket_bits)
    for step in range(params.steps):
        prior.write_to(model, without_fold=step % n_folds)
        ids_by_class = (
            np.flatnonzero(mask & (folds == step % n_folds))
            for mask in (is_toxic, ~is_toxic)
        )
        text_ids = np.hstack(
            [*map(rng.choice, ids_by_class, (params.batch_toxic, params.batch_clean))]
        )
        features, word_ids = _extract_window_features(
            windows, _select_most_toxic_windows(model, windows, text_ids), params
        )
        embeddings = model.embed(features)
        forward = gru.ForwardPass(weights, embeddings[word_ids], training=True)
        errors = gru.sigmoid(forward.logits) - is_toxic[text_ids]
        grads, d_inputs = forward.backward(errors / len(text_ids))
        decay = 1 - step / params.steps
        optimiser.step(grads, params.learning_rate * decay)
        # Plain SGD keeps updates to rare words small, so they cannot memorise their documents.
        updates = np.zeros_like(embeddings)
        np.add.at(updates, word_ids, -params.embedding_rate * decay * d_inputs)
        word_updates, pooled_updates = np.hsplit(updates[:-1], 2)
        np.add.at(model.word_vectors, features.word_rows, word_updates)
        gram_updates = (pooled_updates * features.gram_weight)[features.owner]
        np.add.at(model.gram_vectors, features.gram_rows, gram_updates)
    prior.write_to(model)
    return model


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams
) -> DataFrame:
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    class_samples = [
        doc_labels.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64(lit(params.seed), "doc_id"))
        .limit(params.max_documents)
        for is_toxic in (True, False)
    ]
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled = texts.join(broadcast(class_samples[0].union(class_samples[1])), "doc_id")
    labelled = labelled.select(
        "toxic", "text", xxhash64("toxic", "text").alias("order")
    )
    labelled = materialize(labelled.distinct().withColumn("size", octet_length("text")))
    # The window function processes only the sizes of the sampled documents, not their text.
    shortest_first = Window.partitionBy("toxic").orderBy("size", "order")
    preceding_bytes = F.sum("size").over(shortest_first) - col("size")
    within_budget = labelled.select("order", preceding_bytes.alias("before")).filter(
        f"before < {params.max_bytes}"
    )
    return labelled.join(broadcast(within_budget), "order", "left_semi")


def _extract_window_features(
    windows: _Windows, window_ids: np.ndarray, params: ToxicityParams
) -> tuple[_Features, np.ndarray]:
    """Return features for the words in the given windows, and word ids reindexed to match."""
    distinct_ids, word_ids = np.unique(windows.numbers(window_ids), return_inverse=True)
    positions = windows.places[distinct_ids[distinct_ids < windows.n_distinct]]
    return _Features(windows.words, positions, params.bucket_bits), word_ids


def _select_most_toxic_windows(
    model: ToxicityModel, windows: _Windows, text_ids: np.ndarray
) -> np.ndarray:
    text_idx, window_idx = expand_runs(windows.counts[text_ids])
    window_ids = sizes_to_offsets(windows.counts)[text_ids][text_idx] + window_idx
    features, word_ids = _extract_window_features(windows, window_ids, model.params)
    score_order = np.lexsort([-model.logits(model.embed(features), word_ids), text_idx])
    return window_ids[score_order[window_idx == 0]]


class _FeatureToxicityPrior:
    """Each feature's toxic-to-clean log-count ratio, used as its first embedding dimension.

    The prior helps training select the right windows from the start, which matters most when
    labels are scarce. Counts are out-of-fold to prevent target leakage: including the current
    fold's texts would make the network rely on the prior more than is justified on unseen texts.
    """

    def __init__(
        self, words: Words, is_toxic: np.ndarray, folds: np.ndarray, bits: int
    ):
        counts = np.zeros((_FOLDS + 1, 2, 2, 1 << bits), np.float32)
        for text_idx, (fold, label) in enumerate(zip(folds, is_toxic.astype(int))):
            features = _Features(
                words, np.arange(*words.bounds[text_idx : text_idx + 2]), bits
            )
            counts[fold, label, 0, features.word_rows] += 1
            counts[fold, label, 1, features.gram_rows] += 1
        clean_counts, toxic_counts = (counts.sum(axis=0) - counts).swapaxes(0, 1)
        prior_odds = float(
            (words.counts[is_toxic].sum() + 1) / (words.counts[~is_toxic].sum() + 1)
        )
        smoothed_ratio = (toxic_counts - np.sqrt(toxic_counts)) / (
            2 * prior_odds * clean_counts + 0.5
        )
        self._without_fold = np.log(smoothed_ratio.clip(1))

    def write_to(self, model: ToxicityModel, without_fold: int = _FOLDS) -> None:
        model.word_vectors[:, 0], model.gram_vectors[:, 0] = self._without_fold[
            without_fold
        ]
