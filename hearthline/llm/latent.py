"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

The passage-by-term matrix A is never materialised. Each task multiplies its passages by a
tall-and-skinny matrix Q and then by their transpose, and Spark sums the partial products into A'AQ.
The top right singular vectors are computed from that sketch (Halko, Martinsson and Tropp, "Finding
Structure with Randomness", 2011, sections 4.5 and 5.4). Signed feature hashing maps words to a
fixed number of columns, so every word in the corpus contributes and the model size does not depend
on what is later searched.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.llm.batches import (
    Texts,
    sizes_to_offsets,
    expand_runs,
    broadcast_model,
    sum_over_rows,
)
from hearthline.llm.words import Words, hash_to_bucket

TERM_BITS = 16
# Zero-weight padding term for short passages.
NO_TERM = 0

# UTF-8 lead bytes of the three-byte characters from U+3000 to U+9FFF.
_IDEOGRAPH_LEAD_BYTES = range(0xE3, 0xEA)
_OVERSAMPLING = 8
_ENTRIES_PER_BATCH = 1024


@dataclass(frozen=True)
class LatentParams:
    """Hyperparameters for fitting a latent space. ``passes`` is the number of power iterations."""

    passage_words: int = 32
    dimensions: int = 128
    columns: int = 8192
    passes: int = 1
    seed: int = 42


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in COO format, sorted by row. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "Sparse":
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        return Sparse(
            self.columns[order], self.rows[order], self.values[order], self.shape[::-1]
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, grouping rows by entry count into cache-sized batches."""
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        lengths = np.bincount(self.rows, minlength=self.shape[0])
        row_offsets = sizes_to_offsets(lengths)
        rows_by_length = np.argsort(lengths, kind="stable")
        unique_lengths, group_starts = np.unique(
            lengths[rows_by_length], return_index=True
        )
        for length, rows in zip(
            unique_lengths.tolist(), np.split(rows_by_length, group_starts[1:])
        ):
            entry_idx = row_offsets[rows, None] + np.arange(length)
            values = self.values[entry_idx][:, None]
            columns = self.columns[entry_idx]
            batch_size = _ENTRIES_PER_BATCH // (length + 1) + 1
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(rows), batch_size)
            ):
                product[rows[batch]] = (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product


@dataclass(frozen=True)
class Vocabulary:
    """Per-term IDF weights, randomly signed so that hash collisions in a column do not accumulate."""

    weights: np.ndarray
    n_columns: int

    def tf_idf(self, terms: np.ndarray, sizes: np.ndarray) -> Sparse:
        """Build a TF-IDF matrix in which row ``i`` holds the next ``sizes[i]`` terms."""
        rows = np.repeat(np.arange(len(sizes)), sizes)
        columns = terms % np.int32(self.n_columns)
        return Sparse(rows, columns, self.weights[terms], (len(sizes), self.n_columns))

    def gram_times(
        self, words: Words, passage_words: int, basis: np.ndarray
    ) -> np.ndarray:
        """Compute ``A'A @ basis``, where the rows of A are the L2-normalised passages of ``words``."""
        unnormalized = self.tf_idf(
            hash_terms(words), split_evenly(words.counts, passage_words)[1]
        )
        flat_idx, inverse = np.unique(
            unnormalized.rows * self.n_columns + unnormalized.columns,
            return_inverse=True,
        )
        rows, columns = np.divmod(flat_idx, self.n_columns)
        values = np.bincount(inverse, unnormalized.values)
        values = values / np.sqrt(np.bincount(rows, values * values) + 1e-20)[rows]
        passages = Sparse(rows, columns, values.astype(np.float32), unnormalized.shape)
        return passages.transposed() @ (passages @ basis)


@dataclass(frozen=True)
class LatentSpace:
    """An embedding model whose ``directions`` has one unit row vector per passage matrix column."""

    vocabulary: Vocabulary
    directions: np.ndarray

    @classmethod
    def spanned_by(cls, vocabulary: Vocabulary, basis: np.ndarray) -> "LatentSpace":
        """Build a space from singular vectors so that each term is weighted only by its IDF.

        The top singular vectors give almost no weight to rare terms, which are the most informative.
        To compensate, each column's embedding is normalised and the axes are re-orthonormalised.
        """
        directions = normalize_rows(np.linalg.qr(normalize_rows(basis.copy())).Q)
        return cls(vocabulary, directions.astype(np.float32, order="C"))

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Return an L2-normalised embedding for each row of terms."""
        features = self.vocabulary.tf_idf(
            terms.ravel(), np.full(len(terms), terms.shape[1])
        )
        return normalize_rows(features @ self.directions)


def tokenize_words(texts: Texts | list[str | None]) -> Words:
    """Split texts into words. Kana and ideographs are not space-delimited, so each is one word."""
    texts = (
        texts
        if isinstance(texts, Texts)
        else Texts.of(pa.array(texts, pa.large_string()))
    )
    starts = np.flatnonzero(
        texts.data - np.uint8(_IDEOGRAPH_LEAD_BYTES.start) < len(_IDEOGRAPH_LEAD_BYTES)
    )
    if not len(starts):
        return Words.of(texts)
    spaced = np.insert(texts.data, np.concatenate([starts, starts + 3]), ord(" "))
    return Words.of(Texts(spaced, texts.bounds + 2 * starts.searchsorted(texts.bounds)))


def hash_terms(words: Words) -> np.ndarray:
    """Hash each word to a term id other than ``NO_TERM``."""
    return np.maximum(hash_to_bucket(words.hashes, TERM_BITS), NO_TERM + 1).astype(
        np.uint16
    )


def split_evenly(
    word_counts: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into near-equal chunks of up to ``max_words``; return (text index, chunk size)."""
    n_chunks = -(-word_counts // max_words)
    text_idx, chunk_idx = expand_runs(n_chunks)
    return text_idx, (word_counts[text_idx] + chunk_idx) // n_chunks[text_idx]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place. Zero rows stay zero."""
    vectors *= 1 / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-20)[:, None]
    return vectors


def fit_vocabulary(texts: DataFrame, params: LatentParams) -> Vocabulary:
    """Fit IDF weights by counting the passages containing each term in the single-column ``texts``."""
    passage_words = params.passage_words

    def add_passage_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in map(tokenize_words, Texts.of(batch[0]).pieces()):
            _, sizes = split_evenly(words.counts, passage_words)
            padded_terms = np.full((len(sizes), passage_words + 1), NO_TERM, np.int32)
            padded_terms[np.arange(passage_words + 1) < sizes[:, None]] = hash_terms(
                words
            )
            padded_terms.sort(axis=1)
            distinct_terms = padded_terms[
                np.diff(padded_terms, axis=1, prepend=np.int32(-1)) > 0
            ]
            total += np.bincount(distinct_terms, minlength=len(total))

    passage_counts = sum_over_rows(
        texts, add_passage_counts, (1 << TERM_BITS,), np.int64
    )
    # Every passage contains the padding term, so its count is the number of passages. Smoothing gives
    # terms in fewer than 1 in 10,000 passages about the same IDF, regardless of corpus size.
    n_passages = passage_counts[NO_TERM]
    idf = np.log((n_passages + 2) / (passage_counts + 1 + 1e-4 * n_passages)).clip(0.1)
    idf[NO_TERM] = 0
    signs = np.random.default_rng(params.seed).choice([-1, 1], len(idf))
    return Vocabulary((signs * idf).astype(np.float32), params.columns)


def compute_singular_vectors(
    texts: DataFrame, vocabulary: Vocabulary, params: LatentParams
) -> np.ndarray:
    """Return the top right singular vectors of the full passage matrix, one per column."""

    def compute_gram_product(basis: np.ndarray) -> np.ndarray:
        get_broadcast = broadcast_model(texts.sparkSession, (vocabulary, basis))

        def add_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
            local_vocabulary, local_basis = get_broadcast()
            for chunk in Texts.of(batch[0]).pieces():
                total += local_vocabulary.gram_times(
                    tokenize_words(chunk), params.passage_words, local_basis
                )

        return sum_over_rows(texts, add_product, basis.shape, np.float32)

    shape = (params.columns, min(params.columns, params.dimensions + _OVERSAMPLING))
    sketch = np.random.default_rng(params.seed).standard_normal(shape, np.float32)
    for _ in range(params.passes):
        basis = np.linalg.qr(sketch).Q.astype(np.float32, order="C")
        # Adding the identity to A'A preserves its eigenvectors and gives unused columns a nonzero embedding.
        sketch = compute_gram_product(basis) + basis

    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    gram_factor = sketch @ (
        eigenvectors / np.sqrt(eigenvalues.clip(1e-6 * eigenvalues[-1]))
    )
    return np.linalg.svd(gram_factor, full_matrices=False).U[:, : params.dimensions]


def fit_latent_space(
    texts: DataFrame, params: LatentParams = LatentParams()
) -> LatentSpace:
    """Fit a latent space to all passages of the single-column ``texts`` in ``1 + passes`` scans."""
    vocabulary = fit_vocabulary(texts, params)
    return LatentSpace.spanned_by(
        vocabulary, compute_singular_vectors(texts, vocabulary, params)
    )
