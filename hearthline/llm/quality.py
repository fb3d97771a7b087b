"""Text quality filters based on word counts and compression ratio bands.

A text's *ratio* is its zstandard-compressed size divided by its UTF-8 size. Repeated boilerplate
and keyword spam compress far better than prose, while encoded blobs and noise compress far worse.
Longer prose compresses better, so the limits depend on length. Fixed-size chunks are also checked,
because a text that is half repetition and half noise has a normal overall ratio.

The ratio of prose depends on its vocabulary, so the default bands are wide and reject only obvious
junk. ``fit_bands`` raises the lower limits to just below the ratios of a corpus's clean texts. Very
short symbol spam compresses like prose and passes, but is flagged so callers can filter it out.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    log2,
    octet_length,
    stddev_pop,
    struct,
    when,
)

from hearthline.llm.batches import Texts, make_text_udf
from hearthline.llm.expressions import with_struct_fields
from hearthline.session import materialize, scratch_scope

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"

_BINS_PER_DOUBLING = 2
# Small-sample correction: a standard deviation from n texts is scaled by (1 + this value / n).
_BINS_PER_OCTAVE = 10
_DIGITS = 10
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy to pass the quality filter.

    ``bands`` lists (bytes, min ratio, max ratio) in ascending order of length. Limits are
    interpolated on a log scale between lengths and held constant outside the listed range.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.55, 1.25),
        (256, 0.45, 0.85),
        (1024, 0.38, 0.70),
        (4096, 0.32, 0.59),
        (16384, 0.28, 0.55),
        (65536, 0.24, 0.53),
        (1048576, 0.18, 0.52),
    )
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3
    max_symbol_percent: int = 10

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed ratios for the given byte lengths."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        knots = np.log(lengths)
        return np.interp(log_bytes, knots, min_ratios), np.interp(
            log_bytes, knots, max_ratios
        )


def fit_bands(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 2.5,
    min_texts: int = 20,
) -> QualityRules:
    """Return ``rules`` with lower limits raised to just below the clean ratios at each length.

    A text is clean if it passes ``rules`` and its id has ``quality`` 1 in ``labels``. All clean
    texts are used, without sampling. Duplicate texts and ids count once; null ids and labels are
    ignored.

    For each length bin with at least ``min_texts`` texts, the limit is ``n_stddevs`` standard
    deviations below the trend, with a wider margin for smaller samples. Limits at other lengths are
    scaled in proportion to neighbouring bins. Limits are never lowered. If there are too few clean
    texts, as with empty input, ``rules`` is returned unchanged.
    """
    with scratch_scope(docs.sparkSession):
        points_df = materialize(_collect_clean_points(docs, labels, rules))
        bins = points_df.groupBy(floor(_BINS_PER_DOUBLING * col("scale")).alias("bin"))

        def collect_bin_stats(*aggs: Column) -> np.ndarray:
            """Collect the count and ``aggs`` per bin. Any text length fits within 62 bins."""
            stats_df = bins.agg(count("*").alias("n"), *aggs).filter(
                col("n") >= min_texts
            )
            return np.array(sorted(stats_df.collect())).reshape(-1, 2 + len(aggs)).T[1:]

        counts, centres, means = collect_bin_stats(avg("scale"), avg("ratio"))
        if not len(counts):
            return rules
        # Round for determinism: the last digits of a mean depend on Spark's summation order.
        centres, means = centres.round(_DIGITS), means.round(_DIGITS)
        trend = _interpolate_linear(col("scale"), centres.tolist(), means.tolist())
        _, stddevs = collect_bin_stats(stddev_pop(col("ratio") - trend))

    stddevs = stddevs.round(_DIGITS) * (1 + _BINS_PER_OCTAVE / counts)
    lengths = np.round(2**centres)
    fitted_min_ratios = means - n_stddevs * stddevs
    factors = np.maximum(
        fitted_min_ratios / np.maximum(rules.limits(lengths)[0], 1e-9), 1
    )
    knots = np.union1d(lengths, [n_bytes for n_bytes, _, _ in rules.bands]).astype(
        np.int64
    )
    low, high = rules.limits(knots)
    low = np.maximum(low, 1e-9) * np.interp(np.log(knots), np.log(lengths), factors)
    return replace(rules, bands=tuple(zip(knots.tolist(), low.tolist(), high.tolist())))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word and compression metrics for ``text``, plus ``base_failed``, ``reason`` and ``kept``.

    ``reason`` is the first failed rule, or null if the row passes. Words are delimited by ASCII
    whitespace. Each row is evaluated independently on its full text, without a shuffle, so
    duplicate rows get the same result and other columns are unconstrained. A null text is treated
    as empty: it has no words, a null ratio and the reason ``too_short``. Ratio limits are
    inclusive, and empty input returns no rows. ``symbol_heavy`` flags texts above
    ``max_symbol_percent`` but does not affect ``kept``.
    """

    def compute_metrics(texts: Texts) -> pa.Array:
        fields = _word_counts(texts) | _compression_metrics(texts, rules)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("min_ratio"), "repetitive")
        .when(col("ratio") > col("max_ratio"), "incompressible")
        .when(
            n_outlier_chunks > rules.max_odd_chunk_share * col("n_chunks"), "odd_chunks"
        )
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
        "symbol_heavy": 100 * col("n_symbols")
        > rules.max_symbol_percent * col("n_words"),
    }
    return with_struct_fields(
        docs, make_text_udf(compute_metrics, _METRICS_SCHEMA)("text")
    ).withColumns(result_columns)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns."""
    evaluated_df = evaluate_quality(
        docs.select("text", struct("*").alias("row")), rules
    )
    return evaluated_df.filter("kept").select("row.*")


def _collect_clean_points(
    docs: DataFrame, labels: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the distinct ``scale`` (log2 of the byte size) and ``ratio`` pairs of the clean texts.

    Texts are evaluated before the join with ``labels``, so only these metrics are shuffled.
    """
    evaluated_df = evaluate_quality(docs.select("doc_id", "text"), rules)
    point = struct(log2(octet_length("text")).alias("scale"), "ratio")
    # Use a conditional aggregate because a filter would compress each text twice.
    points_df = evaluated_df.groupBy("doc_id").agg(
        F.min(when(col("kept"), point)).alias("point")
    )
    clean_df = points_df.join(
        labels.filter("quality = 1").select("doc_id").distinct(), "doc_id"
    )
    return clean_df.dropna().select("point.*").distinct()


def _interpolate_linear(x: Column, knots: list[float], values: list[float]) -> Column:
    """Linearly interpolate ``values`` over ascending ``knots``, clamping outside their range."""
    expr = when(x <= knots[0], values[0])
    for x0, x1, y0, y1 in zip(knots, knots[1:], values, values[1:]):
        expr = expr.when(x < x1, (y1 - y0) / (x1 - x0) * (x - x0) + y0)
    return expr.otherwise(values[-1])


def _word_counts(texts: Texts) -> dict[str, np.ndarray]:
    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask[texts.data]), texts.bounds)
        )

    tokens = pc.ascii_split_whitespace(texts.to_arrow(pa.large_string()))
    is_word = pc.not_equal(tokens.values, "")
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    is_repeated = _repeated_trigram_mask(
        _factorize(tokens.values.filter(is_word)), text_idx
    )
    byte_values = np.arange(256)
    is_space_or_continuation = np.isin(byte_values, list(WHITESPACE)) | (
        byte_values >> 6 == 0b10
    )
    return {
        "n_words": np.bincount(text_idx, minlength=len(texts)),
        "word_chars": texts.sizes - count_matching_bytes(is_space_or_continuation),
        "n_symbols": count_matching_bytes(np.isin(byte_values, list(SYMBOLS))),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        "n_repeat_words": np.bincount(text_idx[is_repeated], minlength=len(texts)),
    }


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as small integers, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _repeated_trigram_mask(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids = text_idx[starts]
    for offset in range(3):
        trigram_ids = _factorize(
            trigram_ids * len(word_ids) + word_ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _compression_metrics(
    texts: Texts, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    compress = zstandard.ZstdCompressor(rules.level, write_content_size=False).compress
    chunk_bytes = rules.chunk_bytes
    min_size, max_size = (
        float(limit) * chunk_bytes for limit in rules.limits(chunk_bytes)
    )

    def compute_text_stats(text: bytes) -> tuple[int, int, int, int]:
        # Align the last chunk to the end of the text so that all chunks have the same length.
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        chunk_sizes = [
            len(compress(text[start : start + chunk_bytes])) for start in starts
        ]
        n_below = sum(size < min_size for size in chunk_sizes)
        n_above = sum(size > max_size for size in chunk_sizes)
        return len(compress(text)), len(chunk_sizes), n_below, n_above

    compressed_sizes, n_chunks, n_low, n_high = np.array(
        [compute_text_stats(text) for text in texts], np.int64
    ).T
    min_ratio, max_ratio = rules.limits(texts.sizes)
    return {
        "ratio": pa.array(
            compressed_sizes / np.maximum(texts.sizes, 1), mask=texts.sizes == 0
        ),
        "min_ratio": min_ratio,
        "max_ratio": max_ratio,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_low,
        "n_incompressible_chunks": n_high,
    }
