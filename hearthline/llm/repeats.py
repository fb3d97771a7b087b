"""Exact substring deduplication using longest previous factor (LPF) arrays.

Building one suffix array for the whole corpus would take many times the corpus size. However, only
matches of at least ``min_length`` bytes matter, and such suffixes share an anchor (see
``suffixes``), so the work can be partitioned by anchor:

1. Count anchors across the corpus. A suffix whose anchor occurs in no other run has no match.
2. Shuffle the remaining suffixes by anchor, each run of adjacent suffixes as one byte segment.
3. In each task, deduplicate identical segments (keeping the earliest), sort the suffixes and
   compute their LPFs. A suffix with an LPF of at least ``min_length`` starts a duplicate.
4. Salt frequent anchors across several buckets to limit skew. Each bucket's first occurrences, at
   most one per string, are then compared across buckets in a second sort.

Hashes are only used for partitioning. Matches are compared byte by byte, so the result is exact.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearthline.llm.batches import (
    CHUNK_BYTES,
    Texts,
    expand_runs,
    slices_by_weight,
    rebatch_by_key,
)
from hearthline.llm.suffixes import find_anchored_runs, longest_previous_factors
from hearthline.session import materialize

# Composite key that identifies a document and defines its order in the corpus.
_DOCUMENT_KEYS = ("place", "digest")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_RUN_LENGTH = 128
_SUFFIXES_PER_BLOCK = 4096
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_length: int = 100, bucket_runs: int = 2000
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also starts earlier in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans, end
    exclusive) and ``kept`` (the remaining UTF-8 bytes; a removal may split a character). Earlier
    means a smaller ``doc_id``, or a smaller offset in the same document. Matches may overlap, never
    cross documents and are evaluated on the original input. ``bucket_runs`` is the approximate
    maximum number of runs per bucket.

    Only ``doc_id`` and ``text`` are read. Null text is treated as empty and null ids sort last.
    Different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document: all are returned, with the same result. Empty input gives empty output.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    data = coalesce("text", lit("")).cast("binary")
    sort_key = coalesce("doc_id", lit(np.iinfo(np.int64).max)).alias("place")
    # The digest is shuffled with every run, so use a constant when the ids are already unique.
    has_unique_ids = docs.groupBy(sort_key).count().filter("count > 1").isEmpty()
    digest = lit(0).cast("long") if has_unique_ids else xxhash64(data)
    keyed_docs = docs.select(
        col("doc_id").cast("long"), sort_key, digest.alias("digest"), data.alias("data")
    )
    with _eager_shuffle_cleanup(docs.sparkSession):
        runs_agg = collect_set(struct("start", "size", "bucket", "split")).alias("runs")
        runs = (
            _find_candidate_runs(keyed_docs, min_length, bucket_runs)
            .groupBy(*_DOCUMENT_KEYS)
            .agg(runs_agg)
        )
        runs = materialize(runs)
    segments = keyed_docs.join(runs.hint("merge"), list(_DOCUMENT_KEYS)).mapInArrow(
        lambda batches: _extract_segments(batches, min_length),
        "bucket long, split boolean, place long, digest long, start int, segment binary",
    )
    duplicates = _find_duplicate_spans(segments, min_length)
    duplicates = duplicates.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct("start", "end"))).alias("copies")
    )
    # Both joins partition the texts the same way, so Spark writes the shuffle once and reuses it.
    return keyed_docs.join(
        duplicates.hint("merge"), list(_DOCUMENT_KEYS), "left"
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each table materialized in this context once it is written.

    Otherwise they accumulate with those of later stages until the next garbage collection.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def _find_candidate_runs(
    keyed_docs: DataFrame, min_length: int, bucket_runs: int
) -> DataFrame:
    """Return the suffix runs that may have a match, each assigned to a salted ``bucket``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_size(batches):
            row, start, size, anchor = find_anchored_runs(
                Texts.of(batch["data"]), min_length, _MAX_RUN_LENGTH
            )
            run_cols = {"start": start.astype(np.int32), "size": size.astype(np.int32)}
            yield pa.record_batch(
                _get_document_keys(batch, row) | run_cols | {"anchor": anchor}
            )

    runs = keyed_docs.drop("doc_id").mapInArrow(
        find_runs, "place long, digest long, start int, size int, anchor long"
    )
    counts = runs.groupBy("anchor").count().filter("count > 1")
    shared_anchors = materialize(
        counts.select("anchor", ceil(col("count") / bucket_runs).alias("n"))
    )
    salt = pmod(xxhash64(*_DOCUMENT_KEYS, "start"), col("n"))
    return runs.join(shared_anchors, "anchor").withColumns(
        {"bucket": xxhash64("anchor", salt), "split": col("n") > 1}
    )


def _find_duplicate_spans(segments: DataFrame, min_length: int) -> DataFrame:
    """Return byte spans (``start``, ``end``) that duplicate earlier bytes. Spans may overlap."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            is_duplicate = _duplicate_segment_mask(batch)
            blocks = _iter_bucket_blocks(batch.filter(~is_duplicate), min_length)
            block_matches = [_match_block(block, min_length) for block in blocks]
            yield pa.concat_batches(
                [*block_matches, _full_segment_spans(batch.filter(is_duplicate))]
            )

    matched = (
        segments.repartition("bucket")
        .sortWithinPartitions("bucket", *_DOCUMENT_KEYS, "start")
        .mapInArrow(
            match_partition,
            "place long, digest long, start long, end long, undecided binary",
        )
    )
    # Among unresolved suffixes with the same prefix, all but the earliest are duplicates. Resolved
    # spans pass through, partitioned by document so they don't all land in the null partition.
    is_resolved = col("undecided").isNull()
    prefix_window = Window.partitionBy(
        "undecided", when(is_resolved, xxhash64(*_DOCUMENT_KEYS))
    )
    rank = F.rank().over(prefix_window.orderBy(*_DOCUMENT_KEYS, "start"))
    return matched.withColumn("rank", rank).filter(is_resolved | (col("rank") > 1))


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_weight(Texts.of(batch["data"]).sizes, CHUNK_BYTES):
            yield batch[rows]


def _get_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray | slice
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[rows] for name in _DOCUMENT_KEYS}


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run with the segment covering each suffix's first ``min_length`` bytes."""
    for batch in _rebatch_by_size(batches):
        texts = Texts.of(batch["data"])
        runs = batch["runs"].flatten()
        row, _ = expand_runs(batch["runs"].value_lengths().to_numpy())
        starts = texts.bounds[row] + runs.field("start").to_numpy()
        ends = starts + runs.field("size").to_numpy() + min_length - 1
        data = texts.data.tobytes()
        segments = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {"bucket": runs.field("bucket"), "split": runs.field("split")}
            | _get_document_keys(batch, row)
            | {"start": runs.field("start"), "segment": pa.array(segments, pa.binary())}
        )


def _duplicate_segment_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Flag segments identical to an earlier one. Their suffixes would only tie in the sort."""
    segment_ids = batch["segment"].dictionary_encode().indices.to_numpy()
    positions = _corpus_order(batch)
    earliest = np.full(len(batch), len(batch))
    np.minimum.at(earliest, segment_ids, positions)
    return positions > earliest[segment_ids]


def _full_segment_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    start = batch["start"].to_numpy().astype(np.int64)
    spans = {"start": start, "end": start + Texts.of(batch["segment"]).sizes}
    null_prefixes = {"undecided": pa.nulls(len(batch), pa.binary())}
    return pa.record_batch(
        _get_document_keys(batch, slice(None)) | spans | null_prefixes
    )


def _iter_bucket_blocks(
    batch: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of complete buckets, sized to fit in the CPU cache."""
    _, bucket_starts = np.unique(batch["bucket"].to_numpy(), return_index=True)
    suffix_counts = np.add.reduceat(
        Texts.of(batch["segment"]).sizes - min_length + 1, bucket_starts
    )
    bounds = [*bucket_starts.tolist(), len(batch)]
    for buckets in slices_by_weight(suffix_counts, _SUFFIXES_PER_BLOCK):
        yield batch[bounds[buckets.start] : bounds[buckets.stop]]


def _match_block(block: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return a block's duplicate spans, plus the suffixes that need a cross-bucket comparison."""
    segments = Texts.of(block["segment"])
    row, offset = expand_runs(segments.sizes - min_length + 1)
    prefixes = sliding_window_view(segments.data, min_length)[
        segments.bounds[row] + offset
    ]
    positions = _corpus_order(block)[row] * _MAX_RUN_LENGTH + offset
    is_duplicate = longest_previous_factors(prefixes, positions) >= min_length

    extends_span = np.r_[
        False, is_duplicate[:-1] & is_duplicate[1:] & (offset[1:] > 0), False
    ]
    first = np.flatnonzero(is_duplicate & ~extends_span[:-1])
    last = np.flatnonzero(is_duplicate & ~extends_span[1:])
    unresolved = np.flatnonzero(~is_duplicate & block["split"].to_numpy(False)[row])
    unresolved_prefixes = [None] * len(first) + prefixes[unresolved].view(
        f"V{min_length}"
    ).ravel().tolist()
    first = np.concatenate([first, unresolved])
    last = np.concatenate([last, unresolved])
    start = block["start"].to_numpy()[row] + offset
    spans = {"start": start[first], "end": start[last] + min_length}
    return pa.record_batch(
        _get_document_keys(block, row[first])
        | spans
        | {"undecided": pa.array(unresolved_prefixes, pa.binary())}
    )


def _corpus_order(block: pa.RecordBatch) -> np.ndarray:
    """Return each run's dense rank by corpus position. Runs from duplicate rows share a rank."""
    keys = np.stack([block[name].to_numpy() for name in (*_DOCUMENT_KEYS, "start")])
    order = np.lexsort(keys[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent duplicate spans and remove them."""
    for batch in _rebatch_by_size(batches):
        texts = Texts.of(batch["data"])
        duplicates = batch["copies"].flatten()
        row, _ = expand_runs(batch["copies"].value_lengths().fill_null(0).to_numpy())
        start = duplicates.field("start").to_numpy()
        end = duplicates.field("end").to_numpy()
        # Leave a one-byte gap between documents so spans never merge across them.
        doc_offset = texts.bounds[row] + row
        running_max_end = np.maximum.accumulate(end + doc_offset)
        group_starts = np.flatnonzero(
            start + doc_offset > np.r_[-1, running_max_end][:-1]
        )
        end = (
            running_max_end[np.r_[group_starts, len(row)][1:] - 1]
            - doc_offset[group_starts]
        )
        row = row[group_starts]
        start = start[group_starts]

        boundaries = (np.stack([start, end], axis=1) + texts.bounds[row, None]).ravel()
        interval_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        keep_mask = np.repeat(
            np.arange(len(interval_lengths)) % 2 == 0, interval_lengths
        )
        span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        cumulative_removed = np.r_[0, np.cumsum(end - start)][span_offsets]
        kept_texts = Texts(texts.data[keep_mask], texts.bounds - cumulative_removed)
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": kept_texts.to_arrow(pa.large_binary()).cast(pa.binary()),
            }
        )
