"""Detect copied or paraphrased benchmark items in training text using latent semantic retrieval.

A single latent space is fitted on all corpus passages. Short passages from each document are then
matched against benchmark passages by cosine similarity, and only these hits become candidates. A
hit must share half its words, in order, with the matching benchmark passage. The full item is then
verified against the surrounding text, by word-level longest common subsequence (LCS) and by the
presence of its answer.

The corpus is scanned twice to fit the space and once for the search. If the benchmark is too large
to broadcast, its passages are joined to the corpus passages by cluster, which costs one more scan.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hearthline.llm.batches import (
    CHUNK_BYTES,
    Texts,
    broadcast_model,
    slices_by_weight,
    make_text_udf,
)
from hearthline.llm.expressions import unique_column_name
from hearthline.llm.latent import (
    NO_TERM,
    LatentParams,
    fit_latent_space,
    tokenize_words,
)
from hearthline.llm.passage_index import (
    PASSAGE_DTYPE,
    Clusters,
    find_similar_pairs,
    item_passages,
    item_widths,
    text_passages,
)
from hearthline.llm.words import Words
from hearthline.operators.distribution import join_salted, estimate_input_bytes
from hearthline.session import materialize

_LEAKS_TYPE = "array<struct<item_id: long, cosine: double, lcs_share: double, answer_found: boolean>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
_CLUSTERED_PASSAGES_SCHEMA = "cluster int, passages binary"
_HITS_SCHEMA = "text_key long, place int, item_key long, cosine float"
_BYTES_PER_WORD = 6
_MAX_CLUSTERS = 4_096
_PASSAGE_BATCH_SIZE = 32_768
_BYTES_PER_GROUP = 8 << 20


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search settings for leak detection.

    A passage is a candidate for an item if its cosine similarity to one of the item's passages in
    its ``probes`` nearest clusters is at least ``min_cosine``. Clusters are fitted on a benchmark
    sample of about ``sample_bytes``, but the full benchmark is indexed. ``broadcast_bytes`` affects
    only the query plan, not the result.

    The *LCS share* is the fraction of the item's words found in order within a window of twice its
    length. An item has leaked if the share is at least ``copy_share``, or at least
    ``paraphrase_share`` when the answer appears verbatim nearby. An item without an answer is
    treated as a cloze task whose answer is its last ``cloze_words`` words. A verbatim match of
    ``run_words`` consecutive words is a leak regardless of the share.
    """

    min_cosine: float = 0.6
    probes: int = 2
    copy_share: float = 0.75
    paraphrase_share: float = 0.5
    cloze_words: int = 4
    run_words: int = 13
    latent: LatentParams = LatentParams()
    sample_bytes: int = 2 << 20
    broadcast_bytes: int = 2 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the items found in ``text``, with evidence.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. An exact copy or a
    match of eleven consecutive words is always a candidate; an edited item almost always is.

    Each document is searched independently and in full, so duplicate rows get identical results and
    other columns are unconstrained. Text that is null or has no words never matches, on either
    side. An empty benchmark matches nothing, and empty input yields no rows. Duplicate items count
    once, and tied items are all reported.
    """
    temp_column = unique_column_name(docs, "found")
    leaks_df = _with_leaks(docs, temp_column, benchmark, rules)
    return leaks_df.withColumns(
        {"leaks": col(temp_column), "contaminated": size(temp_column) > 0}
    ).drop(temp_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, with their columns unchanged."""
    temp_column = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, temp_column, benchmark, rules)
        .filter(size(temp_column) == 0)
        .drop(temp_column)
    )


def lcs_length(pattern: list, text: list) -> int:
    """Return the longest common subsequence length, using one bit per element of ``pattern``."""
    return _LcsPattern(pattern).lcs_length(text)


class _LcsPattern:
    """A sequence preprocessed for bit-parallel LCS (Hyyro, 2004)."""

    def __init__(self, words: list):
        self.size, self.places = len(words), {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def lcs_length(self, text: list) -> int:
        unmatched = full_mask = (1 << self.size) - 1
        for match_mask in filter(None, map(self.places.get, text)):
            matched = unmatched & match_mask
            unmatched = (unmatched + matched) | (unmatched - matched)
        return self.size - (unmatched & full_mask).bit_count()

    def shares_run(self, text: list, length: int) -> bool:
        """Check whether the pattern and ``text`` share an n-gram of ``length`` elements."""
        start_masks, run_length = [self.places.get(word, 0) for word in text], 1
        while run_length < length and any(start_masks):
            step = min(run_length, length - run_length)
            start_masks = [
                mask & (next_mask >> step)
                for mask, next_mask in zip(start_masks, start_masks[step:])
            ]
            run_length += step
        return any(start_masks)


class _BenchmarkItem:
    """A tokenized benchmark item that can be verified against the text around its hits."""

    def __init__(
        self,
        item_id: int | None,
        text: str | None,
        answer: str | None,
        rules: LeakRules,
    ):
        words = tokenize_words([text, answer])
        question, answer = (words.of_text(i).tolist() for i in (0, 1))
        self.item_id = item_id
        self.pattern = _LcsPattern(question)
        self.rules = rules
        self.answer = answer or question[-rules.cloze_words :]

    def leaks(
        self, words: np.ndarray, positions: Iterable[int], cosine: float
    ) -> list[tuple]:
        """Return the best leak in the windows around ``positions``, or an empty list if none."""
        radius = 2 * self.pattern.size + len(self.answer)
        positions = np.unique(list(positions))
        position_groups = np.split(
            positions, np.flatnonzero(np.diff(positions) > radius) + 1
        )
        windows = (
            words[max(group[0] - radius, 0) : group[-1] + radius].tolist()
            for group in position_groups
        )
        best_match = max(filter(None, map(self._verified, windows)), default=None)
        return [(self.item_id, round(cosine, 3), *best_match)] if best_match else []

    def _verified(self, window: list[int]) -> tuple[float, bool] | None:
        """Return (LCS share, answer found) if ``window`` qualifies as a leak, otherwise None."""
        pattern = self.pattern
        answer = self.answer
        rules = self.rules
        lcs_upper_bound = pattern.lcs_length(window)
        has_ngram_match = lcs_upper_bound >= rules.run_words and pattern.shares_run(
            window, rules.run_words
        )
        if (
            not has_ngram_match
            and lcs_upper_bound
            < min(rules.paraphrase_share, rules.copy_share) * pattern.size
        ):
            return None
        best_lcs = 0
        for start in range(0, len(window), pattern.size // 4 + 1):
            best_lcs = max(
                best_lcs, pattern.lcs_length(window[start : start + 2 * pattern.size])
            )
            if best_lcs == lcs_upper_bound:
                break
        answer_found = any(
            window[i : i + len(answer)] == answer for i in range(len(window))
        )
        min_share = rules.paraphrase_share if answer_found else rules.copy_share
        return (
            (best_lcs / pattern.size, answer_found)
            if has_ngram_match or best_lcs >= min_share * pattern.size
            else None
        )


@dataclass
class _BenchmarkSearcher:
    """Searches a benchmark small enough to broadcast. Each task builds its own index lazily."""

    rows: list[tuple]
    clusters: Clusters
    rules: LeakRules

    @cached_property
    def _prepared(
        self,
    ) -> tuple[dict[int, list[np.ndarray]], set[int], dict[int, _BenchmarkItem]]:
        words = tokenize_words([text for _, text, _ in self.rows])
        index = {
            cluster: members
            for cluster, *members in self.clusters.deal(item_passages(words), 1)
        }
        return index, set(item_widths(words).tolist()), {}

    def leaks(self, texts: Texts) -> pa.Array:
        (index, widths, item_cache), words = self._prepared, tokenize_words(texts)
        hits = defaultdict(dict)
        for cluster, *queries in _generate_probes(
            words, widths, self.clusters, self.rules
        ):
            for hit_columns in (
                _find_hits(*queries, *index[cluster], self.rules)
                if cluster in index
                else ()
            ):
                for text_idx, position, item_idx, cosine in zip(
                    *(column.tolist() for column in hit_columns)
                ):
                    hits[text_idx, item_idx][position] = max(
                        cosine, hits[text_idx, item_idx].get(position, 0)
                    )
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), cosines in hits.items():
            item_cache[item_idx] = item_cache.get(item_idx) or _BenchmarkItem(
                *self.rows[item_idx], self.rules
            )
            leaks[text_idx] += item_cache[item_idx].leaks(
                words.of_text(text_idx), cosines, max(cosines.values())
            )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


def _generate_probes(
    words: Words, widths: set[int], clusters: Clusters, rules: LeakRules
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield document passages of each item passage width, assigned to their nearest clusters."""
    for width in widths - {0}:
        passages = text_passages(words, width)
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            yield from clusters.deal(
                passages[start : start + _PASSAGE_BATCH_SIZE], rules.probes
            )


def _find_hits(
    query_passages: np.ndarray,
    query_vectors: np.ndarray,
    indexed_passages: np.ndarray,
    indexed_vectors: np.ndarray,
    rules: LeakRules,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (text, position, item, cosine) arrays for similar pairs of passages.

    A pair is kept only if its LCS covers at least half of the item's passage.
    """
    for query_rows, indexed_rows, cosines in find_similar_pairs(
        query_vectors, indexed_vectors, rules.min_cosine
    ):
        queries = query_passages.take(query_rows)
        neighbors = indexed_passages.take(indexed_rows)
        is_word = neighbors["terms"] != NO_TERM
        unmatched = np.full(len(query_rows), 0xFF, np.uint8)
        term_matches = (
            queries["terms"][:, :, None] == neighbors["terms"][:, None]
        ) & is_word[:, None]
        for match_masks in (
            np.packbits(term_matches, bitorder="little").reshape(len(query_rows), -1).T
        ):
            unmatched = (unmatched + (unmatched & match_masks)) | (
                unmatched & ~match_masks
            )
        is_hit = 2 * np.bitwise_count(~unmatched) >= is_word.sum(axis=1)
        yield queries["owner"][is_hit], queries["place"][is_hit], neighbors["owner"][
            is_hit
        ], cosines[is_hit]


def _with_leaks(
    docs: DataFrame, output_column: str, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    """Add ``output_column`` to ``docs``, containing the sorted leaks of each row."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    (benchmark_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", *items.columns)))
    ).first()
    if not benchmark_bytes:
        return docs.withColumn(output_column, array().cast(_LEAKS_TYPE))

    sample_modulus = math.ceil(benchmark_bytes / rules.sample_bytes)
    sample = (
        items.filter(pmod(xxhash64(*items.columns), sample_modulus) == 0)
        .select("text")
        .toArrow()
    )
    passages = item_passages(tokenize_words(sample.sort_by("text")["text"].to_pylist()))
    n_clusters = min(1 + math.isqrt(benchmark_bytes // _BYTES_PER_WORD), _MAX_CLUSTERS)
    space = fit_latent_space(docs.select("text"), rules.latent)
    clusters = Clusters.fit(space, passages, n_clusters)
    if benchmark_bytes > rules.broadcast_bytes:
        return _with_leaks_via_join(docs, output_column, items, clusters, rules)
    get_searcher = broadcast_model(
        docs.sparkSession,
        _BenchmarkSearcher([*map(tuple, items.collect())], clusters, rules),
    )
    search_udf = make_text_udf(lambda texts: get_searcher().leaks(texts), _LEAKS_TYPE)
    return docs.withColumn(output_column, sort_array(search_udf("text")))


def _with_leaks_via_join(
    docs: DataFrame,
    output_column: str,
    items: DataFrame,
    clusters: Clusters,
    rules: LeakRules,
) -> DataFrame:
    """Find leaks without broadcasting the benchmark: join each row to its candidates and verify them.

    The join key is a hash of the text. A collision only makes two texts share their candidates.
    """

    @arrow_udf(_LEAKS_TYPE)
    def verify_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        leaks = [[] for _ in range(len(texts))]
        for row_idx in np.flatnonzero(candidates.is_valid()):
            words = tokenize_words(Texts.of(texts.slice(row_idx, 1))).hashes
            for candidate in candidates[row_idx].as_py():
                item = _BenchmarkItem(**candidate["item"], rules=rules)
                leaks[row_idx] += item.leaks(
                    words, candidate["places"], candidate["cosine"]
                )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    items = materialize(
        items.selectExpr("xxhash64(text) AS item_key", "struct(*) AS item")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), xxhash64("text").alias("text_key")
    )
    join_inputs = keyed_docs.select("text_key", "row.text"), items.select(
        "item_key", "item.text"
    )
    aggregations = collect_set("place").alias("places"), F.max("cosine").alias("cosine")
    pairs = (
        _find_hits_via_join(*join_inputs, clusters, rules)
        .groupBy("text_key", "item_key")
        .agg(*aggregations)
    )
    candidates = join_salted(materialize(pairs), items, ["item_key"]).groupBy(
        "text_key"
    )
    candidates = candidates.agg(
        expr("collect_list(struct(item, places, cosine)) AS candidates")
    )
    leaks = sort_array(verify_candidates("row.text", "candidates")).alias(output_column)
    return join_salted(
        keyed_docs, materialize(candidates), ["text_key"], "left"
    ).select("row.*", leaks)


def _find_hits_via_join(
    texts: DataFrame, items: DataFrame, clusters: Clusters, rules: LeakRules
) -> DataFrame:
    """Run ``_find_hits`` on two (key, text) DataFrames, co-partitioning their passages by cluster.

    Passages are shuffled as hashed terms, packed many per row. The corpus side of each cluster is
    salted by input partition ID and streamed against the item side, which is sorted first.
    """
    get_clusters = broadcast_model(texts.sparkSession, clusters)

    def cluster_passages(
        df: DataFrame, assign_clusters: Callable[[Words], Iterator[tuple]]
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slices_by_weight(
                    Texts.of(batch[1]).sizes + 1, CHUNK_BYTES
                ):
                    keys = batch[0][chunk].to_numpy()
                    cluster_ids = []
                    packed = []
                    for cluster, passages, _ in assign_clusters(
                        tokenize_words(Texts.of(batch[1][chunk]))
                    ):
                        passages["owner"] = keys[passages["owner"]]
                        cluster_ids.append(cluster)
                        packed.append(passages.tobytes())
                    columns = pa.array(cluster_ids, pa.int32()), pa.array(
                        packed, pa.binary()
                    )
                    yield pa.record_batch(list(columns), ["cluster", "passages"])

        return df.mapInArrow(process_batches, _CLUSTERED_PASSAGES_SCHEMA)

    def match_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(_iter_passage_chunks(batches), lambda chunk: chunk[0]):
            item_chunks = []
            for _, is_text, passages in chunks:
                embedded = passages, get_clusters().space.embed(passages["terms"])
                if not is_text:
                    item_chunks.append(embedded)
                    continue
                for hit_columns in chain.from_iterable(
                    _find_hits(*embedded, *item_chunk, rules)
                    for item_chunk in item_chunks
                ):
                    yield pa.record_batch(
                        list(hit_columns), ["text_key", "place", "item_key", "cosine"]
                    )

    width_udf = make_text_udf(
        lambda item_texts: pa.array(item_widths(tokenize_words(item_texts))), "long"
    )
    widths = {
        width for (width,) in items.select(width_udf("text")).distinct().collect()
    }
    n_salts = 1 + estimate_input_bytes(texts) // (
        len(clusters.centres) * _BYTES_PER_GROUP
    )
    index_df = cluster_passages(
        items, lambda words: get_clusters().deal(item_passages(words), 1)
    )
    probe_df = cluster_passages(
        texts, lambda words: _generate_probes(words, widths, get_clusters(), rules)
    )
    return (
        index_df.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS salt", "0 AS is_text"
        )
        .union(probe_df.selectExpr("*", f"spark_partition_id() % {n_salts}", "1"))
        .repartition("cluster", "salt")
        .sortWithinPartitions("cluster", "salt", "is_text")
        .mapInArrow(match_passages, _HITS_SCHEMA)
    )


def _iter_passage_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], int, np.ndarray]]:
    """Yield ([cluster, salt], is_text, passages) from sorted rows, in chunks of bounded size."""
    for batch in filter(len, batches):
        keys = np.stack(
            [batch[name].to_numpy() for name in ("cluster", "salt", "is_text")], axis=1
        )
        packed = Texts.of(batch["passages"])
        group_boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for group_start, group_end in pairwise([0, *group_boundaries, len(batch)]):
            *group_key, is_text = keys[group_start].tolist()
            passages = packed.data[
                packed.bounds[group_start] : packed.bounds[group_end]
            ].view(PASSAGE_DTYPE)
            for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
                yield group_key, is_text, passages[start : start + _PASSAGE_BATCH_SIZE]
