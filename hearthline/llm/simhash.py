"""Near-duplicate detection that groups SimHash fingerprints by Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from hearthline.llm.batches import Texts, make_text_udf
from hearthline.llm.components import find_connected_components
from hearthline.llm.expressions import unique_column_name
from hearthline.llm.pigeonhole import BITS, find_hamming_edges
from hearthline.session import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null text and text without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: Texts) -> pa.Array:
        return pa.array(
            [_fingerprint(text_bytes, shingle_words) for text_bytes in texts],
            pa.int64(),
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components of fingerprints linked by a Hamming distance of at most
    ``max_distance``. Only ``doc_id`` and ``text`` are read. Duplicate rows and ids are preserved.
    Rows with a null id are grouped as usual, but ``component_id`` is null only if every id in the
    group is null. Texts without words form one group. Empty input gives empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with null ids last. Ties are broken by a hash of
    the whole row, and identical rows are deduplicated.
    """
    # Serialize to JSON so that columns of any type, including maps, can be hashed.
    other_cols_json = to_json(struct("*").dropFields("text"))
    row_hash = xxhash64("text", isnull("text"), other_cols_json).alias("row_hash")
    members = _assign_components(docs, shingle_words, max_distance, row_hash)
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_hash")).alias("first")
    representatives = members.groupBy("root").agg(first_row).select("first.*")
    # Duplicate rows are dropped before the shuffle. Non-null keys let the join reuse that shuffle.
    join_keys = [unique_column_name(docs, "id"), unique_column_name(docs, "hash")]
    non_null_id = zeroifnull("doc_id")
    representatives = materialize(
        representatives.select(non_null_id, "row_hash").toDF(*join_keys)
    )
    distinct_docs = docs.withColumns(
        dict(zip(join_keys, (non_null_id, row_hash)))
    ).dropDuplicates(join_keys)
    return distinct_docs.join(representatives, join_keys, "left_semi").drop(*join_keys)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_cols: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``root`` (its group's minimum fingerprint)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select("doc_id", fingerprint, *extra_cols))
    edges = find_hamming_edges(
        materialize(fingerprinted.select("fingerprint").distinct()), max_distance
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    return fingerprinted.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)
