"""Prebuilt queries that apply each operator to a full table. Most take ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from hearthline.functions.sql import literal
from hearthline.llm import (
    chat,
    credentials,
    decontamination,
    extraction,
    manifest,
    mixing,
    neighbours,
    quality,
    repeats,
    simhash,
    toxicity,
    urls,
    whitening,
)
from hearthline.llm.vectors import quantize
from hearthline.session import materialize
from hearthline.sources.tables import read_table

URL_RULES = (
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.7


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts, compression ratios and a quality verdict from bands fitted on labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated = quality.evaluate_quality(docs, quality.fit_bands(docs, labels))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    chunk_cols = ("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks")
    verdict_cols = ("base_failed", "kept", "reason", "symbol_heavy")
    return evaluated.select("doc_id", *count_cols, *verdict_cols, "ratio", *chunk_cols)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint (16 hex digits) and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using its host's wrapper."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its path template's purity.

    Pages are joined to labels on the document id at the end of the URL path. A page is labelled
    bad if its document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    path_id = regexp_extract(urls.url_path(col("url")), r"/([0-9]+)(?:\.html|/)?$", 1)
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(expr("max(greatest(quality = 0, toxic = 1))").alias("bad"))
    labelled = pages.select("url", path_id.try_cast("long").alias("doc_id")).join(
        labels, "doc_id"
    )
    verdicts = urls.filter_urls(pages, labelled, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matched items with evidence."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Return digests of the turns and of the text under the loss mask, decoded from the tokens."""
    turn_texts = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return chat.decode_conversations(chat.format_conversations(turns)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def linked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans as ``kind:start:end`` and hash the strong matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents")
    return credentials.scan_secrets(docs, with_names=True).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("secrets", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def poisson_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal counts and a digest of the kept bytes."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    forest = neighbours.build_forest(vectors)
    return neighbours.search_forest(forest, vectors.filter("vec_id % 20 = 0"), k=20)


def proof_digests(docs: DataFrame, presented_text: str = "text") -> DataFrame:
    """Return each document's Merkle leaf, roots and proof digest, and verify ``presented_text``."""
    fields = (
        presented_text if name == "text" else name for name in manifest.DOCUMENT_FIELDS
    )
    presented_leaf = manifest.leaf_digest(*fields).alias("presented")
    proofs = manifest.build_proofs(
        manifest.build_manifest(docs, keep=["doc_id", presented_leaf])
    )
    siblings = transform("proof", lambda step: concat(step.before, step.after))
    return proofs.select(
        *("entry.doc_id", "leaf", "subroot", "root"),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        manifest.compute_root_from_proof(col("entry.presented"), col("proof")).alias(
            "folded_root"
        ),
    ).withColumn("verified", col("folded_root") == col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top eight whitened components.

    Embeddings are first quantized to steps of 1/1024 and offset by 100,000. ``deviation`` is n
    squared times the row's squared distance from the mean. From a few million rows on it overflows
    a long and becomes null; ``wide_deviation`` still holds the exact value.
    """
    quantized = quantize(col("embedding"), 1024, 100_000).alias("embedding")
    vectors = materialize(
        read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    )
    model = whitening.fit_whitening(vectors)
    whitened = whitening.whiten(
        vectors.filter(model.takes(col("embedding"))), model, n_components=8
    )
    rows = materialize(
        whitened.selectExpr("vec_id", "whitened", f"{_deviation_expr(model)} AS wide")
    )
    explained = f"CAST({literal(model.explained[:8].tolist())} AS array<double>)"
    return rows.selectExpr("vec_id", "wide", "posexplode(whitened)").selectExpr(
        "vec_id",
        "pos + 1 AS component",
        f"{model.n_rows}L AS n",
        "try_cast(wide AS long) AS deviation",
        "col AS whitened",
        f"{explained}[pos] AS explained",
        f"{literal(whitening.identity_error(rows))} AS identity_error",
        "string(wide) AS wide_deviation",
    )


def _deviation_expr(model: whitening.Whitening) -> str:
    """Build a SQL expression for ``sum((n*x - S)^2)`` as a decimal, or null on overflow.

    With ``S = n*q + r`` and ``y = x - q``, this expands to
    ``n^2 * sum(y^2) - 2*n * sum(y*r) + sum(r^2)``, whose sums are small enough to fit in longs.
    """
    n = model.n_rows
    quotients = f"CAST({literal([total // n for total in model.sums])} AS array<long>)"
    remainders = f"CAST({literal([total % n for total in model.sums])} AS array<long>)"
    offsets = f"zip_with(embedding, {quotients}, (x, q) -> try_subtract(x, q))"

    def sum_expr(terms: str) -> str:
        return (
            f"CAST(aggregate({terms}, 0L, (a, b) -> try_add(a, b)) AS decimal(19, 0))"
        )

    squares = sum_expr(f"transform({offsets}, y -> try_multiply(y, y))")
    products = sum_expr(
        f"zip_with({offsets}, {remainders}, (y, r) -> try_multiply(y, r))"
    )
    constant = sum((total % n) ** 2 for total in model.sums)
    return f"try_add(try_multiply({n * n}BD, {squares}), {constant}BD - {2 * n}BD * {products})"
