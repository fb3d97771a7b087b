"""Extract the main text of web pages using per-host wrapper induction.

Each page is parsed once into its text nodes and its shape (markup structure). Pages are aggregated
by shape, and each host's shapes are merged into a wrapper in two stages, so that a very large host
is spread across many tasks. A host whose markup is too varied for one wrapper gets several, grouped
by layout. Each wrapper is then applied per shape rather than per page to determine which slots hold
the article. Only the resulting small extraction rules are joined back to the page texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.llm.batches import CHUNK_BYTES, Texts, slices_by_weight
from hearthline.llm.expressions import unique_column_name
from hearthline.llm.regions import (
    MIN_TEMPLATE_PAGES,
    ExtractionRule,
    SiteProfile,
    get_text_slots,
)
from hearthline.llm.urls import url_host
from hearthline.llm.wrappers import Node, generalise, build_page_wrapper
from hearthline.operators.distribution import join_salted
from hearthline.session import materialize

MAX_NODES = 2_000
HOST_SPLITS = 256

_BATCH_ROWS = 256
_SHAPE_KEYS = ["host", "order"]
_SHAPE_ARROW_SCHEMA = pa.schema(
    {"host": pa.string(), "order": pa.int64(), "wrapper": pa.binary()}
)
_PARSED_ARROW_SCHEMA = pa.schema(
    [
        *_SHAPE_ARROW_SCHEMA,
        ("texts", pa.list_(pa.string())),
        ("slots", pa.list_(pa.int32())),
    ]
)
_EXTRACTION_RULE_TYPE = pa.struct(
    dict.fromkeys(ExtractionRule._fields, pa.list_(pa.int64()))
)
_EXTRACTION_RULE_ARROW_SCHEMA = pa.schema(
    {"host": pa.string(), "order": pa.int64(), "cut": _EXTRACTION_RULE_TYPE}
)
_MERGED_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "order": pa.int64(),
        "n_pages": pa.int64(),
        "expression": pa.string(),
        "wrapper": pa.binary(),
        "shapes": pa.list_(pa.int64()),
        "is_full": pa.bool_(),
    }
)
_MERGED_SCHEMA = from_arrow_schema(_MERGED_ARROW_SCHEMA)


def infer_wrappers(
    pages: DataFrame, max_nodes: int = MAX_NODES, host_splits: int = HOST_SPLITS
) -> DataFrame:
    """Infer wrappers for each ``host`` from the ``url`` and ``html`` columns.

    Each result is returned both as bytes (``wrapper``) and as a string (``expression``). A host that
    fits within ``max_nodes`` has one wrapper, with null ``shapes``. Other hosts have one or more per
    layout, each listing its shape hashes in ``shapes``. Every page is counted in the ``n_pages`` of
    exactly one wrapper. A wrapper may exceed ``max_nodes`` if splitting it would leave too few pages
    to distinguish template from content. Shapes are merged in a deterministic order, regardless of
    partitioning.
    """
    return _build_wrappers(
        _aggregate_shapes(_parse_pages(pages.select("url", "html"))),
        max_nodes,
        host_splits,
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in page order, separated by blank lines.

    Pass ``wrappers`` from an earlier crawl to reuse them; otherwise they are inferred from ``pages``.
    Character references are decoded and whitespace within a block is collapsed to a single space.

    All rows are preserved, including duplicates, and pages are parsed in full regardless of length
    or nesting depth. Empty input yields no rows. Null, empty or boilerplate-only HTML yields empty
    text. URLs without a host are grouped under the empty host. If a host has no wrapper, each of its
    shapes acts as its own wrapper. An unseen shape on a host with several wrappers falls back to the
    one with the most pages.
    """

    @arrow_udf("string")
    def extract_article(texts: pa.Array, slots: pa.Array, rules: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), slots.to_pylist(), rules.to_pylist())
        return pa.array(
            [
                ExtractionRule(*map(set, rule.values())).text(*page)
                for *page, rule in rows
            ],
            "string",
        )

    parsed = materialize(_parse_pages(pages))
    shapes = _aggregate_shapes(parsed)
    wrappers = (
        _build_wrappers(shapes, MAX_NODES, HOST_SPLITS)
        if wrappers is None
        else wrappers
    )
    temp_column = unique_column_name(pages, "article")
    return (
        join_salted(parsed, _build_extraction_rules(shapes, wrappers), _SHAPE_KEYS)
        .select("row.*", extract_article("texts", "slots", "cut").alias(temp_column))
        .withColumn("text", col(temp_column))
        .drop(temp_column)
    )


def extract_page_text(html: str, wrapper: Node | None = None) -> str:
    """Extract the main text of a single page using its host's wrapper."""
    page, texts = build_page_wrapper(html)
    return SiteProfile(wrapper).cut(page).text(texts, get_text_slots(page, len(texts)))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its ``texts``, their ``slots`` and its shape hash (``order``).

    The input columns other than ``html`` are kept in the ``row`` struct. Within each chunk of a
    batch, pages with the same host and shape are pre-aggregated, and only the first of them carries
    the merged ``wrapper``.
    """

    def parse_chunk(hosts: list[str], htmls: list[str | None]) -> pa.Array:
        rows, merged_by_shape = [], {}
        for host, html in zip(hosts, htmls):
            wrapper, texts = build_page_wrapper(html or "")
            row = {"host": host, "order": wrapper.shape(), "texts": texts}
            rows.append(row | {"slots": get_text_slots(wrapper, len(texts))})
            _, merged_wrapper = merged_by_shape.setdefault(
                (host, row["order"]), (rows[-1], wrapper)
            )
            if merged_wrapper is not wrapper:
                generalise(merged_wrapper, wrapper)
        for row, wrapper in merged_by_shape.values():
            row["wrapper"] = wrapper.pack()
        return pa.array(rows, pa.struct(_PARSED_ARROW_SCHEMA))

    @arrow_udf(from_arrow_schema(_PARSED_ARROW_SCHEMA))
    def parse(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        chunks = slices_by_weight(Texts.of(htmls).sizes + 1, 8 * CHUNK_BYTES)
        parsed = [
            parse_chunk(hosts[chunk].to_pylist(), htmls[chunk].to_pylist())
            for chunk in chunks
        ]
        return pa.concat_arrays(parsed)

    # A row's result depends on its batch, so Spark must not re-evaluate the UDF after a filter.
    page = parse.asNondeterministic()(url_host(col("url")), "html").alias("page")
    return pages.select(expr("struct(* EXCEPT (html)) AS row"), page).select(
        "row", "page.*"
    )


def _aggregate_shapes(parsed: DataFrame) -> DataFrame:
    """Return one ``wrapper`` per host and shape, using two-stage salted aggregation to handle skew."""

    def merge_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (host, shape_hash), rows in groupby(
            _batches_to_rows(batches), itemgetter(*_SHAPE_KEYS)
        ):
            wrapper = reduce(generalise, (Node.unpack(row["wrapper"]) for row in rows))
            yield {"host": host, "order": shape_hash, "wrapper": wrapper.pack()}

    shapes = parsed.select(*_SHAPE_KEYS, "wrapper").dropna(subset="wrapper")
    for salt in (spark_partition_id() % HOST_SPLITS, lit(0)):
        salted = shapes.withColumn("salt", salt).repartition(*_SHAPE_KEYS, "salt")
        shapes = salted.sortWithinPartitions(*_SHAPE_KEYS).mapInArrow(
            lambda batches: _rows_to_batches(
                merge_by_shape(batches), _SHAPE_ARROW_SCHEMA
            ),
            from_arrow_schema(_SHAPE_ARROW_SCHEMA),
        )
    return materialize(shapes)


def _build_wrappers(shapes: DataFrame, max_nodes: int, host_splits: int) -> DataFrame:
    def merge_by_keys(df: DataFrame, *keys) -> DataFrame:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "order")
        return materialize(
            sorted_df.mapInArrow(
                lambda batches: _merge_wrappers(batches, keys, max_nodes),
                _MERGED_SCHEMA,
            )
        )

    def merge_by_layout(df: DataFrame) -> DataFrame:
        salted = df.withColumn("split", col("order") % host_splits)
        partial_wrappers = merge_by_keys(salted, "host", "layout", "split")
        mergeable = partial_wrappers.where("NOT is_full").drop("expression")
        return partial_wrappers.where("is_full").union(
            merge_by_keys(mergeable, "host", "layout")
        )

    null_shapes = lit(None).cast("array<long>")
    wrappers = merge_by_layout(
        shapes.withColumns({"layout": lit(0), "shapes": null_shapes})
    )
    oversized_hosts = wrappers.where("is_full").select("host")
    if not oversized_hosts.isEmpty():
        oversized_hosts = materialize(oversized_hosts.distinct())
        layout_shapes = _with_layouts(
            join_salted(shapes, oversized_hosts, ["host"], "semi")
        )
        layout_wrappers = merge_by_layout(
            layout_shapes.withColumn("shapes", array("order"))
        )
        wrappers = materialize(
            wrappers.join(oversized_hosts, "host", "anti").unionByName(layout_wrappers)
        )
    return wrappers.select("host", "n_pages", "expression", "wrapper", "shapes")


def _build_extraction_rules(shapes: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Compute the extraction rule (``cut``) for each shape.

    Each wrapper is replicated once per split of its shapes and sorted ahead of them.
    """

    def derive_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in groupby(_batches_to_rows(batches), itemgetter(*group_keys)):
            profile = SiteProfile(None)
            for row in rows:
                if row["order"] is None:
                    profile = SiteProfile(Node.unpack(row["wrapper"]))
                else:
                    yield row | {
                        "cut": profile.cut(Node.unpack(row["wrapper"]))._asdict()
                    }

    # A host's wrappers have disjoint shapes, so the minimum shape hash identifies each wrapper.
    wrappers = wrappers.withColumn("number", coalesce(array_min("shapes"), lit(-1)))
    largest_per_host = wrappers.groupBy("host").agg(
        F.max(struct("n_pages", "number")).alias("largest")
    )
    shape_to_wrapper = wrappers.select(
        "host", explode("shapes").alias("order"), "number"
    )
    group_keys = ["host", "number", "split"]
    assigned_shapes = materialize(
        join_salted(shapes, largest_per_host, ["host"], "left")
        .join(shape_to_wrapper, _SHAPE_KEYS, "left")
        .withColumn("number", coalesce("number", "largest.number"))
        .select(
            *_SHAPE_KEYS,
            "wrapper",
            "number",
            (col("order") % HOST_SPLITS).alias("split"),
        )
    )
    replicated_wrappers = (
        assigned_shapes.select(*group_keys)
        .distinct()
        .join(wrappers, group_keys[:2])
        .select(*group_keys, "wrapper")
    )
    combined = assigned_shapes.unionByName(
        replicated_wrappers, allowMissingColumns=True
    ).repartition(*group_keys)
    return materialize(
        combined.sortWithinPartitions(*group_keys, "order").mapInArrow(
            lambda batches: _rows_to_batches(
                derive_rules(batches), _EXTRACTION_RULE_ARROW_SCHEMA
            ),
            from_arrow_schema(_EXTRACTION_RULE_ARROW_SCHEMA),
        )
    )


def _with_layouts(shapes: DataFrame) -> DataFrame:
    """Add ``layout``: a hash of each shape's labels, excluding those that are rare on its host.

    Labels need at least ``MIN_TEMPLATE_PAGES`` pages to count. Layouts with too few pages to infer a
    template are pooled as layout 0.
    """

    def summarize_shapes(packed_wrappers: pa.Array) -> pa.Array:
        roots = (Node.unpack(wrapper.as_py()) for wrapper in packed_wrappers)
        rows = [
            (root.pages, list({node.label for node in _element_nodes(root)}))
            for root in roots
        ]
        return pa.array(
            rows, pa.struct({"n_pages": pa.int64(), "labels": pa.list_(pa.string())})
        )

    def filter_frequent(df: DataFrame, key: str) -> DataFrame:
        page_counts = df.groupBy("host", key).agg(F.sum("n_pages").alias("n"))
        frequent_keys = materialize(page_counts.where(col("n") >= MIN_TEMPLATE_PAGES))
        return df.join(frequent_keys, ["host", key], "semi")

    shape_keys = ["host", "order"]
    summary = arrow_udf(summarize_shapes, "n_pages long, labels array<string>")(
        "wrapper"
    ).alias("about")
    labels = shapes.select(*shape_keys, summary)
    labels = labels.select(
        *shape_keys, "about.n_pages", explode("about.labels").alias("label")
    )
    labels = materialize(
        labels.groupBy(*shape_keys, "label").agg(F.sum("n_pages").alias("n_pages"))
    )
    layouts = filter_frequent(labels, "label").groupBy(*shape_keys)
    layout_hash = xxhash64(sort_array(collect_list("label"))).alias("layout")
    layouts = materialize(layouts.agg(layout_hash, F.max("n_pages").alias("n_pages")))
    shapes = shapes.join(
        filter_frequent(layouts, "layout").drop("n_pages"), shape_keys, "left"
    )
    return shapes.fillna({"layout": 0})


def _element_nodes(wrapper: Node) -> list[Node]:
    return [node for node in wrapper.walk() if not node.is_group]


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


@dataclass
class _Folded:
    """A merged wrapper and, if they are tracked, the hashes of the shapes it covers."""

    wrapper: Node
    shapes: list[int] | None

    def add(self, other: "_Folded") -> None:
        generalise(self.wrapper, other.wrapper)
        if other.shapes:
            self.shapes += other.shapes

    def has_room(self, other: "_Folded", max_nodes: int) -> bool:
        wrappers = self.wrapper, other.wrapper
        node_counts = [len(wrapper.walk()) for wrapper in wrappers]
        if self.wrapper.pages < MIN_TEMPLATE_PAGES or sum(node_counts) <= max_nodes:
            return True
        trial_merge = generalise(*(Node.unpack(wrapper.pack()) for wrapper in wrappers))
        return len(trial_merge.walk()) <= max(max_nodes, *node_counts)


def _merge_wrappers(
    batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a sorted stream of partial wrappers by key, starting a new wrapper when one is full."""

    def merge_group(rows: Iterator[dict]) -> Iterator[tuple[_Folded, bool]]:
        partials = (_Folded(Node.unpack(row["wrapper"]), row["shapes"]) for row in rows)
        last_full, current = None, next(partials)
        for partial in partials:
            if current.has_room(partial, max_nodes):
                current.add(partial)
                continue
            if last_full:
                yield last_full, True
            last_full, current = current, partial
        if last_full and current.wrapper.pages < MIN_TEMPLATE_PAGES:
            last_full.add(current)
        else:
            yield current, False
        if last_full:
            yield last_full, True

    def generate_rows() -> Iterator[dict]:
        for (host, layout, *split), rows in groupby(
            _batches_to_rows(batches), itemgetter(*keys)
        ):
            for merged, is_full in merge_group(rows):
                yield {
                    "host": host,
                    "layout": layout,
                    "order": sum(split),
                    "n_pages": merged.wrapper.pages,
                    "expression": merged.wrapper.expression(),
                    "wrapper": merged.wrapper.pack(),
                    "shapes": merged.shapes,
                    "is_full": is_full,
                }

    return _rows_to_batches(generate_rows(), _MERGED_ARROW_SCHEMA)
