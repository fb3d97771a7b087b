"""URL filtering by static rules, then a per-host tree of path templates. Uses no UDFs.

Similar pages on a site tend to have similar paths, so a few labels generalise well. For each host:

1. Segments that look like ids, are rare, or are unremarkable at a high-cardinality depth are
   replaced by the wildcard ``*``. A segment stays literal if its labels differ significantly from
   those of the wildcard.
2. Sibling branches are merged, as in ``/{de..fr}/*``, as long as no branch's labels differ
   significantly from those of the others combined.
3. A template is blocked if its smoothed bad-label rate reaches a threshold.

URLs are first aggregated into counts per shape (normalised path). Later steps aggregate or join
materialized tables, so Spark can broadcast the small ones and split partitions skewed by a host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    exp,
    explode,
    format_string,
    lit,
    ln,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hearthline.llm.expressions import bind, prefix_sums, unique_column_name
from hearthline.session import materialize

WILDCARD = "*"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Numbers, dates, hashes and UUIDs with an optional file extension, or anything with a long number.
_VARIABLE_SEGMENT = (
    r"^(?:[0-9][0-9_.-]*|(?=.*[0-9])[0-9a-fA-F-]{16,})(?:\.\w+)?$|[0-9]{5}"
)
_LABEL_COUNTS = ("n_labelled", "n_bad")
_PURITY_BINS = 100


class Rule(NamedTuple):
    """``allow`` or ``block`` a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateParams:
    """Parameters for learning and scoring path templates.

    A segment stays literal if it occurs in ``min_urls`` URLs at its depth, regardless of host size.
    At a depth with more than ``max_names`` distinct segments, it also needs ``standout`` times the
    geometric mean of their URL counts, or else ``min_urls`` labels that differ significantly from
    the rest of its wildcard.

    ``max_z`` is the z-score threshold for that test and for comparing siblings.
    Purity is the bad-label rate, smoothed with ``prior_weight`` pseudo-counts at ``prior_bad``.
    """

    min_urls: int = 3
    max_names: int = 1_000
    standout: float = 10.0
    max_z: float = 1.96
    prior_bad: float = 0.2
    prior_weight: float = 4.0
    block_purity: float = 0.7


def url_host(url: Column) -> Column:
    """Extract the host, with A-Z lower-cased; empty if there is no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    params: TemplateParams = TemplateParams(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` for each ``url``.

    ``labels`` has a ``url`` column and a ``bad`` flag. The longest matching rule sets the verdict,
    with ``block`` winning ties; if no rule matches, the template's purity is used.

    All rows are kept, and duplicate rows and labels each count. Null labels are ignored, and a
    template without labels gets the prior as its purity. A null URL, or one without ``://``, has an
    empty host and path. Paths are never truncated. Existing columns with an output name are
    overwritten. Empty input returns no rows.
    """
    url = col("url")
    temp_name = unique_column_name(pages, "found")
    matched = col(temp_name)
    host = url_host(url)
    path = url_path(url)
    templates = learn_templates(pages, labels, params).select(
        struct("*").alias(temp_name)
    )
    join_condition = (matched.host == host) & (
        matched.shape_id == xxhash64(_normalize_path(path))
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    template_verdict = when(matched.purity >= params.block_purity, "block").otherwise(
        "allow"
    )
    return (
        pages.join(templates, join_condition, "left")
        .withColumns({"host": host, "path": path})
        .withColumns(
            {"rule": rule.text, "template": matched.template, "purity": matched.purity}
        )
        .withColumn("verdict", coalesce(rule.verdict, template_verdict))
        .drop(temp_name)
    )


def learn_templates(
    pages: DataFrame, labels: DataFrame, params: TemplateParams = TemplateParams()
) -> DataFrame:
    """Return the ``template``, its label counts and its purity per ``host`` and ``shape_id``."""
    all_urls = pages.select("url", lit(None).cast("boolean").alias("bad"))
    all_urls = all_urls.union(
        labels.select("url", col("bad").cast("boolean")).dropna(subset="bad")
    )
    url = col("url")
    shapes = all_urls.groupBy(
        url_host(url).alias("host"), _normalize_path(url_path(url)).alias("shape")
    ).agg(
        F.count("*").alias("n_urls"),
        F.count("bad").alias("n_labelled"),
        count_if("bad").alias("n_bad"),
    )
    shape_cols = {"shape_id": xxhash64("shape"), "segments": split("shape", "/")}
    shapes = materialize(shapes.withColumns(shape_cols).drop("shape"))
    masked_shapes = _mask_rare_segments(shapes, params)
    shapes = _merge_similar_branches(
        _restore_significant_segments(masked_shapes, shapes, params), params
    )
    shapes = shapes.withColumn("template", array_join("segments", "/"))

    totals = materialize(_sum_label_counts(shapes, "host", "template"))
    smoothed_bad = col("n_bad") + params.prior_weight * params.prior_bad
    purity = try_divide(smoothed_bad, col("n_labelled") + params.prior_weight)
    templates = shapes.select("host", "shape_id", "template").join(
        totals, ["host", "template"]
    )
    return materialize(templates.withColumn("purity", purity))


def _normalize_path(path: Column) -> Column:
    """Drop empty path segments and replace id-like segments with the wildcard."""
    segments = transform(
        array_remove(split(path, "/"), ""),
        lambda segment: when(segment.rlike(_VARIABLE_SEGMENT), WILDCARD).otherwise(
            segment
        ),
    )
    return concat(lit("/"), array_join(segments, "/"))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = lit(rule.host + rule.path).alias("text"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(is_match, struct(*fields))

    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    no_match = lit(None).cast("struct<text: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _LABEL_COUNTS))


def _steps(shapes: DataFrame, *array_cols: str) -> DataFrame:
    """Explode shapes into one row per segment, with a hash of the path prefix as ``parent``.

    ``array_cols`` are zipped with the segments. No row copies the full path, so long paths stay
    cheap.
    """
    segment_hashes = transform(
        "segments", lambda segment, depth: xxhash64(depth, segment)
    )
    prefix_hashes = prefix_sums(
        segment_hashes, lambda left, right: left.bitwiseXOR(right)
    ).alias("down_to")
    exploded = posexplode(
        arrays_zip(col("segments").alias("segment"), prefix_hashes, *array_cols)
    )
    other_cols = [
        name for name in shapes.columns if name not in ("segments", *array_cols)
    ]
    segment_rows = shapes.select(*other_cols, exploded.alias("depth", "step")).select(
        *other_cols, "depth", "step.*"
    )
    return segment_rows.withColumn(
        "parent", col("down_to").bitwiseXOR(xxhash64("depth", "segment"))
    )


def _rebuild_shapes(segment_rows: DataFrame, segment: Column) -> DataFrame:
    """Collect exploded rows back into shapes, using ``segment`` as the value at each depth."""
    sorted_segments = sort_array(
        collect_list(struct("depth", segment.alias("segment")))
    )
    grouped = segment_rows.groupBy("host", "shape_id", *_LABEL_COUNTS)
    return materialize(grouped.agg(sorted_segments["segment"].alias("segments")))


def _mask_rare_segments(shapes: DataFrame, params: TemplateParams) -> DataFrame:
    """Replace rare segments with the wildcard.

    Segments are counted by depth, so ``posts`` in ``/user/<name>/posts`` stays literal.
    """
    depth_key = ["host", "depth"]
    segment_key = ["host", "depth", "segment"]
    segment_rows, n = _steps(shapes), col("n")
    segment_counts = materialize(
        segment_rows.groupBy(*segment_key).agg(F.sum("n_urls").alias("n"))
    )
    threshold = when(F.count("*") > params.max_names, params.standout * exp(avg(ln(n))))
    depth_thresholds = (
        segment_counts.groupBy(*depth_key)
        .agg(threshold.alias("bar"))
        .dropna(subset="bar")
    )
    frequent = segment_counts.filter(n >= params.min_urls).join(
        materialize(depth_thresholds), depth_key, "left"
    )
    literals = frequent.filter(n >= zeroifnull("bar"))
    segment_rows = segment_rows.join(
        literals.select(*segment_key, "n"), segment_key, "left"
    )
    is_literal = n.isNotNull() | (col("segment") == "")
    return _rebuild_shapes(
        segment_rows, when(is_literal, col("segment")).otherwise(WILDCARD)
    )


def _proportions_differ(
    n_bad: Column, n: Column, other_bad: Column, other_n: Column, max_z: float
) -> Column:
    """Return whether two bad-label rates differ significantly under a two-proportion z-test."""
    pooled_rate = (n_bad + other_bad) / (n + other_n)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n + try_divide(lit(1), other_n))
    )
    return F.abs(n_bad / n - try_divide(other_bad, other_n)) > max_z * std_error


def _restore_significant_segments(
    masked_shapes: DataFrame, shapes: DataFrame, params: TemplateParams
) -> DataFrame:
    """Unmask segments whose labels differ significantly from the rest of their wildcard's.

    Each pass restores only the shallowest such segment of a shape, because deeper segments then
    belong to a different wildcard. The counts for the rest are smoothed, so they fall back to the
    prior when there are no other labels.
    """
    shape_key = ["host", "shape_id"]
    parent_key = ["host", "parent"]
    literal_key = ["host", "parent", "literal"]
    literals = shapes.select(*shape_key, col("segments").alias("literal"))
    n = col("n_labelled")
    n_bad = col("n_bad")
    is_wildcard = col("segment") == WILDCARD
    rest_n = col("pool_n") - n + params.prior_weight
    rest_bad = col("pool_bad") - n_bad + params.prior_weight * params.prior_bad
    while True:
        segment_rows = _steps(masked_shapes.join(literals, shape_key), "literal")
        masked_counts = materialize(
            _sum_label_counts(segment_rows.filter(is_wildcard & (n > 0)), *literal_key)
        )
        candidates = masked_counts.filter(
            (col("literal") != WILDCARD) & (n >= params.min_urls)
        )
        if candidates.isEmpty():
            return masked_shapes
        totals = materialize(
            _sum_label_counts(masked_counts, *parent_key).toDF(
                *parent_key, "pool_n", "pool_bad"
            )
        )
        significant = candidates.join(totals, parent_key).filter(
            _proportions_differ(n_bad, n, rest_bad, rest_n, params.max_z)
        )
        significant = materialize(
            significant.select(*literal_key, lit(True).alias("tells"))
        )
        if significant.isEmpty():
            return masked_shapes
        min_depth = F.min(when(col("tells"), col("depth"))).over(
            Window.partitionBy(*shape_key)
        )
        segment = when(col("depth") == min_depth, col("literal")).otherwise(
            col("segment")
        )
        segment_rows = segment_rows.join(significant, literal_key, "left").withColumn(
            "segment", segment
        )
        masked_shapes = _rebuild_shapes(segment_rows, col("segment"))


def _merge_similar_branches(shapes: DataFrame, params: TemplateParams) -> DataFrame:
    """Bin labelled siblings by bad-label rate, then merge runs of similar bins.

    Only a node's bins are collected into one row, so row size is bounded however many children it
    has. Unlabelled branches are never merged.
    """
    node_key = ["host", "parent", "segment"]
    segment_rows = _steps(shapes)
    n = col("n_labelled")
    n_bad = col("n_bad")
    segment = col("segment")
    nodes = _sum_label_counts(segment_rows, *node_key).filter(n > 0)
    nodes = materialize(nodes.withColumn("bin", ceil(_PURITY_BINS * n_bad / n)))
    bin_key = ["host", "parent", "bin"]
    bins = nodes.groupBy(*bin_key).agg(
        *(F.sum(name).alias(name) for name in _LABEL_COUNTS),
        F.min(segment).alias("first"),
        F.max(segment).alias("last"),
        F.max(segment == WILDCARD).alias("has_wildcard"),
    )
    siblings = sort_array(collect_list(struct("bin", *bins.columns[len(bin_key) :])))
    branch = col("branch")
    first = array_min(branch["first"])
    last = array_max(branch["last"])
    merged_segment = (
        when(array_max(branch.has_wildcard), WILDCARD)
        .when(first == last, first)
        .otherwise(format_string("{%s..%s}", first, last))
    )
    bins = materialize(
        bins.groupBy("host", "parent")
        .agg(siblings.alias("siblings"))
        .withColumn(
            "branch", explode(_group_bins_into_branches(col("siblings"), params.max_z))
        )
        .select(
            "host",
            "parent",
            explode(branch["bin"]).alias("bin"),
            merged_segment.alias("merged"),
        )
    )
    segment_rows = segment_rows.join(
        nodes.join(bins, bin_key).select(*node_key, "merged"), node_key, "left"
    )
    return _rebuild_shapes(segment_rows, coalesce("merged", "segment"))


def _group_bins_into_branches(bins: Column, max_z: float) -> Column:
    """Greedily group sorted bins into runs, extending a run only if it stays homogeneous.

    A run is homogeneous if no bin differs significantly from the rest and all bins have the same
    majority label. Comparing only adjacent bins would let a chain of small branches merge a clean
    branch with an entirely bad one.
    """

    def is_homogeneous(run: Column) -> Column:
        n, n_bad = (
            aggregate(run[name], lit(0).cast("long"), add) for name in _LABEL_COUNTS
        )

        def is_outlier(member: Column) -> Column:
            differs = _proportions_differ(
                member.n_bad,
                member.n_labelled,
                n_bad - member.n_bad,
                n - member.n_labelled,
                max_z,
            )
            return differs | ((2 * member.n_bad > member.n_labelled) != (2 * n_bad > n))

        return ~exists(run, is_outlier)

    def add(total: Column, count: Column) -> Column:
        return total + count

    def append_bin(runs: Column, next_bin: Column) -> Column:
        def extend_or_start_run(candidate_run: Column) -> Column:
            with_extended_run = array_prepend(
                F.slice(runs, 2, size(runs)), candidate_run
            )
            with_new_run = array_prepend(runs, array(next_bin))
            return when(is_homogeneous(candidate_run), with_extended_run).otherwise(
                with_new_run
            )

        return bind(array_append(runs[0], next_bin), extend_or_start_run)

    return aggregate(
        F.slice(bins, 2, size(bins)), array(F.slice(bins, 1, 1)), append_bin
    )
