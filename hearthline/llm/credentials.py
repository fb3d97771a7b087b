"""Secret scans that link the parts of a credential, with built-in functions only.

A working credential has parts: who (an *identifier*), the proof (a *secret*) and where (an
*endpoint*). Strong patterns are reported wherever they match. Weak ones, such as a user name, a
URL or a random-looking word, are everyday text alone, and are reported only when a complementary
part lies in the same scope. A scope ends at a blank line or a ``[section]`` line.

No scope crosses a document, so the interval join of weak candidates with their partners runs
inside the row, by binary search in sorted arrays. Nothing is shuffled, no pairs are formed, and a
text with n matches costs n log n.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from hearthline.llm.expressions import (
    bind,
    count_at_most,
    prefix_sums,
    unique_column_name,
)


@dataclass(frozen=True)
class Detector:
    """A Java pattern for one part of a credential. The part is ``group``, which ends the match.

    Every match holds one of the ``needles``, which are much cheaper to look for than the pattern.
    A weak part is reported only with a partner, unless its pattern says enough ``alone``.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    group: int = 0
    min_length: int = 1
    needles: tuple[str, ...] = (":", "=")
    alone: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME_PATTERN = "(?i)(password|passwd|secret|token|api_?key)"
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_VALUE_SUFFIX_PATTERN = r"""[!@#$%^&*?~][^\s"',;<>]*"""
_URL_USER = r"[^\s:/@]*+"
_URL_PASSWORD = r"[^\s/@]++"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        strong=True,
        pattern=f"{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        group=2,
        min_length=6,
    ),
    Detector(
        "access",
        "identifier",
        strong=True,
        pattern="AKIA[A-Z0-9]{16,}",
        needles=("AKIA",),
    ),
    Detector("hex", "secret", strong=True, pattern="[0-9a-f]{24,}", needles=("",)),
    Detector(
        "account",
        "identifier",
        strong=False,
        pattern=(
            r"(?i)(?:user(?:_?name|_?id)?|login|account(?:_?name)?|(?:client|app|key|account)_?id)"
            rf"{_ASSIGNMENT_PATTERN}([A-Za-z0-9@+_.-]+)"
        ),
        group=1,
        min_length=2,
    ),
    Detector(
        "passcode",
        "secret",
        strong=False,
        pattern=(
            r"(?i)(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|key|auth)"
            rf"""{_ASSIGNMENT_PATTERN}([^\s"',;]+)"""
        ),
        group=1,
        min_length=4,
    ),
    Detector(
        "random",
        "secret",
        strong=False,
        pattern=(
            r"(?<![\w+/-])(?=[\w+/-]{20})"
            r"(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+={0,2}"
        ),
        needles=tuple(digits),
    ),
    Detector(
        "endpoint",
        "endpoint",
        strong=False,
        pattern=(
            rf"(?i)(?<![a-z0-9])(?:(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}|(?=[a-z0-9]++://))"
            r"""([^\s"'<>,;]+)"""
        ),
        group=1,
        min_length=4,
    ),
    # What is left of an assigned value after a sign that the strong pattern stops at.
    Detector(
        "value_rest",
        "secret",
        strong=False,
        pattern=f"{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6,}}+({_VALUE_SUFFIX_PATTERN})",
        group=2,
        alone=True,
    ),
    # The three parts of scheme://user:password@host.
    *(
        Detector(
            kind, role, strong=False, pattern=f"://{pattern}", group=1, needles=("://",)
        )
        for kind, role, pattern in (
            ("url_user", "identifier", f"({_URL_USER})(?=:{_URL_PASSWORD}@)"),
            ("url_password", "secret", f"{_URL_USER}:({_URL_PASSWORD})(?=@)"),
            (
                "url_host",
                "endpoint",
                rf"""{_URL_USER}:{_URL_PASSWORD}@([^\s"'<>,;/]+)""",
            ),
        )
    ),
)

# The roles whose presence makes a weak candidate of a role worth reporting.
COMPLEMENTARY_ROLES = {
    "identifier": ("secret",),
    "secret": ("identifier", "endpoint"),
    "endpoint": ("secret",),
}

SCOPE_END_PATTERN = r"\n[ \t\r]*(?:\n|(?=\[[\w .-]+\][ \t\r]*\n))"

_SPANS_TYPE = "array<struct<start: int, end: int, match_start: int>>"
_MAX_OFFSET = 2**31 - 1


def scan_secrets(
    docs: DataFrame, reach: int | None = None, with_names: bool = False
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``strong`` of each part in ``text``.

    Offsets count code points from 0, the end is exclusive, and the span of an assignment is its
    value; ``with_names`` makes each strong span its whole match, from the assigned name on.
    Spans are ordered by start, ties as in ``DETECTORS``. Parts are linked across their
    whole scope, or, if ``reach`` is given, across at most so many characters of it. Each row is
    scanned alone and whole, so repeated rows get equal results and other columns may hold anything.
    A null or empty text has no spans, and an empty table gives no rows.
    """
    return docs.withColumn(
        "secrets", _find_secrets(coalesce("text", lit("")), reach, with_names)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace in ``text`` what ``scan_secrets`` finds, with one mask for spans that touch.

    Every row stays. A text without findings, a null one included, is unchanged. Where a text
    changes, ``length_column`` is set to its new number of characters.
    """
    text = col("text")
    name = unique_column_name(docs, "masked")

    def redacted(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(text, spans, mask))

    changes = {"text": coalesce(name, text)}
    if length_column:
        changes[length_column] = coalesce(length(name), col(length_column))
    masked = bind(_find_secrets(coalesce(text, lit("")), reach), redacted)
    return docs.withColumn(name, masked).withColumns(changes).drop(name)


def _find_secrets(text: Column, reach: int | None, with_names: bool = False) -> Column:
    def linked(parts: Column) -> Column:
        joined = bind(
            _build_position_index(text, parts),
            lambda at: F.filter(
                parts,
                lambda part: part.alone | _has_complementary_part(part, at, reach),
            ),
        )
        return when(forall(parts, lambda part: part.alone), parts).otherwise(joined)

    def reported(part: Column) -> Column:
        return struct(
            *(part[name].alias(name) for name in ("kind", "start", "end", "strong"))
        )

    def widened(part: Column) -> Column:
        return part.withField(
            "start", when(part.strong, part.match_start).otherwise(part.start)
        )

    candidates = concat(*(_detect_parts(text, detector) for detector in DETECTORS))
    parts = bind(sort_array(candidates), linked)
    return transform(
        sort_array(transform(parts, widened)) if with_names else parts, reported
    )


def _detect_parts(text: Column, detector: Detector) -> Column:
    def described(span: Column) -> Column:
        return struct(
            span.start.alias("start"),
            lit(DETECTORS.index(detector)).alias("precedence"),
            span.end.alias("end"),
            lit(detector.kind).alias("kind"),
            lit(detector.role).alias("role"),
            lit(detector.strong).alias("strong"),
            lit(detector.strong or detector.alone).alias("alone"),
            span.match_start.alias("match_start"),
        )

    may_match = reduce(or_, map(text.contains, detector.needles))
    spans = when(may_match, _match_spans(text, detector.pattern, detector.group))
    spans = spans.otherwise(array().cast(_SPANS_TYPE))
    long_enough = F.filter(
        spans, lambda span: span.end - span.start >= detector.min_length
    )
    return transform(long_enough, described)


def _match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Where ``group`` lies in each match. A match ends after all gaps and matches up to it."""

    def placed(found: Column, end: Column) -> Column:
        span = _make_span(end - length(found.value), end)
        return span.withField("match_start", end - length(found.match))

    def paired(match: Column, value: Column) -> Column:
        return struct(match.alias("match"), value.alias("value"))

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        spans = zip_with(zip_with(matches, values, paired), ends, placed)
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return bind(regexp_extract_all(text, lit(pattern), 0), located)


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _span_boundaries(spans: Column) -> Column:
    """The starts and the ends of spans that are ordered by start, each sorted."""
    return struct(
        spans["start"].alias("starts"), sort_array(spans["end"]).alias("ends")
    )


def _build_position_index(text: Column, parts: Column) -> Column:
    """The searched side of the join: scope ends, strong parts, and the partners of each role."""

    def partners(role: str) -> Column:
        return _span_boundaries(
            F.filter(parts, lambda part: part.role.isin(*COMPLEMENTARY_ROLES[role]))
        ).alias(role)

    return struct(
        _match_spans(text, SCOPE_END_PATTERN)["start"].alias("scope_ends"),
        _span_boundaries(F.filter(parts, lambda part: part.strong)).alias("strong"),
        struct(*map(partners, COMPLEMENTARY_ROLES)).alias("partners"),
    )


def _has_complementary_part(
    part: Column, positions: Column, reach: int | None
) -> Column:
    """Whether a complementary part of its scope ends before ``part`` or starts after it."""
    scope = count_at_most(positions.scope_ends, part.start)
    first = coalesce(get(positions.scope_ends, scope - 1) + 1, lit(0))
    last = coalesce(get(positions.scope_ends, scope), lit(_MAX_OFFSET))
    if reach is not None:
        first = greatest(first, part.start - reach)
        last = least(last, part.end + reach)
    others = coalesce(
        *(when(part.role == r, positions.partners[r]) for r in COMPLEMENTARY_ROLES)
    )
    before = count_at_most(others.ends, part.start) > count_at_most(
        others.ends, first - 1
    )
    after = count_at_most(others.starts, last) > count_at_most(
        others.starts, part.end - 1
    )
    # A strong span with the same end is the same value, and has been reported already.
    strong_ends = positions.strong.ends
    known = count_at_most(strong_ends, part.end) > count_at_most(
        strong_ends, part.end - 1
    )
    return (before | after) & ~known


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` without ``spans``: a gap is left wherever the i-th end precedes the next start."""
    edges = _span_boundaries(spans)
    gaps = zip_with(
        array_prepend(edges.ends, 0),
        array_append(edges.starts, length(text)),
        _make_span,
    )

    def kept(wide: Column) -> Column:
        return transform(
            F.filter(
                gaps,
                lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == size(spans)),
            ),
            lambda gap: decode(
                concat(
                    encode(lit("\N{BYTE ORDER MARK}"), "UTF-32"),
                    substring(wide, 4 * gap.start + 1, 4 * (gap.end - gap.start)),
                ),
                "UTF-32",
            ),
        )

    # At four bytes to a character, a gap is cut out without walking the text from its start.
    return array_join(bind(encode(text, "UTF-32"), kept), mask)
