"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

from hearthline.llm import credentials, queries
from hearthline.llm.credentials import redact_secrets, scan_secrets
from hearthline.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_records
from tests.support import collect_records

ACCESS = "AKIA" + "MADEUP01" * 2
HEX = "0123456789abcdef" * 2
RANDOM = "madeUp0" * 4
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def find_strong_spans(text, with_names=False):
    patterns = {
        "assign": (ASSIGNMENT_PATTERN, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_linked_spans(text, max_distance):
    candidates = [
        (detector, *match.span(detector.group))
        for detector in credentials.DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]
    scope_ends = [
        match.start()
        for match in re.finditer(credentials.SCOPE_END_PATTERN, text, re.ASCII)
    ]

    def is_nearby_in_scope(end, start):
        return 0 <= start - end <= max_distance and not any(
            end <= pos <= start for pos in scope_ends
        )

    def has_complementary_match(detector, start, end):
        return all(
            not other.strong or other_end != end for other, _, other_end in candidates
        ) and any(
            is_nearby_in_scope(other_end, start) or is_nearby_in_scope(end, other_start)
            for other, other_start, other_end in candidates
            if other.role in credentials.COMPLEMENTARY_ROLES[detector.role]
        )

    secrets = [
        (d, a, b)
        for d, a, b in candidates
        if d.strong or d.alone or has_complementary_match(d, a, b)
    ]
    return sorted(
        ((d.kind, a, b, d.strong) for d, a, b in secrets), key=lambda span: span[1]
    )


def test_interval_join_matches_brute_force(spark):
    fragments = [
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
        RANDOM,
        "TOKEN: ",
        "token",
        'api_key"="',
    ]
    fragments += ["pwd=1234", "user: ann", "https://db.test/x", "host=db.test"]
    fragments += ["ftp://bo:madeUp@db.test", "!more"]
    fragments += ["😀é", "\n\n", "\n[next]\n", "." * 20]
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["", " "]).join(rng.choices(fragments, k=i % 25)))
        for i in range(300)
    ]
    actual = scan_secrets(
        make_documents_df(spark, rows + EDGE_CASE_ROWS, "secrets"), reach=25
    )
    actual = collect_records(actual, "doc_id", "text", "secrets")
    assert actual == sort_records(
        (i, t, brute_force_linked_spans(t or "", 25)) for i, t in rows + EDGE_CASE_ROWS
    )
    assert {span.kind for *_, spans in actual for span in spans} == {
        detector.kind for detector in credentials.DETECTORS
    }
    for _, text, spans in actual:
        assert [span[:3] for span in spans if span.strong] == find_strong_spans(
            text or ""
        )


def test_weak_matches_are_redacted_only_near_complementary_match(spark):
    cases = {
        "user: ann, see https://db.test": "user: ann, see https://db.test",
        f"id {RANDOM}": f"id {RANDOM}",
        f"😀 {ACCESS} and {RANDOM}.": "😀 # and #.",
        f"{ACCESS}\n\n{RANDOM}": f"#\n\n{RANDOM}",
        "host=db.test user=ann pwd=x1y2": "host=# user=# pwd=#",
        "see postgres://ann:madeUpPw@db.test/app": "see postgres://#:#@#/app",
        "redis://:madeUpPw@db.test, mail ann@db.test": "redis://:#@#, mail ann@db.test",
        "password=abcdefg!hijk, then": "password=#, then",
        "[one]\nuser=ann\n[two]\npwd=x1y2": "[one]\nuser=ann\n[two]\npwd=x1y2",
        f'token = "{HEX}.{HEX}"\ufeffé': 'token = "#"\ufeffé',
        f"{HEX}\ufeff" * 5_000: "#\ufeff" * 5_000,
        None: None,
        "": "",
    }
    docs_df = make_documents_df(spark, enumerate(cases), "masked").selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_secrets(docs_df, mask="#", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_records(redacted_df, "doc_id", "text", "n_chars") == [
        (i, after, -1 if after == before else len(after))
        for i, (before, after) in enumerate(cases.items())
    ]
    assert redact_secrets(docs_df.limit(0)).isEmpty()


def test_matches_are_linked_across_entire_scope(spark):
    # The configuration block and its credentials are fake test data.
    options = "retries=5\n" * 100
    cases = {
        f"user=ann\n{options}pwd=x1y2": f"user=#\n{options}pwd=#",
        f"user=ann\n{options}\npwd=x1y2": f"user=ann\n{options}\npwd=x1y2",
    }
    docs_df = make_documents_df(spark, enumerate(cases))
    assert collect_records(redact_secrets(docs_df, "#"), "doc_id", "text") == list(
        enumerate(cases.values())
    )
    expected = [
        (i, brute_force_linked_spans(text, len(text))) for i, text in enumerate(cases)
    ]
    assert collect_records(scan_secrets(docs_df), "doc_id", "secrets") == expected


def test_linked_secrets_query_counts_and_hashes_strong_spans(spark, small):
    texts = dict(
        collect_records(read_table(spark, small, "documents"), "doc_id", "text")
    )
    actual = collect_records(queries.linked_secrets(spark, small))
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, serialized_spans in actual:
        spans = find_strong_spans(texts[doc_id], with_names=True)
        entries = [":".join(map(str, span)) for span in spans]
        assert counts == [
            [span[0] for span in spans].count(k) for k in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(serialized_spans.split(","))


def test_linked_secrets_query_includes_key_name_in_assignment_span(spark, tmp_path):
    # These credentials are fake test data.
    cases = {
        f'😀 API_KEY": "{HEX}" {ACCESS}': (
            1,
            1,
            1,
            "assign:2:45,hex:13:45,access:47:67",
        ),
        f"{HEX}apikey={ACCESS}": (1, 1, 1, "hex:0:33,assign:32:59,access:39:59"),
        "token=short passwd = madeUp": (1, 0, 0, "assign:12:27"),
        None: (0, 0, 0, ""),
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_records(queries.linked_secrets(spark, str(tmp_path))) == [
        (
            i,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for i, (*counts, serialized_spans) in enumerate(cases.values())
    ]
