"""Test URL rules and path templates. All hosts and labels are synthetic."""

import math
import random
from itertools import groupby

import pytest

from hearthline.llm import queries, queries_sql
from hearthline.llm.urls import Rule, filter_urls
from hearthline.operators.distribution import create_small_df
from tests.llm.corpus import sort_records, with_conflicting_columns
from tests.support import assert_same_rows, run_duckdb_query, collect_records

URLS_SCHEMA = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/1", "", "", None, "allow"),
        ("http://example.org?q=/es/", "example.org", "", None, "allow"),
        (
            "http://WWW.Example.ORG/es/1#x",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "x://example.org/en/17?u=y://com",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://Ä.com/DE/\n", "Ä.com", "/DE/\n", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        (f"http://deep.test{deep_path}", "deep.test", deep_path, None, "allow"),
    ]
    pages_df = create_small_df(spark, [(case[0], None) for case in cases], URLS_SCHEMA)
    pages_df = with_conflicting_columns(
        pages_df, "host", "found", "verdict", "shape_id"
    )
    result_df = filter_urls(pages_df, pages_df, queries.URL_RULES)
    assert collect_records(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_records(cases)


def test_templates_merge_similar_branches_and_block_high_bad_rates(spark):
    def make_labels(pattern, n_bad, n_good):
        return [
            (f"http://{pattern.format(i)}", i < n_bad) for i in range(n_bad + n_good)
        ]

    labels = [
        *make_labels("a.test/news/{}.html", 1, 29),
        *make_labels("a.test/sport/{}.html", 2, 28),
        *make_labels("a.test/pills/{}", 5, 0),
        *make_labels("a.test/casino/{}", 5, 0),
        *make_labels("b.test/user/name{}x/ads", 20, 0),
        *make_labels("b.test/user/other{}x/posts", 0, 20),
        *make_labels("c.test/pills/{}", 3, 0),
    ]
    expected = [
        ("http://a.test/news/77.html", "/{news..sport}/*", 3.8 / 64, "allow"),
        ("http://a.test/pills/77?x=1", "/{casino..pills}/*", 10.8 / 14, "block"),
        ("http://b.test/user/ann/ads/", "/user/*/ads", 20.8 / 24, "block"),
        ("http://b.test/user/ann/posts", "/user/*/posts", 0.8 / 24, "allow"),
        ("http://c.test/pills/77", "/pills/*", 3.8 / 7, "allow"),
        ("http://d.test/pills/77", "/*/*", 0.2, "allow"),
    ]
    pages_df = create_small_df(spark, [(row[0], None) for row in expected], URLS_SCHEMA)
    result_df = filter_urls(pages_df, create_small_df(spark, labels, URLS_SCHEMA))
    assert collect_records(result_df, "url", "template", "purity", "verdict") == [
        pytest.approx(row) for row in expected
    ]


def test_blocks_small_bad_section_of_large_host(spark):
    def make_section_df(path_expr, n_urls, bad):
        url_expr = f"concat('http://a.test/', {path_expr}, '/', id) AS url"
        return spark.range(n_urls).selectExpr(url_expr, f"boolean({bad}) AS bad")

    labels_df = make_section_df("'casino/game', id % 5", 20, True)
    labels_df = labels_df.union(
        make_section_df("'topic', id % 1500, '/game', id % 1500", 6_000, False)
    )
    expected = [
        ("http://a.test/casino/unseen/7", "/casino/*/*", "block"),
        ("http://a.test/topic7/unseen/7", "/*/*/*", "allow"),
    ]
    pages_df = create_small_df(spark, [(row[0], None) for row in expected], URLS_SCHEMA)
    result_df = filter_urls(
        pages_df.union(make_section_df("'news'", 30_000, "NULL")), labels_df
    )
    assert (
        collect_records(
            result_df.filter("url LIKE '%unseen%'"), "url", "template", "verdict"
        )
        == expected
    )


def test_wildcards_depend_on_segment_cardinality_not_host_size(spark):
    def make_section_df(host, segment_expr, n_urls):
        url_expr = f"concat('http://{host}.test/', {segment_expr}, '/', id) AS url"
        return spark.range(n_urls).selectExpr(url_expr, "boolean(NULL) AS bad")

    hosts = ("small", "large", "varied")
    labels = [
        (f"http://{host}.test/spam{i}x/1", True) for host in hosts for i in range(20)
    ]
    about_rows = [
        (f"http://{host}.test/about/{i}", None) for host in hosts for i in range(5)
    ]
    pages_df = create_small_df(spark, about_rows, URLS_SCHEMA).union(
        make_section_df("large", "'news'", 30_000)
    )
    pages_df = pages_df.union(
        make_section_df(
            "varied", "if(id < 200, 'news', concat('user', id % 1500))", 7_700
        )
    )
    result_df = filter_urls(pages_df, create_small_df(spark, labels, URLS_SCHEMA))
    assert collect_records(
        result_df.filter("path LIKE '%/0'"), "url", "template", "verdict"
    ) == [
        ("http://large.test/about/0", "/about/*", "allow"),
        ("http://large.test/news/0", "/news/*", "allow"),
        ("http://small.test/about/0", "/about/*", "allow"),
        ("http://varied.test/about/0", "/*/*", "block"),
        ("http://varied.test/news/0", "/news/*", "allow"),
    ]


def reference_purities(sections):
    """Return the smoothed purity of each sibling section, given (name, n_bad, n_labels) tuples."""

    def sum_counts(members):
        return sum(n_bad for _, n_bad, _ in members), sum(n for _, _, n in members)

    def can_merge(bins):
        n_bad, n = sum_counts(sum(bins, []))
        for bin_bad, bin_total in map(sum_counts, bins):
            std_error = math.sqrt(
                n_bad / n * (1 - n_bad / n) * (1 / bin_total + 1 / (n - bin_total))
            )
            rate_diff = abs(bin_bad / bin_total - (n_bad - bin_bad) / (n - bin_total))
            if rate_diff > 1.96 * std_error or (2 * bin_bad > bin_total) != (
                2 * n_bad > n
            ):
                return False
        return True

    def get_bin(section):
        return math.ceil(100 * section[1] / section[2])

    branches = []
    for members in (
        list(group) for _, group in groupby(sorted(sections, key=get_bin), get_bin)
    ):
        if not branches or not can_merge([*branches[-1], members]):
            branches.append([])
        branches[-1].append(members)
    pooled = [
        (members, *sum_counts(members))
        for members in (sum(bins, []) for bins in branches)
    ]
    return {
        name: (n_bad + 0.8) / (n + 4)
        for members, n_bad, n in pooled
        for name, _, _ in members
    }


def test_small_sections_do_not_transitively_merge_bad_and_mixed_sections(spark):
    rng = random.Random(0)
    intermediate_sections = [(f"step{n_bad}", n_bad, 10) for n_bad in (6, 7, 8, 9)]
    sections_by_host = {
        "chain": [("casino", 30, 30), ("forum", 550, 1000), *intermediate_sections]
    }
    for host in "abcdefghijklmnop":
        sizes = enumerate(rng.choices([4, 10, 60], k=12))
        sections_by_host[host] = [(f"s{i}", rng.randint(0, n), n) for i, n in sizes]
    labels = [
        (f"http://{host}.test/{name}/{page}", page < n_bad)
        for host, sections in sections_by_host.items()
        for name, n_bad, n in sections
        for page in range(n)
    ]
    expected = sorted(
        (
            f"http://{host}.test/{name}/0",
            pytest.approx(purity),
            ("allow", "block")[purity >= 0.7],
        )
        for host, sections in sections_by_host.items()
        for name, purity in reference_purities(sections).items()
    )
    pages_df = create_small_df(spark, [(row[0], None) for row in expected], URLS_SCHEMA)
    result_df = filter_urls(pages_df, create_small_df(spark, labels, URLS_SCHEMA))
    assert collect_records(result_df, "url", "purity", "verdict") == expected
    assert collect_records(result_df.filter("path = '/casino/0'"), "verdict") == [
        ("block",)
    ]


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    pages_df = create_small_df(spark, [("http://a.test/xy", None)], URLS_SCHEMA)
    rules = [Rule("allow", "a.test"), Rule("block", "test", "/xy")]
    assert collect_records(
        filter_urls(pages_df, pages_df, rules), "rule", "verdict"
    ) == [("test/xy", "block")]


def test_handles_empty_input(spark):
    empty_df = create_small_df(spark, [], URLS_SCHEMA)
    assert filter_urls(empty_df, empty_df).isEmpty()


def test_query_matches_sql(spark, small):
    result_df = queries.url_verdicts(spark, small).select(
        "page_id", "host", "path", "rule"
    )
    assert_same_rows(
        result_df, run_duckdb_query(small, queries_sql.MATCHING_URL_RULES_SQL)
    )
