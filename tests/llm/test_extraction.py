"""Test wrapper induction and main-text extraction on synthetic sites with known articles."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import queries
from hearthline.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from hearthline.llm.wrappers import Node, generalise, build_page_wrapper
from hearthline.operators.distribution import create_small_df
from hearthline.sources.tables import read_table
from tests.llm.corpus import sort_records, generate_text, with_conflicting_columns
from tests.support import collect_records

PAGES_SCHEMA = "url string, html string"

SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav><a href=/>{other}</a></nav>
        <div class="cookie-bar">We use cookies</div><main><article>{article}<!-- <p>x</p> -->
        <div class="ad-slot">{other}</div></article><section id="comments"><p>{long}</p></section>
        </main><aside>{other}</aside><form><label>Name</label></form><footer>{other}</footer>""",
    "plain divs": """<div class=x1><a href=/a>{other}</a> | <a href=/b>More</a></div>
        <div class=box><div class=body>{article}<p>Share this page with a friend.</p></div>
        <div class=rest><p>{fixed}</p></div></div><script>var end = "</div>";</script>""",
    "meaningless names": """<div class=k1><p>{other}</p></div><div class=k2>{article}</div>
        <div class=k3><div id=c1><b>Ann</b><p>{other}</p></div><div id=c2><b>Bo</b><p>{other}</p>
        </div></div><div class=k4><p>{fixed}</p></div><p>{other}</p>""",
    "table in a form": """<form><table><tr><td class=left><ul><li><a href=/a>{other}</a>
        <li><a href=/b>{other}</a></ul><td class=middle>{article}<tr><td>{fixed}</table></form>""",
}


def make_page(site, seed):
    blocks = [generate_text(100 * seed + i, 4 + 9 * i) for i in range(2 + seed % 5)]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    template_values = {
        "other": generate_text(-seed, 8),
        "long": generate_text(seed, 400),
        "fixed": generate_text(7, 200),
    }
    return SITE_TEMPLATES[site].format(article=article, **template_values), "\n\n".join(
        blocks
    )


def induce_wrapper(*pages):
    return reduce(generalise, (build_page_wrapper(page)[0] for page in pages))


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h1>a</h1><dl><dt>b<dd>c</dl>",
        "<h1>d</h1><h2>e</h2><dl><dt>f<dd>g<dt>h<dd>i<dt>j<dd>k</dl><p>l<p>m",
    )
    assert wrapper.expression() == (
        "<page><h1>#text</h1>(<h2>#text</h2>)?"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>(<p>#text</p>)*</page>"
    )
    assert Node.unpack(wrapper.pack()).pack() == wrapper.pack()


_ELEMENT_STRATEGY = st.recursive(
    st.just("#text"),
    lambda inner: st.lists(
        st.tuples(st.sampled_from(["div", "ul", "h2"]), inner), min_size=1
    ).map(lambda children: "".join(f"<{tag}>{body}</{tag}>" for tag, body in children)),
    max_leaves=10,
)


@settings(deadline=None)
@given(st.lists(_ELEMENT_STRATEGY, min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(pages):
    expression = induce_wrapper(*pages).expression()
    assert "|" not in expression
    assert all(re.fullmatch(expression, f"<page>{page}</page>") for page in pages)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a &amp;lt; <B>b</b>c<br>d&#x20AC;\n\t e<p title='>'>1 < 2",
            "a &lt; bc d€ e\n\n1 < 2",
        ),
        (
            "<p>one <span hidden>x<span>y</span>z</span>two</p></div><p>three",
            "one two\n\nthree",
        ),
        (
            "<title>t</title><style>p{}</style>bare text<script>never closed",
            "bare text",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<div><h1>Head</h1></div><div class=t><p>The long text.</div>",
            "Head\n\nThe long text.",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
    ],
    ids=["references", "hidden", "bare", "deep", "headline apart", "furniture only"],
)
def test_handles_malformed_and_edge_case_html(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize("depth", [0, 47, 48, 3_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    pages = (make_page("semantic", seed) for seed in (1, 2, 3))
    pages = [("<div>" * depth + page, text) for page, text in pages]
    wrapper = Node.unpack(induce_wrapper(*(page for page, _ in pages)).pack())
    assert all(
        extract_page_text(page, wrapper) == extract_page_text(page) == text
        for page, text in pages
    )
    assert wrapper.expression().count("<div>") == depth


@pytest.mark.parametrize(
    "frame", ['<article class="post comments-open">', "<div class=k2>"]
)
@pytest.mark.parametrize(("n_pages", "n_blocks"), [(1, 3), (2, 14), (3, 42), (9, 400)])
def test_extracts_full_article_for_any_length_and_page_count(frame, n_pages, n_blocks):
    def make_article_page(seed):
        rng = random.Random(seed)
        blocks = [
            ("<h1><a href=/>{}</a></h1>", generate_text(seed, 5)),
            ("<h2>{}</h2>", "Ingredients"),
        ]
        for _ in range(n_blocks):
            tag = rng.choice(["p", "p", "h3", "pre", "blockquote", "div"])
            blocks.append((f"<{tag}>{{}}</{tag}>", generate_text(rng.random(), 12)))
        blocks += [
            ("<ul><li><a href=/source>{}</a></ul>", generate_text(rng.random(), 60)),
            ("<h2 id=social>{}</h2>", "Method"),
            (
                "<section id=side-effects><p>{}</section>",
                generate_text(rng.random(), 9),
            ),
            (
                "<div class=share-buttons>Share</div><p>{}",
                generate_text(rng.random(), 30),
            ),
            ("<ul><li>{}</ul>", generate_text(rng.random(), 3)),
        ]
        body = "".join(markup.format(text) for markup, text in blocks)
        menu = "<div><a href=/>Home</a></div>"
        return f"{menu}{frame}{body}", "\n\n".join(text for _, text in blocks)

    pages = list(map(make_article_page, range(n_pages)))
    wrapper = induce_wrapper(*(page for page, _ in pages))
    assert [extract_page_text(page, wrapper) for page, _ in pages] == [
        text for _, text in pages
    ]


def test_wrapper_overrides_misleading_class_names():
    def make_misleading_page(seed):
        blocks = [generate_text(10 * seed + i, 30) for i in range(3)]
        body = "".join(f"<p>{block}" for block in blocks)
        boilerplate = generate_text(7, 100)
        comment = generate_text(-seed, 200)
        markup = (
            f"<div class=content><p>{boilerplate}</div><div class=sidebar>{body}</div>"
        )
        return f"{markup}<div id=comments><p>{comment}</div>", "\n\n".join(blocks)

    page, article = make_misleading_page(9)
    wrapper = induce_wrapper(*(make_misleading_page(seed)[0] for seed in range(1, 5)))
    assert extract_page_text(page, wrapper) == article != extract_page_text(page)


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_wrapper_extracts_article_from_unseen_pages(site):
    wrapper = induce_wrapper(*(make_page(site, seed)[0] for seed in range(1, 6)))
    for page, article in (make_page(site, seed) for seed in range(6, 12)):
        assert extract_page_text(page, wrapper) == article


def test_ad_only_host_yields_empty_text():
    pages = [
        f"<nav>Home</nav><div class=ad>{generate_text(seed)}</div>" for seed in range(4)
    ]
    assert extract_page_text(pages[0], induce_wrapper(*pages)) == ""


def test_template_text_is_not_detected_without_wrapper():
    page, article = make_page("plain divs", 5)
    assert extract_page_text(page) != article


def test_wrapper_from_duplicate_pages_preserves_article():
    page, article = make_page("semantic", 3)
    assert extract_page_text(page, induce_wrapper(*[page] * 4)) == article


def test_extracts_all_rows_regardless_of_layout_and_partitioning(spark):
    rows = [
        (f"http://{site}/{i}", *make_page(site, i))
        for site in SITE_TEMPLATES
        for i in range(1, 13)
    ]
    blocks = [generate_text(i, 9) for i in range(3_000)]
    tags = [("p", "h2", "pre")[len(block) % 3] for block in blocks]
    long_page = "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks))
    rows += [
        rows[0],
        (None, None, ""),
        ("", "", ""),
        (None, long_page, "\n\n".join(blocks)),
    ]
    pages_df = create_small_df(spark, [row[:2] for row in rows], PAGES_SCHEMA)
    pages_df = with_conflicting_columns(
        pages_df.selectExpr("*", "html AS source"), "host", "article", "page", "text"
    )
    wrappers_df = infer_wrappers(pages_df)
    assert collect_records(
        extract_main_text(pages_df), "url", "source", "text"
    ) == sort_records(rows)
    assert collect_records(wrappers_df) == collect_records(
        infer_wrappers(pages_df.repartition(7))
    )
    assert sum(row.n_pages for row in wrappers_df.collect()) == len(rows)


def test_extracts_pages_exceeding_wrapper_size_limit(spark):
    page, article = make_page("semantic", 1)
    pages_df = create_small_df(spark, [("http://a.test", page)], PAGES_SCHEMA)
    assert collect_records(
        extract_main_text(pages_df, infer_wrappers(pages_df, 3)), "text"
    ) == [(article,)]
    assert extract_main_text(
        pages_df.limit(0), infer_wrappers(pages_df.limit(0))
    ).isEmpty()


def test_wrappers_cover_all_pages_of_hosts_with_varied_markup(spark):
    def make_row(host, seed, theme, tags=""):
        page, article = make_page("plain divs", seed)
        return (
            f"http://{host}/{seed}",
            page.replace("=box", f"={theme}") + tags,
            article,
        )

    def make_unique_class_divs(i):
        return "".join(
            f"<div class=t{i}-{k}><a href=/t>tag</a></div>" for k in range(4)
        )

    rows = [make_row("themes.test", i, f"box{i % 12}") for i in range(1, 61)]
    rows += [
        make_row("names.test", i, "box", make_unique_class_divs(i))
        for i in range(1, 61)
    ]
    rows += [make_row("plain.test", i, "box") for i in range(1, 7)]
    pages_df = create_small_df(spark, [row[:2] for row in rows], PAGES_SCHEMA)
    pages_df = with_conflicting_columns(
        pages_df.selectExpr("*", "html AS source"), "host", "row", "cut", "wrapper"
    )
    wrappers_df = infer_wrappers(pages_df, max_nodes=60, host_splits=4)
    assert sum(
        n_pages for (n_pages,) in collect_records(wrappers_df, "n_pages")
    ) == len(rows)
    assert collect_records(
        extract_main_text(pages_df, wrappers_df), "url", "source", "text"
    ) == sort_records(rows)


def test_main_texts_query_returns_article_element_text(spark, small):
    def parse_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = collect_records(read_table(spark, small, "pages"))
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_records(queries.main_texts(spark, small)) == expected
