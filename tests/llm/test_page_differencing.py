"""Tests for main text extraction on synthetic websites."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import column, make_text, read_sample_table, table
from tests.support import assert_same_rows, records, sample
from wickline.llm import queries
from wickline.llm.alignment import lcs_indices
from wickline.llm.html_lines import extract_lines
from wickline.llm.page_differencing import BLOCK_PAGES, extract_text, main_text
from wickline.llm.tables import PAGES

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav><a href=/>Home</a></nav><main><article>
        <header><h1>{title}</h1><p>By {noise}</header>{body}<p>Share this story with your friends.
        <aside>{noise}</aside><section id=comments><article>{comment}</article></section></article>
        <article><h2>{noise}</h2></article></main><footer>{noise}</footer>""",
    "named": """<body class=has-sidebar><form><div class="page sidebar-left"><div id=cookieBar>{noise}</div>
        <div class="post tag-ads"><h1>{title}</h1>{body}<div class=ad-slot>{noise}</div></div>
        <div class=comment-list><p>{noise}</div></div></form>""",
    "unnamed": """<div class=a1><h1>The Site</h1><p>We store a file on your machine, and by staying you agree.</div>
        <div class=a2><div class=a3><h1>{title}</h1><div class=a4>{body}<div>Tell a friend</div></div></div>
        <div class=a5><h3>What others say</h3><div class=a6><p>{comment}</div></div></div><div>All ours, 2024</div>""",
    "table": """<table><tr><td><a href=/a>{noise}</a><br><a href=/b>Shop</a><td><h1>{title}</h1>{body}
        <td>{noise}<tr><td>Printed on recycled bytes</table>""",
    "flat": "<p>Welcome to our site<h1>{title}</h1>{body}<p>Thank you for reading<p>Come again",
}
HTML_FRAGMENTS = "<p> </p> <b> </b> <li> <td> <svg> </svg> <nav> <article> </article> <h1> <![ < & x </>".split()


def article(seed):
    return [
        make_text(4, seed),
        make_text(30, seed + 100),
        "Yes.",
        make_text(25, seed + 200),
    ][: 4 if seed in (2, 4) else 2]


def make_page(layout, seed):
    title, *paragraphs = article(seed)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return LAYOUTS[layout].format(
        title=title,
        body=body,
        noise=make_text(7, seed + 300),
        comment=make_text(70, seed + 400),
    )


@pytest.fixture(scope="module")
def sites(spark):
    rows = [
        (f"https://{layout}.example/news/{seed}", make_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(8)
    ]
    return table(spark, PAGES, [(page_id, *row) for page_id, row in enumerate(rows)])


def test_extracts_only_article_text_for_every_layout(sites):
    assert column(extract_text(sites), "text", "page_id") == [
        "\n".join(article(seed)) for seed in range(8)
    ] * len(LAYOUTS)


def test_block_boundaries_do_not_change_results(sites, limit):
    baseline = extract_text(sites).toArrow()
    limit(BLOCK_PAGES, 2)
    assert_same_rows(extract_text(sites), baseline)
    assert baseline.sort_by("page_id")["n_neighbours"].to_pylist()[:8] == [
        3,
        4,
        5,
        6,
        6,
        5,
        4,
        3,
    ]


def test_shared_lines_come_only_from_non_duplicate_pages_on_same_host(spark):
    urls = [
        "http://a.example/1",
        "http://A.EXAMPLE/2",
        "http://b.example/1",
        "http://b.example/1?again",
        None,
        "c",
    ]
    pages = table(
        spark,
        PAGES,
        [
            (n, url, make_page("flat", seed))
            for n, (url, seed) in enumerate(zip(urls, [0, 3, 0, 0, 0, 3]))
        ],
    )
    assert records(
        extract_text(pages).select("page_id", "n_neighbours", "n_shared_lines"),
        "page_id",
    ) == [
        (0, 1, 3),
        (1, 1, 3),
        *((page_id, 0, 0) for page_id in range(2, 6)),
    ]


@pytest.mark.parametrize(
    ("stamp", "block_pages"), [("", 1000), ("<nav>{}</nav>", 1000), ("<p>{}", 2)]
)
def test_removes_boilerplate_from_long_run_of_duplicate_pages(
    spark, limit, stamp, block_pages
):
    limit(BLOCK_PAGES, block_pages)
    rows = [
        (f"http://a.example/4?utm={n}", make_page("flat", 4) + stamp.format(n))
        for n in range(20)
    ]
    rows += [
        (f"http://a.example/{seed}", make_page("flat", seed))
        for seed in (0, 1, 2, 3, 5, 6, 7, 8)
    ]
    result = extract_text(
        table(spark, PAGES, [(page_id, *row) for page_id, row in enumerate(rows)])
    )
    result = result.toArrow().sort_by("page_id").to_pydict()
    assert result["text"][:20] == [
        "\n".join(article(4) + [str(n)] * ("<p>" in stamp)) for n in range(20)
    ]
    assert result["n_neighbours"][:20] == [6] * 20


def test_handles_entities_whitespace_and_malformed_html():
    source = """<title>Tab</title><script>var t = "</p>";</script><style>p {}</style><!-- <p>no --><article>
        <p> One \n\t<b>t<i>w</b>o</i>&nbsp;&amp;&#233;&#x1F600; 1 < 2<br>Three<p hidden>no<div>Four
        <button>no</button>five </div></span><ul><li>Six<li><a href=/x>Seven</a> and more"""
    assert (
        main_text(extract_lines(source), [])[0]
        == "One two &é\U0001f600 1 < 2\nThree\nFour five\nSix\nSeven and more"
    )


def test_preserves_linked_prose_anchored_headings_and_highlighted_code():
    def make_lines(topic):
        return extract_lines(
            f"""<article><h2><a href=#one>On {topic}</a></h2><p><a href=/paper>The {topic} paper</a>
            <h2 id=related-work>Work on {topic}</h2><pre>{topic}() <span class=comment># runs it</span></pre>
            <ul><li><a href=/next>After {topic}</a></ul><p><a href=#top>Back to top</a></article>"""
        )

    text, *_ = main_text(
        make_lines("sort"), [*map(make_lines, ["join", "scan", "hash"])]
    )
    assert text == "On sort\nThe sort paper\nWork on sort\nsort() # runs it"


def test_handles_deep_nesting_and_many_lines():
    lines = [f"line {number}" for number in range(20_000)]
    assert main_text(extract_lines("<div><b>" * 20_000 + "<br>".join(lines)), [])[
        0
    ] == "\n".join(lines)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_accepts_arbitrary_markup(parts):
    assert (
        "<p>"
        not in main_text(
            extract_lines("".join(parts)), [extract_lines("".join(parts[::2]))]
        )[0]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcd", max_size=14), st.text("abcd", max_size=14))
def test_alignment_is_longest_common_subsequence(first, second):
    @cache
    def lcs_length(a, b):
        if not (a and b):
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    indices = lcs_indices(first, second)
    assert indices == sorted(set(indices))
    assert (
        len(indices)
        == lcs_length(first, second)
        == lcs_length("".join(first[i] for i in indices), second)
    )


def test_extracts_article_element_from_sample_pages(spark):
    def extract_article_blocks(source):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return filter(
            None,
            (
                " ".join(html.unescape(part.replace("<b>", "")).split())
                for part in parts
            ),
        )

    expected = [
        "\n".join(extract_article_blocks(source))
        for source in read_sample_table(PAGES).sort_values("page_id").html
    ]
    assert (
        column(queries.main_text(spark, sample("sf0.01")), "text", "page_id")
        == expected
    )
