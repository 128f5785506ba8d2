"""Tests for main text extraction on sample and synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm.html_text import extract_main_text, extract_page_text
from candlemill.llm.queries import page_texts
from tests.llm.texts import LONG_TEXT, multiset

PROSE = " ".join(
    [
        "The ferry left the harbour at dawn, and most of the passengers were asleep on the deck."
    ]
    * 3
)
OTHER_PROSE = PROSE.replace("ferry", "barge")
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News of the day</a></ul>'
KEYWORDS = "ferry tickets cheap harbour timetable cabins deck routes islands booking offers discounts"
FRAGMENTS = [
    " ",
    '"',
    *"< > </ <! <![ <? <!-- &# &#x ; = 9 a p li td article <p> <li> <svg> </p>".split(),
]


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


@pytest.fixture(scope="module")
def sample_pages(sample):
    return pq.read_table(f"{sample}/pages.parquet").to_pylist()


def test_extracts_full_article_from_each_sample_page(spark, sample, sample_pages):
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in sample_pages
    ]
    assert multiset(page_texts(spark, sample)) == multiset(
        (*row, len(row[2])) for row in expected
    )


def test_heuristics_find_most_articles_without_semantic_markup(sample_pages):
    def strip_hints(page):
        return re.sub(r"<(/?)(article|nav|footer)>", r"<\1div>", page).replace(
            ' class="ad"', ""
        )

    matches = [
        extract_article_text(page["html"])
        in extract_page_text(strip_hints(page["html"]))
        for page in sample_pages
    ]
    assert sum(matches) > 0.85 * len(matches)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"{LINKS}<p>{PROSE}<p>Really.<p>{OTHER_PROSE}</p>{LINKS}",
            f"{PROSE} Really. {OTHER_PROSE}",
        ),
        (f"<p>{PROSE}</p>{LINKS}<p>Follow us</p>{LINKS}", PROSE),
        (f"<div><p>{PROSE}</div><div><p>{KEYWORDS}</div>", PROSE),
        (
            f"<div>{LINKS}<p>Menu</div><div><p>Short lead.<p>{PROSE}<p>The end.</div>Imprint",
            f"Short lead. {PROSE} The end.",
        ),
        (
            f"<div>{LINKS}<h1>Ferries</h1></div><div><p>{PROSE}</div>",
            f"Ferries {PROSE}",
        ),
        (
            f"<article><p>Short.<p>{KEYWORDS}</p>{LINKS}<p>Done.</article><p>{PROSE}",
            f"Short. {KEYWORDS} Done.",
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>Title</h1>By X</header>{PROSE}",
            f"Title {PROSE}",
        ),
        (
            f'<p>{PROSE}</p><section id="userComments"><article>{OTHER_PROSE}</article></section>',
            PROSE,
        ),
        (
            f'<div class="cookie-notice">{OTHER_PROSE}</div><div class="has-sidebar">{PROSE}<aside>{OTHER_PROSE}',
            PROSE,
        ),
        (
            f'<article>A<div class="ad-slot">{PROSE}</div>B<form>{PROSE}</form><p hidden>C<p>D</article>',
            "A B D",
        ),
        (f"<form>{LINKS}<main>{PROSE}</main></form>", PROSE),
        (
            '<article>a<script>x="</p>"</script><style>p{}</style><!-- <p>c -->b<br>c<b>d</b></article>',
            "ab cd",
        ),
        (
            "<article> &lt;b&gt; &amp;amp; &#233;&#x1F642;\n\t&nbsp;&copy </article>",
            "<b> &amp; é🙂 ©",
        ),
        (
            '<article>See <a href="/x">this page</a> for more.</article>',
            "See this page for more.",
        ),
        (f'<p>{PROSE}</p><article><a href="/next">The next story</a></article>', PROSE),
        (
            '<main><p>a <i class="ad">Buy</i> b<pre><i class="comment"># c</i></pre></main>',
            "a b # c",
        ),
        (f"<main>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
    ],
)
def test_extraction_rules(page, expected):
    assert extract_page_text(page) == expected


def test_edge_case_rows(table):
    large_pages = [
        ("<div><b>" * 20_000 + PROSE, PROSE),
        (f"<main>{LONG_TEXT}", LONG_TEXT),
    ]
    rows = [(None, ""), ("", ""), ("", ""), ("<", ""), ("<![x]></p>", ""), *large_pages]
    extracted = extract_main_text(
        table([row[:1] for row in rows], extra="text n_chars other", html="string")
    )
    assert multiset(extracted) == multiset(
        (page, text, len(text), "other") for page, text in rows
    )
    assert extract_main_text(table([], html="string")).collect() == []


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())
