"""Tests for main-text extraction on hand-written, synthetic and sample pages."""

import re

import pytest

from noonhouse.llm.pages.blocks import parse_page
from noonhouse.llm.pages.extraction import (
    extract_main_text,
    predict_main_texts,
    train_block_labeller,
)
from noonhouse.llm.pages.layouts import SyntheticPageGenerator
from noonhouse.llm.tables import PAGES
from tests.compare import collect_sorted_rows
from tests.llm.texts import documents, generate_text

STORY = [
    "River floods the old town",
    *(f"{generate_text(n, 30 + n)}." for n in range(3)),
]
ARTICLE = f"<h1>{STORY[0]}</h1><p>{STORY[1]}<p>{STORY[2]}</p>@@<p>{STORY[3]}</p>"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
BOILERPLATE = f"<p>{generate_text(9, 40)}.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav><ul>{LINKS}</ul></nav></header><main><article>"
    f"{ARTICLE.replace('@@', f'<aside>{BOILERPLATE}</aside>')}</article>"
    f"<section id=comments><h2>Comments</h2><article>{BOILERPLATE}</article></section></main>"
    f"<footer>{BOILERPLATE}</footer>",
    "classes": f'<div class="cookie-bar">{BOILERPLATE}<button>OK</button></div><div class="postBody">'
    f"{ARTICLE.replace('@@', f'<div class=ad_slot>{BOILERPLATE}</div>')}</div>"
    f'<div id="sidebar">{BOILERPLATE}</div><form><label>Name</label>{BOILERPLATE}</form>',
    "tables": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE.replace('@@', '')}</table>",
    "wrapped": f'<form><div class="has-sidebar"><ul>{LINKS}</ul><article>'
    f"{ARTICLE.replace('@@', '')}</article><div>{BOILERPLATE}</div></div></form>",
    "modifiers": f'<nav><ul>{LINKS}</ul></nav><div class="layout layout--with-sidebar">'
    f'<article class="post has-comments tag-social">{ARTICLE.replace("@@", "")}</article>'
    f'<div class="sidebar">{BOILERPLATE}</div></div>',
    "compounds": f"<div id=cookiebar>{BOILERPLATE}</div><div id=maincontent>"
    f"{ARTICLE.replace('@@', f'<div class=adbox>{BOILERPLATE}</div>')}</div>"
    f"<div id=usercomments>{BOILERPLATE}</div><div id=sitefooter>{BOILERPLATE}</div>",
    "custom": f"<cookie-banner>{BOILERPLATE}</cookie-banner><article>"
    f"{ARTICLE.replace('@@', f'<ad-slot>{BOILERPLATE}</ad-slot>')}</article>",
    "inline": f"<nav><ul>{LINKS}</ul></nav><article>"
    f"{ARTICLE.replace('@@', f'<span class=ad>{generate_text(8, 12)}</span>')}</article>",
    "unnamed": f"<div>We use cookies to count visits.</div><div><ul>{LINKS}</ul></div>"
    f"<div>{ARTICLE.replace('@@', '')}</div><div><h3>Comments</h3><div>{BOILERPLATE}</div></div>"
    "<div>&copy; The Gazette</div>",
}


@pytest.fixture(scope="module")
def labeller(spark, typical_dir):
    return train_block_labeller(PAGES.read(spark, typical_dir))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a\n <b>b</b>c<br>d&nbsp;&amp;lt; &#233;<p> </p><div>e<hr>f",
            ["a bc d &lt; é", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a > b">1 < 2 <svg/>and <svg><text>s</text></svg>3</span></div>4',
            ["1 < 2 and 3", "4"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a<p class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "</p><a " * 50_000, ["deep"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<i style='display: none'>f<p>g",
            ["ae", "g"],
        ),
        ('<p><a title="a hidden gem">a</a> <local-time>b</local-time> c', ["a b c"]),
        ("<x-card>a <x-icon>b</x-icon> c</x-card><x-card>d</x-card>", ["a b c", "d"]),
    ],
    ids=range(10),
)
def test_parses_blocks_from_valid_and_malformed_html(html, texts):
    assert parse_page(html).texts == texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert predict_main_texts([LAYOUTS[layout]], labeller) == ["\n".join(STORY)]


def test_generic_block_is_main_text_only_when_page_has_no_article(labeller):
    block = f"<div>{BOILERPLATE}</div>"
    text_without_article, text_with_article = predict_main_texts(
        [block, f"<article>{ARTICLE}</article>{block}"], labeller
    )
    assert text_without_article and text_without_article not in text_with_article


def test_exact_match_rate_on_synthetic_pages(labeller):
    generator = SyntheticPageGenerator(
        [generate_text(n, 1 + n % 60) + "." * (n % 3 > 0) for n in range(300)], seed=7
    )
    html_pages, expected = zip(*(generator.page() for _ in range(300)))
    assert (
        sum(map(str.__eq__, predict_main_texts(html_pages, labeller), expected))
        >= 0.9 * 300
    )


def test_extracts_articles_from_sample_pages(spark, labeller, large_dir):
    pages_df = PAGES.read(spark, large_dir)
    expected = [
        (
            page_id,
            "\n".join(
                parse_page(re.search("(?s)<article>.*</article>", html)[0]).texts
            ),
        )
        for page_id, html in collect_sorted_rows(pages_df, "page_id", "html")
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, labeller), "page_id", "text")
        == expected
    )


def test_labeller_trained_on_empty_input_handles_edge_case_pages(spark):
    lines = [f"{generate_text(n, 8)}." for n in range(10_000)]
    long_page = (
        f"<article><p>{'<p>'.join(lines)}</article><footer>{BOILERPLATE}</footer>"
    )
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, f"<nav><ul>{LINKS}</ul></nav>"),
        (3, long_page),
    ]
    pages_df = documents(spark, rows, "page_id").selectExpr("*", "text AS html")
    labeller = train_block_labeller(pages_df.limit(0))
    expected = [(None, ""), (1, ""), (1, ""), (2, ""), (3, "\n".join(lines))]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, labeller), "page_id", "text")
        == expected
    )
    assert extract_main_text(pages_df.limit(0), labeller).isEmpty()
