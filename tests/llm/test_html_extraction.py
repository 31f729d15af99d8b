"""Tests for minimum-cut labelling and article extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from tillhouse.llm.html_extraction import BlockModel, extract_page_text
from tillhouse.llm.min_cut import find_min_cut_labels

FIRST_PARAGRAPH = (
    "The council met on Monday and agreed to repair the old bridge before winter."
)
SECOND_PARAGRAPH = (
    "Work begins in May, and traffic will be sent through the valley until it ends."
)
ASIDE = "This is a whole sentence of fair length that nevertheless has no place in the article."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>"
BODY = f"<h1>Bridge</h1><p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Bridge\n{FIRST_PARAGRAPH}\nYes\n{SECOND_PARAGRAPH}"


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(gains)), 2), rng.randint(0, 6))
            for _ in range(rng.randrange(14))
        ]

        def cost_key(labels, gains=gains, edges=edges):
            cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
            return cut_weight - sum(
                gain for gain, label in zip(gains, labels) if label
            ), sum(labels)

        assert tuple(find_min_cut_labels(gains, edges)) == min(
            product((False, True), repeat=len(gains)), key=cost_key
        )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{MENU}</header><article>{BODY}</article><aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
        f"<div class='cookieNotice'>{ASIDE}</div><main>{BODY}<section id=comments>{f'<p>{ASIDE}' * 9}</section></main>",
        f"<article><header><h1>Bridge</h1></header><p>{FIRST_PARAGRAPH}<div class='ad'>{ASIDE}</div><p>Yes<p>{SECOND_PARAGRAPH}</article>",
        f"<article>{BODY}<form><p>{ASIDE}<button>Send</button></form></article><p>{ASIDE}</p>",
        f"<article>{BODY}</article><div class=comments><article>{ASIDE * 9}</article></div><article>Teaser</article>",
        f"<body class='with-sidebar'><form><div class=post>{BODY}</div><div class=sidebar>{ASIDE}</div></form></body>",
        f"<div>{MENU}</div><div>{BODY}</div><div>{ASIDE}</div><div>&copy; 2020</div>",
        f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Imprint</table>",
        f"<body>{MENU}{BODY}{MENU}</body>",
        f"<title>T</title><article>{BODY}<script>x='</p><p>{ASIDE}'</script><!-- <p>{ASIDE} --><p hidden>{ASIDE}",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<article><P title='a>b'> A&nbsp;<b>bo</b>ld\n\t&amp;lt; 1 < 2<br>x&#x1F600;<svg><path/>no</svg>. </P>"
    assert extract_page_text(page) == "A bold &lt; 1 < 2 x😀."


def test_neighbour_smoothing_keeps_link_rejected_by_classifier():
    page = f"<article><p>{FIRST_PARAGRAPH}<p><a href='/plan'>The plan</a><p>{SECOND_PARAGRAPH}</article>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\nThe plan\n{SECOND_PARAGRAPH}"
    assert (
        extract_page_text(page, BlockModel(adjacency=0, kinship=0))
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page",
    ["", " ", "</p></div>", "<script>x", "<!-- x", "<a href='", f"<nav>{ASIDE}", MENU],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


def test_long_and_deeply_nested_pages_are_fully_parsed():
    assert (
        extract_page_text("<main>" + f"<p>{FIRST_PARAGRAPH}" * 20_000).count("\n")
        == 19_999
    )
    assert (
        extract_page_text(
            "<main>"
            + "<div><b>" * 20_000
            + FIRST_PARAGRAPH
            + "</i>" * 20_000
            + "<a " * 20_000
        )
        == FIRST_PARAGRAPH
    )


def test_sample_page_text_matches_article_element(sample_folder):
    for page in pq.read_table(sample_folder / "pages.parquet")["html"].to_pylist():
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert extract_page_text(page) == "\n".join(filter(None, lines))
