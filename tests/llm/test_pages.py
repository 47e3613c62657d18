"""Tests for main-text extraction: HTML parsing and template removal with a site style tree. All pages are synthetic."""

import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dosegrid.llm.markup import flag_boilerplate_elements
from dosegrid.llm.outline import Outline
from dosegrid.llm.style_tree import extract_main_text
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def generate_unlabelled_page(rng: random.Random, paragraphs: list[str]) -> str:
    """Generate a page without semantic markup, so its template can only be detected by comparison with other pages."""
    ad_text = generate_text(random.Random(rng.randrange(12)), 8)
    comments = "".join(
        f"<div><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 12)}</div>"
        for _ in range(rng.randint(0, 5))
    )
    return f"""<body><div>Home News Contact</div><div><div>{"".join(f"<p>{text}" for text in paragraphs)}</div>
        <div><h3>Have your say</h3>{comments}</div>
        <div><div>{ad_text}</div><div>Our shop is open on all days of the week, in summer as in winter.</div>
        <div>{generate_text(rng, 1)}</div></div></div><div>Served in {rng.randint(100, 999)} ms</div>All rights reserved"""


def assert_extracts(table, cases, **options):
    pages_df = table(
        PAGES_SCHEMA,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
    )
    expected = [(page_id, url, text) for page_id, (url, _, text) in enumerate(cases)]
    assert_same_rows(extract_main_text(pages_df, **options), expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e</p>f", ["a bc d", "e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy</p>", ["<b> &amp; é😀 ©"]),
        (f"<p>a&#{'9' * 5000};b", ["a\ufffdb"]),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c --><p>a',
            ["a"],
        ),
        ('<p title="a>b">1 < 2 <3</p><p cut="off', ["1 < 2 <3"]),
        (
            "<p>a<svg><text>x</text></svg>b<button>x</p><p>c<svg/>d<template><p>x</p></template>",
            ["ab", "cd"],
        ),
        (
            "<nav><ul><li>x<li>x</nav></div><p class=cookie-notice>x<p>a<div hidden>x</div>",
            ["a"],
        ),
        (
            "<header>x</header><article><header><h1>a</h1></header>b<footer>x</footer></article>x",
            ["a", "b"],
        ),
        (
            "<p>the story<section id='userComments'><article>a much longer comment</article></section>",
            ["the story"],
        ),
        (
            "<form><div class='with-sidebar'><h1>a</h1><p>bb</p><aside>x</aside></div></form>",
            ["a", "bb"],
        ),
        (
            "<div><a href=/>home</a> | <a href=/>news</a></div><p>see <a href=/>it</a> now",
            ["see it now"],
        ),
        (
            "<ul><li><a href=/>home</a></ul><div class=entry-header><h1>a</h1></div><ol><li>bb",
            ["a", "bb"],
        ),
    ],
    ids=lambda case: str(case)[:30],
)
def test_extracts_text_blocks_using_markup_only(page, blocks):
    outline = Outline(page)
    is_boilerplate = flag_boilerplate_elements(outline.elements)
    assert [
        text for element, text in outline.blocks if not is_boilerplate[element]
    ] == blocks


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;#!-", *"div p li tr a script svg class".split()])
    ).map("".join)
)
def test_parses_arbitrary_malformed_html(page):
    outline = Outline(page)
    assert len(flag_boilerplate_elements(outline.elements)) == len(outline.elements)


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</div>", "<a b='", "<!--", "<script ", "<", "<p class=x>y", "<li>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    flag_boilerplate_elements(Outline(piece * 30_000).elements)
    assert time.process_time() - start_time < 5


def test_style_tree_removes_host_template_without_markup_rules(table, either_size):
    rng, cases = random.Random(1), []
    for page_id in range(80):
        paragraphs = [generate_text(rng, 30) for _ in range(page_id % 4)] + [
            "Thanks for reading."
        ] * (page_id % 4 == 3)
        host = rng.choice(
            ["https://shop.test", "http://user@SHOP.test:80", "shop.test"]
        )
        cases.append(
            (
                f"{host}/{page_id}?from=a.test",
                generate_unlabelled_page(rng, paragraphs),
                "\n".join(paragraphs),
            )
        )
    other_host_page = generate_unlabelled_page(rng, ["alone"])
    cases.append(
        (
            "https://other.test/",
            other_host_page,
            "\n".join(text for _, text in Outline(other_host_page).blocks),
        )
    )
    assert_extracts(table, cases, use_markup=False)


def test_markup_rules_handle_single_page_hosts_and_user_comments(table):
    rng, cases = random.Random(2), []
    for page_id in range(12):
        title = generate_text(rng, 3)
        body = generate_text(rng, 20)
        page = f"""<nav>{generate_text(rng, 4)}</nav><div class="ad">{generate_text(rng, 9)}</div><article><h1>{title}</h1>
            <p>{body}</p></article><div id="comments">{generate_text(rng, 60)}</div><footer>{generate_text(rng, 5)}</footer>"""
        cases.append(
            (f"https://host{min(page_id, 2)}.test/{page_id}", page, f"{title}\n{body}")
        )
    assert_extracts(table, cases)


def test_handles_edge_case_pages_and_hosts_with_only_duplicates(table):
    paragraphs = [generate_text(random.Random(seed), 40) for seed in range(3000)]
    cases = [
        (
            "https://mirror.test/",
            "<nav>menu</nav><div><p>the same story</p></div>",
            "the same story",
        )
    ] * 40
    cases += [
        (None, None, ""),
        ("", "", ""),
        (None, "no markup", "no markup"),
        ("http://[", "<nav>menu</nav>", ""),
    ]
    cases.append(("deep.test", "<div>" * 5000 + "deep", "deep"))
    cases.append(("long.test", "<p>".join(paragraphs), "\n".join(paragraphs)))
    assert_extracts(table, cases)
