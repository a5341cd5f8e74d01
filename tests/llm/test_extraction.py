"""Test main-text extraction on synthetic pages with known article text."""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drawlake.llm.corpus import load_corpus
from drawlake.llm.dom import parse_html
from drawlake.llm.extraction import extract_main_text, induce_wrappers, main_text
from drawlake.llm.queries import page_texts
from drawlake.llm.wrappers import (
    Slot,
    absorb,
    build_layout,
    match,
    prune_single_page_slots,
)
from tests.helpers import to_counter, make_df
from tests.llm.samples import prose


def article(number: int) -> list[str]:
    return [
        f"Title {number}",
        *(prose(100 * number + line, 30) for line in range(2 + number % 3)),
    ]


def make_non_semantic_page(number: int) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    title, *lines = article(number)
    teaser = f"<div><p>{prose(-number, 6)}</p></div>" * (number % 2)
    replies = "".join(
        f"<div class=r><p>{prose(number + reply + 9000, 12)}</div>"
        for reply in range(number % 4)
    )
    return (
        f"<div><ul><li><a href=/>Home</a><li><a href=/{number}>Next {number}</a></ul></div>{teaser}"
        f"<div><div><h1>{title}</h1><p>{'<p>'.join(lines)}<p>Tell your friends.</p><div class=s>Print</div></div>"
        f"<div>{replies}</div></div><div><p>{prose(7777, 300)}</p></div>"
    )


def induce_wrapper(pages: list[str]) -> Slot:
    return prune_single_page_slots(
        reduce(absorb, (build_layout([parse_html(page)]) for page in pages))
    )


def test_wrapper_removes_boilerplate_without_markup_hints():
    pages = [make_non_semantic_page(number) for number in range(8)]
    wrapper = induce_wrapper(pages)
    assert [
        main_text(page, wrapper, trust_markup=False).split("\n") for page in pages
    ] == list(map(article, range(8)))
    assert "Tell your friends." in main_text(pages[2])


def test_tree_matching_preserves_order_and_depth():
    left, right = (
        build_layout([parse_html(html)])
        for html in ("<h1>a</h1><p>b</p><ul><li>c", "<ul><li>x</ul><p>y<h1>z")
    )
    score, matched_slots = match(left, right)
    assert score == 4 and sorted(slot.label for slot in matched_slots) == [
        "#text",
        "body",
        "li",
        "ul",
    ]


def test_preserves_article_shared_by_duplicates_and_revisions():
    lines = article(2)
    duplicates = [f"<h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}"] * 6
    assert main_text(duplicates[0], induce_wrapper(duplicates)).split("\n") == lines
    revisions = [f"{page}<p>Version {number}" for number, page in enumerate(duplicates)]
    assert main_text(revisions[0], induce_wrapper(revisions)).split("\n") == [
        *lines,
        "Version 0",
    ]


@pytest.mark.parametrize("box", ["<div>{}</div>", "<tr><td>{}</td></tr>"])
@pytest.mark.parametrize("count", [60, 200])
def test_extracts_all_text_from_many_sibling_elements(box, count):
    lines = [prose(line, 30) for line in range(count)]
    page = "<h2>Title</h2>" + "".join(map(box.format, lines))
    assert main_text(page).split("\n") == ["Title", *lines]


def test_long_pages_do_not_truncate_shorter_pages_on_same_host():
    counts = [900, 5, 15, 16, 17, 40, 800]
    articles = [
        [f"Title {count}", *(prose(1000 * count + line, 30) for line in range(count))]
        for count in counts
    ]
    pages = [
        f"<h2>{title}</h2><div>{'</div><div>'.join(lines)}</div><div>Imprint</div>"
        for title, *lines in articles
    ]
    wrapper = Slot.from_json(induce_wrapper(pages).to_json())
    assert [main_text(page, wrapper).split("\n") for page in pages] == articles


def test_finds_article_after_many_sibling_elements():
    def make_page(number: int) -> str:
        teasers = [f"<div>{number}.{teaser}</div>" for teaser in range(30)]
        return "".join(
            [
                *teasers[:20],
                f"<div><p>{'<p>'.join(article(number))}</div>",
                *teasers[20:],
            ]
        )

    pages = list(map(make_page, range(5)))
    assert [
        main_text(page, induce_wrapper(pages)).split("\n") for page in pages
    ] == list(map(article, range(5)))


def test_wrapper_size_is_bounded_and_pruning_preserves_text():
    names = [
        "".join("abcdefghij"[int(digit)] for digit in str(number))
        for number in range(3000)
    ]
    pages = [
        "".join(f"<p class=x{name}>{name}" for name in names[start::3])
        for start in range(3)
    ]
    wrapper = induce_wrapper(pages)
    assert len(list(wrapper.walk())) <= 2000
    assert [main_text(page, wrapper).split("\n") for page in pages] == [
        names[start::3] for start in range(3)
    ]


def test_removes_boilerplate_from_every_slot_of_large_wrapper(spark):
    def make_page_row(number: int) -> tuple[str, str, str]:
        names = [
            "".join("abcdefghij"[int(digit)] for digit in str(n))
            for n in range(number % 3, 1500, 3)
        ]
        html = "".join(
            f"<div class=x{name}><p>Line {name} of page {number}<p>Print</div>"
            for name in names
        )
        return (
            f"http://site.example/{number}",
            html,
            "\n".join(f"Line {name} of page {number}" for name in names),
        )

    pages_df = make_df(
        spark,
        "url string, html string, expected string",
        list(map(make_page_row, range(12))),
    )
    assert to_counter(extract_main_text(pages_df), "text") == to_counter(
        pages_df, "expected"
    )


def test_named_slot_counts_are_independent_of_page_order():
    def make_page(name: str, number: int) -> str:
        return f"<h1>Title {number}</h1><div class={name}><p>Line of page {number}<p>Print</div>"

    orders = enumerate(["abcd", "dcba", "badc", "cdab"])
    layouts = (
        reduce(
            absorb, (build_layout([parse_html(make_page(name, n))]) for name in names)
        )
        for n, names in orders
    )
    wrapper = prune_single_page_slots(reduce(absorb, layouts))
    assert sorted(slot.pages for slot in wrapper.children) == [4, 4, 4, 4, 16]
    assert {main_text(make_page(name, 0), wrapper) for name in "abcd"} == {
        "Title 0\nLine of page 0"
    }


@pytest.mark.parametrize("depth", [100, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    def make_page(number: int) -> str:
        title, *lines = article(number)
        advert = f"<div class=ad>Buy {number}</div>" * (number % 2)
        return f"{'<div>' * depth}<nav>Menu {number}</nav><h1>{title}</h1><p>{'<p>'.join(lines)}<p>Print{advert}"

    pages = list(map(make_page, range(4)))
    wrapper = Slot.from_json(induce_wrapper(pages).to_json())
    assert wrapper.shape() == build_layout([parse_html(pages[1])]).shape()
    assert [main_text(page, wrapper).split("\n") for page in pages] == list(
        map(article, range(4))
    )


@pytest.mark.parametrize(
    "boxes", [("<div>", "<div>"), ("<div class=even><p>", "<div class=odd><p>")]
)
def test_extracts_all_text_from_deeply_nested_unclosed_elements(boxes):
    lines = [prose(line, 30) for line in range(200)]
    page = "<h2>Title</h2>" + "".join(
        boxes[number % 2] + line for number, line in enumerate(lines)
    )
    assert main_text(f"{page}<nav>Menu</nav>").split("\n") == ["Title", *lines]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  \n text", "plain text"),
        (
            "<p>a<b>b</b> &amp;&nbsp;&lt;i&gt; &#233;&#xE9; &am</p><p> </p><p>c<br>d",
            "ab & <i> éé &am\nc\nd",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>x'</script><!-- <p>y --><P>z",
            "z",
        ),
        ("<p title=\"a > b\">1 < 2</p><svg/><p>3<img alt='>'", "1 < 2\n3"),
        ("<p>a&#" + "0" * 5000 + "66;&#" + "9" * 5000 + ";", "aB\ufffd"),
        (
            "</div></p><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<article><h2>a</h2><p>b</p><h2>c</h2><p>b</p></article>", "a\nb\nc\nb"),
        ("<div>" * 5000 + "<p>deep<p>down", "deep\ndown"),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><div id=cookieNotice>We use them</div><main><article>"
            "<header><h1>Title</h1></header><p>Body</p><div class='ad-slot'>Buy now</div><p hidden>No</p>"
            "<form>Sign up</form><section id=comments><article><p>A long reply</p></article></section></article>"
            "<aside>Also read</aside></main><footer>Imprint</footer>",
            "Title\nBody",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body</p></div></form>",
            "Title\nBody",
        ),
        (
            f"<div><div><h1>Title</h1></div><div><p>{'long ' * 50}</div></div>",
            "Title\n" + " ".join(["long"] * 50),
        ),
        ("<nav>Only a menu</nav>", ""),
        ("<div>Body<nav><div>Menu", "Body"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_wrapper(html, text):
    assert main_text(html) == text


_MARKUP = [
    *"<div> </div> <p> <h1> </h1> <article> <nav> <section> <td> <li> </a> < <!-- x &#".split(),
    *("<a href=x>", "<b c='"),
]


@given(
    st.lists(
        st.lists(st.sampled_from(_MARKUP), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_markup_yields_subsequence_of_text_blocks(pages):
    blocks = (node.text for node in parse_html(pages[0]).walk())
    assert all(
        line in blocks
        for line in main_text(pages[0], induce_wrapper(pages)).split("\n")
    )


def test_handles_host_skew_edge_case_rows_and_column_name_collisions(
    spark, as_if_large
):
    long_lines = [f"line {number}" for number in range(50_000)]
    pages = [
        (f"http://site.example/{n}", make_non_semantic_page(n), "\n".join(article(n)))
        for n in [*range(40), 0, 0]
    ]
    pages += [
        (None, "<p>no host", "no host"),
        ("http://site.example/", None, ""),
        ("http://site.example/", "", ""),
    ]
    pages += [("http://long.example/", "<p>".join(long_lines), "\n".join(long_lines))]
    schema = "url string, html string, text int, host int, _wrapper int"
    pages_df = make_df(
        spark, schema, [(url, html, 1, 2, 3) for url, html, _ in pages]
    ).repartition(5)
    wrappers_df = induce_wrappers(pages_df)
    extracted_df = extract_main_text(pages_df, wrappers_df).drop("html")
    assert to_counter(extracted_df) == Counter(
        (url, text, 2, 3, len(text)) for url, _, text in pages
    )
    assert to_counter(wrappers_df) == to_counter(induce_wrappers(pages_df.coalesce(1)))


def test_empty_input(spark):
    assert (
        extract_main_text(make_df(spark, "url string, html string", [])).collect() == []
    )


def test_sample_page_texts_match_article_elements(spark, larger_dir):
    def extract_article_text(html: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    expected = {
        page.page_id: extract_article_text(page.html)
        for page in load_corpus(spark, larger_dir, "pages").collect()
    }
    assert (
        dict(page_texts(spark, larger_dir).select("page_id", "text").collect())
        == expected
    )
