"""Tests for wrapper inference and main text extraction on synthetic pages, some deliberately malformed."""

import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.extraction import extract_main_text, infer_wrappers
from skyledger.llm.html_tokens import TEXT_LABEL, Token, tokenize
from skyledger.llm.main_text import ArticleReader
from skyledger.llm.wrappers import Wrapper
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_words, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "named.example": """<html><head><title>{title}</title><style>p {{margin: 0}}</style></head><body>
        <header><h1>Our site</h1></header><div id="cookie-notice">{filler}</div><nav>{menu}</nav>
        <div class="page has-sidebar"><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad">{filler}</div><script>document.write("<p>no</p>")</script></article>
        <section class="comments">{comments}</section></main><aside><p>{filler}</p></aside></div>
        <form><label>Name</label><button>Send</button></form><footer>{filler}</footer>""",
    "nameless.example": """<div><div>{menu}</div>
        <div><h1>{title}</h1><div>{body}<div>Thanks for reading.</div></div></div>
        <div>{comments}</div><div>All rights are reserved by the makers of this site.</div></div>""",
    "shifting.example": """<div>{menu}</div>{banner}<div><h1>{title}</h1>{body}</div><div><p>{filler}<p>{filler}</div>
        {banner}<div>{filler}</div>""",
    "scrambled.example": """<div class="{name} mainMenu">{filler}</div><div class="x{name}"><h1>{title}</h1>
        {sections}</div><div class="{name}y">{filler}</div>""",
    "tables.example": """<table><tr><td class=x1>{menu}<td class=y2><h1>{title}</h1>{body}
        <tr><td class=z3>Imprint and terms</table>""",
}

MISLEADING_LAYOUTS = {
    "comments_as_articles": "<article><h1>{title}</h1>{body}<section><h2>{name}</h2>{replies}</section></article>",
    "articles_as_sections": "<article><h1>{title}</h1><div>{updates}</div></article><div>{filler}</div>",
    "page_in_a_form": "<form>{menu}<div><h2>{title}</h2>{body}</div><div class=footer>{filler}</div></form>",
    "modifier_classes": """<div class="post with-sidebar tag-cookies category-{name}"><h2>{title}</h2>{body}</div>
        <div class=sidebar><h2>{name}</h2>{comments}</div>""",
    "inline_furniture": """<article><h1>{title}<span hidden><span>a</span> b</span></h1><img class=ad>{body}
        <span class=ad>{filler}</span><ins class="wide adsbygoogle">{filler}</ins></article>""",
    "compound_names": """<div><div role=alert>{filler}</div><h1>{title}</h1>{body}<div class=adbox>{filler}</div>
        <div class=commentlist>{comments}</div></div>""",
    "second_rank_headline": "<h1>Our site</h1><div><h2>{name}</h2></div><div><h2>{title}</h2><div>{body}</div></div>",
    "lead_outside": "<div><h1>{title}</h1><p class=x>{lead}</p><div class=content>{rest}</div></div><p>{filler}",
    "captioned_comments": "<div><h1>{title}</h1>{body}</div><div><h3>Your views</h3>{remarks}</div>",
    "listed_comments": "<div><h1>{title}</h1>{body}</div><div><ul>{listed}</ul></div>",
}


def generate_site_page(rng: random.Random, layout: str) -> tuple[str, str]:
    def make_sentence(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    title = make_sentence(3, 6)
    blocks = [make_sentence(20, 60) for _ in range(rng.randint(2, 7))]
    tags = ["p", *rng.choices(["p", "p", "p", "h2", "blockquote"], k=len(blocks))]
    comment_texts = [make_sentence(20, 120) for _ in range(rng.randrange(18))]
    html = layout.format(
        title=title,
        body="".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)),
        menu="<ul>"
        + "".join(
            f"<li><a href='/x'>{make_sentence(1, 3)}</a>"
            for _ in range(rng.randint(3, 9))
        )
        + "</ul>",
        comments="".join(
            f"<div><b>{make_sentence(1, 1)}</b><p>{make_sentence(5, 50)}</p></div>"
            for _ in range(rng.randrange(9))
        ),
        filler=make_sentence(5, 15),
        banner=rng.choice(["", f"<div>{make_sentence(5, 15)}</div>"]),
        sections="".join(f"<section><p>{block}</section>" for block in blocks),
        updates="".join(f"<article><p>{block}</article>" for block in blocks),
        lead=blocks[0],
        rest="".join(f"<p>{block}" for block in blocks[1:]),
        remarks="".join(f"<p>{comment}" for comment in comment_texts),
        replies="".join(
            f"<article><p>{comment}</article>" for comment in comment_texts
        ),
        listed="".join(
            f"<li><b>{make_sentence(1, 1)}</b><p>{comment}" for comment in comment_texts
        ),
        name=make_sentence(1, 1),
    )
    return html, "\n".join([title, *blocks])


def make_page_with_boilerplate(
    page_id: int, extra_markup: str = "", trailing_html: str = ""
) -> tuple[str, str]:
    """Return the HTML and expected text of a page ending in boilerplate that has no class or id.

    ``extra_markup`` is a format string for one additional article block.
    """
    blocks = [
        f"title {page_id}",
        f"the words that only page {page_id} has in it",
        *["a block of its own"] * bool(extra_markup),
    ]
    body = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p>{extra_markup.format(blocks[-1])}<div>Thanks.</div>"
    return f"<article>{body}</article>{trailing_html}", "\n".join(blocks)


def assert_extracted(spark, pages: list[tuple[str, str]]) -> None:
    pages_df = spark.createDataFrame(
        [(n, f"https://one.example/{n}", page[0]) for n, page in enumerate(pages)],
        PAGE_SCHEMA,
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text"),
        [(n, page[1]) for n, page in enumerate(pages)],
    )


def induce_wrapper(*pages: str) -> Wrapper:
    return reduce(Wrapper.align, (Wrapper.of(tokenize(page)) for page in pages))


def stream(token: Token) -> str:
    return (
        "#"
        if token.label == TEXT_LABEL
        else f"<{token.label}>{''.join(map(stream, token.children))}</{token.label}>"
    )


@pytest.fixture(scope="module")
def site_pages() -> list[tuple]:
    rng = random.Random(1)
    hosts = rng.choices(list(LAYOUTS), [4, 1, 1, 1, 1], k=150)
    return [
        (n, f"https://{host}/{n}", *generate_site_page(rng, LAYOUTS[host]))
        for n, host in enumerate(hosts)
    ]


def test_extracts_full_articles_without_boilerplate(spark, as_if_large, site_pages):
    result_df = extract_main_text(
        spark.createDataFrame([page[:3] for page in site_pages], PAGE_SCHEMA)
    )
    assert_same_rows(
        result_df.drop("html"),
        [(page_id, url, text, len(text)) for page_id, url, _, text in site_pages],
    )


def test_extracts_full_text_without_matching_wrapper(spark, site_pages):
    named_site_pages = [page for page in site_pages if "named" in page[1]]
    pages_df = spark.createDataFrame(
        [page[:3] for page in named_site_pages], PAGE_SCHEMA
    )
    for wrappers_df in (
        infer_wrappers(pages_df, max_parts=5),
        infer_wrappers(pages_df.limit(0)),
    ):
        assert_same_rows(
            extract_main_text(pages_df, wrappers_df).select("text"),
            [page[3:] for page in named_site_pages],
        )


@pytest.mark.parametrize("max_parts", [5, 1024, 10**6])
def test_long_page_text_is_independent_of_max_parts(spark, max_parts):
    def make_page(
        host: str, title: str, body: str, blocks: list[str]
    ) -> tuple[str, str, str]:
        return (
            f"https://{host}/{title}",
            f"<article><h1>{title}</h1>{body}</article>",
            "\n".join([title, *blocks]),
        )

    lines = [f"line {number}" for number in range(900)]
    pages = [make_page("alone.example", "long", "<p>".join(["", *lines]), lines)] * 2
    pages += [
        make_page(
            "busy.example", "list", "<li>".join(["<ul>", *lines[:600]]), lines[:600]
        )
    ] * 2
    pages += [
        make_page("busy.example", f"note{n}", f"<p>words {n}", [f"words {n}"])
        for n in range(9)
    ]
    for n in range(4):
        page_lines = [f"{line} of {n}" for line in lines]
        pages.append(
            make_page(
                "signed.example",
                f"essay{n}",
                "<p>".join(["", *page_lines]) + "<div>Thanks for reading.</div>",
                page_lines,
            )
        )
    pages_df = spark.createDataFrame(
        [(n, *row[:2]) for n, row in enumerate(pages)], PAGE_SCHEMA
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "wrapper"),
        infer_wrappers(pages_df, max_parts),
    )
    assert_same_rows(
        result_df.select("page_id", "text", "wrapper"),
        [(n, row[2], "extra") for n, row in enumerate(pages)],
    )


def test_large_wrapper_is_applied_to_every_page_group(spark, as_if_large):
    texts = [f"word{n}" * 40_000 for n in range(40)]
    rows = [
        (n, "https://big.example", f"<article><p>{text}<div>Thanks.</div>")
        for n, text in enumerate(texts)
    ]
    pages_df = spark.createDataFrame(
        [*rows, (40, "https://big.example", None)], PAGE_SCHEMA
    )
    wrappers_df = infer_wrappers(pages_df, max_parts=2)
    assert wrappers_df.first().n_groups > 1
    assert_same_rows(
        extract_main_text(pages_df, wrappers_df).select("page_id", "text"),
        list(enumerate([*texts, ""])),
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_duplicate_pages_keep_page_specific_elements(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    pages = [make_page_with_boilerplate(n) for n in range(3)] + [
        make_page_with_boilerplate(3, "<table><tr><td>{}</table>")
    ] * 12
    pages += [
        make_page_with_boilerplate(
            4, "<blockquote>{}</blockquote>", f"<div class=ad>offer {n % 6}</div>"
        )
        for n in range(12)
    ]
    assert_extracted(spark, pages)


def test_duplicate_pages_do_not_lower_boilerplate_frequency(spark):
    assert_extracted(
        spark,
        [make_page_with_boilerplate(n) for n in range(3)]
        + [("<p>Not found</p>", "Not found")] * 30,
    )


@pytest.mark.parametrize(
    ("quoting", "is_kept"), [(3, True), (9, True), (10, False), (30, False)]
)
def test_boilerplate_threshold_is_one_third_of_pages(quoting, is_kept):
    pages = [
        make_page_with_boilerplate(n, "<section id=own>{}</section>" * (n < quoting))[0]
        for n in range(30)
    ]
    text = ArticleReader(induce_wrapper(*pages)).read(tokenize(pages[0]))
    assert text == make_page_with_boilerplate(0, "{}" * is_kept)[1]


def test_repeated_text_is_counted_once_per_page():
    repeated_markups = ["<ul>" + "<li>{0}" * count + "</ul>" for count in (2, 3)]
    pages = [
        make_page_with_boilerplate(n, markup)[0]
        for n, markup in enumerate([*repeated_markups, ""])
    ]
    assert (
        ArticleReader(induce_wrapper(*pages))
        .read(tokenize(pages[1]))
        .count("a block of its own")
        == 3
    )


def test_reordered_element_is_counted_on_every_page():
    div_last = "<h2>a</h2><p>b</p><div>c</div>"
    div_first = "<div>c</div><h2>a</h2><p>b</p>"
    wrapper = induce_wrapper(div_last, div_last).align(
        induce_wrapper(div_first, div_first)
    )
    assert {part.pages for part in wrapper.parts()} == {4}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_misleading_layouts(layout):
    rng = random.Random(1)
    pages, articles = zip(
        *(generate_site_page(rng, MISLEADING_LAYOUTS[layout]) for _ in range(40))
    )
    reader = ArticleReader(induce_wrapper(*pages))
    assert tuple(reader.read(tokenize(page)) for page in pages) == articles


def test_mismatches_become_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h1>Books</h1><p>Ann</p><ul><li>a</li></ul>",
        "<h1>Books</h1><p>Bob</p><div>new</div><ul><li>b<li>c</ul>",
    )
    assert str(wrapper) == (
        "<html><h1>#literal</h1><p>#slot</p>(<div:div>#literal</div:div>)?<ul>(<li>#slot</li>)+</ul></html>"
    )
    assert Wrapper.from_json(wrapper.to_json()) == wrapper


TAG_SOUP = st.lists(
    st.sampled_from("<div> </div> <p> <h2> </h2> <ul> <li> </ul> <br> x y".split()),
    max_size=12,
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(TAG_SOUP.map("".join), min_size=2, max_size=6))
def test_wrapper_matches_every_input_page(pages):
    wrapper = induce_wrapper(*pages[::2]).align(induce_wrapper(*pages[1::2]))
    for page in map(tokenize, pages):
        assert wrapper.covers(page) and re.fullmatch(
            re.sub("#slot|#literal", "#", str(wrapper)), stream(page)
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n b&nbsp;&amp;lt;<b>c</b>d &#233;&eacute; </p><p></p><p>e<br>f",
            "a b &lt;cd éé\ne\nf",
        ),
        (
            '<P title="a > b">1 < 2<!-- <p>no</p> --><SCRIPT>"</p>"</SCRIPT></P><p hidden>no',
            "1 < 2",
        ),
        ("no markup", "no markup"),
        ("<p>kept</p><script>never closed", "kept"),
        ("<p>kept</div></i><p title='never closed", "kept"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        (
            "<p>a<span hidden>never closed<p>b <span class='comment lead'>c</span>",
            "a\nb c",
        ),
        ("<p>a" + "<span hidden>" * 60_000 + "b" + "</span>" * 60_000 + "c", "ac"),
        ("<article><p>never closed</p>" * 4, "\n".join(["never closed"] * 4)),
    ],
    ids=range(11),
)
def test_extracts_text_from_single_page(html, text):
    assert ArticleReader(induce_wrapper(html)).read(tokenize(html)) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicate_html = "<article><p>same</p></article>"
    long_page_blocks = [f"block {number}" for number in range(20_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, None, "<p>x</p>"),
        *[(3, "http://copies.example", duplicate_html)] * 4,
    ]
    rows.append((4, "http://long.example", "<p>".join(["", *long_page_blocks])))
    result_df = extract_main_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAGE_SCHEMA), "host", "wrapper", "text"
        )
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        *[(3, "same")] * 4,
        (4, "\n".join(long_page_blocks)),
    ]
    assert_same_rows(
        result_df.select("page_id", "text", "host"),
        [(*row, "extra") for row in expected],
    )
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []
