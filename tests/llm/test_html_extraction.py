"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random
import re
from functools import reduce
from itertools import product, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtrace.llm.html_extraction import extract_main_text, infer_host_wrappers
from feedtrace.llm.html_tokens import tokenize
from feedtrace.llm.main_content import find_main_blocks
from feedtrace.llm.queries import query_main_text
from feedtrace.llm.wrappers import Slot, align, format_wrapper, parse_layout
from tests.llm.corpus import make_df, prose, read_rows, collect_tuples

SCHEMA = "page_id long, url string, html string, host string, key string"
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><p>{other}</p></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{other}</aside><div class="share-bar">Share</div></article><section id=comments>{comments}
        </section></main><form><p>{other}<input></form><footer>{other}</footer>""",
    "classes": """<div class="page has-sidebar"><div class=topMenu>{menu}</div><div class=cookie-notice>{other}</div>
        <div class=post><h1>{title}</h1><div class=entry>{body}<div class=ad>{other}</div></div></div>
        <div id=sidebar><p>{other}</div><div class=comment-list>{comments}</div></div>""",
    "opaque": """<div class=qa>{menu}</div><div class=qb><p>We use biscuits.</div><div class=qc><h1>{title}</h1>{body}
        <div class=qd>Tell a friend!</div>{menu}</div><div class=qe>{comments}</div><div class=qf>{other}</div>""",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div><p>{other}</p></div>",
    "table": """<form><table><tr><td colspan=2>Our site<tr><td>{menu}<td><h1>{title}</h1>{body}<td><h3>More</h3>{other}
        <tr><td>Since 1999</table></form>""",
    "boxes": """<div class=qa><h1>Site</h1></div><div class=qb><h2>{title}</h2><div class=qc>{boxes}
        <div class=qd>{advert}</div></div></div><div class=qe>{menu}</div>""",
    "sections": """<div class=qa><div class=qb><h1>{title}</h1></div>{sections}<div class=qc>{comments}</div></div>
        <div class=qd><article><p>{other}</article><article><p>{other}</article></div>""",
}
TAGS = "<p>|</p>|<div>|</div>|<h1>|<li>|<dt>|<dd>|<article>|<nav>|</nav>|<br>|x|y|<|<!--|<svg>|<a href=1>".split(
    "|"
)
TAG_SOUP = st.lists(st.sampled_from(TAGS), max_size=60).map("".join)


def wrapper_of(page):
    return parse_layout(tokenize(page).layout, repeat(Slot(1)), 1, numbered=True)


def wrapper_to_regex(items):
    """Convert a wrapper to a regular expression that matches layout strings."""
    patterns = (
        (
            "# "
            if item.slot
            else (
                inner
                if item.label[0] == "("
                else f"{re.escape(item.label.partition('>')[0])} {inner}/ "
            )
        )
        for item, inner in ((item, wrapper_to_regex(item.body)) for item in items)
    )
    return "".join(
        f"(?:{pattern}){('', '?', '+', '*')[i.optional + 2 * i.repeated]}"
        for pattern, i in zip(patterns, items)
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>b", "<h1>a</h1><h2>c</h2><p>b"], "h1[#] h2[#]? p[#]"),
        (
            ["<ul><li>a<li>b</ul>", "<ul><li>a<li>b<li>c</ul>", "<p>d"],
            "ul[li[#]+]? p[#]?",
        ),
        (
            ["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d<dt>e<dd>f", "<dt>a<dt>c<dd>d"],
            "(dt[#] dd[#]?)+",
        ),
        (["<h1>a</h1><p>b<p>c", "<h1>a</h1>"], "h1[#] p[#]*"),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(pages, expected):
    assert format_wrapper(reduce(align, map(wrapper_of, pages))) == expected


@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_inferred_wrapper_matches_all_source_pages(pages):
    wrapper = reduce(align, map(wrapper_of, pages))
    assert all(
        re.fullmatch(wrapper_to_regex(wrapper), f"{tokenize(page).layout} ".lstrip())
        for page in pages
    )
    assert set(find_main_blocks(wrapper_of(pages[0]))) <= set(
        range(len(tokenize(pages[0]).texts))
    )


def test_extracts_exact_article_text_across_site_templates(spark):
    rng, rows, expected = random.Random(10), [], []
    for host, template in TEMPLATES.items():
        for _ in range(12):
            title, boilerplate, *lines = (
                " ".join(prose(rng, num_words).split())
                for num_words in (5, 12, *[50] * rng.randint(1, 6))
            )
            page = template.format(
                title=title,
                other=boilerplate,
                body="".join(f"<p>{line}</p>" for line in lines),
                boxes="".join(f"<div class=line>{line}</div>" for line in lines),
                sections="<div class=promo>Buy</div>".join(
                    f"<section><p>{line}</section>" for line in lines
                ),
                advert=rng.choice(["Buy this.", "Buy that."]),
                menu="<ul>"
                + "".join(
                    f"<li><a href=/>{prose(rng, 3)}</a>"
                    for _ in range(rng.randint(2, 7))
                )
                + "</ul>",
                comments="".join(
                    f"<div><h4>Reader</h4><p>{prose(rng, 60)}</div>"
                    for _ in range(rng.randint(0, 5))
                ),
            )
            expected.append((len(rows), "\n".join([title, *lines])))
            rows.append((len(rows), f"https://{host}.example/{len(rows)}", page))
    pages_df = make_df(spark, rows, SCHEMA)
    assert collect_tuples(extract_main_text(pages_df), "page_id", "text") == sorted(
        expected, key=repr
    )
    wrappers = dict(collect_tuples(infer_host_wrappers(pages_df), "host", "wrapper"))
    assert "div.qc[h1[#] p[#]+ div.qd[=] ul[li[#]+]]" in wrappers["opaque.example"]


def test_rotating_adverts_are_treated_as_boilerplate_on_large_host(spark):
    rows, expected = [], []
    for page_id in range(3000):
        # Each line appears in only two articles, too few to count as boilerplate.
        title = f"Story {page_id}"
        line = f"What happened on day {page_id // 2}, told at some length."
        line_div = f"<div class=line>{line}</div>"
        advert = f"Buy item {page_id % 50}."
        page = TEMPLATES["boxes"].format(
            title=title, boxes=line_div * 2, advert=advert, menu=""
        )
        rows.append((page_id, f"https://boxes.example/{page_id}", page))
        expected.append((page_id, f"{title}\n{line}\n{line}"))
    assert collect_tuples(
        extract_main_text(make_df(spark, rows, SCHEMA)), "page_id", "text"
    ) == sorted(expected, key=repr)


def test_wrapper_covers_every_section_of_host_with_many_layouts(spark):
    rows = []
    expected = []
    menu = "<ul>" + "<li><a href=/>More</a>" * 50 + "</ul>"
    sections = ["".join(letters) for letters in product("jkqvwxz", repeat=2)]
    # Each section has three single-article layouts, so its notice counts as boilerplate only if all three are merged.
    for section, num_lines in product(sections, (1, 2, 3)):
        title, *lines = (
            f"Line {line} of story {num_lines} in section {section}."
            for line in range(num_lines + 1)
        )
        body = f"<h1>{title}</h1>" + "".join(f"<p>{line}</p>" for line in lines)
        page = f"<div class={section}>{body}<div class=qd>Tell a friend about {section}!</div>{menu}</div>"
        expected.append((len(rows), "\n".join([title, *lines])))
        rows.append((len(rows), f"https://varied.example/{len(rows)}", page))
    pages_df = make_df(spark, rows, SCHEMA)
    assert collect_tuples(extract_main_text(pages_df), "page_id", "text") == sorted(
        expected, key=repr
    )
    assert (
        sorted(
            re.findall(r"div\.(\w+)\[h1", infer_host_wrappers(pages_df).first().wrapper)
        )
        == sections
    )


def test_extraction_is_independent_of_nesting_depth(spark):
    cases = [
        "<article><header><h1>Title</h1></header><p>The story.</p></article>",
        "<form><article><h1>Title</h1><p>The story.</p></article></form>",
        "<article><h1>Title</h1><ul><li><a href=/>Home</a></ul><p>The story.</p></article>",
    ]
    nested_pages = [
        "<div><a href=/>Up</a>" * depth + page
        for page in cases
        for depth in (1, 70, 5000)
    ]
    pages_df = make_df(
        spark,
        [
            (page_id, f"http://{page_id}.example", page)
            for page_id, page in enumerate(nested_pages)
        ],
        SCHEMA,
    )
    assert collect_tuples(extract_main_text(pages_df), "text") == [
        ("Title\nThe story.",)
    ] * len(nested_pages)
    assert all(
        "h1[#]" in wrapper
        for (wrapper,) in collect_tuples(infer_host_wrappers(pages_df), "wrapper")
    )


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "just 1 < 2 &amp; text": "just 1 < 2 & text",
        "<P title='a>b'>A&nbsp; <b>bo</b>ld\n&#x4E2D;<span class=ad>buy</span>&lt;p&gt;<!-- <p>no -->": "A bold 中<p>",
        "<script>'<p>no'</script><article><p>one<p><a href=x>two</a><style>p{}": "one\ntwo",
        f"<p>&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
        "<article>" + "<div class=a><p>x</div>" * 10_000: "\n".join("x" * 10_000),
        "<div>" * 5000 + "deep": "deep",
        "<article>" + "<h2>a</h2><p>b</p>" * 10_000: "\n".join("ab" * 10_000),
    }
    rows = [(i, f"http://{i}.example", page) for i, page in enumerate(cases)]
    rows += [
        (None, None, rows[5][2]),
        *[(99, "http://copies.example", rows[5][2])] * 300,
    ]
    expected = sorted(
        ((page_id, url, cases[page]) for page_id, url, page in rows), key=repr
    )
    assert collect_tuples(extract_main_text(make_df(spark, rows, SCHEMA))) == expected


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, [], SCHEMA)).count() == 0


def test_query_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(query_main_text(spark, sample_dir)) == sorted(
        expected, key=repr
    )
