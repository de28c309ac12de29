"""Test element selection in malformed HTML. All markup samples are synthetic."""

import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.functions.markup import Page, Selector
from shelfwright.functions.pages import has_tag, may_match_selector
from tests.frames import evaluate_column_function


def texts(html: str, tag: str, classes: str = "") -> list[str]:
    page = Page(html)
    return [
        "|".join(page.fragments(element))
        for element in page.find_all(Selector(tag, classes))
    ]


@pytest.mark.parametrize(
    ("html", "tag", "expected"),
    [
        ("<H1>a &amp; <B>b</B><!-- c -->&#8377;</h1>", "h1", ["a & |b|₹"]),
        ("<h1>a<script>b</script><style>c</style>d", "h1", ["a|d"]),
        (
            "<!-- <h1>a</h1> --><script>'<h1>b</h1>'</script ><style><h1></style>",
            "h1",
            [],
        ),
        ("<!--><h1>a</h1><!-- <h1>b</h1>", "h1", ["a"]),
        ("<h1 title='a > b' x=\"<h1>\">1 < 2</h1>", "h1", ["1 < 2"]),
        ('<h1>a<a href="cut', "h1", ["a"]),
        ("<h1>a</h2>b<h1>c<h2>d", "h1", ["a", "c"]),
        ("<h1>a<br>b<img/>c</span>d</h1>e", "h1", ["a|b|c|d"]),
        ("<ul><li>a<p>b<li>c</ul>d", "li", ["a|b", "c"]),
        ("<ul><li>a<ul><li>b</li></li></ul>c<li>d", "li", ["a|b|c", "b", "d"]),
        ("<a>a<a>b", "a", ["a", "b"]),
        ("<a><h3>a</a>b</h3>", "h3", ["a|b"]),
        ("<p><div>a</p>b</div>", "div", ["a|b"]),
        ("<body><div>a</body></html>b", "div", ["a|b"]),
        ("<h1></h1><h11>a</h11>", "h1", [""]),
        ("<title><h1>a</h1></TITLE><textarea><h1>b</textarea><h1>c", "h1", ["c"]),
        ("<h1>a<textarea>&lt;<b></textarea>c", "h1", ["a|<<b>|c"]),
        ("<h1><span>a<h2>b</h2></span>c</h1>d", "h1", ["a|b|c"]),
    ],
)
def test_parser_recovers_from_malformed_html(html, tag, expected):
    assert texts(html, tag) == expected


def test_decodes_numeric_entities_of_any_length():
    page = Page(f'<a href="&#{"9" * 5000};">&#{"0" * 5000}65;&#{"1" * 5000}')
    assert page.attribute(0, "href") == "\N{REPLACEMENT CHARACTER}"
    assert page.fragments(0) == ["A\N{REPLACEMENT CHARACTER}"]


@pytest.mark.parametrize(
    "unclosed", ["<span></b>", "<i><div></p>", "<b></li>", "<b><h2>"]
)
def test_parses_unclosed_tags_in_linear_time(unclosed):
    start_time = time.process_time()
    assert texts(f"<li><ul>{unclosed * 100_000}end", "li") == ["end"]
    assert time.process_time() - start_time < 10


def test_native_spark_predicates_are_consistent_with_parser(spark):
    tokens = [
        *"<>/='\" !-",
        "<h1",
        "<h1>",
        "<title>",
        "</title>",
        "<script>",
        "</script>",
        "<!--",
    ]
    tokens += [
        "-->",
        "<div class=",
        "<DIV CLASS = ",
        "mid",
        "m&#105;d",
        "mid>",
        "<div class=mid>",
    ]
    rng = Random(0)
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(4000)]
    selector = Selector("div", "mid")
    results = evaluate_column_function(
        spark,
        lambda s: F.array(has_tag(s, "h1"), may_match_selector(s, selector)),
        bodies,
    )
    for body, (has_heading, may_match) in zip(bodies, results):
        assert has_heading == (Page(body).find(Selector("h1")) is not None), body
        assert may_match or Page(body).find(selector) is None, body


def test_single_class_matches_token_and_multiple_classes_match_exact_list():
    html = '<i class="a b">1</i><i class=" a\n b ">2</i><i class="b a">3</i><i class="a b c">4</i>'
    html += '<i CLASS=a>5</i><i class="A ab">6</i><i data-class="a">7</i><i class=x class=a>8</i>'
    assert texts(html, "i", "a") == ["1", "2", "3", "4", "5"]
    assert texts(html, "i", "a b") == ["1", "2"]


def test_entities_in_href_require_semicolon():
    page = Page('<a href="?a=1&amp;b=2&region=x&copy=y&#38;z" hidden>')
    assert page.attribute(0, "href") == "?a=1&b=2&region=x&copy=y&z"
    assert page.attribute(0, "hidden") == page.attribute(0, "rel") == ""


@settings(derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &!-a", "<li", "</li>", "<ul>", "</ul>", "<script>", "</>"]
        )
    )
)
def test_parses_arbitrary_markup(tokens):
    page = Page("".join(tokens))
    for item in page.find_all(Selector("li")):
        assert all(
            descendant > item for descendant in page.find_all(Selector("li"), item)
        )
        assert all(page.fragments(item))
