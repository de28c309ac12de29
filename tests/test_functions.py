"""Test the price, text, URL and JSON column expressions."""

import math
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.functions import json_text, prices, text, urls
from tests.frames import evaluate_column_function
from tests.plain_crawl import price_of, slug_of
from tests.plain_pages import key_of

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def check(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_parse_price(spark):
    cases = {
        "₹ 1,25,000/ Unit": 125000.0,
        "₹ 99.50/ 10 Kg": 99.5,
        "0": 0.0,
        "1.": 1.0,
        "Rs. 500": 0.5,
        "₹ 100 - 200": 100200.0,
        "-45": 45.0,
        "1e3": 13.0,
        "₹ १२३": 123.0,
        "٤𝟐.５": 42.5,
        "0.125": 0.12,
        "1.005": 1.0,
        "2.665": 2.67,
        "2.675": 2.67,
        "9" * 400: math.inf,
    }
    unparseable = [None, "", "Ask Price", ".", "/ 12", "Rs. 500.50", "₹ 50 m²", "①"]
    check(spark, prices.parse_price, cases | dict.fromkeys(unparseable))


def test_round_price_matches_python_float_rounding_across_magnitudes(spark):
    integers = [
        0,
        1,
        7,
        1234,
        10**6,
        10**9,
        10**12,
        2**44,
        2**45,
        2**46 - 2,
        2**46,
        2**53,
        10**307,
    ]
    amounts = [
        float(f"{integer}.{fraction:03d}")
        for integer in integers
        for fraction in range(0, 1000, 5)
    ]
    assert evaluate_column_function(spark, prices.round_price, amounts, "double") == [
        round(x, 2) for x in amounts
    ]


@few_examples
@given(st.lists(st.text("0123456789.,/ ₹-२²x\n", max_size=9), min_size=100))
def test_parse_price_matches_reference(spark, texts):
    assert evaluate_column_function(spark, prices.parse_price, texts) == list(
        map(price_of, texts)
    )


def test_price_findings(spark):
    cases = {
        "Rs. 2 LAKH": "scale_word",
        "Rs. 5 - 6": "stray_dot",
        "-1, 2": "several_numbers",
        "१ to २": "several_numbers",
        "₹ -45": "negative",
        "1,25,000.50": None,
        "500/- per 10 lakh": None,
    }
    check(spark, prices.price_finding, cases)


def test_slugify(spark):
    cases = {
        "Pipes (PVC)": "pipes_pvc_",
        "\xa0Door-Window\t": "door_window",
        "दवा": "_",
        "": "",
    }
    check(spark, text.slugify, cases | {"007": "007", "Kİ": "ki_", None: None})


@few_examples
@given(st.lists(st.text(st.characters(codec="utf-8"), max_size=6), min_size=60))
def test_strip_and_slugify_match_reference(spark, texts):
    texts = [*texts, *(f"{space}a{space}b{space}" for space in text.WHITE_SPACE + "​﻿")]
    assert evaluate_column_function(spark, text.strip, texts) == [
        value.strip() for value in texts
    ]
    assert evaluate_column_function(spark, text.slugify, texts) == list(
        map(slug_of, texts)
    )


def test_text_normalization_modes(spark):
    fragments = [["\n Pipes ", "and", "\xa0", " Taps  & more\x1f"], [], None]
    modes = (text.tight_text, text.spaced_text, text.outer_text)
    assert [
        evaluate_column_function(spark, mode, fragments, "array<string>")
        for mode in modes
    ] == [
        ["PipesandTaps  & more", "", None],
        ["Pipes and Taps  & more", "", None],
        ["Pipes and\xa0 Taps  & more", "", None],
    ]


def test_tokenization_keeps_combining_marks_and_drops_symbols(spark):
    assert evaluate_column_function(spark, text.words, ["★ Café KS-81, ks दवा m²"]) == [
        ["café", "ks", "81", "दवा", "m"]
    ]


@few_examples
@given(st.lists(st.text("ab?&#= É\n", max_size=10), min_size=100))
def test_url_key_matches_reference_and_is_idempotent(spark, raw_urls):
    keys = evaluate_column_function(spark, urls.url_key, raw_urls)
    assert (
        keys
        == list(map(key_of, raw_urls))
        == evaluate_column_function(spark, urls.url_key, keys)
    )


def test_resolve_url_matches_rfc_3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/./x": "http://a/b/c/g#s/./x",
        "http:g": "http:g",
    }
    check(spark, partial(urls.resolve_url, F.lit("http://a/b/c/d;p?q")), cases)


def test_resolve_url_preserves_case_escapes_and_empty_components(spark):
    cases = {
        "HTTP://B/%7e/./É?": "HTTP://B/%7e/É?",
        "a//b/../c": "https://Host/a//c",
        "//[broken/x": "https://[broken/x",
        None: "https://Host#top",
    }
    check(spark, partial(urls.resolve_url, F.lit("https://Host#top")), cases)


def test_is_json_requires_a_single_valid_value(spark):
    valid = ['{"a": 1, "a": [2]}', " {} ", '{"a": "};"}', '{"a": 1e999}']
    invalid = [
        "",
        None,
        "{}{}",
        "{},{}",
        "{}]",
        "{}, x = {}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid += ['{"a": 1,}', '{"a": "line\nbreak"}', '{"a": "\\q"}']
    check(
        spark,
        json_text.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parse_line_records_preserves_raw_values(spark):
    cases = {
        '{"a": "\\u20b9 1", "A": "other", "b": 12}': [("₹ 1", "12")],
        '{"a": 12345678.50, "b": -0}': [("12345678.50", "-0")],
        '{"a": {"b": [1,  2.0]}, "b": true}': [('{"b": [1,  2.0]}', "true")],
        '{"a": "first", "a": "last", "b": null}': [("last", None)],
        '[{"a": "\\ud83d"}, {"b": [ ], "a": null}]': [("?", None), (None, "[ ]")],
        "{}": [(None, None)],
        "[]": [],
    }
    invalid_lines = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}, 2]',
        '{"a": Infinity}',
        "7",
        "[",
        "",
    ]

    def parse_records(line):
        return json_text.parse_line_records(
            line, json_text.is_flat_object(line), ["a", "b"]
        )

    check(spark, parse_records, cases | dict.fromkeys(invalid_lines))
