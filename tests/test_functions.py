"""Tests that compare column functions with plain Python. All names and addresses are fictional."""

import time
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from feedsync.errors import InputError
from feedsync.functions.dates import parse_feed_date, parse_iso_date, parse_request_date
from feedsync.functions.text import extract_emails, first_name, last_name, title_case

SAMPLE_CHARACTERS = "aBcZ éÉñØßŉǆǅİıſﬁзЯσΣςªⅣルヴ😀3'’ʼ-.,\t\n "


def apply_column_function(spark, texts, column_fn):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


@example(["ΠΑΣ'ΑΛΗΣ", "BΣ.B", "ŉa ǆa ßa", "o'NEIL 3rd"])
@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.lists(st.text(SAMPLE_CHARACTERS, max_size=10), min_size=60, max_size=60))
def test_name_functions_match_python(spark, texts):
    def apply_name_functions(text):
        return array(title_case(text), first_name(text), last_name(text))

    assert apply_column_function(spark, texts, apply_name_functions) == [
        [text.title(), text.split(" ")[0].title(), text.split(" ")[-1].title()]
        for text in texts
    ]


def test_first_name_preserves_null_and_empty_values(spark):
    assert apply_column_function(spark, [None, ""], first_name) == [None, ""]


def test_dates_are_parsed_strictly(spark):
    leap_day = date(2020, 2, 29)
    cases = {
        "2020-02-29": (leap_day, leap_day),
        "2020-02-29T25:61": (None, leap_day),
        "2020-02-29 \n": (None, leap_day),
        "02/29/2020": (None, leap_day),
        "9999-12-31": (date.max, date.max),
        "2021-02-29": (None, None),
        "2020-02-29\n": (None, None),
        "2020-2-29": (None, None),
        "0000-01-01": (None, None),
        "02/29/2020 10:00": (None, None),
        "2020": (None, None),
        None: (None, None),
    }
    parsed_dates = apply_column_function(
        spark, cases, lambda text: struct(parse_iso_date(text), parse_feed_date(text))
    )
    assert [tuple(pair) for pair in parsed_dates] == list(cases.values())


@pytest.mark.parametrize("text", ["2020-09-01", "02/30/2020", ""])
def test_invalid_request_date_raises_input_error(text):
    with pytest.raises(InputError):
        parse_request_date(text)


def test_extract_emails_handles_edge_cases(spark):
    cases = {
        "<Ann@x.example>.": ["ann@x.example"],
        "ann AT x.example; bob at y.example": ["ann@x.example", "bob@y.example"],
        "ann at home, ann@x.example, ANN@x.example": ["ann@x.example"],
        "a@x.example_b@y.example": ["a@x.example", "_b@y.example"],
        "ann@localhost": [],
    }
    assert apply_column_function(spark, cases, extract_emails) == list(cases.values())


def test_extract_emails_scales_to_very_long_texts(spark):
    long_domain_email = "a@" + "b." * 50_000 + "example"
    start_time = time.monotonic()
    emails = apply_column_function(
        spark, ["x" * 500_000 + " a@b.example", long_domain_email], extract_emails
    )
    assert emails == [["a@b.example"], [long_domain_email]]
    assert time.monotonic() - start_time < 30
