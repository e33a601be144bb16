"""Test casting staged strings to typed columns. The malformed values are synthetic."""

import decimal
import re
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from farehouse.functions.sql import fingerprint
from farehouse.functions.text_types import Date, Number, Text, Time
from farehouse.operators.casting import (
    accepted_rows,
    nullify_missing,
    cast_or_fail,
    is_bad,
    readable_rows,
    rejected_rows,
)
from farehouse.rides import MISSING_TOKENS
from farehouse.sources.scratch import create_local_df
from tests.compare import to_multiset, values
from tests.made_up import PARSEABLE_VALUES, UNPARSEABLE_VALUES

TYPES = {"name": Text(3), "day": Date(), "amount": Number()}
EXTREME_NUMBERS = [
    "0e99",
    "-0.0E+99",
    "0e100",
    ".e1",
    "1e-99",
    "1e13",
    "1e14",
    "0.1e14",
    "99999999999999.99994",
    "9999999999999.99999",
    "-99999999999999.99995",
    "0.00005",
    "-0.00005",
    "0.000049999",
    "1." + "3" * 3000,
    "0" * 3000 + "7",
    "9" * 3000,
    "1" + "0" * 60 + "e-60",
    "0." + "0" * 60 + "1e61",
    "100e-6",
    "150e-6",
    "+-1",
    "1 2",
    "0x10",
]


def make_text_df(spark, texts):
    return create_local_df(spark, zip(texts), {"text": "string"})


def reference_parse_number(text):
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?", text.strip(" "), re.ASCII
    ):
        return Decimal(text)
    return None


def number_by_hand(text):
    if (exact := reference_parse_number(text)) is None:
        return None
    rounded = exact.quantize(
        Decimal("0.0001"), decimal.ROUND_HALF_UP, decimal.Context(prec=10_000)
    )
    return rounded if abs(rounded) < 10**14 else None


def date_by_hand(text):
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text.strip(" "), re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def time_by_hand(text):
    if not (
        match := re.fullmatch(r"(\d\d?):(\d\d?):(\d\d?)", text.strip(" "), re.ASCII)
    ):
        return None
    hour, minute, second = map(int, match.groups())
    return (
        f"{hour:02}:{minute:02}:{second:02}"
        if hour < 24 and minute < 60 and second < 60
        else None
    )


def assert_cast_matches_reference(spark, column_type, reference_parser, texts):
    checks = (column_type.readable("text"), column_type.all_readable(["text"]))
    for text, value, *valid_flags in (
        make_text_df(spark, texts)
        .selectExpr("*", column_type.convert_or_null("text"), *checks)
        .collect()
    ):
        expected = reference_parser(text) if text else None
        assert (value, valid_flags) == (
            expected,
            [not text or expected is not None] * 2,
        ), repr(text)


def regex_texts_strategy(pattern):
    return st.lists(st.from_regex(pattern, fullmatch=True), min_size=40, max_size=60)


@given(
    regex_texts_strategy(r" ?[+-]?[0159]{0,15}\.?[0459]{0,6}([eE][+-]?[0-9]{1,2})? ?")
)
@example(PARSEABLE_VALUES["number"] + UNPARSEABLE_VALUES["number"] + EXTREME_NUMBERS)
def test_number_cast_matches_reference_and_detects_precision_loss(spark, texts):
    assert_cast_matches_reference(spark, Number(), number_by_hand, texts)
    parseable = [text for text in texts if text and number_by_hand(text) is not None]
    for text, is_lossy in (
        make_text_df(spark, parseable)
        .selectExpr("text", Number().loses_digits("text"))
        .collect()
    ):
        assert is_lossy == (number_by_hand(text) != reference_parse_number(text)), repr(
            text
        )


def test_multi_column_number_check_validates_columns_independently(spark):
    short_numbers = [text for text in EXTREME_NUMBERS if len(text) < 100]
    pairs = list(
        product(
            [
                *PARSEABLE_VALUES["number"],
                *UNPARSEABLE_VALUES["number"],
                *short_numbers,
                ",",
                "1,",
                ",1",
            ],
            repeat=2,
        )
    )
    pairs_df = create_local_df(spark, pairs, {"one": "string", "other": "string"})
    expected = (
        pair
        for pair in pairs
        if all(not text or number_by_hand(text) is not None for text in pair)
    )
    assert to_multiset(
        pairs_df.filter(Number().all_readable(pairs_df.columns))
    ) == to_multiset(expected)


@given(
    regex_texts_strategy(r" ?(0000|0001|1900|2000|2023|2024)-[01]?[0-3]-[0-3]?[0189] ?")
)
@example(PARSEABLE_VALUES["booking_date"] + UNPARSEABLE_VALUES["booking_date"])
def test_date_cast_matches_reference(spark, texts):
    assert_cast_matches_reference(spark, Date(), date_by_hand, texts)


@given(regex_texts_strategy(r" ?[0-2]?[0349]:[056]?[09]:[056]?[09] ?"))
@example(PARSEABLE_VALUES["booking_time"] + UNPARSEABLE_VALUES["booking_time"])
def test_time_cast_matches_reference(spark, texts):
    assert_cast_matches_reference(spark, Time(), time_by_hand, texts)


def test_precision_and_scale_are_set_per_column(spark):
    typed_df = readable_rows(
        make_text_df(spark, ["4.85", "9.95", "10"]), {"text": Number(2, 1)}
    )
    assert typed_df.dtypes == [("text", "decimal(2,1)")]
    assert values(typed_df, "text") == [Decimal("4.9")]


@pytest.fixture
def rows(spark):
    records = [
        (1, "\U0001f695" * 3, "2024-1-5", "4.8"),
        (2, "", "", None),
        (3, "abc ", "2024-01-05", "1"),
        (4, "long", "2024-02-31", "abc"),
    ]
    return create_local_df(
        spark, records, {"id": "int", **dict.fromkeys(TYPES, "string")}
    )


def test_length_limits_apply_only_to_accepted_rows(rows):
    assert values(readable_rows(rows, TYPES), "id") == [1, 2, 3]
    assert to_multiset(accepted_rows(rows, TYPES)) == to_multiset(
        [(1, "\U0001f695" * 3, date(2024, 1, 5), Decimal("4.8")), (2, "", None, None)]
    )


def test_rejected_rows_preserve_raw_values_and_list_all_reasons(rows):
    assert to_multiset(rejected_rows(rows, TYPES, is_bad(TYPES))) == to_multiset(
        [
            (3, "abc ", "2024-01-05", "1", "", "name"),
            (4, "long", "2024-02-31", "abc", "day,amount", "name"),
        ]
    )


def test_strict_cast_error_includes_column_and_value(rows):
    assert values(cast_or_fail(rows.filter("id < 4"), TYPES), "amount") == [
        None,
        Decimal(1),
        Decimal("4.8"),
    ]
    with pytest.raises(SparkRuntimeException, match="`day`: 2024-02-31"):
        cast_or_fail(rows, TYPES).collect()


def test_missing_value_tokens_must_match_exactly(spark):
    cleaned_df = nullify_missing(
        make_text_df(spark, [*MISSING_TOKENS, "", "0", " NA", "none"]),
        ["text"],
        MISSING_TOKENS,
    )
    assert values(cleaned_df.dropna(), "text") == [" NA", "0", "none"]


def test_fingerprints_distinguish_similar_rows(spark):
    similar_rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a,", "b"),
        ("a", ",b"),
        (None, None),
        ("", ""),
    ]
    pairs_df = create_local_df(
        spark, similar_rows * 2, {"one": "string", "other": "string"}
    )
    assert pairs_df.selectExpr(fingerprint(pairs_df.columns)).distinct().count() == len(
        similar_rows
    )
