"""Tests for parsing dates, numbers and delimited fields. All malformed input is synthetic."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, ShortType

from drawlake.functions.dates import format_iso_date, parse_date, parse_iso_date
from drawlake.functions.fields import field_at, is_blank, line_shape, split_fields
from drawlake.functions.tokens import (
    keep_digits,
    parse_as,
    parse_numbers,
    to_ints,
    tokenize,
)
from drawlake.operators.lines import (
    LENIENT_DATES,
    STANDARD_FORMAT,
    UploadFormat,
    parse_lines,
)
from tests.helpers import evaluate_column_function, make_df, temporary_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts a column function's output for each input string, with ANSI mode on and off."""

    def assert_results(column_fn, expected: dict) -> None:
        assert (
            dict(
                zip(
                    expected,
                    evaluate_column_function(
                        spark, column_fn, "string", list(expected)
                    ),
                )
            )
            == expected
        )

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_results


def test_parse_date_accepts_unpadded_and_rejects_invalid_dates(check):
    valid = {
        "02/03/2010": date(2010, 2, 3),
        "2/3/2010": date(2010, 2, 3),
        "02/29/2020": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "01/01/0001": date.min,
        "12/31/9999": date.max,
    }
    invalid = (
        "02/30/2010",
        "02/29/1900",
        "13/01/2020",
        "01/01/0000",
        "02/03/10",
        " 02/03/2010",
        "02/03/2010\n",
    )
    check(
        parse_date,
        valid | dict.fromkeys((*invalid, "０2/03/2010", "2010-02-03", "", None)),
    )


def test_parse_iso_date_requires_exact_format(check):
    invalid = (
        "2024-1-05",
        "2024-01",
        "2024",
        "2024-01-05T00:00",
        "2024-01-05 ",
        "+2024-01-05",
        "2024-02-30",
    )
    check(parse_iso_date, {"2024-01-05": date(2024, 1, 5), **dict.fromkeys(invalid)})


def test_format_iso_date_pads_year_to_four_digits(check):
    check(lambda text: format_iso_date(parse_date(text)), {"3/4/0012": "0012-03-04"})


def test_parse_date_supports_custom_pattern(check):
    check(
        partial(parse_date, pattern="d.M.yyyy"),
        {"3.2.2010": date(2010, 2, 3), "3x2x2010": None, "2/3/2010": None},
    )


@pytest.mark.parametrize("pattern", ["M/d/yy", "yyyyMMdd", "M/M/yyyy", "M/d-yyyy", ""])
def test_parse_date_raises_on_unsupported_pattern(spark, pattern):
    with pytest.raises(ValueError, match="unsupported date pattern"):
        evaluate_column_function(
            spark, partial(parse_date, pattern=pattern), "string", []
        )


def test_parse_numbers_keeps_only_digit_tokens(check):
    expected = {
        "04 17 23 38 51 09": [4, 17, 23, 38, 51, 9],
        "04 17 23 38 51 09\n": [4, 17, 23, 38, 51, 9],
        "01 02  03": [1, 2, 3],
        " 1 x -2 +3 4.0 5 ": [1, 5],
        "\t1 2\t": [1, 2],
        "1\t2 3": [3],
        "1\n 2": [2],
        "1\xa02 ٣": [],
        "": [],
        "2147483647 2147483648": [2147483647, None],
        "0" * 30 + "7": [7],
        None: None,
    }
    check(parse_numbers, expected)
    check(lambda text: to_ints(keep_digits(tokenize(text))), expected)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789    \t\n-x\xa0", max_size=25), min_size=30, max_size=30)
)
def test_parse_numbers_matches_python_reference(spark, texts):
    def reference_parse(text: str) -> list[int | None]:
        tokens = (
            token
            for token in text.strip(" \t\n").split(" ")
            if re.fullmatch("[0-9]+", token)
        )
        return [number if number < 2**31 else None for number in map(int, tokens)]

    assert evaluate_column_function(spark, parse_numbers, "string", texts) == [
        reference_parse(text) for text in texts
    ]


def test_parse_as_integer_accepts_sign_and_rejects_spaces_and_decimals(check):
    valid = {"3": 3, "+3": 3, "007": 7, "-32768": -32768}
    check(
        partial(parse_as, data_type=ShortType()),
        valid | dict.fromkeys((" 3", "3 ", "2.0", "32768", "+", "x")),
    )


def test_parse_as_array_replaces_invalid_elements_with_null(check):
    check(
        partial(parse_as, data_type=ArrayType(ShortType())),
        {"1  -2 x 40000": [1, None, -2, None, None]},
    )


def test_split_fields_ignores_quoted_delimiters(check):
    second_fields = {
        "a,b,c": "b",
        'a,"b, b",c': "b, b",
        '"a,a",b': "b",
        "a, b ,c": " b ",
        'a,"say ""b"""': 'say "b"',
    }
    check(
        lambda line: field_at(split_fields(line), 1),
        second_fields | dict.fromkeys(("a,,c", 'a,"",c', "a,", "a")),
    )
    check(
        lambda line: split_fields(line, "|"),
        {"a|b,b|": ["a", "b,b", ""], '"a|a"|b': ['"a|a"', "b"]},
    )


def test_is_blank_allows_only_spaces_and_tabs(check):
    check(
        is_blank,
        {"": True, " \t ": True, " a": False, "\xa0": False, "\f": False, ",": False},
    )


def test_line_shape_masks_only_ascii_digits_and_letters(check):
    check(line_shape, {"03/08/2021,04 17,x2": "9/9/9,9 9,a9", 'é "Ab"\t': 'é "a"\t'})


def get_rejection_reasons(spark, lines, upload=STANDARD_FORMAT) -> dict:
    parsed_df = parse_lines(
        make_df(spark, "line_text string", [(line,) for line in lines]), upload
    )
    return {row.line_text: (row.bad_reason, row.reason) for row in parsed_df.collect()}


def test_parse_lines_reports_first_matching_rejection_reason(spark):
    expected = {
        "01/02/2020,1 2 3 4 5 6,x,extra": (None, None),
        "01/02/2020,1 2 3 4 5 6 40000": (None, None),
        "01/32/2020,,2": ("bad_date", "bad_date"),
        "01/02/2020,,2": ("no_numbers", "no_numbers"),
        "01/02/2020,99999999999,2": ("int_overflow", "int_overflow"),
        "01/02/2020,40000 2,2": (None, "too_few_numbers"),
        "01/02/2020,1 2 3 4 5 40000,2": (None, "smallint_overflow"),
    }
    assert get_rejection_reasons(spark, expected) == expected


def test_lenient_dates_only_add_support_for_spaces_and_iso_format(spark):
    is_valid = {
        " 1/2/2020 ": True,
        "2020-01-02": True,
        " 2020-01-02": True,
        "1/2/20": False,
        "\t1/2/2020": False,
    }
    reasons = get_rejection_reasons(
        spark, [f"{date_text},1 2 3 4 5 6" for date_text in is_valid], LENIENT_DATES
    )
    assert [reason is None for _, reason in reasons.values()] == list(is_valid.values())


def test_is_data_uses_configured_delimiter_and_header(spark):
    expected = {
        "Tag;Zahlen": False,
        '"Tag";Zahlen': False,
        ";1 2": False,
        " ": False,
        "TAG;Zahlen": True,
        "Tag,x": True,
    }
    lines_df = make_df(spark, "line_text string", [(line,) for line in expected])
    assert (
        dict(lines_df.select("line_text", UploadFormat(";", "Tag").is_data()).collect())
        == expected
    )
