"""Tests for the text, date, platform and CSV field column expressions."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from reelmart.functions import csv_fields, dates, platforms, text
from tests import brute_force
from tests.support import create_df, collect_tuples

TEXT_FRAGMENTS = [
    "good",
    "GOOD",
    "c++",
    "The",
    "İ",
    "ΟΣ",
    "𝐀",
    ".",
    "\N{NO-BREAK SPACE}",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, *text.WHITE_SPACE]), max_size=7
).map("".join)
TEXT_BATCH_STRATEGY = st.lists(TEXT_STRATEGY, min_size=100, max_size=100)
batch_test_settings = settings(max_examples=6, deadline=None, derandomize=True)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


@batch_test_settings
@given(TEXT_BATCH_STRATEGY)
def test_tokenization_and_stop_word_removal_match_spark_ml(spark, texts):
    df = create_df(spark, "value string", [(value,) for value in texts])
    df = Tokenizer(inputCol="value", outputCol="tokens").transform(df)
    df = StopWordsRemover(
        inputCol="tokens", outputCol="words", stopWords=["The"]
    ).transform(df)
    tokens = text.split_at_spaces(F.col("value"))
    actual_df = df.select(tokens, text.remove_words(tokens, ["the"]))
    assert collect_tuples(actual_df) == collect_tuples(df.select("tokens", "words"))


@batch_test_settings
@given(TEXT_BATCH_STRATEGY)
def test_keyword_flag_matches_brute_force_token_search(spark, texts):
    flags = evaluate_column_function(
        spark, lambda value: text.keyword_flag(value, ["Good", "c++"]), texts
    )
    assert flags == [
        int(bool({"good", "c++"} & set(brute_force.tokenize(value)))) for value in texts
    ]


def test_keyword_flag_ignores_case_and_negation_but_not_punctuation(spark):
    long_text = "dull " * 50_000 + "good"
    expected = {
        "GOOD": 1,
        "not good": 1,
        long_text: 1,
        "good.": 0,
        "goods": 0,
        "": 0,
        None: 0,
    }
    assert_function_outputs(spark, text.keyword_flag, expected)


@pytest.mark.parametrize("keyword", ["", "very good"])
def test_token_pattern_rejects_empty_or_multi_token_keywords(keyword):
    with pytest.raises(ValueError, match="one token"):
        text.token_pattern([keyword])


def test_null_text_has_no_tokens(spark):
    assert_function_outputs(spark, text.tokens, {None: (), " a  B ": ("a", "b")})
    assert_function_outputs(
        spark, text.split_at_spaces, {None: None, "": ("",), " ": ()}
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "1-3-2021",
        "2021-01-31",
        "02-29-2021",
        "01-01-0000",
        "01-31-2021\n",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        dates.parse_date,
        {"02-29-2020": date(2020, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_parse_date_supports_custom_format(spark):
    expected = {"31.01.2021": date(2021, 1, 31), "31-01-2021": None}
    assert_function_outputs(
        spark, lambda value: dates.parse_date(value, "dd.MM.yyyy"), expected
    )


def test_season_maps_months_and_defaults_to_fall_for_null(spark):
    days = [date(2021, month, 1) for month in range(1, 13)] + [None]
    seasons = (
        ["Winter"] * 2
        + ["Spring"] * 3
        + ["Summer"] * 3
        + ["Fall"] * 3
        + ["Winter", "Fall"]
    )
    assert evaluate_column_function(spark, dates.season, days, "date") == seasons


def test_browser_lookup_requires_exact_os_name(spark):
    unknown = dict.fromkeys(["linux", "Plan 9", None])
    expected = {"Linux": "Firefox", "Apple iOS": "Safari"} | unknown
    assert_function_outputs(spark, platforms.browser, expected)


@batch_test_settings
@given(
    st.lists(
        st.lists(st.text('a,"\\\n é', max_size=5), min_size=2, max_size=4), min_size=50
    )
)
def test_split_fields_round_trips_csv_records(spark, records):
    def to_csv_record(values):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    fields = evaluate_column_function(
        spark, csv_fields.split_fields, map(to_csv_record, records)
    )
    assert fields == list(map(tuple, records))


def test_split_fields_returns_null_for_malformed_quoting(spark):
    malformed_records = ['a"b', '"a"b', '"a', ' "a"', '"a""']
    assert_function_outputs(
        spark, csv_fields.split_fields, dict.fromkeys(malformed_records)
    )


def test_split_fields_handles_large_record_without_stack_overflow(spark):
    record = '"' + 'x""' * 200_000 + '"' + ',"y"' * 50_000
    sizes = evaluate_column_function(
        spark, lambda value: F.size(csv_fields.split_fields(value)), [record]
    )
    assert sizes == [50_001]


def test_guess_date_uses_day_first_only_when_month_first_is_invalid(spark):
    valid_dates = ["1-3-2021", "01/03/2021", " 2021-01-03", "01-03-2021 08:15"]
    expected = dict.fromkeys(valid_dates, date(2021, 1, 3)) | {
        "13-01-2021": date(2021, 1, 13)
    }
    invalid_dates = dict.fromkeys(["02-30-2021", "2021", "1-3-21", "unknown", "", None])
    assert_function_outputs(spark, dates.guess_date, expected | invalid_dates)


def test_empty_keyword_list_returns_no_matches(spark):
    assert_function_outputs(
        spark,
        lambda value: text.find_keyword_matches(value, []),
        {"good": (), None: ()},
    )
