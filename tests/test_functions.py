"""Test the text and period column expressions on hand-picked values."""

import unicodedata
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickfold.functions import periods, text
from clickfold.runtime import create_local_dataframe


def evaluate(spark, column_ddl: str, values, expression) -> list:
    column_name = column_ddl.split()[0]
    df = create_local_dataframe(
        spark,
        [{column_name: value} for value in values],
        StructType.fromDDL(column_ddl),
    )
    return [row[0] for row in df.select(expression).collect()]


def test_referrer_origin_extracts_text_before_third_slash(spark):
    expected_origins = {
        "https://a.example/x?q=1": "https://a.example",
        "http://a.example:8080/": "http://a.example:8080",
        "https://b.example?x=1": "https://b.example?x=1",
        "b.example/p/q/r": "b.example/p/q",
        "direct  ": "direct",
        "": "",
        None: None,
        "https://" + "é" * 120 + "/x": "https://" + "é" * 92,
    }
    assert evaluate(
        spark, "referrer string", expected_origins, text.referrer_origin()
    ) == list(expected_origins.values())


def test_dimension_text_truncates_by_characters_not_bytes(spark):
    assert evaluate(
        spark, "os string", ["🦦" * 60, "x "], text.dimension_text("os")
    ) == ["🦦" * 50, "x "]


@pytest.mark.parametrize(
    "spellings",
    [
        ["Perú", "peru", "PERU  ", "Peru\u0301"],
        ["Ωμέγας", "ΩΜΕΓΑΣ"],
        ["Việt Nam", "viet nam"],
        ["İz", "iz"],
        ["", "  "],
    ],
)
def test_match_key_ignores_case_accents_and_trailing_spaces(spark, spellings):
    assert (
        len(set(evaluate(spark, "value string", spellings, text.match_key("value"))))
        == 1
    )


def test_match_key_preserves_other_differences(spark):
    spellings = [
        "peru",
        " peru",
        "peru\t",
        "peru\u00a0",
        "pe ru",
        "a=b",
        "a≠b",
        "岚",
        "汐",
        None,
    ]
    assert len(
        set(evaluate(spark, "value string", spellings, text.match_key("value")))
    ) == len(spellings)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x24F, categories=["L", "Nd", "Zs"])),
        min_size=20,
        max_size=40,
    )
)
def test_strip_accents_matches_nfd_decomposition(spark, words):
    expected = [
        "".join(
            c for c in unicodedata.normalize("NFD", w) if not unicodedata.combining(c)
        )
        for w in words
    ]
    assert (
        evaluate(spark, "value string", words, text.strip_accents("value")) == expected
    )


def test_origin_host_extracts_normalized_host(spark):
    expected_hosts = {
        " HTTPS://WWW.É.example:8443 ": "é.example",
        "www.www.a.example/p/q": "www.a.example",
        "app://a.example?x#y": "a.example",
        "h2://a.example": "h2",
        "direct": "direct",
        "": "",
    }
    assert evaluate(
        spark, "value string", expected_hosts, text.origin_host("value")
    ) == list(expected_hosts.values())


def test_period_start_truncates_to_day_month_and_year(spark):
    buckets = F.array(*(periods.period_start(grain, "at") for grain in (1, 2, 3)))
    assert evaluate(
        spark, "at timestamp_ntz", [datetime(2024, 2, 29, 23, 59, 59, 999999)], buckets
    ) == [[date(2024, 2, 29), date(2024, 2, 1), date(2024, 1, 1)]]


def test_archive_weeks_start_on_thursday(spark):
    timestamps = [
        datetime(2024, 3, 13, 23, 59, 59),
        datetime(2024, 3, 14),
        datetime(2024, 3, 21),
        datetime(1969, 12, 31),
    ]
    week = periods.epoch_week("at")
    actual = evaluate(
        spark, "at timestamp_ntz", timestamps, F.struct(week, periods.week_slot(week))
    )
    assert actual == [(2827, "odd"), (2828, "even"), (2829, "odd"), (-1, "odd")]
    assert [periods.date_to_epoch_week(ts.date()) for ts in timestamps] == [
        2827,
        2828,
        2829,
        -1,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 7, 250)
    dst_overlap_ts = datetime(2023, 11, 5, 1, 30)
    timestamps = [dst_gap_ts, dst_overlap_ts, datetime(1969, 12, 31, 23, 59, 59, 5)]
    expected_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    expected_minutes = [ts.replace(second=0, microsecond=0) for ts in timestamps]
    expected_hours = [ts.replace(minute=0) for ts in expected_minutes]
    column_ddl = "at timestamp_ntz"
    assert (
        evaluate(spark, column_ddl, timestamps, periods.epoch_micros("at"))
        == expected_micros
    )
    assert (
        evaluate(
            spark,
            column_ddl,
            timestamps,
            periods.from_epoch_minutes(periods.epoch_minutes("at")),
        )
        == expected_minutes
    )
    assert (
        evaluate(spark, column_ddl, timestamps, periods.hour_start("at"))
        == expected_hours
    )
