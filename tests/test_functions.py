from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlemill.conventions import DateRange
from candlemill.functions.numbers import (
    is_finite,
    is_non_negative,
    is_positive,
    to_double,
)
from candlemill.functions.payloads import is_valid_payload, payload_defect
from candlemill.functions.text import contains_any, is_eligible, to_code, to_symbol
from candlemill.functions.times import (
    format_datetime,
    epoch_ms_to_local,
    local_to_epoch_ms,
    parse_datetime,
    time_bucket_start,
)
from candlemill.schemas import PAYLOAD
from tests.support import at, make_dataframe, payload, collect_rows, settings

PATTERN_TEXT_STRATEGY = st.text("aA.*%_\\'・ ", max_size=3)


def evaluate_expression(spark, values, data_type, expression) -> list:
    return [
        row[0]
        for row in collect_rows(
            make_dataframe(
                spark, [(value,) for value in values], f"x {data_type}"
            ).select(expression)
        )
    ]


@search(max_examples=15, deadline=None, database=None)
@given(
    texts=st.lists(PATTERN_TEXT_STRATEGY, min_size=20, max_size=40),
    words=st.lists(st.none() | PATTERN_TEXT_STRATEGY, max_size=3),
)
def test_contains_any_matches_python(spark, texts, words):
    expected = [
        any(word in text for word in words if word is not None) for text in texts
    ]
    assert (
        evaluate_expression(spark, texts, "string", contains_any("x", words))
        == expected
    )
    assert (
        evaluate_expression(
            spark, texts, "string", contains_any("x", lit(words).cast("array<string>"))
        )
        == expected
    )


def test_contains_any_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        contains_any("x", "ETF")


def test_is_eligible_excludes_only_literal_keyword_matches(spark):
    eligibility_by_market = {
        "ETF・ETN": False,
        "TOKYO PRO Market": False,
        "pro market": True,
        "ETF･ETN": True,
        "": True,
        None: True,
    }
    assert evaluate_expression(
        spark, eligibility_by_market, "string", is_eligible("x")
    ) == list(eligibility_by_market.values())


def test_code_and_symbol_conversion_round_trips(spark):
    codes = ["1301", "0100023", "X.T", "", "😀"]
    assert evaluate_expression(spark, codes, "string", to_symbol("x")) == [
        f"{code}.T" for code in codes
    ]
    assert evaluate_expression(spark, codes, "string", to_code(to_symbol("x"))) == codes
    assert (
        evaluate_expression(
            spark, ["1301.t", "1301", "1301.T "], "string", to_code("x")
        )
        == [None] * 3
    )


def test_numeric_functions_handle_edge_values(spark):
    values = [None, nan, inf, -inf, -1.0, 0.0, 2.5]
    assert evaluate_expression(spark, values, "double", to_double("x")) == [
        None,
        None,
        inf,
        -inf,
        -1.0,
        0.0,
        2.5,
    ]
    assert evaluate_expression(spark, values, "double", is_finite("x")) == [
        None,
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert evaluate_expression(spark, values, "double", is_non_negative("x")) == [
        None,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert evaluate_expression(spark, values, "double", is_positive("x")) == [
        None,
        False,
        False,
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, session_zone):
    formatted_by_epoch_ms = {
        1646870400000: "2022-03-10 09:00:00",
        1646870400120: "2022-03-10 09:00:00.120000",
        1646924400000: "2022-03-11 00:00:00",
        1678555800000: "2023-03-12 02:30:00",
        -1: "1970-01-01 08:59:59.999000",
    }
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert evaluate_expression(
            spark,
            formatted_by_epoch_ms,
            "bigint",
            format_datetime(epoch_ms_to_local("x")),
        ) == list(formatted_by_epoch_ms.values())
        assert evaluate_expression(
            spark,
            formatted_by_epoch_ms.values(),
            "string",
            local_to_epoch_ms(parse_datetime("x")),
        ) == list(formatted_by_epoch_ms)
        timestamps = [at("2023-03-12 02:44:59.999999"), at("1969-12-31 23:59:00")]
        bucket_starts = [at("2023-03-12 02:30:00"), at("1969-12-31 23:30:00")]
        assert (
            evaluate_expression(
                spark, timestamps, "timestamp_ntz", time_bucket_start("x", 30)
            )
            == bucket_starts
        )


@search(max_examples=8, deadline=None, database=None)
@given(
    stamps=st.lists(st.integers(0, 4 * 10**12), min_size=50, max_size=100),
    zone=st.sampled_from(["Asia/Tokyo", "America/New_York", "Australia/Lord_Howe"]),
)
def test_epoch_ms_to_local_matches_python(spark, stamps, zone):
    instants = [
        datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)
        for ms in stamps
    ]
    expected = [
        instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for instant in instants
    ]
    assert (
        evaluate_expression(spark, stamps, "bigint", epoch_ms_to_local("x", zone))
        == expected
    )


def test_out_of_range_timestamp_returns_null(spark):
    assert (
        evaluate_expression(
            spark, [2**63 - 1, -(2**63), 10**15], "bigint", epoch_ms_to_local("x")
        )
        == [None] * 3
    )


def test_payload_defects(spark):
    closes = {"2025-03-14 09:00:00": 1.0}
    payloads = [payload(closes), payload({}), None]
    payloads += [
        payload(closes, low=None),
        payload(closes, low=[]),
        payload(closes, timestamp=[None]),
    ]
    defects = [None, None, None, "missing_array", "unequal_lengths", "null_timestamp"]
    assert evaluate_expression(spark, payloads, PAYLOAD, payload_defect("x")) == defects
    assert evaluate_expression(spark, payloads, PAYLOAD, is_valid_payload("x")) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_trailing_range_clamps_leap_day_to_end_of_february():
    assert DateRange.trailing(date(2024, 2, 29)) == DateRange(
        date(2021, 2, 28), date(2024, 2, 29)
    )
    assert DateRange.trailing(date(2024, 2, 29), years=4).start == date(2020, 2, 29)
    with pytest.raises(ValueError):
        DateRange.trailing(date(2024, 2, 29), years=0)
