"""Tests for as-of date lookups."""

import re
from datetime import date

from pyspark.sql.functions import col

from candlemill.operators.calendar import build_date_index, join_dates_as_of
from tests.support import assert_same_rows, make_dataframe, get_executed_plan


def test_as_of_join_finds_latest_date_using_integer_join_key(spark):
    first, last = date(1969, 12, 30), date(1970, 1, 5)
    date_index = build_date_index(
        make_dataframe(spark, [(last,), (first,), (last,), (None,)], "trade_date date")
    )
    expected = [
        (date(1969, 12, 29), None, 0),
        (first, first, 1),
        (date(1970, 1, 4), first, 1),
    ]
    expected += [(last, last, 2), (date(2025, 1, 1), last, 2), (None, last, 2)]
    actual = join_dates_as_of(
        make_dataframe(spark, [row[:1] for row in expected], "asked date"),
        col("asked"),
        date_index,
    )
    assert_same_rows(actual, expected)
    assert re.search(
        r"HashedRelationBroadcastMode\(List\(cast\(input\[\d+, int",
        get_executed_plan(actual),
    )
