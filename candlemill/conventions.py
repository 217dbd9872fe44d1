"""Exchange and price provider defaults, and date range helpers for jobs."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Listing workbook layout: sheet name, header row count and zero-based column indices (B and D).
LISTING_SHEET = "Sheet1"
HEADER_ROWS = 1
CODE_COLUMN = 1
MARKET_COLUMN = 3
# Market segments excluded from loads: exchange-traded products and the professional investor market.
EXCLUDED_MARKET_KEYWORDS = ("ETF・ETN", "PRO Market")
# The provider's symbol suffix, and the years of history requested per load.
SYMBOL_SUFFIX = ".T"
HISTORY_YEARS = 3
# Maximum fetch attempts per symbol, and fetch rounds per load. Progress is saved after each round.
MAX_ATTEMPTS = 3
FETCH_ROUNDS = 8

EXCHANGE_ZONE = "Asia/Tokyo"
CLOSING_HOUR = 15
DAYS_AHEAD = 5
MAX_HORIZON_DAYS = 365


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    @classmethod
    def trailing(cls, as_of: date, years: int = HISTORY_YEARS) -> DateRange:
        """Return the trailing ``years`` ending on ``as_of``, clamping 29 February to the 28th in non-leap years."""
        if years < 1:
            raise ValueError(f"years must be at least 1, not {years}")
        year = as_of.year - years
        day = min(as_of.day, calendar.monthrange(year, as_of.month)[1])
        return cls(date(year, as_of.month, day), as_of)

    def covers(self, timestamp_col: str) -> Column:
        """Check whether a timestamp column is within the range. Supports Parquet predicate pushdown."""
        return (col(timestamp_col) >= midnight(self.start)) & up_to(
            timestamp_col, self.end
        )


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def up_to(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp column falls on or before ``day``."""
    return col(timestamp_col) < midnight(day + timedelta(days=1))
