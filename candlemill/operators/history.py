"""Conversions between provider payloads and OHLCV bar rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    date_add,
    expr,
    flatten,
    format_string,
    isnotnull,
    max_by,
    posexplode,
    raise_error,
    struct,
    trunc,
    when,
)

from candlemill.conventions import (
    CLOSING_HOUR,
    EXCHANGE_ZONE,
    HISTORY_YEARS,
    SYMBOL_SUFFIX,
    DateRange,
)
from candlemill.functions.columns import with_pushdown_barrier
from candlemill.functions.numbers import to_double_columns
from candlemill.functions.payloads import is_valid_payload, payload_defect
from candlemill.functions.text import to_code, to_symbol
from candlemill.functions.times import (
    EPOCH_MS_RANGE,
    date_of,
    epoch_ms_to_local,
    local_to_epoch_ms,
)
from candlemill.operators.lookup import number_bars
from candlemill.operators.series import collect_sorted
from candlemill.operators.skew import (
    MIN_CHUNK_SIZE,
    count_duplicates,
    skew_join,
    repeat_rows,
)
from candlemill.schemas import BAR_COLUMNS, PAYLOAD_ARRAYS, OHLCV_COLUMNS


def drop_missing_payloads(responses: DataFrame) -> DataFrame:
    """Drop responses with a null payload."""
    return responses.filter("payload IS NOT NULL")


def get_fetch_errors(responses: DataFrame) -> DataFrame:
    """Return ``symbol`` and ``error`` for each failed request."""
    return responses.filter("error IS NOT NULL").select("symbol", "error")


def answer_problems(responses: DataFrame) -> DataFrame:
    """Return responses with a ``problem``: the payload defect, or ``error`` for a failed request.

    ``impossible_time`` means the payload loads, but bars outside the years 1 to 9999 are dropped.
    """
    min_epoch_ms, max_epoch_ms = EPOCH_MS_RANGE
    out_of_range = (array_min("payload.timestamp") < min_epoch_ms) | (
        array_max("payload.timestamp") > max_epoch_ms
    )
    problem = coalesce(
        payload_defect(),
        when(isnotnull("error"), "error").when(out_of_range, "impossible_time"),
    )
    checked = responses.select(
        "response_id", "symbol", "fetched_at", problem.alias("problem"), "error"
    )
    return checked.filter("problem IS NOT NULL")


def attach_history(universe: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``code``, ``symbol`` and ``payload`` for each universe row whose symbol has a response.

    Duplicate codes are preserved: they are counted before the join and expanded after it. Small counts are
    exploded in place; only heavily duplicated codes are reshuffled to spread their payload copies across tasks.
    """
    code_counts = count_duplicates(universe.select("code", "symbol"))
    payloads = responses.select("symbol", "payload")
    unskewed = code_counts.filter(col("copies") <= MIN_CHUNK_SIZE).join(
        payloads, "symbol"
    )
    skewed = code_counts.filter(col("copies") > MIN_CHUNK_SIZE).join(payloads, "symbol")
    exploded = unskewed.withColumn(
        "copy_no", expr("explode(sequence(1, copies))")
    ).drop("copies")
    return exploded.unionByName(repeat_rows(skewed, ["symbol"])).select(
        "code", "symbol", "payload"
    )


def unpack_history(
    responses: DataFrame, tz: str = EXCHANGE_ZONE, strict: bool = False
) -> DataFrame:
    """Explode ``payload`` into one row per array position, replacing it with bar columns.

    The columns are a 1-based ``position``, ``timestamp``, ``datetime`` in ``tz`` and the OHLCV values. Invalid
    payloads are never padded: they are dropped or, if ``strict``, raise an error that names the symbol.
    """
    bars = arrays_zip(*(col(f"payload.{name}").alias(name) for name in PAYLOAD_ARRAYS))
    if strict:
        # Validate inside the generator expression so that column pruning cannot remove the check.
        defect = payload_defect()
        validation_error = raise_error(
            format_string("unsound payload for %s: %s", "symbol", defect)
        )
        bars = when(defect.isNull(), bars).otherwise(validation_error)
    else:
        responses = responses.filter(is_valid_payload())
    other_columns = [name for name in responses.columns if name != "payload"]
    return (
        responses.select(*other_columns, posexplode(bars).alias("index", "bar"))
        .select("*", "bar.*")
        .select(
            *other_columns,
            (col("index") + 1).alias("position"),
            "timestamp",
            with_pushdown_barrier(epoch_ms_to_local("timestamp", tz)).alias("datetime"),
            *to_double_columns(*OHLCV_COLUMNS),
        )
    )


def lookback(bars: DataFrame, as_of: date, years: int = HISTORY_YEARS) -> DataFrame:
    """Filter bars to the trailing ``years`` ending on ``as_of``, including both boundary dates."""
    return bars.filter(DateRange.trailing(as_of, years).covers("datetime"))


def to_stock_rows(bars: DataFrame) -> DataFrame:
    """Select the seven stored columns in order, deriving ``code`` from ``symbol`` if the column is missing."""
    return (bars if "code" in bars.columns else with_codes(bars)).select(*BAR_COLUMNS)


def with_codes(responses: DataFrame) -> DataFrame:
    """Filter responses to this exchange's symbols and add ``code``."""
    return responses.filter(col("symbol").endswith(SYMBOL_SUFFIX)).withColumn(
        "code", to_code("symbol")
    )


def build_bars_to_load(
    universe: DataFrame,
    responses: DataFrame,
    as_of: date,
    years: int = HISTORY_YEARS,
    tz: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Build the rows to append, one per listing row and bar in the period. Expects one response per symbol."""
    histories = attach_history(universe, drop_missing_payloads(responses))
    return to_stock_rows(lookback(unpack_history(histories, tz), as_of, years))


def get_latest_valid_payloads(responses: DataFrame) -> DataFrame:
    """Return ``code`` and ``payload`` from the latest valid response for each code."""
    valid = with_codes(responses).filter(is_valid_payload())
    return valid.groupBy("code").agg(
        max_by("payload", struct("fetched_at", "response_id")).alias("payload")
    )


def get_latest_bar_per_day(bars: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate by code and ``trade_date``, keeping the bar that sorts last by the ``order_by`` columns."""
    columns = dict.fromkeys([*order_by, "datetime", *OHLCV_COLUMNS])
    by_day = bars.filter("datetime IS NOT NULL").groupBy(
        "code", date_of("datetime").alias("trade_date")
    )
    return by_day.agg(F.max(struct(*columns)).alias("bar")).select(
        "code", "trade_date", "bar.*"
    )


def filter_finished_bars(bars: DataFrame) -> DataFrame:
    """Keep bars fetched at or after the market close of their trade date."""
    return bars.filter(
        f"fetched_at >= CAST(DATE(datetime) AS TIMESTAMP_NTZ) + INTERVAL {CLOSING_HOUR} HOURS"
    )


def get_new_finished_bars(stocks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the most recently fetched finished bar for each date after a code's last stored date."""
    next_midnight = date_add(date_of(F.max("datetime")), 1).cast("timestamp_ntz")
    watermarks = stocks.groupBy("code").agg(
        local_to_epoch_ms(next_midnight).alias("new_from")
    )
    joined = skew_join(
        with_codes(responses).drop("error"), watermarks, ["code"], "left"
    )
    # Filter on raw timestamps so that old bars, the vast majority, are dropped before time zone conversion.
    bars = filter_finished_bars(
        unpack_history(joined).filter("new_from IS NULL OR timestamp >= new_from")
    )
    return to_stock_rows(
        get_latest_bar_per_day(
            bars, "fetched_at", "response_id", "datetime", "position"
        )
    )


def pack_history(bars: DataFrame, tz: str = EXCHANGE_ZONE) -> DataFrame:
    """Pack bars into six time-ordered parallel arrays per ``symbol``. The inverse of :func:`unpack_history`.

    Each record holds a code's full history, so filter to a date range first or use :func:`pack_pages`.
    Bars are sorted and packed by month in parallel; only the packed arrays are merged in a single task.
    """
    rows = bars.select(
        "code",
        "datetime",
        *to_double_columns(*OHLCV_COLUMNS),
        local_to_epoch_ms("datetime", tz).alias("timestamp"),
    )
    rows = rows.withColumn("month", trunc(date_of("datetime"), "month"))
    monthly_arrays = collect_sorted(
        rows, ["code", "month"], ["datetime", *OHLCV_COLUMNS, "timestamp"]
    )
    records = collect_sorted(monthly_arrays, ["code"], ["month", *PAYLOAD_ARRAYS])
    return records.select(
        to_symbol("code").alias("symbol"),
        *(flatten(name).alias(name) for name in PAYLOAD_ARRAYS),
    )


def pack_pages(
    bars: DataFrame, page_size: int = 250, tz: str = EXCHANGE_ZONE
) -> DataFrame:
    """Pack bars like :func:`pack_history`, in pages of ``page_size`` bars with a 1-based ``page_no``.

    Record and task sizes stay bounded even when the data is skewed by code.
    """
    if page_size < 1:
        raise ValueError(f"a page needs at least one bar, not {page_size}")
    rows = number_bars(
        bars.select("code", "datetime", *to_double_columns(*OHLCV_COLUMNS))
    ).withColumns(
        {
            "page_no": expr(f"int((bar_no - 1) DIV {page_size}) + 1"),
            "timestamp": local_to_epoch_ms("datetime", tz),
        }
    )
    pages = collect_sorted(rows, ["code", "page_no"], ["bar_no", *PAYLOAD_ARRAYS])
    return pages.select(to_symbol("code").alias("symbol"), "page_no", *PAYLOAD_ARRAYS)
