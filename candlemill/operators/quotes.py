"""As-of joins that look up the last traded price at a given timestamp."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit

from candlemill.functions.times import millis_between, time_bucket_start
from candlemill.operators.candles import trade_sort_key, filter_valid_ticks
from candlemill.operators.lookup import deduplicate_requests
from candlemill.operators.skew import skew_join
from candlemill.sources.files import materialize


def attach_quotes(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join each chart request to its code's last trade at or before the request time."""
    unique_requests = deduplicate_requests(requests).selectExpr(
        "request_id", "code", "requested_at AS moment"
    )
    unique_requests = materialize(unique_requests, "requests")
    joined = skew_join(
        unique_requests,
        get_quotes_as_of(unique_requests, ticks),
        ["code", "moment"],
        "left",
    )
    age = millis_between("quote.ts", "moment")
    return joined.select(
        "request_id",
        "code",
        col("quote.ts").alias("quote_ts"),
        "quote.price",
        age.alias("age_ms"),
    )


def get_quotes_as_of(
    lookups: DataFrame, ticks: DataFrame, bucket_seconds: int = 5
) -> DataFrame:
    """Return the latest valid tick as of each distinct ``code`` and ``moment`` as ``quote``, or null if there is none.

    This as-of join uses time buckets to spread a hot code over many tasks. Each bucket's last trade
    is forward-filled into later buckets. Individual ticks are shuffled only for buckets that
    contain a lookup timestamp.
    """
    lookups = lookups.filter("code IS NOT NULL").withColumn(
        "slot", time_bucket_start("moment", seconds=bucket_seconds)
    )
    lookup_keys = lookups.select("code", "slot", "moment").distinct()
    lookup_buckets = lookups.select("code", "slot").distinct()
    trades = filter_valid_ticks(ticks).withColumn(
        "slot", time_bucket_start("ts", seconds=bucket_seconds)
    )
    last_trade = F.max(trade_sort_key()).alias("quote")

    # Spark pushes this join below the aggregate if the set of codes is small enough to broadcast.
    closing_quotes = (
        trades.groupBy("slot", "code")
        .agg(last_trade)
        .join(lookups.select("code").distinct(), "code", "semi")
    )
    # Bucket lookups sort before their bucket's closing trade; timestamp lookups sort after trades at that timestamp.
    opening_quotes = _forward_fill_quotes(
        closing_quotes,
        lookup_buckets,
        Window.partitionBy("code").orderBy("slot", desc("asked")),
    )
    bucket_trades = skew_join(trades, lookup_buckets, ["code", "slot"], "left_semi")
    bucket_trades = (
        bucket_trades.groupBy("ts", "code", "slot").agg(last_trade).drop("ts")
    )
    quotes = opening_quotes.unionByName(bucket_trades).withColumn(
        "moment", col("quote.ts")
    )
    return _forward_fill_quotes(
        quotes,
        lookup_keys,
        Window.partitionBy("slot", "code").orderBy("moment", "asked"),
    ).drop("slot")


def _forward_fill_quotes(
    quotes: DataFrame, lookups: DataFrame, window: WindowSpec
) -> DataFrame:
    """Return each row of ``lookups`` with the last non-null quote that precedes it in ``window``."""
    timeline = quotes.withColumn("asked", lit(False)).unionByName(
        lookups.withColumn("asked", lit(True)), allowMissingColumns=True
    )
    latest_quote = last("quote", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return timeline.withColumn("quote", latest_quote).filter("asked").drop("asked")
