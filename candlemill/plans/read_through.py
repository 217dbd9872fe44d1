"""Current histories without a load: the stored bars, and from the provider just the days that each code lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, lit

from candlemill.conventions import DateRange
from candlemill.functions.text import to_symbol
from candlemill.functions.times import date_of
from candlemill.operators.history import with_codes
from candlemill.operators.lookup import select_codes
from candlemill.schemas import BAR_COLUMNS
from candlemill.sources.history_source import register_history_source
from candlemill.sources.providers import RateLimits, Client


def read_through(
    stocks: DataFrame,
    codes: DataFrame,
    client: Client,
    period: DateRange,
    limits: RateLimits = RateLimits(),
) -> DataFrame:
    """The bars of ``codes`` in ``period``, each with its ``origin``: ``stored``, or ``provider`` for the later days.

    ``client`` is asked for the days after a code's last stored one, for the whole period if it has none there, and
    not at all if it is up to date. A code whose call fails keeps its stored bars and gets one more row, which holds
    only the ``error``. Every action calls the provider again.
    """
    stored = select_codes(stocks.filter(period.covers("datetime")), codes).select(
        *BAR_COLUMNS
    )
    newest = stored.groupBy("code").agg(
        date_add(date_of(F.max("datetime")), 1).alias("since")
    )
    wanted = (
        codes.select("code")
        .distinct()
        .join(newest, "code", "left")
        .withColumn("symbol", to_symbol("code"))
    )
    answers = register_history_source(
        wanted, client, period, limits, since="since"
    ).read()
    fetched = with_codes(
        answers.filter(isnull("error") | (col("trade_date") == period.end))
    )
    fetched = fetched.select(*BAR_COLUMNS, lit("provider").alias("origin"), "error")
    return stored.withColumn("origin", lit("stored")).unionByName(
        fetched, allowMissingColumns=True
    )
