"""Future date generation and price projection using a linear trend of closes over calendar dates.

The trend only describes historical data. ``models.backtest`` measures its limited predictive power.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_first,
    col,
    count,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from candlemill.conventions import DAYS_AHEAD, HISTORY_YEARS, MAX_HORIZON_DAYS, up_to
from candlemill.functions.columns import ColumnOrName
from candlemill.functions.numbers import is_finite
from candlemill.functions.residuals import limb_columns, mean_squared_residual
from candlemill.functions.times import date_of
from candlemill.operators.calendar import (
    broadcast_dates,
    build_date_index,
    join_dates_as_of,
)
from candlemill.operators.lookup import Codes, deduplicate_requests, select_codes
from candlemill.operators.skew import skew_join

# Moments for the regression of y (close) on x (day): distinct dates, rows, Σx, Σx², Σy and Σxy.
_MOMENTS = ("dates", "n", "sx", "sxx", "sy", "sxy")


def generate_future_dates(
    codes: DataFrame, as_of: date, days: int = DAYS_AHEAD
) -> DataFrame:
    """Explode each row over the ``days`` calendar days after ``as_of``, adding a 1-based ``step`` and ``target_date``."""
    validate_days_ahead(days)
    steps = codes.withColumn("step", explode(sequence(lit(1), lit(days))))
    return steps.withColumn("target_date", date_add(lit(as_of), "step"))


def validate_days_ahead(days: int) -> None:
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")


def get_next_trading_days(requests: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return the next ``horizon_days`` trading days for each valid chart request, up to the end of the calendar."""
    calendar = build_date_index(trading_days)
    valid_requests = deduplicate_requests(
        requests.filter(isnotnull("code") & _is_valid_horizon())
    )
    indexed_requests = join_dates_as_of(
        valid_requests, date_of("requested_at"), calendar
    ).drop("trade_date")
    steps = indexed_requests.withColumn(
        "step", explode(sequence(lit(1), "horizon_days"))
    )
    targets = steps.withColumn("day_no", expr("day_no + step")).join(
        broadcast_dates(calendar), "day_no"
    )
    return targets.selectExpr(
        "request_id",
        "step",
        "code",
        "trade_date AS target_date",
        "datediff(trade_date, DATE(requested_at)) AS calendar_days",
    )


def fit_trends(stocks: DataFrame, with_scatter: bool = False) -> DataFrame:
    """Fit a least-squares trend to each code's finite closes. The slope is 0 if they all share one date.

    This is a single aggregation of mergeable moments, so it also supports streaming. Evaluate the trend with
    :func:`evaluate_trend`. ``with_scatter`` adds the mean squared residual as ``squares``.
    """
    limbs = limb_columns("close") if with_scatter else []
    residual_aggs = (
        [mean_squared_residual("close", "day").alias("squares")] if with_scatter else []
    )
    points = stocks.filter(is_finite("close")).selectExpr(
        "code", "close", "unix_date(DATE(datetime)) AS day", *limbs
    )
    return points.groupBy("code").agg(
        expr("count(*) AS closes"),
        expr("date_from_unix_date(max(day)) AS last_date"),
        expr("avg(day) AS mean_day"),
        expr("avg(close) AS mean_close"),
        expr(
            "if(min(day) < max(day), covar_pop(close, day) / var_pop(day), 0) AS slope"
        ),
        expr("if(min(day) < max(day), var_pop(day), NULL) AS day_variance"),
        *residual_aggs,
    )


def evaluate_trend(day: ColumnOrName) -> Column:
    """Evaluate a trend from :func:`fit_trends` on ``day``."""
    return col("mean_close") + col("slope") * (unix_date(day) - col("mean_day"))


def project_prices(stocks: DataFrame, as_of: date, days: int = DAYS_AHEAD) -> DataFrame:
    """Fit each code's trend up to ``as_of`` and extrapolate it ``days`` ahead, with the standard error of prediction.

    The error is null with fewer than three closes or a single date. Only a few sums per code are shuffled.
    """
    future = generate_future_dates(
        fit_trends(stocks.filter(up_to("datetime", as_of)), with_scatter=True),
        as_of,
        days,
    )
    leverage = "(1 + pow(unix_date(target_date) - mean_day, 2) / day_variance) / closes"
    error = expr(
        f"if(closes > 2, sqrt(squares * closes / (closes - 2) * (1 + {leverage})), NULL) AS standard_error"
    )
    return future.select(
        "code",
        "step",
        "target_date",
        evaluate_trend("target_date").alias("projected_close"),
        error,
    )


def build_chart_points(
    stocks: DataFrame, codes: Codes, as_of: date, days: int = DAYS_AHEAD
) -> DataFrame:
    """Build chart points for ``codes``: ``history`` rows up to ``as_of`` and ``projected`` rows after it."""
    past_bars = select_codes(
        stocks.filter(is_finite("close") & up_to("datetime", as_of)), codes
    )
    history = past_bars.selectExpr(
        "code", "'history' AS kind", "DATE(datetime) AS chart_date", "close AS price"
    )
    future = generate_future_dates(fit_trends(past_bars), as_of, days)
    return history.union(
        future.select(
            "code", lit("projected"), "target_date", evaluate_trend("target_date")
        )
    )


def project_chart_requests(
    requests: DataFrame, stocks: DataFrame, years: int = HISTORY_YEARS
) -> DataFrame:
    """Project a close for each chart request from the ``years`` of closes before its request date."""
    request_date = date_of("requested_at").alias("present")
    request_keys = (
        requests.filter(isnotnull("code") & _is_valid_horizon())
        .select("code", request_date)
        .distinct()
    )
    unique_requests = deduplicate_requests(requests).select("*", request_date)
    fitted = skew_join(
        unique_requests,
        _fit_trailing_trends(request_keys, stocks, years),
        ["code", "present"],
        "left",
    )
    status = when(
        _is_valid_horizon(), expr("if(closes IS NULL, 'no_history', 'ok')")
    ).otherwise("bad_horizon")
    with_status = fitted.withColumn("status", status).withColumns(
        {
            "closes": expr("if(status = 'ok', closes, NULL)"),
            "target_date": expr(
                "if(status = 'ok', date_add(present, horizon_days), NULL)"
            ),
        }
    )
    return with_status.select(
        "request_id",
        "status",
        "closes",
        "target_date",
        evaluate_trend("target_date").alias("projected_close"),
    )


def _fit_trailing_trends(
    request_keys: DataFrame, stocks: DataFrame, years: int
) -> DataFrame:
    """Fit a trend to the ``years`` before each distinct ``(code, present)``, omitting keys with no closes in range.

    Dates are partitioned into blocks of ``years``, so a lookback window spans the tail of one block and
    the head of the next. Running sums from both ends of each block give these two parts, which avoids
    a range join between requests and bars.
    """
    closes = select_codes(stocks.filter(is_finite("close")), request_keys)
    daily_sums = closes.groupBy("code", date_of("datetime").alias("day")).agg(
        count("*").alias("n"), F.sum("close").alias("sy")
    )
    lookback_bounds = array(
        struct(
            add_months("present", -12 * years).alias("day"), lit(True).alias("opens")
        ),
        struct(col("present").alias("day"), lit(False).alias("opens")),
    )
    timeline = daily_sums.unionByName(
        request_keys.select("*", inline(lookback_bounds)), allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "block", expr(f"INT(year(day) DIV {years} * {years})")
    )

    # Both parts use their shared block boundary as the origin of x, which keeps the sums small.
    window = Window.partitionBy("code", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    head = _running_moments(
        window.orderBy("day", asc_nulls_first("n")), "make_date(block, 1, 1)"
    )
    tail = _running_moments(
        window.orderBy(desc("day"), desc_nulls_last("n")),
        f"make_date(block + {years}, 1, 1)",
    )
    partial_sums = timeline.select(
        "code",
        "present",
        "block",
        when(col("opens"), tail).otherwise(head).alias("part"),
    )
    sums = (
        partial_sums.filter("present IS NOT NULL")
        .groupBy("code", "present")
        .agg(
            F.max("block").alias("block"),
            *(F.sum(f"part.{name}").alias(name) for name in _MOMENTS),
        )
    )
    return sums.filter("n > 0").selectExpr(
        "code",
        "present",
        "n AS closes",
        "unix_date(make_date(block, 1, 1)) + sx / n AS mean_day",
        "sy / n AS mean_close",
        "if(dates > 1, (n * sxy - sx * sy) / (n * sxx - sx * sx), 0) AS slope",
    )


def _running_moments(window: WindowSpec, origin: str) -> Column:
    x = f"DOUBLE(datediff(day, {origin}))"
    terms = ("sign(n)", "n", f"n * {x}", f"n * {x} * {x}", "sy", f"sy * {x}")
    return struct(
        *(
            F.sum(expr(term)).over(window).alias(name)
            for name, term in zip(_MOMENTS, terms)
        )
    )


def _is_valid_horizon() -> Column:
    return col("horizon_days").between(1, MAX_HORIZON_DAYS)
