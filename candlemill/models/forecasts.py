"""Forecasting models trained on all stocks together and evaluated on an out-of-time holdout.

To prevent look-ahead bias, features use only past data and training uses only examples whose label
was known by ``trained_until``. Each job writes ``model`` and ``report`` to ``run_dir``, then reloads
the saved model to make predictions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    row_number,
    when,
)

from candlemill.operators.series import (
    MAX_PLAUSIBLE_RETURN,
    get_daily_closes,
    get_daily_volumes,
    expanding_window,
    date_ordered_window,
)
from candlemill.sources.files import materialize, save

# Number of preceding bars required to build an example.
WARM_UP_BARS = 20
_NUM_SCORE_BINS = 100_000


def forecast_prices(
    stocks: DataFrame, trained_until: date, run_dir: str, bars_ahead: int = 5
) -> DataFrame:
    """Forecast the close ``bars_ahead`` bars ahead using ridge regression on recent returns.

    Returns are computed from a spike-filtered ``anchor`` price: the close, or the median of the last three
    closes if the close is more than twice or less than half that median. Such spikes should revert by the next bar.
    """
    window = date_ordered_window()
    close, close_lag1, close_lag2 = (
        F.lag("close", offset).over(window) for offset in range(3)
    )
    median_close = greatest(
        least(close, close_lag1), least(greatest(close, close_lag1), close_lag2)
    )
    anchor = when((close / median_close).between(0.5, 2), close).otherwise(median_close)
    actual_close = lead("close", bars_ahead).over(window)
    series_df = get_daily_closes(stocks).withColumns(
        {"anchor": anchor, "actual_close": actual_close}
    )
    features = [
        _clip_log_return(log(col("anchor") / F.lag("anchor", lag).over(window)))
        for lag in (1, 5, WARM_UP_BARS)
    ]
    examples_df = _build_labelled_examples(
        series_df,
        features,
        _clip_log_return(F.expr("ln(actual_close / anchor)")),
        bars_ahead,
    )
    scored_df = _train_and_score(
        GeneralizedLinearRegression(regParam=0.05), examples_df, trained_until, run_dir
    )
    forecasts_df = scored_df.selectExpr(
        "code",
        "trade_date",
        "close",
        "actual_close",
        "anchor * exp(prediction) AS predicted_close",
    )
    save(_compute_log_errors(forecasts_df, "close"), f"{run_dir}/report")
    return forecasts_df


def forecast_volumes(stocks: DataFrame, trained_until: date, run_dir: str) -> DataFrame:
    """Forecast the next volume from the deviation of recent log volumes from the stock's rolling mean."""
    window = date_ordered_window()
    series_df = get_daily_volumes(stocks).withColumns(
        {
            "actual_volume": lead("volume").over(window),
            "total": F.sum(log("volume")).over(expanding_window()),
        }
    )
    series_df = series_df.withColumn("usual", _rolling_mean("total", WARM_UP_BARS))
    features = [
        _rolling_mean("total", window_size) - col("usual")
        for window_size in (1, 2, 5, 250)
    ]
    examples_df = _build_labelled_examples(
        series_df, features, F.expr("ln(actual_volume) - usual"), 1
    ).drop("total")
    scored_df = _train_and_score(
        GeneralizedLinearRegression(regParam=1e-4), examples_df, trained_until, run_dir
    )
    forecasts_df = scored_df.selectExpr(
        "code",
        "trade_date",
        "volume",
        "actual_volume",
        "exp(usual + prediction) AS predicted_volume",
    )
    save(_compute_log_errors(forecasts_df, "volume"), f"{run_dir}/report")
    return forecasts_df


def forecast_large_moves(
    stocks: DataFrame,
    trained_until: date,
    run_dir: str,
    calm: tuple[float, float] = (0.97, 1.03),
) -> DataFrame:
    """Predict the probability that the ratio of the next close to the current one falls outside ``calm``.

    Uses logistic regression on recent absolute log returns, capped so that one bad bar doesn't inflate volatility.
    """
    window = date_ordered_window()
    abs_log_return = F.abs(log(col("close") / F.lag("close").over(window)))
    is_large_move = ~(lead("close").over(window) / col("close")).between(*calm)
    moves_df = get_daily_closes(stocks).select(
        "code",
        "trade_date",
        is_large_move.alias("large_move"),
        coalesce(abs_log_return, lit(0.0)).alias("move"),
    )
    move_exprs = {"total": col("move"), "capped": least("move", lit(0.1))}
    series_df = moves_df.withColumns(
        {
            name: F.sum(expr).over(expanding_window())
            for name, expr in move_exprs.items()
        }
    )
    series_df = series_df.withColumn("baseline", _rolling_mean("total", WARM_UP_BARS))
    features = [
        log(_rolling_mean("capped", window_size) + 0.002)
        for window_size in (1, 5, WARM_UP_BARS, 60, 250)
    ]
    examples_df = _build_labelled_examples(
        series_df, features, col("large_move").cast("double"), 1
    ).drop("move", *move_exprs)
    scored_df = _train_and_score(
        LogisticRegression(regParam=1e-3, tol=1e-4), examples_df, trained_until, run_dir
    )
    scores = {
        "model": col("probability"),
        "recent_moves": F.expr("baseline / (1 + baseline)"),
    }
    save(compute_roc_auc(scored_df, "large_move", scores), f"{run_dir}/report")
    return scored_df.select("code", "trade_date", "large_move", "probability")


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Compute the ``area`` under the ROC curve for each named score in a single pass.

    Scores must be between 0 and 1. They are bucketed into a fixed number of bins to bound the size of the sort.
    """
    binned_df = df.select(
        label_col,
        *(floor(score * _NUM_SCORE_BINS).alias(name) for name, score in scores.items()),
    )
    counts_df = (
        binned_df.unpivot(label_col, list(scores), "score", "step")
        .groupBy("score", "step")
        .agg(
            count_if(label_col).cast("double").alias("hits"),
            count_if(~col(label_col)).alias("misses"),
        )
    )
    cumulative_df = counts_df.withColumn(
        "up_to", F.sum("misses").over(Window.partitionBy("score").orderBy("step"))
    )
    return cumulative_df.groupBy("score").agg(
        F.expr(
            "try_divide(sum(hits * (up_to - misses / 2)), sum(hits) * sum(misses)) AS area"
        )
    )


def _build_labelled_examples(
    series_df: DataFrame, features: list[Column], label: Column, bars_ahead: int
) -> DataFrame:
    window = date_ordered_window()
    labelled_df = series_df.withColumns(
        {
            "inputs": array(*features),
            "label": label,
            "known_on": lead("trade_date", bars_ahead).over(window),
            "warm": row_number().over(window) > WARM_UP_BARS,
        }
    )
    return labelled_df.filter("warm AND known_on IS NOT NULL").drop("warm")


def _train_and_score(
    estimator: Estimator, examples_df: DataFrame, trained_until: date, run_dir: str
) -> DataFrame:
    examples_df = materialize(examples_df, "examples").withColumn(
        "features", array_to_vector("inputs")
    )
    train_df = examples_df.filter(col("known_on") <= trained_until)
    if train_df.isEmpty():
        raise ValueError(f"no example has its outcome by {trained_until}")
    model = estimator.fit(train_df)
    model.save(f"{run_dir}/model")
    scored_df = (
        type(model)
        .load(f"{run_dir}/model")
        .transform(examples_df.filter(col("trade_date") > trained_until))
    )
    # The fit's last digits depend on task completion order, so round to keep the output reproducible.
    if "probability" in scored_df.columns:
        return scored_df.withColumn(
            "probability", F.round(vector_to_array("probability")[1], 4)
        )
    return scored_df.withColumn("prediction", F.round("prediction", 6))


def _rolling_mean(cumsum_col: str, window_size: int) -> Column:
    """Compute the mean of up to ``window_size`` trailing rows from a cumulative sum column."""
    window = date_ordered_window()
    return (col(cumsum_col) - F.lag(cumsum_col, window_size, 0.0).over(window)) / least(
        row_number().over(window), lit(window_size)
    )


def _clip_log_return(log_return: Column) -> Column:
    return greatest(
        least(log_return, lit(MAX_PLAUSIBLE_RETURN)), lit(-MAX_PLAUSIBLE_RETURN)
    )


def _compute_log_errors(forecasts_df: DataFrame, value_col: str) -> DataFrame:
    return forecasts_df.selectExpr(
        "count(*) AS examples",
        f"avg(abs(ln(predicted_{value_col} / actual_{value_col}))) AS model_error",
        f"avg(abs(ln({value_col} / actual_{value_col}))) AS no_change_error",
    )
