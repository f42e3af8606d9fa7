"""Forecast the next bar's volume.

One model is shared by all tickers: log volume is centred on each ticker's rolling mean, which makes
thinly and heavily traded stocks comparable. Features use only earlier bars, and the model is trained
only on bars before the cutoff, so the forecasts have no look-ahead bias.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, exp, lit, log

from marketloom.functions.dates import Day, as_date
from marketloom.operators.indicators import preceding_window, lag_bars
from marketloom.sources import storage

BASELINE_BARS = 20
FEATURES = ("last_bar", "bar_before", "last_week", "whole_history")
# A small L2 penalty keeps the fit well defined when features are collinear.
RIDGE = 1e-4
# Round coefficients to this many decimals, because further digits depend on task completion order.
DECIMALS = 6


def compute_volume_features(prices: DataFrame) -> DataFrame:
    """Compute features for each positive-volume bar preceded by a full baseline window of such bars."""
    log_volume = col("log_volume")
    mean_log_volume = col("level")
    feature_exprs = (
        col("prior_log_volume"),
        lag_bars(log_volume, 2),
        avg(log_volume).over(preceding_window(5)),
        avg(log_volume).over(preceding_window()),
    )
    return (
        prices.filter(col("volume") > 0)
        .select("ticker", "dt", "volume", log("volume").alias("log_volume"))
        .withColumns(
            {
                "prior_log_volume": lag_bars(log_volume),
                "level": avg(log_volume).over(preceding_window(BASELINE_BARS)),
                "baseline": avg("volume").over(preceding_window(BASELINE_BARS)),
                "baseline_start": lag_bars("dt", BASELINE_BARS),
            }
        )
        .withColumns(
            {
                name: value - mean_log_volume
                for name, value in zip(FEATURES, feature_exprs)
            }
        )
        .filter(col("baseline_start").isNotNull())
        .drop("baseline_start")
    )


def forecast_volume(prices: DataFrame, cutoff: Day) -> DataFrame:
    """Fit a regression on bars before ``cutoff`` and return ``predicted_log_volume`` for the remaining bars.

    Falls back to the rolling mean if the training set is empty.
    """
    labelled = compute_volume_features(prices).withColumn(
        "label", col("log_volume") - col("level")
    )
    train_df, test_df = _train_test_split(labelled.drop("volume", "baseline"), cutoff)
    forecast = col("level")
    if not train_df.isEmpty():
        forecast += _linear_score(
            LinearRegression(solver="normal", regParam=RIDGE).fit(train_df)
        )
    return test_df.select(
        "ticker",
        "dt",
        "log_volume",
        "prior_log_volume",
        forecast.alias("predicted_log_volume"),
    )


def predict_volume_surge(
    prices: DataFrame, cutoff: Day, multiple: float = 2.0
) -> DataFrame:
    """Predict the probability that volume reaches ``multiple`` times the baseline, for bars from ``cutoff`` on.

    The classifier is fitted on bars before ``cutoff``. The probability is 0.5 if the training set is empty.
    """
    is_surge = col("volume") >= multiple * col("baseline")
    labelled = compute_volume_features(prices).select(
        "ticker", "dt", *FEATURES, is_surge.cast("double").alias("label")
    )
    train_df, test_df = _train_test_split(labelled, cutoff)
    log_odds = lit(0.0)
    if not train_df.isEmpty():
        log_odds = _linear_score(
            LogisticRegression(family="binomial", regParam=RIDGE).fit(train_df)
        )
    probability = 1 / (1 + exp(-log_odds))
    return test_df.select(
        "ticker",
        "dt",
        (col("label") == 1).alias("surged"),
        probability.alias("probability"),
    )


def _train_test_split(labelled: DataFrame, cutoff: Day) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, materializing first so multi-pass fitting doesn't recompute the windows."""
    materialized = storage.materialize(labelled)
    is_before_cutoff = col("dt") < lit(as_date(cutoff))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return assembler.transform(materialized.filter(is_before_cutoff)).select(
        "label", "features"
    ), materialized.filter(~is_before_cutoff)


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the model's linear predictor as a column expression, which avoids assembling vectors for scoring."""
    terms = [
        col(name) * round(float(weight), DECIMALS)
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    return sum(terms, lit(round(model.intercept, DECIMALS)))
