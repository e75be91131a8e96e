"""Forecast portfolio volatility one month ahead."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    last_day,
    lit,
    log,
    median,
    stddev_samp,
)

from markbook.functions.calendar import month_start
from markbook.schemas import PORTFOLIO_KEY
from markbook.sources.scratch import checkpoint

MIN_DAYS = 10

# Added to avoid log(0), since a constant NAV has zero volatility.
FLOOR = 0.01

# Trailing window lengths in months. Each feature is the mean of a monthly measure over one window.
LOOKBACKS = (1, 3, 12)
MEASURES = ("log_volatility", "log_median_move")
FEATURES = [f"{measure}_{months}" for measure in MEASURES for months in LOOKBACKS]


def build_monthly_features(nav: DataFrame) -> DataFrame:
    """Build lagged features for each portfolio-month where both it and the previous month have a volatility.

    The median absolute change is included for robustness: one valuation error can inflate a month's
    standard deviation without being predictive of the next month.
    """
    month_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("month_start")
    lagged_cols = {
        f"{measure}_{months}": avg(measure).over(month_window.rowsBetween(-months, -1))
        for measure in MEASURES
        for months in LOOKBACKS
    }
    lagged_cols["previous_volatility"] = lag("actual_volatility").over(month_window)
    lagged_cols["previous_month"] = lag("month_start").over(month_window)
    return (
        nav.filter("daily_change_pct is not null")
        .groupBy(*PORTFOLIO_KEY, month_start("as_of"))
        .agg(
            count("*").alias("days"),
            stddev_samp("daily_change_pct").alias("actual_volatility"),
            log(median(F.abs("daily_change_pct").cast("double")) + FLOOR).alias(
                "log_median_move"
            ),
        )
        .filter(col("days") >= MIN_DAYS)
        .withColumn("log_volatility", log(col("actual_volatility") + FLOOR))
        .withColumns(lagged_cols)
        .filter("previous_month = add_months(month_start, -1)")
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a linear regression to log volatility, which targets the median and hence a low absolute error."""
    regression = LinearRegression(
        labelCol="log_volatility", regParam=1e-4, solver="normal"
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    ).fit(train_df)


def forecast_volatility(
    nav: DataFrame, test_start: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on the months before `test_start` and predict the rest. Returns no rows if there is no training data."""
    features_df = checkpoint(build_monthly_features(nav))
    is_training = last_day("month_start") < test_start
    train_df = features_df.filter(is_training)
    test_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        scored_df = test_df.limit(0).withColumn("prediction", lit(0.0))
    else:
        scored_df = train(train_df).transform(test_df)
    predicted = greatest(exp("prediction") - FLOOR, lit(0.0)).alias(
        "predicted_volatility"
    )
    return scored_df.select(
        *PORTFOLIO_KEY,
        "month_start",
        "previous_volatility",
        "actual_volatility",
        predicted,
    )
