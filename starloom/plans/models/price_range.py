"""Next-day price range forecasting."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, greatest, lit, sqrt

from starloom.moments import TimeLike, to_datetime
from starloom.plans.markets.bars import read_bars
from starloom.plans.markets.risk import compute_daily_return_stats
from starloom.plans.models.reports import publish_report
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, Warehouse

REPORT = Table(
    "price_range_report", "days bigint, model_error double, previous_day_error double"
)

_LOOKBACK_DAYS = (1, 7, 28)


def _trailing_mean(value: Column, days: int) -> Column:
    window = Window.partitionBy("currency_name").orderBy("day_no")
    return avg(value).over(window.rangeBetween(-days, -1))


def build_range_features(bars: DataFrame) -> DataFrame:
    """Build ``actual_range`` and lagged features for each pair and day that has data for the previous day.

    As in Corsi's heterogeneous autoregression (2009), the features are means over the previous day, week and month.
    A square-root transform dampens outliers, which would otherwise dominate a least-squares fit.
    """
    daily_stats = compute_daily_return_stats(bars).selectExpr(
        "currency_name",
        "price_date",
        "unix_date(price_date) AS day_no",
        "ln(greatest_close) - ln(least_close) AS actual_range",
        "sqrt(coalesce(squares, 0)) AS volatility",
    )
    lagged_means = (
        _trailing_mean(sqrt(name), days)
        for name in ("actual_range", "volatility")
        for days in _LOOKBACK_DAYS
    )
    feature_cols = {
        "previous_range": _trailing_mean(col("actual_range"), 1),
        "usual_range": _trailing_mean(col("actual_range"), max(_LOOKBACK_DAYS)),
        "features": array(*lagged_means),
    }
    return daily_stats.withColumns(feature_cols).filter("previous_range IS NOT NULL")


def fit_forecast(train_df: DataFrame) -> Column:
    """Fit the daily range model and return its prediction expression, or the 28-day mean if ``train_df`` is empty."""
    if train_df.isEmpty():
        return col("usual_range")
    examples = train_df.withColumns(
        {"features": array_to_vector(col("features")), "label": sqrt("actual_range")}
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(examples)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    sqrt_prediction = sum(terms, lit(model.intercept))
    return greatest(sqrt_prediction, lit(0.0)) ** 2


def price_range_forecast(
    spark: SparkSession, source: str, target: str | None = None, *, cutoff: TimeLike
) -> DataFrame:
    """Forecast each pair's daily log range from ``cutoff`` onward, using one model trained on all pairs before it.

    The report compares the model's mean absolute error with that of a naive previous-day baseline.
    """
    features_df = materialize(build_range_features(read_bars(spark, source)))
    is_before_cutoff = col("price_date") < to_datetime(cutoff).date()
    predicted = fit_forecast(features_df.filter(is_before_cutoff)).alias(
        "predicted_range"
    )
    forecast = features_df.filter(~is_before_cutoff).select(
        "currency_name", "price_date", "previous_range", "actual_range", predicted
    )
    metrics = forecast.selectExpr(
        "count(*) AS days",
        "avg(abs(predicted_range - actual_range)) AS model_error",
        "avg(abs(previous_range - actual_range)) AS previous_day_error",
    )
    publish_report(Warehouse(spark, target), REPORT, metrics)
    return forecast
