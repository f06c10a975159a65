"""Linear revenue forecasts, trained on one month's daily revenue to predict the next month's.

A day is a training point if it had any traffic; a day without purchases has revenue 0.
Predictions are not clipped, so a falling trend can make them negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import dates_of_month, is_weekend, utc_date
from shoptrail.functions.events import is_event_type
from shoptrail.months import Month
from shoptrail.operators.calendars import collect_distinct_dates, fill_missing_dates
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.regression import fit_least_squares, predict_linear
from shoptrail.reports.sales import daily_revenue, hourly_revenue

# This many observed dates guarantee a unique least-squares solution for a month.
MIN_COVERED_DATES = 24


def calendar_features(date_col: str) -> dict[str, Column]:
    """Return the daily model's features, keyed by coefficient name."""
    return {
        "day_weight": F.dayofmonth(date_col),
        "weekday_weight": F.dayofweek(date_col),
        "weekend_weight": is_weekend(date_col),
    }


def next_month_calendar(months: DataFrame) -> DataFrame:
    """Repeat each row for every ``forecast_date`` of the month after its ``month_start``."""
    dates = dates_of_month(F.add_months("month_start", 1))
    return months.withColumn("forecast_date", F.explode(dates)).withColumns(
        {
            "day_of_week": F.dayofweek("forecast_date"),
            "is_weekend": is_weekend("forecast_date"),
            "day": F.dayofmonth("forecast_date").cast("long"),
        }
    )


def _forecast(daily: DataFrame, keys: list[str], month: Month) -> DataFrame:
    models = fit_least_squares(
        daily, keys, calendar_features("date_id"), "total_revenue"
    )
    future = next_month_calendar(
        models.withColumn("month_start", F.lit(month.first_day))
    )
    return future.withColumn(
        "predicted_revenue", predict_linear(calendar_features("forecast_date"))
    )


def predicted_revenue(events: DataFrame, month: Month) -> DataFrame:
    """Forecast next month's daily revenue from the events of ``month``; empty if there are none."""
    forecast = _forecast(daily_revenue(events), [], month)
    return forecast.select(
        "forecast_date", "day_of_week", "is_weekend", "predicted_revenue", "day"
    )


def forecast_by_brand(events: DataFrame, month: Month) -> DataFrame:
    """Compute ``predicted_revenue`` for every brand with sales, fitting all in one aggregation.

    All brands are trained on the same dates, so their forecasts sum to the shop-wide forecast.
    """
    sales = (
        events.filter(is_event_type("purchase"))
        .groupBy("brand", utc_date().alias("date_id"))
        .agg(F.sum("price").alias("total_revenue"))
    )
    observed_dates = collect_distinct_dates(events, utc_date())
    daily = fill_missing_dates(sales, ["brand"], "total_revenue", observed_dates)
    return _forecast(daily, ["brand"], month).select(
        "brand", "forecast_date", "predicted_revenue"
    )


def hourly_forecast(events: DataFrame) -> DataFrame:
    """Fit a linear regression of revenue on hour of day and predict all 24 hours."""
    features = {"hour_weight": F.col("hour")}
    return (
        fit_least_squares(hourly_revenue(events), [], features, "total_revenue")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select("hour", predict_linear(features).alias("predicted_revenue"))
    )


def _monthly_errors(events: DataFrame, months_ahead: int) -> DataFrame:
    """Fit each month with enough dates and compute its daily ``error`` ``months_ahead`` later."""
    features = calendar_features("date_id")
    daily = materialize(daily_revenue(events))
    train_df = daily.withColumn("month_start", F.trunc("date_id", "month"))
    test_df = train_df.withColumn(
        "month_start", F.add_months("month_start", -months_ahead)
    )
    return (
        fit_least_squares(train_df, ["month_start"], features, "total_revenue")
        .filter(F.col("points") >= MIN_COVERED_DATES)
        .join(test_df, "month_start")
        .withColumn("error", predict_linear(features) - F.col("total_revenue"))
    )


def _rmse() -> Column:
    return F.sqrt(F.avg(F.pow("error", 2))).alias("rmse")


def monthly_coefficients(events: DataFrame) -> DataFrame:
    """Return the daily model's coefficients and in-sample RMSE for each month with enough dates."""
    coefficient_cols = ["intercept", *calendar_features("date_id")]
    errors = _monthly_errors(events, months_ahead=0)
    return errors.groupBy(
        "month_start", F.col("points").alias("dates"), *coefficient_cols
    ).agg(_rmse())


def backtest(events: DataFrame) -> DataFrame:
    """Evaluate each month's model on the next month, with the training mean as a baseline."""
    return (
        _monthly_errors(events, months_ahead=1)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("test_dates"),
            F.avg(F.abs("error")).alias("mae"),
            _rmse(),
            F.avg(F.abs(F.col("label_mean") - F.col("total_revenue"))).alias(
                "baseline_mae"
            ),
        )
    )
