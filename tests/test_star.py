"""Test the star schema on inputs small enough to verify manually."""

from datetime import date

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from shoptrail.models.forecast import predicted_revenue
from shoptrail.months import Month
from shoptrail.reports.products import spot_check
from shoptrail.reports.sales import daily_revenue
from shoptrail.star import dimensions, queries, views
from tests.support import event, make_df, collect_sorted


def test_product_price_averages_distinct_prices_of_lexicographically_first_brand(spark):
    rows = [event(brand="B", price=price) for price in (1.0, 1.0, 1.0, 1.01)]
    rows += [event(brand="a", price=50.0)]
    rows += [event(category_id="d", price=price) for price in (-1.0, -1.01)]
    events = make_df(spark, rows + [event(product_id="q")])
    expected = [("p", "c", "B", 1.01), ("p", "d", "b", -1.01), ("q", "c", "b", 10.0)]
    assert collect_sorted(dimensions.dim_product(events)) == expected
    assert collect_sorted(spot_check(events)) == expected[:2]
    assert collect_sorted(spot_check(events, "q")) == expected[2:]


def test_event_type_dimension(spark):
    assert collect_sorted(dimensions.dim_event_type(spark)) == [
        ("cart", 2),
        ("purchase", 3),
        ("view", 1),
    ]


def test_star_view_joins_do_not_fan_out_fact_rows(spark):
    rows = [
        event(category_id=key, category_code=path)
        for key in "cd"
        for path in ("a.b", "a")
    ]
    view = views.star_view(make_df(spark, rows))
    assert (
        collect_sorted(view, "category_id", "category_level_2")
        == [("c", None)] * 2 + [("d", None)] * 2
    )


def test_forecast_matches_mllib(spark, shop_dir):
    november_events = queries.month_slice(spark, shop_dir, Month(2019, 11))
    feature_columns = ["day_index", "day_of_week", "is_weekend"]
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    train_df = assembler.transform(daily_revenue(november_events))
    model = LinearRegression(labelCol="total_revenue").fit(train_df)
    forecast = predicted_revenue(november_events, Month(2019, 11)).collect()
    assert len(forecast) == 31
    for row in forecast:
        features = [row.day, row.day_of_week, row.is_weekend]
        expected = model.intercept + model.coefficients.dot(features)
        assert row.predicted_revenue == pytest.approx(expected, rel=1e-9)


def test_forecast_from_single_day_is_constant_and_includes_leap_day(spark):
    forecast = predicted_revenue(make_df(spark, [event(0, "purchase")]), Month(2020, 1))
    assert collect_sorted(forecast, "forecast_date", "predicted_revenue") == [
        (date(2020, 2, day), 10.0) for day in range(1, 30)
    ]
