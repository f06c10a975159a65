"""Revenue reports. Amounts that are ranked or compared are summed in integer cents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import (
    dates_of_month,
    is_weekend,
    utc_date,
    utc_hour,
    utc_month_start,
)
from shoptrail.functions.events import is_event_type, revenue, revenue_cents
from shoptrail.functions.numbers import from_cents, to_cents
from shoptrail.operators.calendars import (
    with_previous_month,
    collect_distinct_dates,
    fill_missing_dates,
)
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.ranking import top_n_per_group, with_cumulative_sums
from shoptrail.schema import TOP_CATEGORY

# ABC thresholds: exclusive upper bounds on the cumulative revenue share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def daily_revenue(events: DataFrame) -> DataFrame:
    """Sum revenue for each date with events and add the forecast's calendar features."""
    return (
        events.groupBy(utc_date().alias("date_id"))
        .agg(F.sum(revenue()).alias("total_revenue"))
        .select(
            "*",
            F.dayofmonth("date_id").alias("day_index"),
            F.dayofweek("date_id").alias("day_of_week"),
            is_weekend("date_id").alias("is_weekend"),
        )
    )


def hourly_revenue(events: DataFrame) -> DataFrame:
    """Sum revenue by hour of day across all dates."""
    return events.groupBy(utc_hour().alias("hour")).agg(
        F.sum(revenue()).alias("total_revenue")
    )


def product_revenue(events: DataFrame) -> DataFrame:
    """Sum revenue for each purchased product."""
    purchases = events.filter(is_event_type("purchase"))
    return purchases.groupBy("product_id").agg(F.sum("price").alias("total_revenue"))


def _aggregate_sales(
    events: DataFrame, keys: list[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Group purchases by ``keys``, sum their revenue as ``cents`` and apply ``extra_aggs``."""
    purchases = events.filter(is_event_type("purchase"))
    return purchases.groupBy(*keys).agg(
        F.sum(to_cents(F.col("price"))).alias("cents"), *extra_aggs
    )


def top_products_per_category(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by revenue per month and top-level category."""
    keys = ["month_start", TOP_CATEGORY]
    dated_events = events.withColumn("month_start", utc_month_start())
    sales = _aggregate_sales(
        dated_events, [*keys, "product_id"], F.count("*").alias("purchases")
    )
    return top_n_per_group(sales, keys, [F.desc("cents"), "product_id"], limit).select(
        *keys,
        "position",
        "product_id",
        "purchases",
        from_cents("cents").alias("revenue")
    )


def brand_share_by_category(events: DataFrame) -> DataFrame:
    """Compute each brand's buyers, revenue, share and rank within each top-level category.

    Each window partition has one row per brand, so its size does not grow with event volume.
    """
    category_window = Window.partitionBy(TOP_CATEGORY)
    sales = _aggregate_sales(
        events, [TOP_CATEGORY, "brand"], F.count_distinct("user_id").alias("buyers")
    )
    return sales.select(
        TOP_CATEGORY,
        "brand",
        "buyers",
        from_cents("cents").alias("revenue"),
        F.try_divide("cents", F.sum("cents").over(category_window)).alias(
            "revenue_share"
        ),
        F.rank().over(category_window.orderBy(F.desc("cents"))).alias("revenue_rank"),
    )


def revenue_pareto(events: DataFrame) -> DataFrame:
    """Rank products with positive revenue and add their cumulative share and ABC class."""
    cents = F.col("cents")
    ranked, totals = with_cumulative_sums(
        _aggregate_sales(events, ["product_id"]).filter(cents > 0),
        [F.desc("cents"), "product_id"],
        {"position": F.lit(1), "cents_so_far": cents},
    )
    total_cents = F.lit(totals["cents_so_far"]).try_cast("decimal(34,0)")
    preceding_cents = (F.col("cents_so_far") - cents).try_cast("decimal(34,0)")
    return ranked.select(
        "product_id",
        "position",
        from_cents(cents).alias("revenue"),
        F.try_divide("cents_so_far", total_cents.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_cents * 100 < total_cents * CLASS_A_PERCENT, "A")
        .when(preceding_cents * 100 < total_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def category_revenue_trend(events: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per top-level category for all months with events.

    Each row includes the 7-day moving average and the month-to-date total.
    """
    daily_sales = materialize(
        events.groupBy(TOP_CATEGORY, utc_date().alias("date_id")).agg(
            F.sum(revenue_cents()).alias("cents")
        )
    )
    month_start = F.trunc("date_id", "month")
    months = collect_distinct_dates(daily_sales, month_start)
    date_spine = F.flatten(F.transform(months, dates_of_month))
    window_7d = (
        Window.partitionBy(TOP_CATEGORY)
        .orderBy(F.unix_date("date_id"))
        .rangeBetween(-6, 0)
    )
    window_mtd = Window.partitionBy(TOP_CATEGORY, month_start).orderBy("date_id")
    return fill_missing_dates(daily_sales, [TOP_CATEGORY], "cents", date_spine).select(
        TOP_CATEGORY,
        "date_id",
        from_cents("cents").alias("revenue"),
        (from_cents(F.sum("cents").over(window_7d)) / 7).alias("average_7d"),
        from_cents(F.sum("cents").over(window_mtd)).alias("month_to_date"),
    )


def product_month_change(events: DataFrame) -> DataFrame:
    """Compute each product's month-over-month revenue change, skipping months without events."""
    current_cents = F.zeroifnull("current.cents")
    prev_cents = F.zeroifnull("previous.cents")
    trend = (
        F.when(F.isnull("previous"), "new")
        .when(F.isnull("current"), "gone")
        .when(current_cents > prev_cents, "up")
        .when(current_cents < prev_cents, "down")
        .otherwise("flat")
    )
    return _month_over_month(events, ["product_id"]).select(
        "month_start",
        "product_id",
        from_cents(current_cents).alias("revenue"),
        from_cents(prev_cents).alias("previous_revenue"),
        from_cents(current_cents - prev_cents).alias("revenue_change"),
        trend.alias("trend"),
    )


def revenue_bridge(events: DataFrame) -> DataFrame:
    """Decompose each top-level category's month-over-month revenue change into four effects.

    For products sold in both months, the volume effect is the change in units times the previous
    average price, and the price effect is the remainder. Revenue from products sold in only one
    month is attributed entirely to ``new_products_effect`` or ``gone_products_effect``.
    """
    current_cents = F.col("current.cents")
    prev_cents = F.col("previous.cents")
    cents_at_prev_price = F.col("current.units") * (
        prev_cents / F.col("previous.units")
    )
    terms = {
        "previous_revenue": prev_cents,
        "price_effect": current_cents - cents_at_prev_price,
        "volume_effect": cents_at_prev_price - prev_cents,
        "new_products_effect": F.when(F.isnull("previous"), current_cents),
        "gone_products_effect": F.when(F.isnull("current"), -prev_cents),
        "revenue": current_cents,
    }
    return (
        _month_over_month(events, [TOP_CATEGORY, "product_id"])
        .groupBy("month_start", TOP_CATEGORY)
        .agg(
            *[
                from_cents(F.zeroifnull(F.sum(cents))).alias(name)
                for name, cents in terms.items()
            ]
        )
    )


def _month_over_month(events: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``current`` and ``previous`` sales per key where both months have any events."""
    dated_events = events.withColumn("month_start", utc_month_start())
    months = collect_distinct_dates(dated_events, "month_start")
    sales = _aggregate_sales(
        dated_events, ["month_start", *keys], F.count("*").alias("units")
    )
    return (
        with_previous_month(sales, keys)
        .filter(F.array_contains(months, F.col("month_start")))
        .filter(F.array_contains(months, F.add_months("month_start", -1)))
    )
