"""Traffic reports with exact distinct counts.

Events are pre-aggregated to one row per visitor and group, which limits skew from crawlers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import (
    day_name,
    day_part,
    utc_date,
    utc_hour,
    utc_month_start,
)
from shoptrail.functions.events import (
    activity_totals,
    count_event_type,
    is_event_type,
    sum_columns,
)
from shoptrail.functions.numbers import exact_sum
from shoptrail.operators.calendars import with_previous_month
from shoptrail.schema import CATEGORY_LEVELS


def events_per_day(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date().alias("date_id")).agg(F.count("*").alias("events"))


def monthly_kpis(events: DataFrame) -> DataFrame:
    """Compute monthly KPIs. An order is a session with at least one purchase."""
    dated_events = events.withColumn("month_start", utc_month_start())

    def count_by_month(
        id_col: str, total_alias: str, converted_alias: str
    ) -> DataFrame:
        return (
            dated_events.groupBy("month_start", id_col)
            .agg(
                F.count("*").alias("events"),
                count_event_type("purchase").alias("purchases"),
            )
            .groupBy("month_start")
            .agg(
                F.count("*").alias(total_alias),
                F.count_if(F.col("purchases") > 0).alias(converted_alias),
                *sum_columns("events", "purchases"),
            )
        )

    # Use an exact sum so that a fully refunded month totals 0, not a tiny nonzero divisor.
    sales = (
        dated_events.filter(is_event_type("purchase"))
        .groupBy("month_start")
        .agg(exact_sum(F.col("price")).alias("revenue"))
    )
    sessions = count_by_month("user_session", "sessions", "orders").drop(
        "events", "purchases"
    )
    monthly_metrics = (
        count_by_month("user_id", "users", "buyers")
        .join(sessions, "month_start")
        .join(sales, "month_start", "left")
        .fillna(0.0, ["revenue"])
    )
    metric_cols = [
        "events",
        "users",
        "sessions",
        "purchases",
        "buyers",
        "orders",
        "revenue",
    ]
    return (
        with_previous_month(monthly_metrics, [])
        .filter(F.isnotnull("current"))
        .select(
            "month_start",
            *[f"current.{name}" for name in metric_cols],
            F.try_divide("current.revenue", "current.orders").alias(
                "average_order_value"
            ),
            F.try_divide("current.revenue", "previous.revenue").alias("revenue_ratio"),
        )
    )


def daily_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Count active and new users per date, plus rolling active users for each of ``window_days``.

    Each active date starts an interval that ends before the user's next active date, capped at
    the longest window. A user's intervals never overlap, so rolling distinct counts reduce to
    sums, and only aggregated rows are exploded across dates.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("date_id")
    days_until_next = F.datediff(F.lead("date_id").over(user_window), "date_id")
    intervals = (
        events.select("user_id", utc_date().alias("date_id"))
        .distinct()
        .select(
            "date_id",
            F.least(days_until_next, F.lit(max_window_days)).alias("days"),
            F.lag("date_id").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("date_id", "days")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("new_users"))
    )

    def sum_within_days(days: int, column: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(column)).otherwise(0))

    return (
        intervals.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("date_id", F.col("age")).alias("date_id"))
        .agg(
            sum_within_days(1, "users").alias("active_users"),
            sum_within_days(1, "new_users").alias("new_users"),
            *[
                sum_within_days(days, "users").alias(f"users_{days}d")
                for days in window_days
            ],
        )
        .filter(F.col("active_users") > 0)
    )


def weekday_daypart_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity by weekday and daypart, with totals labelled 'All' in both dimensions."""
    all_label = F.lit("All")
    nodes = [
        F.struct(day.alias("day_name"), daypart.alias("hour_group"))
        for day in (day_name("weekday"), all_label)
        for daypart in (F.col("part"), all_label)
    ]
    # Normalize each date to the same weekday in the first week of 1970.
    weekday = F.date_from_unix_date(F.pmod(F.unix_date(utc_date()), F.lit(7)))
    keys = [weekday.alias("weekday"), day_part(utc_hour()).alias("part")]
    activity = _activity_by_node(
        events, keys, F.array(*nodes), "user_session", "sessions"
    )
    return activity.select("node.*", "events", "sessions", "purchases", "revenue")


def category_rollup(events: DataFrame) -> DataFrame:
    """Roll up activity, users and products to every category node, including the root."""
    levels = F.array(*CATEGORY_LEVELS)
    first_null_pos = F.array_position(
        F.array(*map(F.isnull, CATEGORY_LEVELS), F.lit(True)), True
    )
    prefixes = F.array(
        *[F.slice(levels, 1, depth) for depth in range(len(CATEGORY_LEVELS) + 1)]
    )
    nodes = F.slice(prefixes, 1, first_null_pos.cast("int"))
    products = _activity_by_node(
        events, CATEGORY_LEVELS, nodes, "product_id", "products"
    )
    users = _activity_by_node(events, CATEGORY_LEVELS, nodes, "user_id", "users")
    return products.join(users.select("node", "users"), "node").select(
        F.size("node").alias("depth"),
        *[
            F.get("node", index).alias(level)
            for index, level in enumerate(CATEGORY_LEVELS)
        ],
        *["events", "users", "products", "purchases", "revenue"],
    )


def _activity_by_node(
    events: DataFrame,
    keys: list[Column | str],
    nodes: Column,
    id_col: str,
    count_alias: str,
) -> DataFrame:
    """Compute activity totals and the distinct count of ``id_col`` for each rollup ``node``.

    ``nodes`` is the array of rollup nodes that each ``keys`` group contributes to.

    ``cube`` and ``rollup`` would shuffle each ID once per node. Repartitioning by ID first
    colocates its few pre-aggregated rows, so its nodes are deduplicated within the task.
    """
    totals = sum_columns("events", "purchases", "revenue")
    return (
        events.groupBy(*keys, id_col)
        .agg(*activity_totals())
        .repartition(id_col)
        .withColumn("node", F.explode(nodes))
        .groupBy("node", id_col)
        .agg(*totals)
        .groupBy("node")
        .agg(*totals, F.count("*").alias(count_alias))
    )
