"""Conversion funnel, cart abandonment and view attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import WEEK, seconds_between, add_seconds
from shoptrail.functions.events import FUNNEL_STEPS, is_event_type
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.scans import (
    running_max,
    running_min,
    running_sum,
    with_next_event,
    with_running_aggregates,
    with_total,
)
from shoptrail.operators.skew import apply_per_key


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that viewed, then carted, then purchased each product."""
    key = ["user_session", "product_id"]

    def first_event_time(event_type: str, since: str = "event_time") -> Column:
        time = F.col("event_time")
        return F.min(F.when(is_event_type(event_type) & (time >= F.col(since)), time))

    def compute_stage_times(df: DataFrame, split: bool) -> DataFrame:
        df = with_total(df, key, "viewed_at", first_event_time("view"), split)
        df = with_total(
            df, key, "carted_at", first_event_time("cart", "viewed_at"), split
        )
        return (
            df.filter(F.isnotnull("viewed_at"))
            .groupBy(*key, "viewed_at", "carted_at")
            .agg(first_event_time("purchase", "carted_at").alias("purchased_at"))
        )

    funnel_events = events.filter(is_event_type(*FUNNEL_STEPS)).select(
        *key, "event_time", "event_type"
    )
    return (
        apply_per_key(funnel_events, key, compute_stage_times)
        .groupBy("product_id")
        .agg(
            *[
                F.count(f"{stage}_at").alias(stage)
                for stage in ("viewed", "carted", "purchased")
            ],
            F.avg(seconds_between("viewed_at", "purchased_at")).alias(
                "mean_seconds_to_purchase"
            ),
        )
    )


def abandoned_carts(events: DataFrame, recovery_window: int = WEEK) -> DataFrame:
    """Return products neither purchased nor removed after they were last carted in a session.

    ``recovered_at`` is the user's first purchase of the product within ``recovery_window`` seconds.
    """
    last_cart = F.max(F.when(is_event_type("cart"), F.struct("event_time", "price")))
    abandoned = (
        events.filter(is_event_type("cart", "purchase", "remove_from_cart"))
        .groupBy("user_session", "user_id", "product_id")
        .agg(
            last_cart["event_time"].alias("carted_at"),
            last_cart["price"].alias("price"),
            F.max(F.when(~is_event_type("cart"), F.col("event_time"))).alias(
                "settled_at"
            ),
        )
        .filter(F.isnull("settled_at") | (F.col("settled_at") < F.col("carted_at")))
        .drop("settled_at")
    )
    purchases = events.filter(is_event_type("purchase"))
    return with_next_event(
        abandoned,
        "carted_at",
        purchases,
        ["user_id", "product_id"],
        recovery_window,
        "recovered_at",
    )


def view_attribution(events: DataFrame, lookback: int = WEEK) -> DataFrame:
    """Attribute each purchase to the user's views of the product in the prior ``lookback`` seconds.

    To avoid a range join, each purchase inserts two marker rows into the view timeline, at the
    start and end of its lookback window, and the running aggregates are read at those markers.
    """
    key = ["user_id", "product_id"]
    # Tie-breaker for equal timestamps, which makes both ends of the lookback window inclusive.
    start_phase, view_phase, end_phase = 0, 1, 2
    purchases = events.filter(is_event_type("purchase")).select(
        *key, F.col("event_time").alias("purchased_at"), "price"
    )
    all_views = events.filter(is_event_type("view")).select(
        *key, "event_time", "user_session"
    )
    views = (
        lookup_join(all_views, purchases.select(*key).distinct(), key, "left_semi")
        .groupBy(*key, "event_time")
        .agg(
            F.lit(view_phase).alias("phase"),
            F.count("*").alias("views"),
            F.struct("event_time", F.min("user_session").alias("user_session")).alias(
                "view"
            ),
        )
    )
    is_end = F.col("phase") == end_phase
    markers = (
        purchases.select(*key, "purchased_at")
        .distinct()
        .withColumn("phase", F.explode(F.lit([start_phase, end_phase])))
        .withColumn(
            "event_time",
            F.when(is_end, F.col("purchased_at")).otherwise(
                add_seconds("purchased_at", -lookback)
            ),
        )
    )
    aggregates = {
        "views_so_far": running_sum("views"),
        "last_view": running_max("view"),
        "next_view": running_min("view", backward=True),
    }

    def add_view_aggregates(df: DataFrame, split: bool) -> DataFrame:
        return with_running_aggregates(
            df, key, ["event_time", "phase"], aggregates, split=split
        )

    timeline = materialize(views.unionByName(markers, allowMissingColumns=True))
    first_view = F.min("next_view")
    attributions = (
        apply_per_key(timeline, key, add_view_aggregates)
        .filter(F.col("phase") != view_phase)
        .groupBy(*key, "purchased_at")
        .agg(
            (F.max("views_so_far") - F.min("views_so_far")).alias("views"),
            first_view["event_time"].alias("first_view_at"),
            F.max("last_view.event_time").alias("last_view_at"),
            first_view["user_session"].alias("first_view_session"),
        )
        .filter(F.col("views") > 0)
    )
    return lookup_join(purchases, attributions, [*key, "purchased_at"]).fillna(
        0, ["views"]
    )
