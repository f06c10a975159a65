"""Summaries of logged sessions, and gap-based sessionization of events into visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import (
    MINUTE,
    add_seconds,
    time_bucket,
    whole_seconds_between,
)
from shoptrail.functions.events import (
    activity_totals,
    count_event_type,
    is_event_type,
    sum_columns,
)
from shoptrail.operators.scans import with_total
from shoptrail.schema import SESSION_KEY

# Inactivity timeout: a longer gap than this ends a visit.
VISIT_GAP = 30 * MINUTE


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session token with its entry, exit, duration, activity and revenue.

    First and last events are found with min and max, so long sessions are partially aggregated
    before the shuffle and do not need to be sorted.
    """
    metric_cols = ["views", "carts", "purchases", "revenue"]
    started_at = F.min("started_at")
    ended_at = F.max("ended_at")
    first_event = F.min(F.struct("started_at", "product_id", "user_id"))
    return (
        events.groupBy("user_session", "product_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.min(F.struct("event_time", "user_id"))["user_id"].alias("user_id"),
            count_event_type("view").alias("views"),
            count_event_type("cart").alias("carts"),
            *activity_totals(),
        )
        .groupBy("user_session")
        .agg(
            first_event["user_id"].alias("user_id"),
            started_at.alias("started_at"),
            whole_seconds_between(started_at, ended_at).alias("duration_seconds"),
            first_event["product_id"].alias("entry_product_id"),
            F.max(F.struct("ended_at", "product_id"))["product_id"].alias(
                "exit_product_id"
            ),
            *sum_columns("events"),
            F.count("*").alias("products"),
            *sum_columns(*metric_cols),
        )
    )


def with_first_purchase(events: DataFrame, split: bool) -> DataFrame:
    """Add the ``purchased`` and ``precede`` flags to each event.

    ``purchased`` is true if the session contains a purchase. ``precede`` is true for events before
    the session's first purchase, and for all events in a session without one.
    """
    first_purchase = F.min(F.when(is_event_type("purchase"), F.col("event_time")))
    return (
        with_total(events, SESSION_KEY, "purchased_at", first_purchase, split)
        .withColumn("purchased", F.isnotnull("purchased_at"))
        .withColumn(
            "precede",
            ~F.col("purchased") | (F.col("event_time") < F.col("purchased_at")),
        )
        .drop("purchased_at")
    )


def assign_visit_numbers(intervals: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Assign each user's activity intervals (``started_at`` to ``ended_at``) to visits.

    Adds ``visit_number`` and ``idle_since``, the latest end time of the preceding intervals. Callers
    first aggregate events into intervals within time blocks of ``gap`` seconds, as a block cannot
    span two visits. They pass one row per block, or at most per pair of blocks, so the window
    partition size is bounded by the time range, even for crawlers.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    preceding_rows = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_same_visit = F.col("started_at") <= add_seconds("idle_since", gap)
    return intervals.withColumn(
        "idle_since", F.max("ended_at").over(preceding_rows)
    ).withColumn(
        "visit_number", F.sum(F.when(is_same_visit, 0).otherwise(1)).over(user_window)
    )


def visits(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Sessionize each user's events into numbered visits, splitting on inactivity over ``gap``.

    A session token is counted only in its first block of a visit, i.e. when its previous block, if
    any, ended before the visit began. This counts distinct tokens without a distinct aggregation.
    """
    session_window = Window.partitionBy("user_id", "user_session").orderBy("block")
    intervals = (
        events.groupBy("user_id", "user_session", time_bucket(gap).alias("block"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
        )
        .withColumn("block_before", F.lag("block").over(session_window))
        .groupBy("user_id", "block", "block_before")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("events"),
            F.count("*").alias("tokens"),
        )
    )
    visit_key = ["user_id", "visit_number"]
    already_counted = F.col("block_before") >= F.min("block").over(
        Window.partitionBy(*visit_key)
    )
    idle_seconds = whole_seconds_between(F.min("idle_since"), F.min("started_at"))
    return (
        assign_visit_numbers(intervals, gap)
        .withColumn("tokens", F.when(already_counted, 0).otherwise(F.col("tokens")))
        .groupBy(*visit_key)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("events"),
            F.sum("tokens").alias("logged_sessions"),
            F.when(F.col("visit_number") > 1, idle_seconds).alias("idle_seconds"),
        )
    )
