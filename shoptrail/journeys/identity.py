"""Identity resolution and crawler detection."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.dates import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    time_bucket,
)
from shoptrail.functions.events import count_event_type
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import LookupTable, lookup_join


def identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster user ids that are transitively connected by shared sessions.

    Each user in a session is linked to the session's smallest user id, so the edge count is
    linear rather than quadratic in its users. Only shared sessions are included in the graph.
    """
    session_users = materialize(events.select("user_session", "user_id").distinct())
    shared_sessions = (
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("owner"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
        .drop("users")
    )
    with_owner = lookup_join(session_users, shared_sessions, ["user_session"])
    is_non_owner = F.col("user_id") != F.col("owner")
    edges = with_owner.filter(is_non_owner).select("user_id", "owner").toDF("a", "b")
    components = connected_components(edges)
    # Count each session once, under its smallest user id.
    users = materialize(
        with_owner.groupBy("user_id")
        .agg((F.count("*") - F.count_if(is_non_owner)).alias("sessions"))
        .join(components.toDF("user_id", "component"), "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    clusters = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        F.count("*").alias("cluster_users"),
        F.sum("sessions").alias("cluster_sessions"),
    )
    return lookup_join(users, clusters, ["component"]).drop("component", "sessions")


def suspected_crawlers(
    events: DataFrame, min_actions: int = 15, window_seconds: int = MINUTE
) -> DataFrame:
    """Return users with at least ``min_actions`` distinct actions in under ``window_seconds``.

    A burst spans at most two tumbling windows of that length, so a cheap count per window rules
    out most users. The remaining users' actions are counted in sliding windows, partitioned by
    time block; actions near the end of a block are replicated into the next one.
    """
    high_activity_users = (
        events.groupBy("user_id", time_bucket(window_seconds))
        .count()
        .filter(F.col("count") >= ceil(min_actions / 2))
        .select("user_id")
        .distinct()
    )
    candidates = LookupTable(high_activity_users, ["user_id"])

    def select_distinct_for_candidates(*columns: str) -> DataFrame:
        return candidates.attach(
            events.select("user_id", *columns), "left_semi"
        ).distinct()

    block_seconds = max(
        window_seconds, settings.TIME_BLOCK_SECONDS.value(events.sparkSession)
    )
    event_block = time_bucket(block_seconds)
    blocks = F.sequence(
        event_block,
        time_bucket(block_seconds, add_seconds("event_time", window_seconds)),
    )
    block_window = Window.partitionBy("user_id", "block").orderBy(
        F.unix_micros("event_time")
    )
    # Two cumulative frames run in linear time, whereas a sliding frame is recomputed for every row.
    running_count, expired_count = (
        F.count("*").over(block_window.rangeBetween(Window.unboundedPreceding, offset))
        for offset in (0, -window_seconds * MICROS_PER_SECOND)
    )
    peaks = (
        select_distinct_for_candidates("event_time", "event_type", "product_id")
        .withColumn("block", F.explode(blocks))
        .withColumn("recent", running_count - expired_count)
        .filter(F.col("block") == event_block)
        .groupBy("user_id")
        .agg(
            F.max("recent").alias("peak_actions"),
            F.min(F.struct(-F.col("recent"), "event_time"))["event_time"].alias(
                "peak_time"
            ),
            F.count("*").alias("actions"),
            count_event_type("purchase").alias("purchases"),
        )
        .filter(F.col("peak_actions") >= min_actions)
    )
    session_counts = (
        select_distinct_for_candidates("user_session").groupBy("user_id").count()
    )
    return peaks.join(session_counts.toDF("user_id", "sessions"), "user_id")
