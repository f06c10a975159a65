"""Per-user streaming tables that handle out-of-order events.

The output tables also serve as the state store. Each micro-batch reads only the rows for its own
users near its event times, and upserts only the rows that changed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import HOUR, add_seconds, time_bucket
from shoptrail.functions.events import is_event_type, revenue
from shoptrail.journeys.sessions import VISIT_GAP, assign_visit_numbers
from shoptrail.operators.checkpoints import materialize
from shoptrail.schema import schema_ddl
from shoptrail.streaming.base import UpsertStreamJob
from shoptrail.streaming.upserts import DELETED, DailyUpsertTable


class UserVisits(UpsertStreamJob):
    """Sessionize each user's events into visits, merging two visits when an event closes the gap.

    Spark's session windows would have to drop late events or rewrite all visits in every batch.
    """

    inputs = ["event_time", "event_type", "user_id", "price"]
    keys = ["user_id", "started_at"]

    def open_table(self) -> DailyUpsertTable:
        period = ("started_at", "ended_at")
        period_ddl = "started_at timestamp, ended_at timestamp"
        schema = f"user_id string, {period_ddl}, events long, revenue double"
        return DailyUpsertTable(self.spark, self.path, self.keys, schema, period)

    def changes(self, batch: DataFrame) -> DataFrame:
        intervals = (
            batch.groupBy("user_id", time_bucket(VISIT_GAP).alias("block"))
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                F.count("*").alias("events"),
                F.sum(revenue()).alias("revenue"),
                F.lit(True).alias("is_new"),
            )
            .drop("block")
        )
        if self.table.exists():
            intervals = materialize(intervals)
            intervals = intervals.unionByName(
                self._visits_near(intervals).withColumn("is_new", F.lit(False))
            )
        visit_window = Window.partitionBy("user_id", "visit_number")
        merged_columns = {
            "ended_at": F.max("ended_at").over(visit_window),
            "events": F.sum("events").over(visit_window),
            "revenue": F.sum("revenue").over(visit_window),
            DELETED: F.col("started_at") > F.min("started_at").over(visit_window),
        }
        # The earliest interval becomes the merged visit. The rest need tombstones only if stored.
        return (
            assign_visit_numbers(intervals)
            .withColumns(
                {**merged_columns, "changed": F.bool_or("is_new").over(visit_window)}
            )
            .filter(F.col("changed") & ~(F.col(DELETED) & F.col("is_new")))
            .select(*self.keys, *merged_columns)
            .distinct()
        )

    def _visits_near(self, intervals: DataFrame) -> DataFrame:
        users = intervals.select("user_id").distinct()
        return self.table.near(
            intervals, VISIT_GAP, lambda df: df.join(users, "user_id", "semi")
        )


class CartOutcomes(UpsertStreamJob):
    """Match each cart event to the session's first purchase of that product within an hour.

    The table stores deduplicated cart and purchase events, so either may arrive first. Matching
    uses a time-ordered window per session, product and clock hour, avoiding a self-join or collect.
    """

    inputs = ["user_session", "product_id", "event_time", "event_type"]
    keys = inputs
    _item = ["user_session", "product_id"]

    def open_table(self) -> DailyUpsertTable:
        schema = f"{schema_ddl(self.keys)}, purchased_at timestamp"
        period = ("event_time", "event_time")
        return DailyUpsertTable(self.spark, self.path, self.keys, schema, period)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_event_type("cart", "purchase"))

    def changes(self, batch: DataFrame) -> DataFrame:
        default_columns = {
            "purchased_at": F.lit(None).cast("timestamp"),
            "is_new": F.lit(True),
        }
        events = batch.distinct().withColumns(default_columns)
        if self.table.exists():
            events = materialize(events)
            events = events.unionByName(
                self._steps_near(events).withColumn("is_new", F.lit(False))
            )
        hour = time_bucket(HOUR)
        # A purchase can also match cart events in the previous hour's bucket.
        hour_buckets = F.when(is_event_type("cart"), F.array(hour)).otherwise(
            F.array(hour - 1, hour)
        )
        lookahead_window = Window.partitionBy(*self._item, "hour").orderBy(
            F.desc("event_time")
        )
        purchase_time = F.when(is_event_type("purchase"), F.col("event_time"))
        next_purchase = F.col("next_purchase")
        matched_purchase = F.when(
            next_purchase <= add_seconds("event_time", HOUR), next_purchase
        )
        return (
            events.withColumn("hour", F.explode(hour_buckets))
            .withColumn("next_purchase", F.min(purchase_time).over(lookahead_window))
            .filter(F.col("hour") == hour)
            .groupBy(*self.keys, "hour")
            .agg(
                F.min(F.least(matched_purchase, "purchased_at")).alias("purchased_at"),
                F.min("purchased_at").alias("stored_answer"),
                F.bool_and("is_new").alias("is_new"),
            )
            .filter(F.col("is_new") | ~F.equal_null("purchased_at", "stored_answer"))
            .select(*self.keys, "purchased_at")
        )

    def read(self) -> DataFrame:
        carts = self.table.read().filter(is_event_type("cart"))
        return carts.select(
            *self._item, F.col("event_time").alias("carted_at"), "purchased_at"
        )

    def _steps_near(self, events: DataFrame) -> DataFrame:
        """Return stored events for the same sessions and products in the same or adjacent hours."""
        hour = time_bucket(HOUR)
        join_keys = events.select(
            *self._item, F.explode(F.sequence(hour - 1, hour + 1)).alias("hour")
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df.withColumn("hour", hour).join(
                join_keys.distinct(), join_keys.columns, "left_semi"
            )

        return self.table.near(events, HOUR, filter_by_keys).drop("hour")
