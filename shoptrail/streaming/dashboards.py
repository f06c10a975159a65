"""Live dashboard tables. Partial aggregation limits a hot key to one state update per batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.cleaning.rules import filter_valid_events
from shoptrail.functions.events import (
    FUNNEL_STEPS,
    activity_totals,
    is_event_type,
    sum_columns,
)
from shoptrail.operators.joins import LookupTable
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.schema import EVENT_FIELDS, PRODUCT_KEY, TOP_CATEGORY
from shoptrail.star.facts import product_totals, with_funnel_rates
from shoptrail.streaming.base import UpsertStreamJob
from shoptrail.streaming.seen import SeenEvents


class ProductFunnel(UpsertStreamJob):
    """Incrementally maintains the warehouse's ``fact_summary`` from deduplicated raw events.

    Each micro-batch's new events are added to the existing totals for their products.
    """

    inputs = EVENT_FIELDS
    keys = ["product_id"]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.seen = SeenEvents(spark, f"{path}/_seen")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.admit(
            filter_valid_events(batch),
            batch_id,
            partial(super().write, batch_id=batch_id),
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        totals = product_totals(batch)
        if self.table.exists():
            batch_lookup = LookupTable(totals, self.keys)
            existing_totals = self.table.read(
                lambda df: batch_lookup.attach(df, "left_semi")
            )
            totals = (
                batch_lookup.table.unionByName(existing_totals.select(totals.columns))
                .groupBy(self.keys)
                .agg(*sum_columns(*FUNNEL_STEPS, "total_revenue"))
            )
        return with_funnel_rates(totals)


class HourlyRevenue(UpsertStreamJob):
    """Aggregates traffic and revenue per hour and top-level category, including late events."""

    inputs = ["event_time", "event_type", TOP_CATEGORY, "price"]
    keys = ["window_start", TOP_CATEGORY]

    def transform(self, stream: DataFrame) -> DataFrame:
        hourly_groups = stream.groupBy(F.window("event_time", "1 hour"), TOP_CATEGORY)
        return _flatten_window_start(hourly_groups.agg(*activity_totals()))


class TrendingBrands(UpsertStreamJob):
    """Ranks the most viewed brands over a 24-hour window that slides every six hours.

    The table stores view counts for all brands, since late events can move any into the top ranks.
    Counts are stored per six-hour bucket and summed on read, so a view updates one row, not four.
    """

    inputs = ["event_time", "event_type", "brand"]
    keys = ["window_start", "brand"]
    places = 5
    length, slide = "24 hours", "6 hours"

    def transform(self, stream: DataFrame) -> DataFrame:
        buckets = stream.filter(is_event_type("view")).groupBy(
            F.window("event_time", self.slide), "brand"
        )
        return _flatten_window_start(buckets.agg(F.count("*").alias("views")))

    def read(self) -> DataFrame:
        sliding_window = F.window("window_start", self.length, self.slide)
        view_counts = _flatten_window_start(
            self.table.read()
            .groupBy(sliding_window, "brand")
            .agg(*sum_columns("views"))
        )
        top_brands = top_n_per_group(
            view_counts, ["window_start"], [F.desc("views"), "brand"], self.places
        )
        return top_brands.select("window_start", "position", "brand", "views")


class CurrentProducts(UpsertStreamJob):
    """Tracks each product's latest brand and price, along with its price in the stored dimension.

    Ties on event time are broken by price descending, then by brand ascending.
    """

    inputs = ["event_time", *PRODUCT_KEY, "brand", "price"]
    keys = PRODUCT_KEY

    def __init__(
        self, spark: SparkSession, path: str, stored_products: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self.stored_products = stored_products

    def transform(self, stream: DataFrame) -> DataFrame:
        sort_key = F.struct(-F.unix_micros("event_time"), -F.col("price"), "brand")
        offer = F.struct("brand", "price", F.col("event_time").alias("last_seen"))
        latest_offers = stream.groupBy(*PRODUCT_KEY).agg(
            F.min_by(offer, sort_key).alias("offer")
        )
        return latest_offers.select(*PRODUCT_KEY, "offer.*")

    def changes(self, batch: DataFrame) -> DataFrame:
        stored_prices = self.stored_products.select(
            *PRODUCT_KEY, F.col("price").alias("stored_price")
        )
        batch_lookup = LookupTable(batch, self.keys)
        if batch_lookup.is_small:
            stored_prices = batch_lookup.attach(stored_prices, "left_semi")
        return batch_lookup.table.join(stored_prices, self.keys, "left")


def _flatten_window_start(df: DataFrame) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), "*").drop("window")
