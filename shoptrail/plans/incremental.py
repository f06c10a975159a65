"""Incrementally updated tables that retain history beyond the warehouse's single month.

Each monthly update is written to a standby folder and atomically replaces the live table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import FUNNEL_STEPS, sum_columns
from shoptrail.functions.literals import literal_table
from shoptrail.months import Month
from shoptrail.sources.state import DoubleBufferedFolder
from shoptrail.star.dimensions import dim_product, merge_products
from shoptrail.star.facts import product_totals, with_funnel_rates


class ProductDimension:
    """A product dimension that retains products even in months when they have no events."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folders = DoubleBufferedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return all products with the ``status`` assigned by the latest update."""
        return self.spark.read.parquet(self._folders.live())

    def reset(self, products: DataFrame) -> None:
        """Overwrite the dimension with the given rows."""
        self._publish(products.withColumn("status", F.lit("inserted")), "reset")

    def upsert(self, events: DataFrame, month: Month) -> None:
        """Upsert the products found in a month's events, retaining all other products."""
        updates = dim_product(events)
        existing = (
            self.read() if self._folders.history() else updates.filter(F.lit(False))
        )
        self._publish(merge_products(existing, updates), str(month))

    def _publish(self, products: DataFrame, label: str) -> None:
        products.write.mode("overwrite").parquet(self._folders.standby())
        self._folders.switch(label)


class AllTimeFunnel:
    """A cumulative product funnel, updated monthly without rescanning earlier events."""

    FIGURES = {
        **dict.fromkeys(FUNNEL_STEPS, "bigint"),
        "total_revenue": "double",
        "months_seen": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folders = DoubleBufferedFolder(spark, path)

    def months(self) -> list[Month]:
        """Return the processed months in the order they were added."""
        return [Month.parse(label) for label in self._folders.history()]

    def read(self) -> DataFrame:
        return with_funnel_rates(self._totals())

    def add(self, events: DataFrame, month: Month) -> bool:
        """Add a month's events, or do nothing and return False if the month was already added.

        The totals and the month are committed atomically, so a retry never double-counts.
        """
        if month in self.months():
            return False
        monthly_totals = product_totals(events).withColumn("months_seen", F.lit(1))
        totals = (
            monthly_totals.unionByName(self._totals())
            .groupBy("product_id")
            .agg(*sum_columns(*self.FIGURES))
        )
        totals.write.mode("overwrite").parquet(self._folders.standby())
        self._folders.switch(str(month))
        return True

    def _totals(self) -> DataFrame:
        empty_df = literal_table(self.spark, [], product_id="string", **self.FIGURES)
        if not self._folders.history():
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self._folders.live())
