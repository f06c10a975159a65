"""Detect anomalies in stored events that pass the cleaning rules but distort the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import dates_of_month, utc_date
from shoptrail.functions.events import activity_totals, event_hash
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import most_frequent_per_key
from shoptrail.operators.scans import collapse_runs, with_lag_lead
from shoptrail.operators.skew import apply_per_key


def daily_volume_alerts(
    events: DataFrame,
    factor: float = 2,
    duplicate_ratio: float = 1.5,
    sparse_month_factor: float = 10,
) -> DataFrame:
    """Return a volume ``status`` for every date in each month that has events.

    Clock skew puts a few events in other months. All dates in a month are marked 'stray' and raise
    no alert if it has ``sparse_month_factor`` times fewer events than the peak month and its daily
    median would be 'thin' in the peak month. A month that has just started is thus still checked.

    Otherwise a date is 'missing' if it has no rows, and 'doubled' if it has at least
    ``duplicate_ratio`` rows per distinct event. It is 'thin' or 'surge' if its distinct event count
    is more than ``factor`` times below or above its month's median. All other dates are 'normal'.
    """
    month_start = F.trunc("date_id", "month").alias("month_start")
    volume_entry = F.struct("date_id", F.struct("events", "distinct_events"))
    row_count = F.col("events")
    distinct_count = F.col("distinct_events")
    median_count = F.col("usual_events")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count >= distinct_count * duplicate_ratio, "doubled")
        .when(distinct_count * factor < median_count, "thin")
        .when(distinct_count > median_count * factor, "surge")
        .otherwise("normal")
    )
    # Distinguish events with the same timestamp by hash to reduce shuffle size.
    monthly_stats = materialize(
        events.groupBy("event_time", event_hash())
        .count()
        .groupBy(utc_date().alias("date_id"))
        .agg(F.sum("count").alias("events"), F.count("*").alias("distinct_events"))
        .groupBy(month_start)
        .agg(
            F.sum("distinct_events").alias("total"),
            F.median("distinct_events").alias("usual_events"),
            F.map_from_entries(F.collect_list(volume_entry)).alias("by_date"),
        )
    )
    peak_total, peak_median = monthly_stats.agg(
        F.max(F.struct("total", "usual_events"))
    ).first()[0] or (0, 0)
    is_sparse = (F.col("total") * sparse_month_factor <= peak_total) & (
        median_count * factor < peak_median
    )
    return (
        monthly_stats.withColumn(
            "date_id", F.explode(dates_of_month(F.col("month_start")))
        )
        .withColumn("volume", F.try_element_at("by_date", "date_id"))
        .select("date_id", "volume.*", "usual_events", "total")
        .fillna(0)
        .withColumn("status", F.when(is_sparse, "stray").otherwise(status))
        .drop("total")
    )


def price_outliers(events: DataFrame, factor: float = 10) -> DataFrame:
    """Find prices that are non-positive or at least ``factor`` times above or below the modal price.

    The modal price is the product's most frequent positive price. A single outlier can distort
    the product dimension, whose mean weights all distinct prices equally.
    """
    price = F.col("price")
    modal_price = F.col("usual_price")
    modal_prices = most_frequent_per_key(
        events.filter(price > 0), ["product_id"], "price", "usual_price"
    )
    event_prices = events.select("product_id", "price", "event_type")
    return (
        lookup_join(event_prices, modal_prices, ["product_id"])
        .filter(
            (price <= 0)
            | (price >= modal_price * factor)
            | (price * factor <= modal_price)
        )
        .groupBy("product_id", "price", "usual_price")
        .agg(*activity_totals())
    )


def brand_spellings(events: DataFrame) -> DataFrame:
    """Find brand names that differ only in case, leading or trailing spaces, or Unicode form.

    Reports count these variants separately. ``usual_spelling`` is the most frequent variant, so
    the result can be used as a mapping table.
    """
    brand_window = Window.partitionBy(F.collate(F.trim("brand"), "UNICODE_CI"))
    frequency_window = brand_window.orderBy(F.desc("events"), "brand")
    return (
        events.groupBy("brand")
        .agg(F.count("*").alias("events"))
        .withColumn("usual_spelling", F.first("brand").over(frequency_window))
        .withColumn("spellings", F.count("*").over(brand_window))
        .filter(F.col("spellings") > 1)
    )


def find_miscategorized_events(events: DataFrame) -> DataFrame:
    """Find isolated events where a product's category changes and immediately reverts.

    Unlike a real category change, each of these adds a spurious row to the product
    dimension. Events with the same timestamp are ordered by category id.
    """
    key_cols = ["product_id"]
    order_cols = ["event_time", "category_id"]

    def find_isolated_events(df: DataFrame, split: bool) -> DataFrame:
        deduped = df.distinct().withColumn("instants", F.lit(1))
        category_runs = collapse_runs(
            deduped, key_cols, order_cols, "category_id", "instants", split
        )
        lag_cols = {"before": "category_id"}
        lead_cols = {"after": "category_id"}
        return (
            with_lag_lead(
                category_runs, key_cols, order_cols, lag_cols, lead_cols, split
            )
            .filter((F.col("instants") == 1) & (F.col("before") == F.col("after")))
            .select(
                *key_cols, *order_cols, F.col("before").alias("surrounding_category_id")
            )
        )

    return apply_per_key(
        events.select(*key_cols, *order_cols), key_cols, find_isolated_events
    )
