"""Approximate aggregations that shuffle fixed-size sketches instead of individual keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import utc_date, utc_month_start
from shoptrail.functions.events import FUNNEL_STEPS, is_event_type
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.ranking import with_cumulative_sums
from shoptrail.schema import TOP_CATEGORY

# Distinct-count sketches have 2 ** 14 buckets, for a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _distinct_sketch(column: str) -> Column:
    """Aggregate into a HyperLogLog sketch, hashing first so that empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS)


def daily_reach(events: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct users, sessions and products per date."""
    id_columns = {
        "users": "user_id",
        "sessions": "user_session",
        "products": "product_id",
    }
    sketches = {name: _distinct_sketch(column) for name, column in id_columns.items()}
    return events.groupBy(utc_date().alias("date_id")).agg(
        F.count("*").alias("events"),
        *[
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ],
    )


def brand_audiences(events: DataFrame) -> DataFrame:
    """Build one user sketch per brand and month, at most 16 KiB each, for ``brand_reach``."""
    return events.groupBy("brand", utc_month_start().alias("month_start")).agg(
        _distinct_sketch("user_id").alias("audience")
    )


def brand_reach(audiences: DataFrame) -> DataFrame:
    """Estimate each brand's monthly and cumulative distinct users from the saved sketches alone."""
    cumulative_sketch = F.hll_union_agg("audience").over(
        Window.partitionBy("brand").orderBy("month_start")
    )
    return audiences.select(
        "brand",
        "month_start",
        F.hll_sketch_estimate("audience").alias("month_users"),
        F.hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate price quantiles for views, carts and purchases in each top-level category."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(is_event_type(*FUNNEL_STEPS))
        .groupBy(TOP_CATEGORY, "event_type")
        .agg(
            F.count("*").alias("events"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ],
        )
    )


def hot_keys(df: DataFrame, columns: list[str], min_share: float = 0.0045) -> DataFrame:
    """Return string column values that occur in at least ``min_share`` of rows, with their counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second scan counts only those, so the long tail of keys is never shuffled.
    """
    join_keys = ["column_name", "key_value"]
    candidates = (
        df.stat.freqItems(columns, min_share / 2)
        .toDF(*columns)
        .unpivot([], columns, *join_keys)
        .withColumn("key_value", F.explode("key_value"))
        .withColumn("candidate", F.col("key_value"))
    )
    return (
        df.unpivot([], columns, *join_keys)
        .join(F.broadcast(candidates), join_keys, "left")
        .groupBy("column_name", F.col("candidate").alias("key_value"))
        .agg(F.count("*").alias("events"))
        .withColumn("total", F.sum("events").over(Window.partitionBy("column_name")))
        .filter(
            F.isnotnull("key_value") & (F.col("events") >= F.col("total") * min_share)
        )
        .drop("total")
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of top-level categories.

    Users are aggregated into one theta sketch per category. Each sketch is then joined to the
    categories that precede it alphabetically, so only the required pairs are generated.
    """
    audiences = events.groupBy(TOP_CATEGORY).agg(
        F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("audience")
    )
    ranked, _ = with_cumulative_sums(audiences, [TOP_CATEGORY], {"number": F.lit(1)})
    ranked = materialize(ranked.select("number", TOP_CATEGORY, "audience"))
    replicated = (
        ranked.toDF("number", "category_b", "b")
        .filter(F.col("number") > 1)
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("number") - 1)))
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        ranked.toDF("number", "category_a", "a")
        .join(replicated, "number")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_users"),
            F.least(intersection_size, union_size).alias("shared_users"),
        )
    )
