"""Reports on customer value and retention.

Windows run over a user's days or weeks, so their size depends on the date range, not event volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import utc_date
from shoptrail.functions.events import activity_totals, is_event_type, sum_columns
from shoptrail.functions.numbers import from_cents, to_cents
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.scans import with_quantile_band

MAX_RFM_SCORE = 5


def rfm_scores(events: DataFrame, as_of: date) -> DataFrame:
    """Score buyers by recency, frequency and monetary quintile using purchases before ``as_of``.

    Exact quintile thresholds are computed from histograms. There are at most 15, so buyers are
    scored by comparison without being sorted.
    """
    buyers = materialize(
        events.filter(is_event_type("purchase") & (utc_date() < F.lit(as_of)))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(utc_date())).alias("recency_days"),
            F.count_distinct("user_session").alias("frequency"),
            F.sum(to_cents(F.col("price"))).alias("cents"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("cents"),
    }
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    thresholds = (
        with_quantile_band(histogram, ["score"], "merit", "count", MAX_RFM_SCORE)
        .groupBy("score", "band")
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        score_thresholds = [row for row in thresholds if row.score == name]
        matched_bands = [
            F.when(metrics[name] >= row.merit, row.band) for row in score_thresholds
        ]
        return F.array_max(F.array(F.lit(1), *matched_bands)).alias(name)

    spend = from_cents("cents").alias("monetary")
    return buyers.select(
        "user_id", "recency_days", "frequency", spend, *map(compute_score, metrics)
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return weekly retention, buyers and revenue, with users cohorted by first active week."""
    weeks_elapsed = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.groupBy("user_id", F.trunc(utc_date(), "week").alias("week"))
        .agg(*activity_totals())
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_elapsed.alias("week_number"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("purchases") > 0).alias("buyers"),
            *sum_columns("revenue"),
        )
        .select(
            "cohort_week",
            "week_number",
            cohort_size.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_size).alias("retention"),
            "buyers",
            "revenue",
        )
    )


def weekly_user_growth(events: DataFrame) -> DataFrame:
    """Count weekly users as new, retained from the previous week, or returned after inactivity.

    ``lapsed_users`` were active in the previous week but not the current one. Weeks without
    traffic are included if users lapse in them, up to the last week with data.
    """
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = F.col("pause")
    weekly = materialize(
        events.select("user_id", F.trunc(utc_date(), "week").alias("week_start"))
        .distinct()
        .withColumn(
            "pause", F.datediff("week_start", F.lag("week_start").over(user_window))
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.isnull(gap_days)).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("returned_users"),
        )
    )
    previous_week = weekly.select(F.date_add("week_start", 7), "active_users").toDF(
        "week_start", "before"
    )
    return (
        weekly.join(previous_week, "week_start", "full")
        .filter(
            F.col("week_start") <= F.lit(weekly.agg(F.max("week_start")).first()[0])
        )
        .fillna(0)
        .withColumn("lapsed_users", F.col("before") - F.col("retained_users"))
        .drop("before")
    )


def brand_repeat_purchases(events: DataFrame) -> DataFrame:
    """Return each brand's repeat buyers (2+ purchase dates) and median days between purchases.

    The median is exact. Spark keeps one counter per distinct gap, and gaps are whole days.
    """
    buyer_window = Window.partitionBy("brand", "user_id").orderBy("date_id")
    buyers, repeat_buyers = (F.count_if(F.col("occasion") == n) for n in (1, 2))
    return (
        events.filter(is_event_type("purchase"))
        .select("brand", "user_id", utc_date().alias("date_id"))
        .distinct()
        .select(
            "brand",
            F.row_number().over(buyer_window).alias("occasion"),
            F.datediff("date_id", F.lag("date_id").over(buyer_window)).alias("gap"),
        )
        .groupBy("brand")
        .agg(
            buyers.alias("buyers"),
            repeat_buyers.alias("repeat_buyers"),
            (repeat_buyers / buyers).alias("repeat_rate"),
            F.median("gap").alias("median_gap_days"),
        )
    )
