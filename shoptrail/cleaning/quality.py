"""Data quality reports on rejected rows, rejection reasons and recoverable attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoptrail.cleaning.rules import (
    MANDATORY_FIELDS,
    has_value,
    matches_month_number,
    is_complete,
)
from shoptrail.functions.dates import utc_date
from shoptrail.functions.events import revenue
from shoptrail.operators.calendars import with_previous_month
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.days import TASK_COLUMN, row_count, task_key
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import most_frequent_per_key
from shoptrail.schema import EVENT_FIELDS, EVENT_SCHEMA, FILE_KEY

# Maps each optional attribute to the join key used to impute it from other events.
RECOVERABLE_FIELD_KEYS = {"brand": "product_id", "category_code": "category_id"}

# Fields whose value distribution should be stable across consecutive files.
DRIFT_FIELDS = ["event_type", "product_id", "category_code", "brand"]


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """Return each file's distinct rows, with their occurrence count in ``copies``."""
    grouped = raw.groupBy(*FILE_KEY, *EVENT_FIELDS, *task_key(raw))
    return grouped.agg(row_count(raw).alias("copies")).drop(TASK_COLUMN)


def rejected_events(raw: DataFrame) -> DataFrame:
    """Return distinct rejected rows with the first matching ``reason`` and a ``rejected_rows`` count."""
    rejection_reason = F.coalesce(
        *[F.when(~has_value(field), f"missing_{field}") for field in MANDATORY_FIELDS],
        F.when(~matches_month_number(F.col("file_month")), "wrong_month"),
    )
    retained_count = F.isnull(rejection_reason).cast("long")
    return (
        _distinct_rows(raw)
        .withColumn("reason", F.coalesce(rejection_reason, F.lit("duplicate")))
        .withColumn("rejected_rows", F.col("copies") - retained_count)
        .filter(F.col("rejected_rows") > 0)
        .drop("copies")
    )


def loss_report(raw: DataFrame) -> DataFrame:
    """Report the rows and purchase revenue dropped or retained by the cleaning rules, per file."""
    has_required_fields = is_complete()
    is_valid = has_required_fields & matches_month_number(F.col("file_month"))

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(F.when(condition & has_value("price"), revenue()).otherwise(0.0))

    return (
        _distinct_rows(raw)
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("copies").alias("input_rows"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
            F.count_if(~has_required_fields).alias("incomplete_rows"),
            F.count_if(has_required_fields & ~is_valid).alias("wrong_month_rows"),
            F.count_if(is_valid).alias("kept_rows"),
            F.count_if(is_valid & (F.year(utc_date()) != F.col("file_year"))).alias(
                "other_year_rows"
            ),
            sum_revenue_if(is_valid).alias("kept_revenue"),
            sum_revenue_if(~is_valid).alias("lost_revenue"),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile null count, exact cardinality, max string length and schema violations per file and field.

    The fields are unpivoted and counted per value, so all nine are profiled in one scan.
    """
    string_casts = {
        "event_time": F.unix_micros("event_time").cast("string"),
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        "price": F.when(has_value("price"), F.col("price") + 0.0).cast("string"),
    }
    column_name = F.col("column_name")
    is_string = column_name.isin(
        [field.name for field in EVENT_SCHEMA if field.dataType == StringType()]
    )
    is_required = column_name.isin(
        [field.name for field in EVENT_SCHEMA if not field.nullable]
    )
    return (
        raw.withColumns(string_casts)
        .unpivot(FILE_KEY, EVENT_FIELDS, "column_name", "value")
        .groupBy(*FILE_KEY, "column_name", "value")
        .count()
        .groupBy(*FILE_KEY, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_string, F.length("value"))).alias("max_length"),
        )
        .withColumn("breaks_schema", is_required & (F.col("null_count") > 0))
    )


def file_drift(raw: DataFrame) -> DataFrame:
    """Measure month-over-month distribution drift per file for each of ``DRIFT_FIELDS``.

    ``drift`` is the total variation distance: 0 for identical distributions and 1 for disjoint
    ones. Null counts as a value, so a field that is no longer populated shows up as drift.
    """
    group_cols = ["month_start", "column_name"]
    counts = (
        raw.withColumn("month_start", F.make_date(*FILE_KEY, F.lit(1)))
        .unpivot("month_start", DRIFT_FIELDS, "column_name", "value")
        .groupBy(*group_cols, "value")
        .count()
    )
    paired_counts = materialize(
        with_previous_month(counts, ["column_name", "value"]).drop("value")
    )
    periods = ["current", "previous"]
    totals = paired_counts.groupBy(group_cols).agg(
        *[F.sum(f"{p}.count").alias(f"{p}_rows") for p in periods]
    )
    current_share, previous_share = (
        F.zeroifnull(f"{p}.count") / F.col(f"{p}_rows") for p in periods
    )
    return (
        lookup_join(paired_counts, totals.dropna(), group_cols, "inner")
        .groupBy(group_cols)
        .agg(
            (F.sum(F.abs(current_share - previous_share)) / 2).alias("drift"),
            F.count_if(F.isnull("previous")).alias("new_values"),
            F.count_if(F.isnull("current")).alias("gone_values"),
        )
    )


def fill_attributes(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Impute missing brands and category paths in ``df`` from events with the same id in ``raw``.

    The most frequent value is used, with ties broken by the smallest value.
    """
    for attribute, join_key in RECOVERABLE_FIELD_KEYS.items():
        df = lookup_join(
            df, most_frequent_per_key(raw, [join_key], attribute, "usual"), [join_key]
        )
        df = df.withColumn(attribute, F.coalesce(attribute, "usual")).drop("usual")
    return df


def recover_attributes(raw: DataFrame) -> DataFrame:
    """Impute and return rows missing a brand or category path; flag ``recovered`` if both are now set."""
    is_incomplete = F.isnull("brand") | F.isnull("category_code")
    imputed = fill_attributes(raw.filter(is_incomplete), raw)
    return imputed.select(*FILE_KEY, *EVENT_FIELDS, (~is_incomplete).alias("recovered"))
