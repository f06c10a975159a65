"""Reconcile published warehouse tables against tables recomputed from the event store."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from shoptrail.functions.literals import literal_table
from shoptrail.months import Month
from shoptrail.plans.load import warehouse_tables
from shoptrail.sources.store import EventStore
from shoptrail.sources.warehouse import Warehouse

# Floating-point sums, treated as equal if they differ by less than half a cent.
APPROXIMATE_COLUMNS = ["total_revenue", "predicted_revenue"]
TOLERANCE = 0.005

COUNT_COLUMNS = ["published_rows", "expected_rows", "missing_rows", "surplus_rows"]


def reconcile(
    store: EventStore, warehouse: Warehouse, month: Month, report_path: str
) -> DataFrame:
    """Count each table's unmatched rows and write them to the new folder ``<report_path>/<table>``.

    Identical rows are written once, with their ``difference`` ('missing' or 'surplus') and count
    in ``rows``. A changed row appears as both. The warehouse and store are not modified.
    """
    summary = []
    for table_name, expected in warehouse_tables(
        store.read_month(month), month
    ).items():
        observation = Observation()
        comparison = compare_tables(warehouse.read(table_name), expected)
        unmatched_count = F.col("missing_rows") + F.col("surplus_rows")
        difference_type = F.when(F.col("missing_rows") > 0, "missing").otherwise(
            "surplus"
        )
        (
            comparison.observe(
                observation, *[F.sum(column).alias(column) for column in COUNT_COLUMNS]
            )
            .filter(unmatched_count > 0)
            .withColumns({"difference": difference_type, "rows": unmatched_count})
            .drop(*COUNT_COLUMNS)
            .write.parquet(f"{report_path}/{table_name}")
        )
        summary.append(
            (table_name, *[observation.get[column] or 0 for column in COUNT_COLUMNS])
        )
    return literal_table(
        store.spark,
        summary,
        table_name="string",
        **dict.fromkeys(COUNT_COLUMNS, "long"),
    )


def compare_tables(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Return distinct rows with ``COUNT_COLUMNS``, ignoring surrogate keys as they vary by load."""
    columns = [name for name in expected.columns if name != "event_id"]
    is_expected = F.col("is_expected")
    combined = published.select(*columns, F.lit(False).alias("is_expected")).union(
        expected.select(*columns, F.lit(True))
    )
    # In tables with an approximate column, the other columns uniquely identify each expected row.
    for name in set(columns) & set(APPROXIMATE_COLUMNS):
        key_window = Window.partitionBy(*[other for other in columns if other != name])
        expected_value = F.max(F.when(is_expected, F.col(name))).over(key_window)
        within_tolerance = F.abs(F.col(name) - expected_value) < TOLERANCE
        combined = combined.withColumn(
            name, F.when(within_tolerance, expected_value).otherwise(F.col(name))
        )

    n_published = F.count_if(~is_expected)
    n_expected = F.count_if(is_expected)
    counts = [
        n_published,
        n_expected,
        F.greatest(n_expected - n_published, F.lit(0)),
        F.greatest(n_published - n_expected, F.lit(0)),
    ]
    return combined.groupBy(columns).agg(
        *[count.alias(name) for name, count in zip(COUNT_COLUMNS, counts)]
    )
