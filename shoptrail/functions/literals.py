"""Helpers for embedding array and table literals in a query plan."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON. ``lit`` would make several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: list[tuple], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python workers."""
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    records = array_literal(
        [dict(zip(column_types, row)) for row in rows], f"struct<{fields}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
