"""Helpers for building small DataFrames and comparing results."""

import io
import math
from collections.abc import Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.tables import SCHEMAS, table_path

START = datetime(2019, 12, 2, 10, tzinfo=UTC)

# Lower the thresholds so a few hundred rows exercise the code paths meant for a large cluster.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.shoptrail.hotKeyRows": "5",
    "spark.shoptrail.timeBlockSeconds": "70",
    "spark.shoptrail.largeGroupItems": "4",
}

# Spark config for running queries on each data directory fixture. The edge-case dataset also
# uses a time zone with daylight saving and a half-hour offset.
DATA_SETTINGS = {
    "shop_dir": {},
    "awkward_dir": {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "empty_dir": {},
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def raw_event(
    time: datetime | float | None = 0, event_type: str | None = "view", **fields
) -> dict:
    """Build a raw event in its month's source file. Numeric ``time`` is seconds after ``START``."""
    event_time = at(time) if isinstance(time, int | float) else time
    file_time = event_time or START
    return {
        "event_time": event_time,
        "event_type": event_type,
        "product_id": "p",
        "category_id": "c",
        "category_code": "home.lamps",
        "brand": "b",
        "price": 10.0,
        "user_id": "u",
        "user_session": "s",
        "file_year": file_time.year,
        "file_month": file_time.month,
        "received_at": file_time,
        **fields,
    }


def event(
    time: datetime | float = 0, event_type: str | None = "view", **fields
) -> dict:
    """Build a stored event: ``raw_event`` plus category levels and date partition columns."""
    raw = raw_event(time, event_type, **fields)
    levels = (raw["category_code"].split(".") + [None] * 3)[:4]
    event_time = raw["event_time"]
    return {
        **{f"category_level_{depth}": level for depth, level in enumerate(levels, 1)},
        "year": event_time.year,
        "month": event_time.month,
        "day": event_time.day,
        **raw,
    }


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: list, schema: str = "cleaned_events"
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Round floats and compare them last, so floating-point error does not change the order."""
    exact = [
        (value is not None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return exact, [round(value, 5) for value in floats]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert rows are equal as multisets, with a tolerance for float summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert both tables have the same column names, types and order, and the same rows."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert get_dtypes(actual) == get_dtypes(expected)
    assert_same_rows(collect_sorted(actual), collect_sorted(expected))


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def session_with(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with its own config on the same SparkContext."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def parquet_files(directory: Path) -> set[Path]:
    """Return relative Parquet file paths, excluding the hidden paths that readers ignore."""
    relative_paths = (
        path.relative_to(directory) for path in directory.rglob("*.parquet")
    )
    return {
        path
        for path in relative_paths
        if not any(part[0] in "_." for part in path.parts)
    }
