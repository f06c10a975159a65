"""Tests for the warehouse load, the monthly pipeline and the incremental tables."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.months import Month
from shoptrail.plans.incremental import AllTimeFunnel, ProductDimension
from shoptrail.plans.reconcile import COUNT_COLUMNS, compare_tables
from shoptrail.sources.database import (
    PASSWORD_ENV_VAR,
    configured_database,
    embedded_database,
)
from tests.support import event, make_df, session_with, collect_sorted

NOVEMBER = Month(2019, 11)
DECEMBER = Month(2019, 12)
JANUARY, FEBRUARY = Month(2020, 1), Month(2020, 2)


def test_publish_reloads_table_after_duplicate_write(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if table.startswith("unlucky"):
            original_jdbc(writer, url, table, "append", properties)
            monkeypatch.undo()

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    with embedded_database(spark) as database:
        assert database.publish({"unlucky": spark.range(3)}, DECEMBER) == {"unlucky": 3}
        assert collect_sorted(database.read("unlucky")) == [(0,), (1,), (2,)]


def test_jdbc_url_and_credentials_come_from_conf_and_environment(spark, monkeypatch):
    assert configured_database(spark) is None
    # The JDBC URL and credentials are dummy values.
    conf = {
        "spark.shoptrail.jdbc.url": "jdbc:example:shop",
        "spark.shoptrail.jdbc.user": "etl",
    }
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-password")
    database = configured_database(session_with(spark, conf))
    assert database.url == "jdbc:example:shop"
    assert (database.options["user"], database.options["password"]) == (
        "etl",
        "not-a-password",
    )


def test_repeated_product_upsert_preserves_keys_brands_and_prices(spark, tmp_path):
    def make_product_events(**prices: float):
        return make_df(
            spark,
            [
                event(product_id=product_id, price=price)
                for product_id, price in prices.items()
            ],
        )

    dimension = ProductDimension(spark, str(tmp_path))
    dimension.upsert(
        make_product_events(kept=1.0, unchanged=2.0, updated=3.0), NOVEMBER
    )
    december_df = make_product_events(unchanged=2.0, updated=4.0, inserted=5.0)
    dimension.upsert(december_df, DECEMBER)
    rows_before_rerun = collect_sorted(dimension.read())
    assert [(row[0], row[3]) for row in rows_before_rerun] == [
        (row[4], row[3]) for row in rows_before_rerun
    ]
    assert [row[3] for row in rows_before_rerun] == [5.0, 1.0, 2.0, 4.0]
    dimension.upsert(december_df, DECEMBER)
    assert [row[:4] for row in collect_sorted(dimension.read())] == [
        row[:4] for row in rows_before_rerun
    ]


def test_all_time_funnel_skips_already_processed_months(spark, tmp_path):
    events_df = make_df(spark, [event(0, "view"), event(0, "purchase")])
    months = [NOVEMBER, DECEMBER, NOVEMBER, JANUARY]
    added = [
        AllTimeFunnel(spark, str(tmp_path)).add(events_df, month) for month in months
    ]
    assert added == [True, True, False, True]
    assert collect_sorted(AllTimeFunnel(spark, str(tmp_path)).read()) == [
        ("p", 3, 0, 3, 6, 100.0, 30.0, 3)
    ]


def test_reconciliation_matches_rows_one_to_one_within_half_cent_tolerance(spark):
    schema = "product_id string, total_revenue double"
    published_df = make_df(
        spark, [("near", 1.004), ("near", 0.996), ("far", 1.006)], schema
    )
    comparison_df = compare_tables(
        published_df, make_df(spark, [("near", 1.0), ("far", 1.0)], schema)
    )
    assert collect_sorted(comparison_df.groupBy("product_id").sum(*COUNT_COLUMNS)) == [
        ("far", 1, 1, 1, 1),
        ("near", 2, 1, 0, 1),
    ]
