"""Test the scans, shuffle counts and broadcasts in physical plans."""

import re

import pytest

from shoptrail.catalog import all_queries
from shoptrail.months import Month
from shoptrail.sources.store import EventStore
from shoptrail.sources.tables import cleaned_events
from shoptrail.star import views
from tests.support import event, make_df, explain_plan

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("dim_date", ["event_time"], 1),
        ("category_event_pivot", ["event_type", "category_id"], 1),
        ("product_funnel_top", ["event_type", "product_id"], 1),
        (
            "approx_daily_reach",
            ["event_time", "product_id", "user_id", "user_session"],
            1,
        ),
        ("sessionize_by_gap", ["event_time", "user_id", "user_session"], 4),
        ("product_price_history", ["event_time", "product_id", "price"], 1),
        (
            "ordered_funnel",
            ["event_time", "event_type", "product_id", "user_session"],
            2,
        ),
        (
            "top_session_paths",
            ["event_time", "event_type", "user_session", "category_level_1"],
            2,
        ),
    ],
)
def test_single_scan_with_column_pruning_and_expected_shuffles(
    spark, shop_dir, name, columns, shuffles
):
    plan = explain_plan(QUERIES[name](spark, shop_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns
    assert len(re.findall(r"\) Exchange", plan)) == shuffles


def test_large_dimensions_are_salted_and_not_broadcast(cluster_like, shop_dir):
    plan = explain_plan(QUERIES["events_star_view"](cluster_like, shop_dir))
    assert "Broadcast" not in plan
    assert "_salt" in plan


@pytest.mark.parametrize("view", [views.star_view, views.hourly_brand_funnel])
def test_star_views_scan_events_twice(cluster_like, awkward_dir, view):
    events = cleaned_events(cluster_like, awkward_dir)
    rows_read = cluster_like.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    view(events.mapInArrow(count_rows, events.schema)).write.format("noop").mode(
        "append"
    ).save()
    assert rows_read.value == 2 * events.count()


def test_funnel_aggregates_before_join(cluster_like, shop_dir):
    plan_tree = explain_plan(
        QUERIES["hourly_brand_funnel"](cluster_like, shop_dir)
    ).partition("\n\n")[0]
    assert re.search("Join.*HashAggregate.*Scan parquet", plan_tree, re.DOTALL)


def test_purchase_filter_is_pushed_down(spark, shop_dir):
    plan = explain_plan(QUERIES["top_products_per_category"](spark, shop_dir))
    assert "EqualTo(event_type,purchase)" in plan
    assert "WindowGroupLimit" in plan


def test_read_month_prunes_other_partitions(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.append(make_df(spark, [event(0), event(-10 * 86400)]), "load")
    (file,) = store.read_month(Month(2019, 12)).inputFiles()
    assert "/year=2019/month=12/" in file
