"""Test reports on small inputs with hand-calculated expected results."""

from datetime import date

from shoptrail.reports import customers, products, queries, sales, traffic
from shoptrail.star import audits, dimensions
from tests.support import assert_same_rows, event, make_df, collect_sorted

DAY = 86400


def test_revenue_bridge_effects_sum_to_revenue_change(spark):
    def make_purchases(
        offset_seconds: int, **prices_by_product: list[float]
    ) -> list[dict]:
        return [
            event(offset_seconds, "purchase", product_id=product, price=price)
            for product, prices in prices_by_product.items()
            for price in prices
        ]

    rows = make_purchases(-5 * DAY, stays=[9.0, 11.0], goes=[7.0]) + make_purchases(
        0, stays=[12.0] * 3, comes=[4.0]
    )
    assert collect_sorted(sales.revenue_bridge(make_df(spark, rows))) == [
        (date(2019, 12, 1), "home", 27.0, 6.0, 10.0, 4.0, -7.0, 40.0)
    ]


def test_weekly_growth_counts_new_retained_returned_and_lapsed_users(spark):
    weeks = {"steady": [0, 0, 1, 2], "back": [0, 2, 4], "": [1]}
    rows = [
        event(week * 7 * DAY, None, user_id=user)
        for user in weeks
        for week in weeks[user]
    ]
    assert [
        row[1:]
        for row in collect_sorted(customers.weekly_user_growth(make_df(spark, rows)))
    ] == [
        (2, 2, 0, 0, 0),
        (2, 1, 1, 0, 1),
        (2, 0, 1, 1, 1),
        (0, 0, 0, 0, 2),
        (1, 0, 0, 1, 0),
    ]


def test_stalled_flag_requires_statistically_significant_sales_gap(spark):
    def make_history(
        product: str, purchases: int, views_before_gap: int, views_in_gap: int
    ) -> list[dict]:
        steps = [(0, "purchase")] * purchases + [(5, "view")] * views_before_gap
        return [
            event(*step, product_id=product)
            for step in steps + [(DAY, "view")] * views_in_gap
        ]

    rows = make_history("sold out", 8, 12, 20) + make_history("sold once", 1, 1, 18)
    rows += make_history("selling", 1, 3, 0) + [
        event(366 * DAY, "purchase", product_id="sold out")
    ]
    stalled = products.stalled_products(
        make_df(spark, rows + [event()]), date(2019, 12, 31)
    )
    assert_same_rows(
        collect_sorted(stalled, "product_id", "chance", "is_stalled"),
        [("sold once", 0.1, False), ("sold out", 1 / 256, True)],
    )


def test_stalled_products_has_low_false_positive_rate(spark):
    events = spark.range(300_000).selectExpr(
        "string(id % 3000) AS product_id",
        "timestamp_seconds(id div 3000 * 86400) AS event_time",
        "if(pmod(xxhash64(id), 100) < 8, 'purchase', 'view') AS event_type",
    )
    assert (
        products.stalled_products(events, date(2020, 1, 1)).filter("is_stalled").count()
        < 30
    )


def test_reports_do_not_overflow_on_id_in_price_column(spark):
    # Synthetic row whose price is a 19-digit category ID.
    corrupt_price = 2053013555631882655.0
    events = make_df(
        spark, [event(0, "purchase", price=price) for price in (corrupt_price, 0.0)]
    )
    assert collect_sorted(dimensions.dim_product(events), "price") == [
        (corrupt_price / 2,)
    ]
    for report in (
        sales.top_products_per_category,
        sales.revenue_pareto,
        traffic.monthly_kpis,
    ):
        assert_same_rows(collect_sorted(report(events), "revenue"), [(corrupt_price,)])


def test_audit_detects_duplicate_event_id(spark):
    facts = make_df(spark, [(1,), (2,), (2,)], "event_id long")
    assert collect_sorted(audits.event_id_audit(facts)) == [(3, 2, False)]


def test_brand_reach_rollup_reads_materialized_summaries(spark, awkward_dir):
    input_files = queries.approx_brand_reach_rollup(spark, awkward_dir).inputFiles()
    assert input_files and all("/brand-audiences-" in file for file in input_files)
