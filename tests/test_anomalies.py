"""Test that each anomaly report detects an injected defect without flagging similar valid data."""

from shoptrail.cleaning import anomalies, quality
from tests.support import at, event, make_df, raw_event, collect_sorted

DAY = 86400


def test_daily_volume_alerts_classify_each_anomaly_type(spark):
    volumes = [4, 4, 1, 0, 9, 4]
    rows = [
        event(day * DAY + n) for day, count in enumerate(volumes) for n in range(count)
    ]
    alerts_df = anomalies.daily_volume_alerts(make_df(spark, rows + rows[:4]))
    statuses = [status for _, status in collect_sorted(alerts_df, "date_id", "status")]
    assert len(statuses) == 31
    assert statuses[1:7] == ["doubled", "normal", "thin", "missing", "surge", "normal"]


def test_months_with_only_clock_skewed_events_raise_no_alerts(spark):
    rows = [
        event(day * DAY + n) for day in range(-1, 30) for n in range(20) if day != 5
    ]
    misdated_rows = [event(366 * DAY)] * 2 + [event(370 * DAY + n) for n in range(3)]
    alerts_df = anomalies.daily_volume_alerts(make_df(spark, rows + misdated_rows))
    counts_df = (
        alerts_df.selectExpr("year(date_id) AS year", "status")
        .groupBy("year", "status")
        .count()
    )
    assert collect_sorted(counts_df) == [
        (2019, "missing", 1),
        (2019, "normal", 30),
        (2020, "stray", 31),
    ]


def test_price_outliers_flag_missing_decimal_points_but_not_discounts(spark):
    rows = [event(price=price) for price in (12.5, 12.5, 6.0, 0.0)]
    rows += [event(0, "purchase", price=1250.0), event(product_id="q", price=-1.0)]
    assert collect_sorted(anomalies.price_outliers(make_df(spark, rows))) == [
        ("p", 0.0, 12.5, 1, 0, 0.0),
        ("p", 1250.0, 12.5, 1, 1, 1250.0),
        ("q", -1.0, None, 1, 0, 0.0),
    ]


def test_brand_spellings_normalize_case_whitespace_and_unicode_but_keep_accents(spark):
    brands = ["café", "café", "cafe\u0301", " CAFÉ", "cafe"]
    spellings_df = anomalies.brand_spellings(
        make_df(spark, [event(brand=name) for name in brands])
    )
    assert collect_sorted(spellings_df, "brand", "usual_spelling") == [
        (name, "café") for name in sorted(brands[1:4])
    ]


def test_category_change_is_not_flagged_as_miscategorized(spark):
    rows = [
        event(n * DAY, category_id=category) for n, category in enumerate("aaxaabbaac")
    ]
    assert collect_sorted(
        anomalies.find_miscategorized_events(make_df(spark, rows))
    ) == [("p", at(2 * DAY), "x", "a")]


def test_file_drift_detects_null_rate_increase_but_ignores_file_size(spark):
    rows = [raw_event(file_month=11), raw_event(), *[raw_event(brand=None)] * 3]
    drift_df = quality.file_drift(
        make_df(spark, rows + [raw_event(file_month=9)], "raw_events")
    )
    assert [row[1:] for row in collect_sorted(drift_df)] == [
        ("brand", 0.75, 1, 0),
        *[
            (field, 0.0, 0, 0)
            for field in ("category_code", "event_type", "product_id")
        ],
    ]
