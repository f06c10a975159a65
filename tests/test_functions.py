"""Test rounding, date arithmetic and settings against hand-calculated values."""

from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import dates, numbers
from shoptrail.months import Month
from shoptrail.operators.checkpoints import new_scratch_path, get_checkpoint_dir
from shoptrail.settings import broadcast_threshold_bytes
from tests.support import at, make_df, session_with, collect_sorted


def test_months_roll_over_at_year_boundary():
    assert Month(2019, 12).following() == Month.parse("2020-01")
    assert Month(2020, 1).preceding() == Month(2019, 12)
    assert Month(2020, 9).file_name == "2020-Sep.csv"
    with pytest.raises(ValueError):
        Month(2020, 13)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_percentage_rounds_half_up(spark, ansi):
    cases = [(0, 5, 0.0), (1, 0, None), (1, 32, 3.13), (2, 3, 66.67)]
    cases += [(3, 2, 150.0), (23, 160, 14.38)]
    session = session_with(spark, {"spark.sql.ansi.enabled": ansi})
    counts = make_df(session, cases, "part bigint, whole bigint")
    assert (
        collect_sorted(
            counts.select("*", numbers.percentage(counts.part, counts.whole))
        )
        == cases
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    cases = [(-0.015, -2), (0.004, 0), (1.005, 101), (2.675, 268), (19.99, 1999)]
    prices = make_df(spark, cases, "price double")
    assert (
        collect_sorted(prices.select("price", numbers.to_cents(prices.price))) == cases
    )


def test_magnitude_bucket_is_non_decreasing(spark):
    values = [
        float("-inf"),
        -1e300,
        -5.0,
        -0.001,
        -0.0,
        0.0,
        1e-300,
        0.5,
        1.0,
        1e18,
        float("inf"),
    ]
    df = make_df(spark, list(enumerate(values)), "n int, v double")
    buckets = [
        bucket
        for _, bucket in collect_sorted(df.select("n", numbers.magnitude_bucket(df.v)))
    ]
    assert buckets == sorted(buckets)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "Pacific/Pago_Pago"])
def test_utc_date_and_hour_ignore_session_time_zone(spark, zone):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
        datetime(2020, 3, 1, tzinfo=UTC),
    ]
    session = session_with(spark, {"spark.sql.session.timeZone": zone})
    df = make_df(session, [(ts,) for ts in timestamps], "event_time timestamp")
    date_parts = df.select(
        dates.utc_date(), dates.utc_hour(), dates.day_name(dates.utc_date())
    )
    assert collect_sorted(date_parts) == [
        (date(1969, 12, 31), 23, "Wednesday"),
        (date(2020, 3, 1), 0, "Sunday"),
    ]


def test_elapsed_seconds_are_floored(spark):
    end_times = make_df(spark, [(at(-0.5),), (at(0.9),), (at(1.5),)], "t timestamp")
    elapsed = dates.whole_seconds_between(F.lit(at(0)), "t")
    assert collect_sorted(end_times.select(elapsed)) == [(-1,), (0,), (1,)]


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("100b", 100), ("10MB", 10 << 20)]
)
def test_broadcast_threshold_is_parsed_to_bytes(spark, text, size):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": text})
    assert broadcast_threshold_bytes(session) == size


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
