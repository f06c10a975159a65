"""Test that repartitioning by day shuffles full rows once, bounds task size and keeps results."""

import re

import pytest
from pyspark.sql import functions as F

from shoptrail.cleaning.quality import rejected_events
from shoptrail.operators.days import WEIGHT_COLUMN, repartition_by_day
from shoptrail.plans import extract, queries
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources import tables
from shoptrail.sources.store import EventStore
from tests.support import (
    make_df,
    parquet_files,
    explain_plan,
    raw_event,
    session_with,
    collect_sorted,
)

DAY = 86400

TASKS_OF_100_ROWS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "25k",
    "spark.shoptrail.hotKeyRows": "5",
}


@pytest.fixture
def store(spark, tmp_path) -> EventStore:
    return EventStore(session_with(spark, TASKS_OF_100_ROWS), str(tmp_path / "store"))


def edge_case_rows(price: float) -> list[dict]:
    """Build synthetic rows with nulls, blanks, unusual prices, duplicates and a high-volume day."""
    rows = [raw_event(**{field: None}) for field in EVENT_FIELDS]
    rows += [raw_event(1, price=value) for value in (-0.0, 0.0, float("nan"), price)]
    rows += [raw_event(2, price=-0.0), raw_event(3, "", brand="", user_session="")]
    rows += [raw_event(4, category_code=f"a.b.c.d.{suffix}") for suffix in "xy"]
    rows += [raw_event(5), raw_event(5, file_year=2018), raw_event(5, file_month=11)]
    hot_day = [
        raw_event(n, price=price, user_session=f"s{n % 200}") for n in range(400)
    ]
    return (
        rows * 2
        + hot_day
        + hot_day[::7]
        + [raw_event(DAY)] * 300
        + [raw_event(None)] * 300
    )


def as_text(df) -> list[str]:
    """Return sorted row reprs, so that -0.0 differs from 0.0 and NaN equals NaN."""
    return sorted(map(repr, collect_sorted(df)))


def shuffle_partitionings(df) -> list[str]:
    return re.findall(r"\) Exchange\n.*\nArguments: (.*)", explain_plan(df))


def test_store_and_quarantine_deduplicate_without_extra_shuffles(
    spark, awkward_dir, monkeypatch
):
    session, shuffles = spark.newSession(), []

    def record_shuffles(transform):
        def wrapper(raw_df):
            if raw_df.sparkSession is session:
                shuffles.extend(shuffle_partitionings(transform(raw_df)))
            return transform(raw_df)

        return wrapper

    for name in ("cleaned_files", "rejected_events"):
        monkeypatch.setattr(extract, name, record_shuffles(getattr(extract, name)))
    queries.replace_corrected_file(session, awkward_dir)
    assert shuffles and not any("event_time" in keys for keys in shuffles)


def test_backfill_filters_invalid_rows_before_single_shuffle(store, awkward_dir):
    class RecordingStore(EventStore):
        def _write(self, events, mode):
            written_dfs.append(events)

    written_dfs = []
    raw_df = tables.raw_events(store.spark, awkward_dir)
    extract.backfill(raw_df, RecordingStore(store.spark, store.path))
    (events_df,) = written_dfs
    assert len(shuffle_partitionings(events_df)) == 1
    assert re.search(r"PushedFilters: .*IsNotNull\(brand\)", explain_plan(events_df))


def test_backfill_is_idempotent_and_matches_cleaning_rules_on_edge_cases(store):
    raw_df = make_df(store.spark, edge_case_rows(1.0), "raw_events")
    for _ in range(2):
        extract.backfill(raw_df, store)
        assert as_text(store.read_with_loads()) == as_text(
            extract.cleaned_files(raw_df)
        )


def test_store_and_quarantine_match_cleaning_rules_on_edge_cases(store, tmp_path):
    spark = store.spark
    rejects_path = str(tmp_path / "rejects")
    original_df, corrected_df = (
        make_df(spark, edge_case_rows(price), "raw_events") for price in (1.0, 2.0)
    )

    def assert_outputs_match(raw_df):
        assert as_text(store.read_with_loads()) == as_text(
            extract.cleaned_files(raw_df)
        )
        assert as_text(extract.read_quarantine(spark, rejects_path)) == as_text(
            rejected_events(raw_df)
        )

    for _ in range(2):
        extract.backfill_with_quarantine(original_df, store, rejects_path)
        assert_outputs_match(original_df)
    extract.replace_files(
        corrected_df, extract.collect_file_keys(corrected_df), store, rejects_path
    )
    assert_outputs_match(corrected_df)


def test_empty_replacement_keeps_only_rows_from_other_files(store, tmp_path):
    spark = store.spark
    rejects_path = str(tmp_path / "rejects")
    original_df = make_df(
        spark, [raw_event(), raw_event(), raw_event(file_year=2018)], "raw_events"
    )
    extract.backfill_with_quarantine(original_df, store, rejects_path)
    extract.replace_files(
        make_df(spark, [], "raw_events"), [(2019, 12)], store, rejects_path
    )
    assert collect_sorted(store.read_with_loads(), "load_id") == [("file-2018-12",)]
    assert extract.read_quarantine(spark, rejects_path).isEmpty()


def test_replace_files_scales_output_file_count_with_daily_volume(store, tmp_path):
    spark = store.spark
    rejects_path = str(tmp_path / "rejects")
    extract.backfill(make_df(spark, [raw_event()], "raw_events"), store)
    rows = [raw_event(DAY * (n < 50), user_session=f"s{n}") for n in range(450)]
    extract.replace_files(
        make_df(spark, rows, "raw_events"), [(2019, 12)], store, rejects_path
    )
    partition_dirs = sorted(
        path.parent.name for path in parquet_files(tmp_path / "store")
    )
    assert partition_dirs == ["day=2"] * 4 + ["day=3"]


def test_hot_days_hot_sessions_and_duplicates_do_not_skew_partitions(spark):
    hot_day = [raw_event(0, user_session=f"s{n}") for n in range(2000)]
    hot_session = [raw_event(DAY + second) for second in range(2000)]
    duplicates = [raw_event(2 * DAY)] * 2000
    session = session_with(spark, TASKS_OF_100_ROWS)
    raw_df = make_df(session, hot_day + hot_session + duplicates, "raw_events")
    stats_df = (
        repartition_by_day(raw_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum(WEIGHT_COLUMN))
    )
    _, row_counts, weights = zip(*collect_sorted(stats_df))
    assert max(row_counts) < 150
    assert sum(weights) == 6000
