"""Tests for event store loading and maintenance: failures must not lose or duplicate rows."""

import shutil
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoptrail.months import Month
from shoptrail.operators.bloom import probably_among
from shoptrail.plans import extract, queries, retention, upkeep
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources import csv_files, files, tables
from shoptrail.sources.store import EventStore
from shoptrail.streaming.ingest import StoreFeed
from tests.support import (
    event,
    make_df,
    parquet_files,
    raw_event,
    session_with,
    collect_sorted,
)

JANUARY = Month(2020, 1)
DAY = 86400


@pytest.fixture
def store(spark, tmp_path) -> EventStore:
    return EventStore(spark, str(tmp_path / "store"), drop_folder=shutil.rmtree)


def utc_datetime(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=UTC)


def test_extract_cleans_csv_and_partitions_by_date(spark, store, tmp_path):
    # Synthetic export with one example of each data quality issue.
    lines = [
        csv_files.HEADER,
        "2020-01-01 00:00:00 UTC,view,copied,10,a.b,x,1.5,u,s",
        '"2020-01-01 00:00:00","view","copied","10","a.b","x","1.50","u","s"',
        '2020-01-02 07:00:00,,untyped,10,a.b.c.d.e,"x, y",2,u,s,surplus',
        "2021-01-03 13:00:00 UTC,cart,wrong year,11,a.,x,3.5,u,s",
        "2020-02-03 13:00:00 UTC,cart,wrong month,11,a,x,3.5,u,s",
        "2020-01-04 23:00:00 UTC,cart,no brand,12,q,,3.5,u,s",
        "2020-01-04 23:00:00 UTC,cart,no price,12,q,x,NaN,u,s",
        "soon,view,no time,12,q,z,1,u,s",
    ]
    (tmp_path / "2020-Jan.csv").write_text("\r\n".join(lines))
    extract.extract_month(str(tmp_path), store, JANUARY)
    assert [row[1:3] + row[4:6] + row[8:] for row in collect_sorted(store.read())] == [
        ("view", "copied", "x", 1.5, "a", "b", None, None, 2020, 1, 1),
        (None, "untyped", "x, y", 2.0, "a", "b", "c", "d", 2020, 1, 2),
        ("cart", "wrong year", "x", 3.5, "a", "", None, None, 2021, 1, 3),
    ]
    assert sorted(str(path.parent) for path in parquet_files(tmp_path / "store")) == [
        "year=2020/month=1/day=1",
        "year=2020/month=1/day=2",
        "year=2021/month=1/day=3",
    ]
    assert collect_sorted(store.read_month(JANUARY)) == collect_sorted(store.read())[:2]
    assert store.read_month(Month(2020, 2)).isEmpty()


def test_csv_parsing_keeps_first_nine_fields_of_oversized_line(spark, store, tmp_path):
    # Simulate an export with missing line terminators.
    valid_line = '2020-01-01 00:00:00 UTC,view,p,c,a.b,"x, ""y"",",1.5,u,"s,"'
    oversized_line = valid_line + ",surplus" * 100_000
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "2020-Jan.csv").write_text(
        f"{csv_files.HEADER}\n{oversized_line}\n"
    )
    expected = (
        utc_datetime(2020, 1, 1),
        "view",
        "p",
        "c",
        "a.b",
        'x, "y",',
        1.5,
        "u",
        "s,",
    )

    parsed_df = csv_files.parse_lines(
        make_df(spark, [(valid_line,), (oversized_line,)], "line string")
    )
    assert collect_sorted(parsed_df) == [(*expected, False), (*expected, True)]
    exports_dir = str(tmp_path / "exports")
    assert collect_sorted(csv_files.read_month_file(spark, exports_dir, JANUARY)) == [
        expected
    ]
    assert collect_sorted(
        csv_files.read_all_files(spark, exports_dir), *EVENT_FIELDS
    ) == [expected]
    StoreFeed(spark, store.path).start(
        csv_files.stream_lines(spark, exports_dir)
    ).awaitTermination()
    assert collect_sorted(store.read(), "brand", "user_session") == [('x, "y",', "s,")]


def test_missing_month_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="2020-Jan.csv"):
        csv_files.read_month_file(spark, str(tmp_path), JANUARY)


def test_extract_is_idempotent_and_preserves_rows_from_other_files(spark, store):
    rows = [
        raw_event(
            utc_datetime(year, 1, 5),
            file_year=file_year,
            category_code=f"a.b.c.d.{suffix}",
        )
        for year in (2020, 2021)
        for file_year in (2020, 2021)
        for suffix in "xy"
    ]
    raw_df = make_df(spark, rows * 2, "raw_events")
    for file_year in (2020, 2021, 2020):
        extract.extract_file(
            raw_df.where(raw_df.file_year == file_year), store, Month(file_year, 1)
        )
    extract.backfill(raw_df, store)
    assert collect_sorted(store.read(), "year") == [(2020,)] * 4 + [(2021,)] * 4


def test_append_completes_partial_load(spark, store):
    rows = [event(0), event(0), event(0, None), event(DAY)]
    store.append(make_df(spark, rows[1:3]), "load")
    store.append(make_df(spark, rows), "load")
    assert collect_sorted(store.read()) == collect_sorted(make_df(spark, rows))


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = session_with(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    )
    rows = [event(second, user_id=f"u{second}") for second in range(5000)]
    EventStore(session, str(tmp_path)).append(
        make_df(session, rows).repartition(8), "load"
    )
    assert len(parquet_files(tmp_path)) > 1


def test_rejected_and_stored_row_counts_sum_to_input_count(
    spark, store, awkward_dir, tmp_path
):
    raw_df = tables.raw_events(spark, awkward_dir)
    extract.backfill(raw_df, store)
    extract.quarantine(raw_df, str(tmp_path / "rejects"))
    rejected_df = extract.quarantine(
        raw_df.where("file_month = 2"), str(tmp_path / "rejects")
    )
    assert (
        rejected_df.agg(F.sum("rejected_rows")).first()[0] + store.read().count()
        == raw_df.count()
    )


def test_clean_file_clears_quarantined_rows_from_its_previous_version(spark, tmp_path):
    original_rows = [raw_event(brand=None), raw_event(brand=None, file_month=11)]
    extract.quarantine(make_df(spark, original_rows, "raw_events"), str(tmp_path))
    rejected_df = extract.quarantine(
        make_df(spark, [raw_event()], "raw_events"), str(tmp_path)
    )
    assert collect_sorted(rejected_df, "file_month") == [(11,)]


def test_late_event_merge_is_idempotent_and_writes_only_affected_partitions(
    spark, store, tmp_path
):
    store.append(make_df(spark, [event(0, None), event(0, None), event(DAY)]), "load")
    files_before = parquet_files(tmp_path / "store")
    late_rows = [raw_event(0, None), raw_event(0, brand=None)] + [
        raw_event(DAY, price=9.0)
    ] * 2
    for _ in range(2):
        upkeep.merge_late_events(store, make_df(spark, late_rows, "late_events"))
    files_after = parquet_files(tmp_path / "store")
    assert files_before < files_after
    assert [path.parent.name for path in files_after - files_before] == ["day=3"]
    assert collect_sorted(store.read(), "day", "price") == [
        (2, 10.0),
        (2, 10.0),
        (3, 9.0),
        (3, 10.0),
    ]


def test_late_event_merge_prunes_stored_rows_with_bloom_filter(
    cluster_like, tmp_path, monkeypatch
):
    def spy_bloom_filter(*args):
        candidate_counts.append((candidates_df := probably_among(*args)).count())
        return candidates_df

    store = EventStore(cluster_like, str(tmp_path))
    candidate_counts = []
    store.append(
        make_df(cluster_like, [event(second) for second in range(5000)]), "load"
    )
    monkeypatch.setattr(upkeep, "probably_among", spy_bloom_filter)
    late_rows = [
        raw_event(second, price=price)
        for second in range(0, 5000, 100)
        for price in (9, 10)
    ]
    upkeep.merge_late_events(store, make_df(cluster_like, late_rows, "late_events"))
    assert 50 <= candidate_counts[0] < 100 and store.read().count() == 5050


def test_quarantine_replay_stores_recoverable_rows_once(spark, store, tmp_path):
    recoverable_rows = [raw_event(0, brand=None)] + [
        raw_event(1, None, brand=None, category_code=None)
    ] * 2
    unrecoverable_rows = [
        raw_event(2, brand=None, product_id="never branded"),
        raw_event(3, brand=None, file_month=11),
        raw_event(4, brand=None, price=None),
    ]
    raw_df = make_df(
        spark, [raw_event(0), *recoverable_rows, *unrecoverable_rows], "raw_events"
    )
    extract.backfill(raw_df, store)
    rejected_df = extract.quarantine(raw_df, str(tmp_path / "rejects"))
    for _ in range(2):
        upkeep.replay_quarantine(store, rejected_df, raw_df)
    assert collect_sorted(store.read()) == collect_sorted(
        make_df(spark, [event(0), event(1, None)])
    )


def test_deduplication_is_idempotent_and_rewrites_only_partitions_with_duplicates(
    spark, store, tmp_path
):
    # Spark's hash skips nulls, so these distinct rows collide and need a full comparison.
    colliding_rows = [
        event(DAY),
        event(DAY, category_level_2=None, category_level_3="lamps"),
    ]
    store.append(make_df(spark, [event(0), event(1), *colliding_rows]), "first")
    store.append(make_df(spark, [event(0), event(0)]), "second")
    unaffected_files = {
        path
        for path in parquet_files(tmp_path / "store")
        if path.parent.name == "day=3"
    }
    assert upkeep.deduplicate_store(store) == ["2019/12/2"]
    files_after = parquet_files(tmp_path / "store")
    assert unaffected_files < files_after
    assert collect_sorted(store.read()) == collect_sorted(
        make_df(spark, [event(0), event(1), *colliding_rows])
    )
    assert upkeep.deduplicate_store(store) == []
    assert parquet_files(tmp_path / "store") == files_after
    assert not list((tmp_path / "store" / "_rewrites").iterdir())


def test_deduplication_recovers_from_failed_partition_overwrite(spark, store):
    class FailingStore(EventStore):
        def replace_days(self, events):
            super().replace_days(events.limit(1))
            raise OSError("gone")

    rows = [event(second) for second in range(4)]
    store.append(make_df(spark, rows * 2), "doubled")
    with pytest.raises(OSError):
        upkeep.deduplicate_store(FailingStore(spark, store.path))
    store.append(make_df(spark, [event(9)]), "meanwhile")
    upkeep.deduplicate_store(store)
    assert collect_sorted(store.read()) == collect_sorted(
        make_df(spark, rows + [event(9)])
    )


def test_compaction_merges_small_files_and_keeps_loads_idempotent(
    spark, store, tmp_path
):
    store.append(make_df(spark, [event(DAY)]), "whole day")
    for batch_id in range(4):
        store.append(make_df(spark, [event(0)]), f"batch {batch_id}")
    rows_before = collect_sorted(store.read_with_loads())
    assert upkeep.compact(store) == ["2019/12/2"]
    assert upkeep.compact(store) == []
    store.append(make_df(spark, [event(0)]), "batch 3")
    assert len(parquet_files(tmp_path / "store")) == 2
    assert collect_sorted(store.read_with_loads()) == rows_before


def test_compaction_respects_target_file_size_and_recovers_from_failure(
    spark, store, tmp_path
):
    class FailingStore(EventStore):
        def replace_files(self, events):
            super().replace_files(events.limit(1))
            raise OSError("gone")

    events_df = make_df(spark, [event(second) for second in range(40)])
    for batch_id in range(5):
        store.append(events_df, f"batch {batch_id}")
    rows_before = collect_sorted(store.read_with_loads())
    target_bytes = (
        sum(size for (size,) in collect_sorted(store.data_files(), "file_size")) // 2
        + 1
    )
    upkeep.compact(store, target_bytes)
    assert len(parquet_files(tmp_path / "store")) == 2
    with pytest.raises(OSError):
        upkeep.compact(FailingStore(spark, store.path))
    upkeep.compact(store)
    assert len(parquet_files(tmp_path / "store")) == 1
    assert collect_sorted(store.read_with_loads()) == rows_before


def test_compaction_report_shows_same_row_counts_in_fewer_files(spark, awkward_dir):
    report = queries.compact_store(spark, awkward_dir).toArrow().to_pandas()
    events_df = tables.cleaned_events(spark, awkward_dir)
    assert set(report.files_after) == {1} < set(report.files_before)
    assert report.compacted.equals(report.files_before > 1)
    assert report.rows_before.equals(report.rows_after)
    assert report.rows_after.sum() == events_df.count()
    assert report.distinct_rows_after.sum() == events_df.distinct().count()


def test_large_partition_is_compacted_and_counted_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    session = session_with(spark, {"spark.shoptrail.storeBytesPerTask": str(64 << 10)})
    rows = [event(second, user_session=f"session {second}") for second in range(40_000)]
    make_df(session, rows).write.parquet(
        tables.table_path(str(tmp_path), "cleaned_events")
    )
    original_read = EventStore.read
    task_row_counts = []

    def spy_read(store):
        counts_df = original_read(store).groupBy(F.spark_partition_id()).count()
        task_row_counts.extend(count for (count,) in collect_sorted(counts_df, "count"))
        return original_read(store)

    monkeypatch.setattr(EventStore, "read", spy_read)
    conf_before = session.conf.getAll
    report_df = queries.compact_store(session, str(tmp_path))
    assert collect_sorted(
        report_df, "files_after", "rows_after", "distinct_rows_after"
    ) == [(1, 40_000, 40_000)]
    assert max(task_row_counts) < len(rows) / 4
    assert session.conf.getAll == conf_before


def test_corrected_file_replaces_only_its_own_rows_after_failure(
    spark, store, tmp_path
):
    class FailingStore(EventStore):
        def replace_days(self, events):
            super().replace_days(events.where("day = 1").limit(1))
            raise OSError("gone")

    other_file_rows = [
        raw_event(utc_datetime(2020, 1, day), file_year=2021) for day in (1, 9)
    ]
    original_rows = [
        raw_event(utc_datetime(2020, 1, 1)),
        raw_event(utc_datetime(2019, 1, 2), file_year=2020),
    ] * 2
    corrected_rows = [
        raw_event(utc_datetime(2020, 1, 1), price=5.0),
        raw_event(utc_datetime(2020, 1, 3)),
    ]
    raw_df = make_df(spark, other_file_rows + original_rows, "raw_events")
    quarantine_path = str(tmp_path / "rejects")
    extract.backfill(raw_df, store)
    extract.quarantine(raw_df, quarantine_path)
    unaffected_files = {
        path
        for path in parquet_files(tmp_path / "store")
        if path.parent.name == "day=9"
    }

    corrected_df = make_df(spark, corrected_rows, "raw_events")
    with pytest.raises(OSError):
        extract.replace_files(
            corrected_df, [(2020, 1)], FailingStore(spark, store.path), quarantine_path
        )
    expected = collect_sorted(
        extract.cleaned_files(
            make_df(spark, other_file_rows + corrected_rows, "raw_events")
        )
    )
    for _ in range(2):
        extract.replace_files(corrected_df, [(2020, 1)], store, quarantine_path)
        assert collect_sorted(store.read_with_loads()) == expected
    assert unaffected_files < parquet_files(tmp_path / "store")
    assert extract.read_quarantine(spark, quarantine_path).isEmpty()


def test_expiry_counts_each_event_once_despite_failure_and_late_arrivals(
    spark, store, tmp_path
):
    class FailingStore(EventStore):
        def clear(self, folders):
            store.clear(["2019/11/1"])
            raise OSError("gone")

    expired_rows = [
        event(utc_datetime(2019, 11, 1)),
        event(utc_datetime(2019, 11, 2), "purchase"),
        event(utc_datetime(2019, 11, 2), None),
    ]
    store.append(
        make_df(spark, [*expired_rows, event(utc_datetime(2020, 1, 1))]), "load"
    )
    retained_files = {
        path for path in parquet_files(tmp_path / "store") if "year=2020" in path.parts
    }
    archive = retention.ProductArchive(spark, str(tmp_path / "archive"))
    with pytest.raises(OSError):
        retention.expire(FailingStore(spark, store.path), archive, JANUARY)
    store.append(make_df(spark, expired_rows[1:2]), "late")
    with pytest.raises(RuntimeError, match="run it again"):
        upkeep.compact(store)

    assert retention.expire(store, archive, JANUARY) == [Month(2019, 11)]
    assert retention.expire(store, archive, JANUARY) == upkeep.compact(store) == []
    assert parquet_files(tmp_path / "store") == retained_files
    assert collect_sorted(archive.read()) == [
        (2019, 11, 1, "p", 1, 1, 0, 0, 0.0),
        (2019, 11, 2, "p", 3, 0, 0, 2, 20.0),
    ]


def test_managed_folder_refuses_to_delete_outside_its_root(spark, tmp_path):
    folder = files.ManagedFolder(spark, str(tmp_path))
    for path in (str(tmp_path), f"{folder.path}/..", f"{folder.path}-other"):
        with pytest.raises(ValueError, match="does not lie in"):
            folder.remove(path)
