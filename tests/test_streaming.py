"""Tests for streaming jobs: late events, restarts and crashes between write and checkpoint."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.cleaning.rules import drop_duplicate_events
from shoptrail.sources.tables import SCHEMAS
from shoptrail.streaming import dashboards, ingest, shoppers
from shoptrail.streaming.base import StreamJob
from shoptrail.streaming.replay import landing_stream
from shoptrail.streaming.upserts import DELETED, UpsertTable
from tests.support import (
    arrow_table,
    at,
    event,
    make_df,
    explain_plan,
    raw_event,
    session_with,
    collect_sorted,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the landing directory and runs a new job on them.

    With ``crash=True``, a first attempt fails after writing its batch and the job is restarted.
    """
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    def run_job(
        job_class: type, rows: list, table="cleaned_events", crash=False
    ) -> StreamJob:
        class FailingJob(job_class):
            def write(self, batch, batch_id):
                super().write(batch, batch_id)
                raise OSError("died after the write")

        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(arrow_table(rows, table), landing_dir / f"{file_index}.parquet")
        stream_df = landing_stream(spark, str(landing_dir), SCHEMAS[table])
        if crash:
            with pytest.raises(StreamingQueryException, match="died after the write"):
                FailingJob(spark, output_dir).start(stream_df).awaitTermination()
        job = job_class(spark, output_dir)
        job.start(stream_df).awaitTermination()
        return job

    return run_job


def test_upsert_table_matches_reference_dict_across_merges(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"], merge_every=2)
    batches = [
        {"a": 1, "b": 2},
        {"a": None},
        {"b": "gone", "c": 3},
        {},
        {"c": "gone"},
        {"b": 4},
    ]
    batches += [{"d": 5}, {"a": "gone"}, {"d": "gone"}, {"c": 6}]
    expected = {}
    for batch_id, batch in enumerate(batches):
        rows = [
            (key, 0 if value == "gone" else value, value == "gone")
            for key, value in batch.items()
        ]
        changes_df = make_df(spark, rows, f"k string, v int, {DELETED} boolean")
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
        expected = {
            key: value for key, value in (expected | batch).items() if value != "gone"
        }
        assert collect_sorted(table.read()) == sorted(expected.items())
    batch_spans = sorted(
        int(folder.name.split("-")[1]) for folder in tmp_path.iterdir()
    )
    assert batch_spans == [1, 1, 2, 2, 4, 8]
    with pytest.raises(ValueError, match="cannot take batch 0"):
        table.upsert(changes_df, 0)


def test_merge_does_not_rewrite_older_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"], merge_every=3)
    for batch_id in range(6):
        table.upsert(make_df(spark, [(batch_id,)], "k int"), batch_id)
    (latest_marker,) = tmp_path.glob("*/_batch-5")
    assert collect_sorted(spark.read.parquet(str(latest_marker.parent)), "k") == [
        (3,),
        (4,),
        (5,),
    ]
    assert table.read().count() == 6


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    session = session_with(spark, {"spark.shoptrail.streamBatchBytes": "1"})
    landing_dir = tmp_path / "landing"
    make_df(spark, [event(0)] * 3).write.option("maxRecordsPerFile", 1).parquet(
        str(landing_dir)
    )
    job = dashboards.HourlyRevenue(session, str(tmp_path / "output"))
    job.start(
        landing_stream(session, str(landing_dir), SCHEMAS["cleaned_events"])
    ).awaitTermination()
    assert job.table.last_batch() == 2
    assert collect_sorted(job.read(), "events") == [(3,)]


def test_store_ingest_writes_each_event_exactly_once(deliver):
    def make_raw_line(category_code: str, file_name: str = "2020-Jan.csv") -> tuple:
        return (
            0,
            file_name,
            f"2020-01-05 10:00:00 UTC,view,p,c,{category_code},b,1,u,s",
        )

    deliver(
        ingest.StoreFeed,
        [make_raw_line("a.b.c.d.x"), make_raw_line("z")],
        "raw_lines",
        crash=True,
    )
    second_batch = [
        make_raw_line("a.b.c.d.y"),
        make_raw_line("z"),
        make_raw_line("z", "2021-Jan.csv"),
        make_raw_line("q", "notes.csv"),
    ]
    job = deliver(ingest.StoreFeed, second_batch, "raw_lines", crash=True)
    assert collect_sorted(job.read(), "category_level_1") == [
        ("a",),
        ("a",),
        ("z",),
        ("z",),
    ]


def test_funnel_deduplicates_across_batches(deliver):
    deliver(
        dashboards.ProductFunnel,
        [raw_event(0), raw_event(0, product_id="q")],
        "raw_events",
    )
    second_batch = [raw_event(0), raw_event(-1e8, "purchase")]
    job = deliver(dashboards.ProductFunnel, second_batch, "raw_events", crash=True)
    assert collect_sorted(job.read()) == [
        ("p", 1, 0, 1, 2, 100.0, 10.0),
        ("q", 1, 0, 0, 1, 0.0, 0.0),
    ]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    deduplicated_df = drop_duplicate_events(
        make_df(spark, [raw_event(0, None)] * 500, "raw_events")
    )
    assert deduplicated_df.count() == 1
    assert (
        "HashAggregate"
        in explain_plan(deduplicated_df).partition("\n\n")[0].rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    ("job_class", "table"),
    [
        (dashboards.ProductFunnel, "raw_events"),
        (shoppers.UserVisits, "cleaned_events"),
        (shoppers.CartOutcomes, "cleaned_events"),
    ],
)
def test_batch_reads_only_affected_partitions(deliver, tmp_path, job_class, table):
    deliver(job_class, [event(day * 86400, "cart") for day in range(9)], table)
    partition_files = sorted(tmp_path.glob("output/**/first_day=*/*/*.parquet"))
    assert len(partition_files) == 9
    original_contents = {file: file.read_bytes() for file in partition_files[1:-1]}
    for file in original_contents:
        # Corrupt the file so that the batch fails if this partition is not pruned.
        file.write_bytes(b"?" * len(original_contents[file]))
    job = deliver(job_class, [event(day * 86400 + 1, "cart") for day in (0, 8)], table)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert not job.read().isEmpty()
    assert not (tmp_path / "output" / "_progress" / "state").exists()


def test_late_event_updates_its_hourly_aggregate(deliver):
    deliver(dashboards.HourlyRevenue, [event(0), event(3600 * 9000)])
    job = deliver(dashboards.HourlyRevenue, [event(3599, "purchase")])
    assert collect_sorted(job.read()) == [
        (at(0), "home", 2, 1, 10.0),
        (at(3600 * 9000), "home", 1, 0, 0.0),
    ]


def test_late_event_merges_adjacent_visits(deliver):
    job = deliver(shoppers.UserVisits, [event(0), event(3600, "purchase"), event(5401)])
    assert job.read().count() == 3
    deliver(shoppers.UserVisits, [event(1800), event(-5)], crash=True)
    assert collect_sorted(job.read()) == [
        ("u", at(-5), at(3600), 4, 10.0),
        ("u", at(5401), at(5401), 1, 0.0),
    ]


def test_events_at_exact_session_gap_extend_visit_in_both_directions(deliver):
    for second in (0, 1800, 3600, -1800):
        job = deliver(shoppers.UserVisits, [event(second)])
    assert collect_sorted(job.read()) == [("u", at(-1800), at(3600), 4, 0.0)]


def test_matched_purchase_is_replaced_only_by_earlier_purchase(deliver):
    deliver(
        shoppers.CartOutcomes,
        [event(0, "cart"), event(1, "cart"), event(0, "purchase")],
    )
    job = deliver(shoppers.CartOutcomes, [event(3601, "purchase")], crash=True)
    deliver(shoppers.CartOutcomes, [event(-3600, "cart")])
    assert [row[-1] for row in collect_sorted(job.read())] == [at(0), at(0), at(3601)]


def test_purchases_match_carts_regardless_of_arrival_order(deliver):
    deliver(shoppers.CartOutcomes, [event(3700, "purchase"), event(99, "cart")])
    job = deliver(shoppers.CartOutcomes, [event(100, "cart"), event(200, "cart")])
    assert [row[-1] for row in collect_sorted(job.read())] == [None, at(3700), at(3700)]
    deliver(shoppers.CartOutcomes, [event(100, "purchase")])
    assert [row[-1] for row in collect_sorted(job.read())] == [
        at(100),
        at(100),
        at(3700),
    ]


def test_late_event_router_assigns_each_record_to_exactly_one_route(deliver):
    rows = [
        raw_event(0, received_at=at(delay))
        for delay in (-1, 0, 0, 168 * 3600, 168 * 3600 + 1)
    ]
    job = deliver(
        ingest.LateEventRouter, rows + [raw_event(None)], "late_events", crash=True
    )
    assert job.accepted().count() == 3
    assert collect_sorted(job.set_aside(), "route") == [
        ("future",),
        ("no_time",),
        ("too_late",),
    ]
