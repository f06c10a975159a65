"""Test that task output left behind by a crash during a store write is never committed."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from shoptrail.months import Month
from shoptrail.plans import extract, upkeep
from shoptrail.sources import csv_files
from shoptrail.sources.store import EventStore
from shoptrail.streaming.ingest import StoreFeed
from tests.support import collect_sorted


def extracting(store: EventStore, exports: str) -> None:
    extract.extract_month(exports, store, Month(2020, 1))


def backfilling(store: EventStore, exports: str) -> None:
    extract.backfill(csv_files.read_all_files(store.spark, exports), store)


def merging(store: EventStore, exports: str) -> None:
    upkeep.merge_late_events(store, csv_files.read_all_files(store.spark, exports))


def streaming(store: EventStore, exports: str) -> None:
    lines_df = csv_files.stream_lines(store.spark, exports)
    StoreFeed(store.spark, store.path).start(lines_df).awaitTermination()


@pytest.mark.parametrize("job", [extracting, backfilling, merging, streaming])
def test_restart_ignores_uncommitted_output_from_crashed_job(
    spark, tmp_path, monkeypatch, job
):
    store = EventStore(spark, str(tmp_path / "store"))
    exports = tmp_path / "exports"
    exports.mkdir()
    Path(store.path).mkdir()
    lines = [
        f"2020-01-0{day} 12:00:00 UTC,purchase,p,c,a.b,b,2.5,u,s" for day in (1, 2)
    ]
    (exports / "2020-Jan.csv").write_text("\n".join([csv_files.HEADER, *lines]))
    original_write = DataFrameWriter.parquet

    def crash_before_commit(writer: DataFrameWriter, path: str) -> None:
        if path != store.path:
            return original_write(writer, path)
        original_write(writer, str(tmp_path / "task"))
        # Completed task output is staged here unless the job has its own staging directory.
        shutil.copytree(
            tmp_path / "task", Path(path, "_temporary", "0", "task_0_0_m_0")
        )
        raise OSError("died")

    with monkeypatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException)
    ):
        patch.setattr(DataFrameWriter, "parquet", crash_before_commit)
        job(store, str(exports))
    assert list(Path(store.path, "_temporary").rglob("*.parquet"))
    job(store, str(exports))
    assert collect_sorted(store.read(), "day") == [(1,), (2,)]
