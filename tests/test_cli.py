"""End-to-end CLI tests, from CSV ingestion to warehouse load."""

import shutil

import pytest

from shoptrail import session, settings
from shoptrail.catalog import all_queries
from shoptrail.cli import main
from shoptrail.plans.incremental import AllTimeFunnel
from shoptrail.plans.retention import ProductArchive
from shoptrail.sources.csv_files import HEADER
from shoptrail.sources.store import EventStore
from tests.support import collect_sorted


@pytest.fixture
def shell(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with two monthly exports."""
    (tmp_path / "exports").mkdir()
    for month, month_name in enumerate(["Jan", "Feb"], 1):
        line = f"2020-0{month}-07 12:00:00 UTC,purchase,{month_name},c,a.b,b,2.5,u,s"
        (tmp_path / "exports" / f"2020-{month_name}.csv").write_text(
            f"{HEADER}\n{line}\n{line}\n"
        )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.mark.parametrize(
    "command",
    [
        "extract --exports a --store b",
        "load 2020 --store a",
        "load 2020 13 --store a",
        "run",
        "expire --store a --archive b",
    ],
)
def test_jobs_reject_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_repair_deduplicates_overlapping_batch_and_streaming_loads(
    spark, shell, tmp_path, capsys
):
    shell("extract 2020 1 --exports ~/exports --store ~/store")
    shell("stream store --landing ~/exports --output ~/store")
    shell("repair --store ~/store")
    assert capsys.readouterr().out == "2020/1/7\n"
    store = EventStore(spark, str(tmp_path / "store"))
    assert collect_sorted(store.read(), "product_id") == [("Feb",), ("Jan",)]
    shell("accumulate 2020 1 --store ~/store --output ~/all-time")
    assert (
        AllTimeFunnel(spark, str(tmp_path / "all-time" / "funnel")).read().count() == 1
    )


def test_replaces_reconciles_and_expires_monthly_file(spark, shell, tmp_path):
    def run_with_manual_delete(command: str, partition_dir: str) -> None:
        with pytest.raises(
            SystemExit, match=f"run the job again:\n.*/store/{partition_dir}$"
        ):
            shell(command)
        shutil.rmtree(tmp_path / "store" / partition_dir)
        shell(command)

    shell("run --exports ~/exports --store ~/store --cursor ~/cursor --warehouse ~/wh")
    line = "2020-01-08 12:00:00 UTC,purchase,corrected,c,a.b,b,4,u,s"
    (tmp_path / "exports" / "2020-Jan.csv").write_text(f"{HEADER}\n{line}\n")
    options = "--exports ~/exports --store ~/store --rejects ~/rejects"
    run_with_manual_delete(f"replace 2020 1 {options}", "year=2020/month=1/day=7")
    shell("reconcile 2020 1 --store ~/store --warehouse ~/wh --output ~/report")
    date_diff_df = spark.read.parquet(str(tmp_path / "report" / "dim_date"))
    assert collect_sorted(date_diff_df, "day", "difference") == [
        (7, "surplus"),
        (8, "missing"),
    ]
    options = "--store ~/store --archive ~/archive --keep-from 2020-02"
    run_with_manual_delete(f"expire {options}", "year=2020/month=1")
    assert collect_sorted(
        ProductArchive(spark, str(tmp_path / "archive")).read(), "revenue"
    ) == [(4.0,)]


def test_backfill_and_quarantine_read_all_monthly_files(spark, shell, tmp_path):
    (tmp_path / "exports" / "2020-Old.csv").write_text(f"{HEADER}\nnot an export\n")
    shell("backfill --exports ~/exports --store ~/store")
    shell("quarantine --exports ~/exports --output ~/rejects")
    store = EventStore(spark, str(tmp_path / "store"))
    assert collect_sorted(store.read_with_loads(), "load_id") == [
        ("file-2020-01",),
        ("file-2020-02",),
    ]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted(rejects_df, "file_month", "reason") == [
        (1, "duplicate"),
        (2, "duplicate"),
    ]


def test_replay_recovers_event_with_missing_brand(spark, shell, tmp_path):
    line = "2020-03-07 12:00:00 UTC,view,Feb,c,a.b,,2.5,u,s"
    (tmp_path / "exports" / "2020-Mar.csv").write_text(f"{HEADER}\n{line}\n")
    shell("backfill --exports ~/exports --store ~/store")
    shell("quarantine --exports ~/exports --output ~/rejects")
    shell("replay --exports ~/exports --rejects ~/rejects --store ~/store")
    store = EventStore(spark, str(tmp_path / "store"))
    assert collect_sorted(store.read(), "month", "brand") == [
        (1, "b"),
        (2, "b"),
        (3, "b"),
    ]


def test_queries_accept_only_supported_parameters(spark, shell, shop_dir, tmp_path):
    shell(
        f"query predicted_revenue --data {shop_dir} --month 2019-10 --output ~/november"
    )
    assert spark.read.parquet(str(tmp_path / "november")).count() == 30
    with pytest.raises(SystemExit, match="takes no month"):
        shell(f"query dim_date --data {shop_dir} --month 2019-10")


def test_queries_are_listed_and_previewed(shell, shop_dir, capsys):
    shell("list")
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "dim_time", "--data", shop_dir, "--rows", "24"])
    assert "09:00" in capsys.readouterr().out


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "PARTITION_BYTES", 10)
    (tmp_path / "input").write_text("x" * 50_000)
    paths = [str(tmp_path), str(tmp_path / "absent")]
    isolated_session = spark.newSession()
    session.tune_shuffle_partitions(isolated_session, paths)
    assert settings.shuffle_partitions(isolated_session) == 8
    isolated_session.conf.unset("spark.sql.shuffle.partitions")
    session.tune_shuffle_partitions(isolated_session, paths)
    assert settings.shuffle_partitions(isolated_session) == 5000
