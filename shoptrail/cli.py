"""Run the library's jobs and reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptrail.catalog import all_queries
from shoptrail.months import Month
from shoptrail.operators.checkpoints import on_disk
from shoptrail.plans import extract, retention, upkeep
from shoptrail.plans.incremental import AllTimeFunnel, ProductDimension
from shoptrail.plans.load import load_month, save_facts
from shoptrail.plans.monthly import MonthlyJob
from shoptrail.plans.reconcile import reconcile
from shoptrail.session import build_session, tune_shuffle_partitions
from shoptrail.sources import csv_files, tables
from shoptrail.sources.database import SAVE_MODES, SETTING_PREFIX, configured_database
from shoptrail.sources.state import MonthCursor
from shoptrail.sources.store import EventStore, ObsoleteFolders
from shoptrail.sources.warehouse import FolderWarehouse, Warehouse
from shoptrail.streaming import dashboards, ingest, shoppers
from shoptrail.streaming.replay import landing_stream

Arguments = argparse.Namespace

PATH_OPTIONS = {
    "exports": "folder of monthly CSV files such as 2020-Jan.csv",
    "store": "folder of the event store",
    "cursor": "folder of the month cursor",
    "late": "Parquet table of raw events that were delivered late",
    "rejects": "the table that the quarantine command wrote",
    "archive": "folder of the daily product figures of expired months",
    "output": "folder to write to",
    "landing": "folder in which new files appear",
    "data": "folder of input tables, each at <name>.parquet",
}

# The paths whose size decides how finely a job shuffles.
INPUTS = ["exports", "store", "late", "data", "landing"]

# The parameters that some queries have: how each is written and how it is read.
QUERY_OPTIONS = {
    "month": ("YYYY-MM", Month.parse),
    "product_id": ("ID", str),
    "as_of": ("YYYY-MM-DD", date.fromisoformat),
    "train_before": ("YYYY-MM-DD", date.fromisoformat),
}

# Each stream job, and the input table whose schema its landing files have.
STREAMS = {
    "store": (ingest.StoreFeed, "raw_lines"),
    "late-events": (ingest.LateEventRouter, "late_events"),
    "product-funnel": (dashboards.ProductFunnel, "raw_events"),
    "hourly-revenue": (dashboards.HourlyRevenue, "cleaned_events"),
    "trending-brands": (dashboards.TrendingBrands, "cleaned_events"),
    "current-products": (dashboards.CurrentProducts, "cleaned_events"),
    "user-visits": (shoppers.UserVisits, "cleaned_events"),
    "cart-outcomes": (shoppers.CartOutcomes, "cleaned_events"),
}


def _run(spark: SparkSession, args: Arguments) -> None:
    """Extract and load the cursor's month, then advance the cursor."""
    job = MonthlyJob(
        partial(csv_files.read_month_file, spark, args.exports),
        EventStore(spark, args.store),
        _warehouse(spark, args),
        MonthCursor(spark, args.cursor),
        retry_delay_seconds=args.retry_delay,
    )
    for _ in range(args.months):
        job.run()


def _cursor(spark: SparkSession, args: Arguments) -> None:
    """Show the month that the next run will process, or set it."""
    cursor = MonthCursor(spark, args.cursor)
    if args.set:
        cursor.set(args.set)
    print(cursor.get())


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Clean one month's CSV file into the event store."""
    extract.extract_month(args.exports, EventStore(spark, args.store), _month(args))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Replace the warehouse's eight tables with one stored month."""
    load_month(EventStore(spark, args.store), _warehouse(spark, args), _month(args))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Clean all monthly CSV files into the event store in one job."""
    # The job reads its input several times, but the text need only be parsed once.
    with on_disk(csv_files.read_all_files(spark, args.exports)) as parsed:
        extract.backfill(parsed, EventStore(spark, args.store))


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write the rows of all monthly CSV files that cleaning rejects, with their reasons."""
    extract.quarantine(csv_files.read_all_files(spark, args.exports), args.output)


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Store the quarantined events whose brand or category path other events can supply."""
    raw = csv_files.read_all_files(spark, args.exports)
    upkeep.replay_quarantine(
        EventStore(spark, args.store), spark.read.parquet(args.rejects), raw
    )


def _merge_late(spark: SparkSession, args: Arguments) -> None:
    """Add the late deliveries that the event store lacks."""
    upkeep.merge_late_events(
        EventStore(spark, args.store), spark.read.parquet(args.late)
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Remove doubled rows from the event store and list the days that were rewritten."""
    for day in upkeep.deduplicate_store(EventStore(spark, args.store)):
        print(day)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of the event store and list the days that were rewritten."""
    for day in upkeep.compact(EventStore(spark, args.store), args.target_mib << 20):
        print(day)


def _replace(spark: SparkSession, args: Arguments) -> None:
    """Put a month's corrected file in place of the earlier one, in store and quarantine."""
    file = {"file_year": F.lit(args.year), "file_month": F.lit(args.month)}
    corrected = csv_files.read_month_file(
        spark, args.exports, _month(args)
    ).withColumns(file)
    store = EventStore(spark, args.store)
    # The job reads its input several times, but the text need only be parsed once.
    with on_disk(corrected) as parsed:
        extract.replace_files(parsed, [(args.year, args.month)], store, args.rejects)


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Condense old months into the archive, and list their folders for deletion."""
    archive = retention.ProductArchive(spark, args.archive)
    retention.expire(EventStore(spark, args.store), archive, args.keep_from)


def _save_facts(spark: SparkSession, args: Arguments) -> None:
    """Write one stored month's event facts to the session's database, in a chosen save mode."""
    database = configured_database(spark)
    if database is None:
        raise SystemExit(f"name a database in {SETTING_PREFIX}url")
    save_facts(EventStore(spark, args.store), database, _month(args), args.mode)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Compare the warehouse with a stored month, and write the rows in which they differ."""
    store = EventStore(spark, args.store)
    warehouse = _warehouse(spark, args)
    reconcile(store, warehouse, _month(args), args.output).show()


def _accumulate(spark: SparkSession, args: Arguments) -> None:
    """Add a stored month to the all-time product dimension and product funnel."""
    events = EventStore(spark, args.store).read_month(_month(args))
    ProductDimension(spark, f"{args.output}/products").upsert(events, _month(args))
    AllTimeFunnel(spark, f"{args.output}/funnel").add(events, _month(args))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a stream job on a landing folder: CSV files for the store, Parquet for the others."""
    make_job, source = STREAMS[args.job]
    if make_job is dashboards.CurrentProducts:
        if not args.products:
            raise SystemExit("current-products needs --products")
        make_job = partial(make_job, stored_products=spark.read.parquet(args.products))
    if source == "raw_lines":
        stream = csv_files.stream_lines(spark, args.landing)
    else:
        stream = landing_stream(spark, args.landing, tables.SCHEMAS[source])
    make_job(spark, args.output).start(stream, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data folder and save or preview its result."""
    query = all_queries()[args.name]
    given = {
        name: vars(args)[name] for name in QUERY_OPTIONS if vars(args)[name] is not None
    }
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unknown))}")
    result = query(spark, args.data, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.printSchema()
        result.show(args.rows)


def _month(args: Arguments) -> Month:
    return Month(args.year, args.month)


def _input_paths(spark: SparkSession, args: Arguments) -> list[str]:
    """What a command reads. Of the exports and the store, a job for one month reads only that."""
    paths = {option: vars(args)[option] for option in INPUTS if option in args}
    if "year" in args or args.command == "run":
        month = (
            _month(args) if "year" in args else MonthCursor(spark, args.cursor).get()
        )
        paths["store"] = EventStore(spark, args.store).month_folder(month)
        if "exports" in paths:
            paths["exports"] = f"{args.exports}/{month.file_name}"
    return list(paths.values())


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if args.warehouse:
        return FolderWarehouse(spark, args.warehouse)
    database = configured_database(spark)
    if database is None:
        raise SystemExit(
            f"name a folder with --warehouse or a database in {SETTING_PREFIX}url"
        )
    return database


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        action: Callable, *paths: str, dated: bool = False
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        if dated:
            options.add_argument("year", type=int)
            options.add_argument(
                "month", type=int, choices=range(1, 13), metavar="month"
            )
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=PATH_OPTIONS[path])
        return options

    run = command(_run, "exports", "store", "cursor")
    run.add_argument(
        "--months", type=int, default=1, help="number of months to work off"
    )
    run.add_argument(
        "--retry-delay", type=float, default=60, help="seconds before a second try"
    )
    command(_cursor, "cursor").add_argument(
        "--set", type=Month.parse, metavar="YYYY-MM"
    )
    command(_extract, "exports", "store", dated=True)
    checking = command(_reconcile, "store", "output", dated=True)
    for loading in (run, command(_load, "store", dated=True), checking):
        loading.add_argument(
            "--warehouse", help="folder to use instead of the session's database"
        )
    command(_backfill, "exports", "store")
    command(_quarantine, "exports", "output")
    command(_replay, "exports", "rejects", "store")
    command(_merge_late, "late", "store")
    command(_repair, "store")
    compact = command(_compact, "store")
    compact.add_argument(
        "--target-mib", type=int, default=128, help="size of a full file"
    )
    command(_replace, "exports", "store", "rejects", dated=True)
    expire = command(_expire, "store", "archive")
    expire.add_argument(
        "--keep-from", type=Month.parse, metavar="YYYY-MM", required=True
    )
    saving = command(_save_facts, "store", dated=True)
    saving.add_argument("--mode", choices=SAVE_MODES, default="overwrite")
    command(_accumulate, "store", "output", dated=True)

    stream = command(_stream, "landing", "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument(
        "--products", help="the stored product dimension, for current-products"
    )

    query = command(_query, "data")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command list"
    )
    query.add_argument("--output", help="new folder for the result as Parquet")
    query.add_argument(
        "--rows", type=int, default=20, help="rows to preview without --output"
    )
    for name, (form, parse) in QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=parse, metavar=form)
    commands.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = build_session(f"shoptrail {args.command}")
    if inputs := _input_paths(spark, args):
        tune_shuffle_partitions(spark, inputs)
    try:
        args.action(spark, args)
    except ObsoleteFolders as pending:
        raise SystemExit(str(pending)) from None
