"""Idempotent jobs that ingest monthly files into the event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.cleaning.quality import rejected_events
from shoptrail.cleaning.rules import clean
from shoptrail.functions.literals import literal_table
from shoptrail.months import Month
from shoptrail.operators.checkpoints import materialize, on_disk
from shoptrail.operators.days import TASK_COLUMN, repartition_by_day, task_key
from shoptrail.plans import upkeep
from shoptrail.schema import EVENT_FIELDS, FILE_KEY, schema_ddl
from shoptrail.sources.csv_files import read_month_file
from shoptrail.sources.store import LOAD_ID, EventStore

# A file has the same load id whether it is extracted alone or in a backfill.
FILE_LOAD_FORMAT = "file-%04d-%02d"

# The year and month in a file's name.
FileKey = tuple[int, int]


def file_load_id(month: Month) -> str:
    return FILE_LOAD_FORMAT % (month.year, month.month)


def extract_month(exports: str, store: EventStore, month: Month) -> None:
    """Read the month's CSV from the ``exports`` directory, clean it and append it to the store."""
    extract_file(read_month_file(store.spark, exports, month), store, month)


def extract_file(raw_df: DataFrame, store: EventStore, month: Month) -> None:
    """Clean the raw events of one monthly file and append them to the store."""
    store.append(clean(raw_df, month.month), file_load_id(month))


def backfill(raw_df: DataFrame, store: EventStore) -> None:
    """Clean and load any number of files, keyed by ``file_year`` and ``file_month``, in one job."""
    partitioned_df = (
        raw_df if TASK_COLUMN in raw_df.columns else repartition_by_day(raw_df)
    )
    store.append_loads(
        cleaned_files(partitioned_df), file_load_ids(collect_file_keys(raw_df))
    )


def backfill_with_quarantine(
    raw_df: DataFrame, store: EventStore, rejects: str
) -> None:
    """Run ``backfill`` and ``quarantine`` on the same files, sharing a single shuffle."""
    with on_disk(repartition_by_day(raw_df)) as partitioned_df:
        backfill(partitioned_df, store)
        quarantine(partitioned_df, rejects)


def replace_files(
    corrected_df: DataFrame, files: list[FileKey], store: EventStore, rejects: str
) -> None:
    """Replace the previously loaded rows of ``files`` with ``corrected_df``, which may be empty.

    The earlier versions are removed from both the store and the quarantine. Rows replayed from the
    quarantine are separate loads and are retained. If the job is interrupted, rerun it.
    """
    # Filter on month only: a file's rows always share its month number, but their year may differ.
    partition_filter = F.col("month").isin([month for _, month in files])
    with on_disk(repartition_by_day(corrected_df)) as partitioned_df:
        quarantine(partitioned_df, rejects, files)
        upkeep.replace_loads(
            store, cleaned_files(partitioned_df), file_load_ids(files), partition_filter
        )


def collect_file_keys(df: DataFrame) -> list[FileKey]:
    return sorted(map(tuple, df.select(FILE_KEY).distinct().collect()))


def file_load_ids(files: list[FileKey]) -> list[str]:
    return [FILE_LOAD_FORMAT % file_key for file_key in files]


def cleaned_files(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned rows of any number of files, each tagged with its file's load id."""
    tagged_df = raw_df.withColumn(LOAD_ID, F.format_string(FILE_LOAD_FORMAT, *FILE_KEY))
    return clean(tagged_df, F.col("file_month"), [LOAD_ID, *task_key(raw_df)])


def quarantine(
    raw_df: DataFrame, path: str, files: list[FileKey] | None = None
) -> DataFrame:
    """Write the rows that cleaning rejects, with their reasons, and return the whole table.

    The table is partitioned by file. Only the partitions of ``files``, by default those in
    ``raw_df``, are overwritten. A file without rejects gets one placeholder row with a zero count.
    """
    rejected_df = materialize(rejected_events(raw_df))
    placeholder_rows = [
        (*file_key, 0)
        for file_key in set(files or collect_file_keys(raw_df))
        - set(collect_file_keys(rejected_df))
    ]
    column_types = {**dict.fromkeys(FILE_KEY, "int"), "rejected_rows": "long"}
    (
        rejected_df.unionByName(
            literal_table(raw_df.sparkSession, placeholder_rows, **column_types), True
        )
        .hint("rebalance", *FILE_KEY)
        .write.partitionBy(*FILE_KEY)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )
    return read_quarantine(raw_df.sparkSession, path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(
        f"{schema_ddl(EVENT_FIELDS + FILE_KEY)}, reason string, rejected_rows long"
    )
    rejected_df = reader.parquet(path).filter(F.col("rejected_rows") > 0)
    return rejected_df.select(*FILE_KEY, *EVENT_FIELDS, "reason", "rejected_rows")
