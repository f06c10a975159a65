"""Read the shop's monthly CSV exports from files or archived lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.months import MONTH_NAMES, Month
from shoptrail.schema import EVENT_FIELDS, FILE_KEY, schema_ddl
from shoptrail.sources import files

HEADER = ",".join(EVENT_FIELDS)
FILE_NAME_PATTERN = r"[0-9]{4}-([A-Za-z]{3})\.csv"

# An unparseable field becomes null without affecting other fields. Quotes inside a quoted
# field are escaped by doubling, and backslashes are literal.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[ 'UTC']",
    "timeZone": "UTC",
    "enableDateTimeParsingFallback": "false",
}

# Matches a line through the comma after its last expected field. Quoted fields may contain commas.
LEADING_FIELDS_PATTERN = (
    rf'\A(?:(?:"(?:[^"]++|"")*+")?+[^,]*+,?+){{{len(EVENT_FIELDS)}}}+'
)


def read_month_file(spark: SparkSession, folder: str, month: Month) -> DataFrame:
    """Read raw events from ``<folder>/<year>-<Mon>.csv``, failing if the file is missing."""
    return _parse_events(spark.read.text(f"{folder}/{month.file_name}"))


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw events from all monthly files, adding ``file_year`` and ``file_month``."""
    month_glob = "{" + ",".join(MONTH_NAMES) + "}"
    name = F.regexp_extract("_metadata.file_path", rf".*/({FILE_NAME_PATTERN})", 1)
    lines = spark.read.text(
        f"{folder}/[0-9][0-9][0-9][0-9]-{month_glob}.csv"
    ).withColumns(
        {
            "file_year": F.substring(name, 1, 4).cast("int"),
            "file_month": file_month_number(name),
        }
    )
    return _parse_events(lines, *FILE_KEY)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``(file_name, line)`` rows from files arriving in ``folder`` or its subdirectories."""
    lines = files.landing_reader(spark).text(folder)
    return lines.select("_metadata.file_name", F.col("value").alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with the nine parsed event fields and a ``malformed`` flag.

    Blank lines and headers are dropped. A line is malformed if it has the wrong field count or an
    invalid timestamp or price; successfully parsed fields are retained. Extra fields are truncated
    to a single empty field before parsing, so their count does not matter.
    """
    record = F.from_csv(
        F.regexp_extract("line", LEADING_FIELDS_PATTERN, 0),
        F.lit(f"{schema_ddl(EVENT_FIELDS)}, _unread string"),
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_unread"},
    )
    extra_cols = [name for name in lines.columns if name != "line"]
    non_finite = F.isnotnull("price") & F.isnull(_finite_price())
    return (
        lines.filter(~F.col("line").isin("", HEADER))
        # Unlike a projection, a generator keeps downstream filters from re-parsing the line.
        .select(*extra_cols, F.inline(F.array(record)))
        .withColumns(
            {"malformed": F.isnotnull("_unread") | non_finite, "price": _finite_price()}
        )
        .drop("_unread")
    )


def file_month_number(file_name: Column | str) -> Column:
    """Extract the month (1-12) from a name like ``2020-Feb.csv``, or null if it does not match."""
    abbreviation = F.regexp_extract(file_name, rf"\A{FILE_NAME_PATTERN}\z", 1)
    return F.nullifzero(F.array_position(F.lit(MONTH_NAMES), abbreviation)).cast("int")


def restore_month_file(lines: DataFrame, folder: str, month: Month) -> None:
    """Restore a month's CSV export by writing its archived lines verbatim and in parallel.

    The output is a directory of part files. The header line is used as the only column name and
    quoting is disabled, so every part file starts with the original header.
    """
    verbatim_options = {
        "quote": "",
        "escapeQuotes": False,
        "sep": "\x1f",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    month_lines = (
        lines.filter(F.col("file_name") == month.file_name).select("line").toDF(HEADER)
    )
    month_lines.write.options(header=True, **verbatim_options).csv(
        f"{folder}/{month.file_name}"
    )


def _parse_events(lines: DataFrame, *extra_cols: str) -> DataFrame:
    return parse_lines(lines.withColumnRenamed("value", "line")).select(
        *EVENT_FIELDS, *extra_cols
    )


def _finite_price() -> Column:
    """Return the price, or null if it is NaN or infinite (the CSV reader accepts both)."""
    return F.when(F.abs("price") < float("inf"), F.col("price"))
