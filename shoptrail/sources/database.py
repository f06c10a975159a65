"""Warehouse backed by a relational database over JDBC."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.months import Month
from shoptrail.operators.checkpoints import materialize_and_measure
from shoptrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.shoptrail.jdbc."
PASSWORD_ENV_VAR = "SHOPTRAIL_JDBC_PASSWORD"

# numPartitions caps the number of concurrent connections per read or write.
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000"}

# Maximum attempts to write a staging table before a row count mismatch fails the load.
MAX_STAGING_ATTEMPTS = 3

# Behaviour when the table already exists: replace it, append to it, skip the write, or fail.
SAVE_MODES = ["overwrite", "append", "ignore", "error"]

# Indexed integer partition column for each table too large to read over one connection. Rows are
# inserted in runs of ascending IDs, so an ID range scan touches few table pages.
JDBC_PARTITION_COLUMNS = {"fact_events": "event_id"}


class TableExistsError(RuntimeError):
    """Raised when a write in 'error' mode targets an existing table."""


class DatabaseWarehouse(Warehouse):
    """JDBC warehouse that loads staging tables from executors and swaps them in by renaming.

    The swap runs in one transaction and is atomic where DDL is transactional, as in PostgreSQL
    and Derby. ``options`` are Spark JDBC data source options, such as ``user`` and ``password``.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark, tables_at_once=1)
        self.url = url
        self.options = {**DEFAULT_OPTIONS, **(options or {})}

    def save(self, name: str, df: DataFrame, mode: str = "overwrite") -> int:
        """Atomically write a table in one of ``SAVE_MODES`` and return the number of rows written.

        Appends are also staged, so task retries cannot introduce duplicate rows.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"the mode must be one of {SAVE_MODES}, not {mode!r}")
        exists = self.has_table(name)
        if exists and mode == "error":
            raise TableExistsError(f"table {name} already exists")
        if exists and mode == "ignore":
            log.info("%s: 0 rows written, as it already exists", name)
            return 0
        rows_written = self._write(name, df)
        if exists and mode == "append":
            columns = ", ".join(map(self._quoted, df.columns))
            insert_sql = (
                f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {_staging(name)}"
            )
            self._commit([insert_sql, f"DROP TABLE {_staging(name)}"])
        else:
            self._replace([name])
        return rows_written

    def has_table(self, name: str) -> bool:
        with self._connect() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {name} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def greatest(self, name: str, column: str) -> int:
        """Return the maximum of an integer column, or 0 if the table is empty."""
        return self._number(f"SELECT MAX({self._quoted(column)}) FROM {name}")

    def stage(self, name: str, df: DataFrame) -> int:
        """Write ``df`` to a staging table and return the validated row count.

        The data is materialized first so that the connection limit does not throttle the whole
        plan. A task that fails just after committing is retried and inserts duplicate rows. The
        row count check detects this, and the staging table is then rewritten.
        """
        df, metrics = materialize_and_measure(df, rows=F.count("*"))
        staging_table = _staging(name)
        for _ in range(MAX_STAGING_ATTEMPTS):
            df.write.jdbc(
                self.url, staging_table, mode="overwrite", properties=self.options
            )
            row_count = self._number(f"SELECT COUNT(*) FROM {staging_table}")
            if row_count == metrics["rows"]:
                return row_count
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                row_count,
                metrics["rows"],
            )
        raise ValueError(
            f"{metrics['rows']} rows were sent, but the database holds {row_count}"
        )

    def switch(self, names: list[str], month: Month) -> None:
        self._replace(names)

    def read(self, name: str) -> DataFrame:
        """Read a live table. The event fact table is read in parallel by indexed ID range."""
        options = dict(self.options)
        if column := JDBC_PARTITION_COLUMNS.get(name):
            min_id = self._number(f"SELECT MIN({self._quoted(column)}) FROM {name}")
            max_id = self.greatest(name, column)
            options.update(
                partitionColumn=column, lowerBound=str(min_id), upperBound=str(max_id)
            )
        return self.spark.read.jdbc(
            self.url, name, properties={"fetchsize": "10000", **options}
        )

    def _replacing(self, name: str) -> list[str]:
        """Return the SQL statements that replace a live table with its staging table."""
        is_derby = self.url.startswith("jdbc:derby:")
        rename_template = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {name}"] if self.has_table(name) else []
        return [*drop_statements, rename_template.format(_staging(name), name)]

    def _replace(self, names: list[str]) -> None:
        """Swap in the staging tables, indexing them first so index builds do not block readers."""
        index_statements = [
            f"CREATE INDEX {name}_{uuid.uuid4().hex} ON {_staging(name)} ({self._quoted(column)})"
            for name, column in JDBC_PARTITION_COLUMNS.items()
            if name in names
        ]
        self._commit(
            index_statements + [sql for name in names for sql in self._replacing(name)]
        )

    def _commit(self, statements: list[str]) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _number(self, query: str) -> int:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def configured_database(spark: SparkSession) -> DatabaseWarehouse | None:
    """The database at ``spark.shoptrail.jdbc.url``, if the session names one.

    Other settings with that prefix are passed on as JDBC options. The password can come from
    the environment instead, which keeps it off command lines.
    """
    options = {
        key.removeprefix(SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTING_PREFIX)
    }
    if "url" not in options:
        return None
    if PASSWORD_ENV_VAR in os.environ:
        options.setdefault("password", os.environ[PASSWORD_ENV_VAR])
    return DatabaseWarehouse(spark, options.pop("url"), options)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[DatabaseWarehouse]:
    """Yield a warehouse backed by a temporary in-memory Derby database. Requires local mode."""
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors reach"
        )
    java = spark._jvm.java
    # Prevent Derby from leaving a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield DatabaseWarehouse(spark, f"{url};create=true")
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _staging(name: str) -> str:
    return f"{name}_staging"
