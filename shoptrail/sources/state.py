"""Crash-safe job state: the month cursor and atomically switched blue-green directories."""

from pyspark.sql import SparkSession

from shoptrail.months import Month
from shoptrail.sources import files

# Initial month for a new cursor.
FIRST_MONTH = Month(2020, 1)


class Journal:
    """An append-only log of short labels.

    Each entry is stored as the name of an empty file, so writes are atomic even on object stores.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def entries(self) -> list[str]:
        name_parts = (
            name.partition("_") for name in files.list_names(self.spark, self.path)
        )
        return [
            label
            for sequence_number, _, label in name_parts
            if sequence_number.isdigit()
        ]

    def add(self, label: str) -> None:
        files.touch(self.spark, f"{self.path}/{len(self.entries()):08d}_{label}")


class MonthCursor:
    """A persistent cursor that tracks the next month for the monthly job to process."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, path)

    def get(self) -> Month:
        """Return the saved month, initializing the cursor to ``FIRST_MONTH`` if it is unset."""
        if not self._journal.entries():
            self.set(FIRST_MONTH)
        return Month.parse(self._journal.entries()[-1])

    def set(self, month: Month) -> None:
        self._journal.add(str(month))


class DoubleBufferedFolder:
    """A blue-green directory pair: readers use the live one while the standby is rewritten."""

    SIDES = ("blue", "green")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._switches = Journal(spark, f"{path}/_switches")

    def history(self) -> list[str]:
        """Return the labels of all recorded switches, oldest first."""
        return self._switches.entries()

    def live(self) -> str:
        switch_count = len(self.history())
        if not switch_count:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return f"{self.path}/{self.SIDES[(switch_count - 1) % 2]}"

    def standby(self) -> str:
        return f"{self.path}/{self.SIDES[len(self.history()) % 2]}"

    def switch(self, label: str) -> None:
        """Atomically promote the standby directory to live and record ``label``."""
        self._switches.add(label)
