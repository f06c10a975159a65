"""Crash recovery drill: inject failures at critical points of a monthly run, then resume it."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.monthly import MonthlyJob
from shoptrail.sources.warehouse import FolderWarehouse, Warehouse

# The tables written before each crash: first none, then only some of the dimensions.
CRASH_POINTS = [(), ("dim_date", "dim_time", "dim_category")]


class SimulatedCrash(BaseException):
    """Aborts a run like a killed process, bypassing retries and cleanup."""


class CrashingWarehouse(FolderWarehouse):
    """Raises ``SimulatedCrash`` when staging any table other than the allowed ones."""

    def __init__(
        self, spark: SparkSession, path: str, allowed_tables: Collection[str]
    ) -> None:
        super().__init__(spark, path)
        self.written = allowed_tables

    def stage(self, name: str, df: DataFrame) -> int:
        if name not in self.written:
            raise SimulatedCrash(f"before {name}")
        return super().stage(name, df)


def run_with_simulated_crashes(
    spark: SparkSession,
    warehouse_path: str,
    job_factory: Callable[[Warehouse], MonthlyJob],
) -> MonthlyJob:
    """Crash a run after its store write, then between two tables, and then run it to completion.

    Each attempt uses a new job, so recovery relies only on persisted state. Returns the final job.
    """
    for allowed_tables in CRASH_POINTS:
        try:
            job_factory(CrashingWarehouse(spark, warehouse_path, allowed_tables)).run()
        except SimulatedCrash:
            continue
        raise RuntimeError("the run finished without reaching its stop")
    job = job_factory(FolderWarehouse(spark, warehouse_path))
    job.run()
    return job
