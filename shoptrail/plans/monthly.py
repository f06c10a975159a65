"""The monthly job: extract the cursor's month, load the warehouse, advance the cursor."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoptrail.months import Month
from shoptrail.plans.extract import extract_file, file_load_id
from shoptrail.plans.load import load_month
from shoptrail.sources.state import MonthCursor
from shoptrail.sources.store import EventStore
from shoptrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyJob:
    """Processes one month per call to ``run``; trigger it from any scheduler.

    All progress is persisted in the store, the warehouse and the cursor. The cursor advances last,
    so rerunning after a failure at any point completes the same month.
    """

    read_file: Callable[[Month], DataFrame]
    store: EventStore
    warehouse: Warehouse
    cursor: MonthCursor
    retries: int = 1
    retry_delay_seconds: float = 60

    def run(self) -> Month:
        """Process the cursor's month and return it."""
        month = self.cursor.get()
        if not self.store.holds(file_load_id(month)):
            self._attempt(
                "extract",
                lambda: extract_file(self.read_file(month), self.store, month),
            )
        self._attempt("load", lambda: load_month(self.store, self.warehouse, month))
        self.cursor.set(month.following())
        log.info("%s is loaded; %s is next", month, month.following())
        return month

    def _attempt(self, step_name: str, step: Callable[[], object]) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                step()
                return
            except Exception:
                if not retries_left:
                    raise
                log.exception(
                    "%s failed; trying again in %s s",
                    step_name,
                    self.retry_delay_seconds,
                )
                time.sleep(self.retry_delay_seconds)
