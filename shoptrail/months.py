"""Calendar month type, the unit of work for batch jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# English month abbreviations, as used in export file names such as 2020-Jan.csv.
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted and parsed as ``YYYY-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must lie between 1 and 12, not {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Month:
        year, month = text.split("-")
        return cls(int(year), int(month))

    @property
    def file_name(self) -> str:
        """The name of the month's CSV export."""
        return f"{self.year}-{MONTH_NAMES[self.month - 1]}.csv"

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return self.following().first_day - timedelta(days=1)

    def following(self) -> Month:
        return self._shifted(1)

    def preceding(self) -> Month:
        return self._shifted(-1)

    def _shifted(self, months: int) -> Month:
        year, index = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, index + 1)
