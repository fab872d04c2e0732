"""Report periods.

A report runs for one calendar month.  The period carries the month's first
and last day and those of the month before; they are bound into plans as
literals so Catalyst folds them and pushes the range into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from dataclasses import dataclass

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")


def _last_day(year: int, month: int) -> dt.date:
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def _shift_months(year: int, month: int, delta: int) -> tuple[int, int]:
    index = year * 12 + (month - 1) + delta
    return index // 12, index % 12 + 1


@dataclass(frozen=True)
class Period:
    """One calendar month, e.g. ``Period.parse("2026-03")``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month out of range: {self.month}")

    @classmethod
    def parse(cls, text: str | Period) -> Period:
        if isinstance(text, Period):
            return text
        match = _MONTH.match(text.strip())
        if not match:
            raise ValueError(f"expected YYYY-MM, got {text!r}")
        return cls(int(match.group(1)), int(match.group(2)))

    @property
    def key(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def start(self) -> dt.date:
        return dt.date(self.year, self.month, 1)

    @property
    def end(self) -> dt.date:
        return _last_day(self.year, self.month)

    def shift(self, months: int) -> Period:
        return Period(*_shift_months(self.year, self.month, months))

    @property
    def previous(self) -> Period:
        return self.shift(-1)

    @property
    def next_start(self) -> dt.date:
        return self.shift(1).start

    def trailing_start_from_end(self, months: int = 5) -> dt.date:
        """``end`` minus ``months`` calendar months, clamped to month end.

        This is how the campaign trend anchors its window: on the last day of
        the report month, so the first month of the window is partial
        (2026-03 gives 2025-10-31, 2026-02 gives 2025-09-28).
        """
        year, month = _shift_months(self.year, self.month, -months)
        return dt.date(year, month, min(self.end.day, _last_day(year, month).day))

    def trailing_start_of_month(self, months: int = 5) -> dt.date:
        """First day of the month ``months`` before this one (effort trend)."""
        return self.shift(-months).start

    def sql_args(self) -> dict[str, object]:
        """Named parameters for ``spark.sql(query, args=...)``."""
        prev = self.previous
        return {
            "year": self.year,
            "month": self.month,
            "start_date": self.start,
            "end_date": self.end,
            "prev_start_date": prev.start,
            "prev_end_date": prev.end,
        }
