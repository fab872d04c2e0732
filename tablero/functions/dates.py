"""Date and month helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Spanish three-letter month labels used on the report charts, January first.
MONTH_LABELS = ["ene", "feb", "mar", "abr", "may", "jun",
                "jul", "ago", "sep", "oct", "nov", "dic"]

START_FORMAT = "yyyy-MM-dd HH:mm:ss"
_START_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def month_key(col: Column) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(col, "yyyy-MM")


def month_label(col: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), F.month(col))


def parse_start(col: Column) -> Column:
    """Text in exactly ``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz, else NULL
    (other layouts, impossible dates and blanks drop out)."""
    valid = col.rlike(_START_SHAPE) & F.try_to_timestamp(col, F.lit(START_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(col, F.lit(START_FORMAT)))


def ntz(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def in_days(df: DataFrame, name: str, first: dt.date, last: dt.date) -> Column:
    """Rows whose day of ``name`` lies in [first, last].

    Timestamps are compared as a half-open range on the raw column, so the
    predicate reaches the Parquet reader and a time at the last microsecond
    of ``last`` still belongs to it."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, DateType):
        return col.between(F.lit(first), F.lit(last))
    return (col >= ntz(first)) & (col < ntz(last + dt.timedelta(days=1)))


def ts_in_days(col: Column, first: dt.date, last: dt.date) -> Column:
    """Like ``in_days`` for a computed timestamp_ntz column."""
    return (col >= ntz(first)) & (col < ntz(last + dt.timedelta(days=1)))


def month_bounds(year: Column, month: Column) -> Column:
    """First and last day of a month and of the month before, as a struct of
    columns, so a table of many periods can be bound in one pass."""
    start = F.make_date(year, month, F.lit(1))
    prev = F.add_months(start, -1)
    return F.struct(start.alias("start_date"), F.last_day(start).alias("end_date"),
                    prev.alias("prev_start_date"), F.last_day(prev).alias("prev_end_date"))
