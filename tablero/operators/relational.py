"""Shares, ranking and dimension joins.

All of these run after an aggregation has shrunk the data to one row per
group, so the windows they open are over groups, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions.numbers import ratio_half_even, ratio_half_up

def with_share(df: DataFrame, count_col: str, out: str, by: Sequence[str] = (),
               dp: int = 2, half_even: bool = False) -> DataFrame:
    """Add ``out`` = 100 * count / total count of the rows sharing ``by``,
    rounded exactly to ``dp`` decimals."""
    total = F.sum(count_col).over(Window.partitionBy(*by))
    rounder = ratio_half_even if half_even else ratio_half_up
    return df.withColumn(out, rounder(F.col(count_col), total, dp, scale=100))


def with_share_of_many(df: DataFrame, count_col: str, out: str, by: Sequence[str] = (),
                       dp: int = 2) -> DataFrame:
    """``with_share`` (halves to even) for groups that grow with the data, such as
    free texts: totals are summed apart and joined back, so no task has to hold
    all groups that share ``by``."""
    whole = df.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.sum(count_col).alias("_total"))
    if by:
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
        df, total = df.join(whole, same), F.col("_total")
    else:
        total = whole.scalar()
    return df.withColumn(out, ratio_half_even(F.col(count_col), total, dp, scale=100)).drop(
        "_total", *[f"_{c}" for c in by])


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                out: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` within each ``by`` group."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def active_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep groups where any of ``cols`` is above zero."""
    return df.filter(F.greatest(*[F.col(c) for c in cols]) > 0)
