"""Sales metrics over ``payments`` (txn_id, user_id, created_at, amount,
category, payment_method).

A payment belongs to the day of ``created_at``.  Counts include repeated rows
and NULL amounts; sums and means take the non-NULL amounts, refunds included,
and are NULL when there are none.  Sums stay exact as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import in_days, month_key
from tablero.functions.numbers import ratio_half_up
from tablero.operators.relational import rank_within, with_share
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH
from tablero.sources.tables import read_table

MONEY = "decimal(38,2)"


def money_sum(col: Column) -> Column:
    return F.sum(col).cast(MONEY)


def money_mean(total: Column, n: Column) -> Column:
    """Mean of an exact sum, as a double; NULL when nothing was summed."""
    return F.when(n > 0, total.cast("double") / n)


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments", ["created_at", "amount", "category"])


def revenue_mom(payments: DataFrame, period: Period | str) -> DataFrame:
    """Count, revenue and mean ticket of the month and of the month before.

    One scan covers both months and one global aggregate computes both, so an
    empty month still yields its row (count 0, NULL sum and mean)."""
    p = Period.parse(period)
    prev = p.previous
    rows = payments.filter(in_days(payments, "created_at", prev.start, p.end))
    cur = F.col("created_at") >= F.lit(p.start).cast("timestamp_ntz")
    amount = F.col("amount")
    agg = rows.agg(
        F.count(F.when(cur, 1)).alias("n_cur"),
        F.sum(F.when(cur, amount)).alias("sum_cur"),
        F.count(F.when(cur, amount)).alias("nn_cur"),
        F.count(F.when(~cur, 1)).alias("n_prev"),
        F.sum(F.when(~cur, amount)).alias("sum_prev"),
        F.count(F.when(~cur, amount)).alias("nn_prev"),
    )

    def row(label: str, first, last, suffix: str) -> Column:
        total = F.col(f"sum_{suffix}")
        return F.struct(
            F.lit(label).alias("periodo"),
            F.lit(first).alias("fecha_inicio"),
            F.lit(last).alias("fecha_fin"),
            F.col(f"n_{suffix}").alias("transacciones"),
            total.cast(MONEY).alias("revenue_total"),
            money_mean(total, F.col(f"nn_{suffix}")).alias("ticket_promedio"),
        )

    return agg.select(F.inline(F.array(row("Mes actual", p.start, p.end, "cur"),
                                       row("Mes anterior", prev.start, prev.end, "prev"))))


def _category_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transacciones"),
        money_sum(F.col("amount")).alias("revenue_total"),
    )


def _revenue_order() -> list[Column]:
    return [F.col("revenue_total").desc_nulls_last(), F.col("category").asc_nulls_last()]


def top_categories(payments: DataFrame, period: Period | str, k: int = 10) -> DataFrame:
    """The ``k`` categories with most revenue in the month, with their share
    of the month's payments (taken before the cut).  Categories group exactly
    as stored; NULL revenue ranks last, ties go to the category."""
    p = Period.parse(period)
    rows = payments.filter(in_days(payments, "created_at", p.start, p.end))
    grouped = with_share(_category_totals(rows, ["category"]), "transacciones",
                         "pct_transacciones", dp=2)
    return (grouped.orderBy(*_revenue_order()).limit(k)
            .select("category", "transacciones", "revenue_total", "pct_transacciones"))


def top_categories_monthly(payments: DataFrame, k: int = 10) -> DataFrame:
    """``top_categories`` for every month of the data, with the rank."""
    rows = payments.withColumn("mes", month_key(F.col("created_at")))
    grouped = with_share(_category_totals(rows, ["mes", "category"]), "transacciones",
                         "pct_transacciones", by=["mes"], dp=2)
    ranked = rank_within(grouped, ["mes"], _revenue_order())
    return (ranked.filter(F.col("rank") <= k)
            .select("mes", "rank", "category", "transacciones", "revenue_total",
                    "pct_transacciones"))


def category_monthly_share(payments: DataFrame) -> DataFrame:
    """Count, revenue and share of the month's payments per month and category."""
    rows = payments.withColumn("mes", month_key(F.col("created_at")))
    grouped = with_share(_category_totals(rows, ["mes", "category"]), "transacciones",
                         "pct_transacciones", by=["mes"], dp=2)
    return grouped.select("mes", "category", "transacciones", "revenue_total",
                          "pct_transacciones")


def category_mom(payments: DataFrame, period: Period | str) -> DataFrame:
    """Per category: count and revenue in the month next to the month before."""
    p = Period.parse(period)
    prev = p.previous
    rows = payments.filter(in_days(payments, "created_at", prev.start, p.end))
    cur = F.col("created_at") >= F.lit(p.start).cast("timestamp_ntz")
    return rows.groupBy("category").agg(
        F.count(F.when(cur, 1)).alias("transacciones_actual"),
        money_sum(F.when(cur, F.col("amount"))).alias("revenue_actual"),
        F.count(F.when(~cur, 1)).alias("transacciones_anterior"),
        money_sum(F.when(~cur, F.col("amount"))).alias("revenue_anterior"),
    )


def daily_transactions(payments: DataFrame, period: Period | str) -> DataFrame:
    """Count and amount per day of the month, days with payments only."""
    p = Period.parse(period)
    rows = payments.filter(in_days(payments, "created_at", p.start, p.end))
    return (rows.groupBy(F.to_date("created_at").alias("fecha"))
            .agg(F.count(F.lit(1)).alias("transacciones"),
                 money_sum(F.col("amount")).alias("monto_total"))
            .orderBy("fecha"))


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Count, revenue and mean ticket per month (the building block of the
    series and of the backfill)."""
    return (payments.groupBy(month_key(F.col("created_at")).alias("mes"))
            .agg(F.count(F.lit(1)).alias("transacciones"),
                 F.sum("amount").alias("_sum"),
                 F.count("amount").alias("_nn"))
            .select("mes", "transacciones",
                    F.col("_sum").cast(MONEY).alias("revenue_total"),
                    money_mean(F.col("_sum"), F.col("_nn")).alias("ticket_promedio")))


def revenue_monthly_series(payments: DataFrame) -> DataFrame:
    """Monthly revenue with the change against the calendar month before.

    The previous month is looked up by key in the (tiny) monthly table, so a
    month without payments gives NULL instead of reaching further back."""
    monthly = monthly_revenue(payments)
    prev = monthly.select(
        month_key(F.add_months(F.to_date(F.concat(F.col("mes"), F.lit("-01"))), 1)).alias("mes"),
        F.col("revenue_total").alias("revenue_prev"))
    joined = monthly.join(prev, "mes", "left")
    rev, prv = F.col("revenue_total"), F.col("revenue_prev")
    return joined.select(
        "mes", "transacciones", "revenue_total", "ticket_promedio", "revenue_prev",
        ratio_half_up(rev - prv, prv, 1, scale=100).alias("cambio_pct"),
    ).orderBy("mes")


def payments_by_method(payments: DataFrame) -> DataFrame:
    """Count, revenue and share of the month's payments per month and payment
    method (as stored, NULL one group)."""
    rows = payments.withColumn("mes", month_key(F.col("created_at")))
    grouped = rows.groupBy("mes", "payment_method").agg(
        F.count(F.lit(1)).alias("transacciones"), money_sum(F.col("amount")).alias("revenue_total"))
    return with_share(grouped, "transacciones", "pct_transacciones", by=["mes"], dp=2)


# Jobs over the tables under ``root``.

def revenue_mom_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return revenue_mom(_payments(spark, root), month)


def top_categories_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return top_categories(_payments(spark, root), month)


def top_categories_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return top_categories_monthly(_payments(spark, root))


def category_monthly_share_job(spark: SparkSession, root: str) -> DataFrame:
    return category_monthly_share(_payments(spark, root))


def category_mom_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return category_mom(_payments(spark, root), month)


def daily_transactions_job(spark: SparkSession, root: str,
                           month: str = DEFAULT_MONTH) -> DataFrame:
    return daily_transactions(_payments(spark, root), month)


def revenue_monthly_series_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_monthly_series(_payments(spark, root))


def payments_by_method_job(spark: SparkSession, root: str) -> DataFrame:
    return payments_by_method(read_table(spark, root, "payments",
                                         ["created_at", "amount", "payment_method"]))
