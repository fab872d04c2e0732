"""Report-level jobs: daily and monthly headline figures across sources, the
monthly backfill store, the one-month report run, and a caller's SQL with the
report period bound.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.classify import is_detractor, is_promoter
from tablero.functions.dates import in_days, month_key, parse_start
from tablero.functions.numbers import ratio_half_up
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH, business, campaigns, cx, surveys, topics
from tablero.plans.business import MONEY, money_mean
from tablero.session import list_dirs, make_dir, stable_path
from tablero.sources.tables import read_table, table_path
from tablero.sources.versioned_store import VersionedStore

PROJECT_TABLES = ["payments", "nps_responses", "support_tickets", "campaigns", "campaign_events",
                  "page_tracks", "survey_responses", "survey_exports", "theme_replies",
                  "theme_examples"]


def _sources(spark: SparkSession, root: str):
    payments = read_table(spark, root, "payments", ["created_at", "amount"])
    nps = read_table(spark, root, "nps_responses", ["response_date", "score"])
    tickets = read_table(spark, root, "support_tickets", ["created_at", "resolution_time_hours"])
    return payments, nps, tickets


def daily_kpis(payments: DataFrame, nps: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per day with any activity: payments, amount, NPS replies and tickets.

    Each source is aggregated on its own (map-side partial aggregation), then
    the small daily tables are stacked and summed, so no raw rows are joined."""
    zero = F.lit(0).cast("long")
    pay = payments.groupBy(F.to_date("created_at").alias("fecha")).agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("amount").alias("monto_total")).select(
        "fecha", "transacciones", "monto_total", zero.alias("nps_respuestas"), zero.alias("tickets"))
    rep = nps.groupBy(F.to_date("response_date").alias("fecha")).agg(
        F.count(F.lit(1)).alias("nps_respuestas")).select(
        "fecha", zero.alias("transacciones"), F.lit(None).cast(MONEY).alias("monto_total"),
        "nps_respuestas", zero.alias("tickets"))
    tic = tickets.groupBy(F.to_date("created_at").alias("fecha")).agg(
        F.count(F.lit(1)).alias("tickets")).select(
        "fecha", zero.alias("transacciones"), F.lit(None).cast(MONEY).alias("monto_total"),
        zero.alias("nps_respuestas"), "tickets")
    return (pay.unionByName(rep).unionByName(tic).groupBy("fecha")
            .agg(F.sum("transacciones").alias("transacciones"),
                 F.sum("monto_total").cast(MONEY).alias("monto_total"),
                 F.sum("nps_respuestas").alias("nps_respuestas"),
                 F.sum("tickets").alias("tickets"))
            .orderBy("fecha"))


def monthly_kpis(payments: DataFrame, nps: DataFrame, tickets: DataFrame,
                 months: list[str]) -> DataFrame:
    """Headline figures for each month in ``months`` (empty months included)."""
    spark = payments.sparkSession
    spine = spark.createDataFrame([(m,) for m in months], "mes string")
    pay = payments.groupBy(month_key(F.col("created_at")).alias("mes")).agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("amount").alias("_sum"),
        F.count("amount").alias("_nn"))
    score = F.col("score")
    rep = nps.groupBy(month_key(F.col("response_date")).alias("mes")).agg(
        F.count(F.lit(1)).alias("nps_respuestas"), F.count_if(is_promoter(score)).alias("_p"),
        F.count_if(is_detractor(score)).alias("_d"))
    tic = tickets.groupBy(month_key(F.col("created_at")).alias("mes")).agg(
        F.count(F.lit(1)).alias("tickets"),
        cx.mean_hours(F.col("resolution_time_hours")).alias("tiempo_resolucion_promedio_hs"))
    joined = (spine.join(pay, "mes", "left").join(rep, "mes", "left").join(tic, "mes", "left"))
    n = F.coalesce(F.col("nps_respuestas"), F.lit(0))
    return joined.select(
        "mes",
        F.coalesce(F.col("transacciones"), F.lit(0)).alias("transacciones"),
        F.col("_sum").cast(MONEY).alias("revenue_total"),
        money_mean(F.col("_sum"), F.col("_nn")).alias("ticket_promedio"),
        n.alias("nps_respuestas"),
        ratio_half_up(F.col("_p") - F.col("_d"), n, 1, scale=100).alias("nps"),
        F.coalesce(F.col("tickets"), F.lit(0)).alias("tickets"),
        "tiempo_resolucion_promedio_hs")


KPI_COLUMNS = (f"mes string, transacciones bigint, revenue_total {MONEY}, ticket_promedio double, "
               "nps_respuestas bigint, nps double, tickets bigint, tiempo_resolucion_promedio_hs double")


def _month_range(first: dt.date, last: dt.date) -> list[Period]:
    p, end = Period(first.year, first.month), Period(last.year, last.month)
    out = []
    while (p.year, p.month) <= (end.year, end.month):
        out.append(p)
        p = p.shift(1)
    return out


# Entry of a backfill run's log once all its months are stored.
FINISHED = "finished"


def kpi_backfill(spark: SparkSession, payments: DataFrame, nps: DataFrame, tickets: DataFrame,
                 store: str, months: list[str] | None = None,
                 months_per_job: int = 6) -> DataFrame:
    """Write one partition per month of the headline figures into ``store``.

    Without ``months``, every month from the earliest to the latest with data
    is computed anew, and stored months outside that range are emptied.  A log
    beside the partitions holds what each run has done, so that a run which was
    stopped is resumed where it left off.  Given ``months``, exactly those are
    recomputed and replace their own partitions only.  Months are written in
    contiguous chunks whose date range is pushed into the scans; a chunk's months
    become valid at once."""
    kept = _kpi_months(spark, store)
    if months is None:
        bounds = (payments.select(F.to_date("created_at").alias("d"))
                  .unionByName(nps.select(F.to_date("response_date").alias("d")))
                  .unionByName(tickets.select(F.to_date("created_at").alias("d")))
                  .agg(F.min("d"), F.max("d")).first())
        if bounds[0] is None:
            kept.replace(monthly_kpis(payments, nps, tickets, []), "mes", kept.parts())
            return read_kpi_store(spark, store)
        runs = f"{store.rstrip('/')}/_runs"
        known = sorted(list_dirs(spark, runs))
        done = set(list_dirs(spark, f"{runs}/{known[-1]}")) if known else {FINISHED}
        if FINISHED in done:
            log, done = f"{runs}/{len(known):08d}", set()
        else:
            log = f"{runs}/{known[-1]}"
        due = [p for p in _month_range(bounds[0], bounds[1]) if p.key not in done]
    else:
        log = None
        due = sorted({Period.parse(m) for m in months}, key=lambda p: (p.year, p.month))
    for i in range(0, len(due), months_per_job):
        chunk = due[i:i + months_per_job]
        first, last = chunk[0].start, chunk[-1].end
        figures = monthly_kpis(payments.filter(in_days(payments, "created_at", first, last)),
                               nps.filter(in_days(nps, "response_date", first, last)),
                               tickets.filter(in_days(tickets, "created_at", first, last)),
                               [p.key for p in chunk])
        kept.replace(figures, "mes", [p.key for p in chunk])
        for p in chunk if log else []:
            make_dir(spark, f"{log}/{p.key}")
    if log:
        gone = set(kept.parts()) - {p.key for p in _month_range(bounds[0], bounds[1])}
        if gone:
            kept.replace(monthly_kpis(payments, nps, tickets, []), "mes", gone)
        make_dir(spark, f"{log}/{FINISHED}")
    return read_kpi_store(spark, store)


def _kpi_months(spark: SparkSession, store: str) -> VersionedStore:
    return VersionedStore(spark, f"{store.rstrip('/')}/months")


def read_kpi_store(spark: SparkSession, store: str) -> DataFrame:
    return _kpi_months(spark, store).read(KPI_COLUMNS)


MONTHLY_CARDS = {
    "revenue_mom": business.revenue_mom_job,
    "top_categories": business.top_categories_job,
    "daily_transactions": business.daily_transactions_job,
    "nps_monthly": cx.nps_monthly_job,
    "tickets_by_reason": cx.tickets_by_reason_job,
    "campaign_funnel": campaigns.campaign_funnel_job,
    "campaign_trend": campaigns.campaign_trend_job,
    "ces_monthly_trend": surveys.ces_monthly_trend_job,
    "response_time_stats": surveys.response_time_stats_job,
    "awareness_distribution": surveys.awareness_distribution_job,
    "doubt_volume": topics.doubt_volume_job,
    "doubt_topics": topics.doubt_topics_job,
}


def write_period_snapshot(df: DataFrame, path: str, period: Period | str) -> None:
    """Store ``df`` as the part of ``path`` for one month, replacing that month only, also
    when ``df`` is empty.  Readers see the old rows until the new ones are complete."""
    key = Period.parse(period).key
    VersionedStore(df.sparkSession, path).replace(df, f"'{key}'", [key])


def read_period_snapshot(spark: SparkSession, path: str, period: Period | str) -> DataFrame | None:
    """The stored rows of one month, or None if there are none."""
    folder = VersionedStore(spark, path).parts().get(Period.parse(period).key)
    return spark.read.parquet(folder) if folder else None


def monthly_kpi_report(spark: SparkSession, root: str, period: Period | str,
                       store: str, parallelism: int = 4) -> DataFrame:
    """Run every monthly card for ``period`` and store each under ``<store>/<card>``;
    a rerun replaces only that month (see ``read_period_snapshot``).
    Cards are independent Spark jobs and are submitted ``parallelism`` at a
    time.  Returns the stored row count of each card."""
    p = Period.parse(period)

    def run(card: str) -> tuple[str, str, int]:
        path = f"{store.rstrip('/')}/{card}"
        write_period_snapshot(MONTHLY_CARDS[card](spark, root, p.key), path, p)
        stored = read_period_snapshot(spark, path, p)
        return card, p.key, stored.count() if stored else 0

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(run, MONTHLY_CARDS))
    return spark.createDataFrame(counts, "card string, period string, filas bigint")


# Column that dates the rows of each source.
SOURCE_DAYS = {"campaign_events": "ds_dt", "page_tracks": "ds", "payments": "created_at",
               "nps_responses": "response_date", "support_tickets": "created_at"}


def report_source_check(spark: SparkSession, root: str, period: Period | str) -> DataFrame:
    """Whether each source has the month's data: rows in the month and the one
    before, days of the month without rows, and the latest day.  Surveys are
    listed one by one, and sources without rows too."""
    p = Period.parse(period)
    days = [read_table(spark, root, name, [day]).select(
        F.lit(name).alias("fuente"), F.lit(None).cast("string").alias("survey"), F.to_date(day).alias("dia"))
        for name, day in SOURCE_DAYS.items()]
    days.append(read_table(spark, root, "survey_responses", ["survey", "start_date"]).select(
        F.lit("survey_responses").alias("fuente"), "survey",
        F.to_date(parse_start(F.col("start_date"))).alias("dia")))
    counted = reduce(DataFrame.unionByName, days).groupBy("fuente", "survey", "dia").agg(
        F.count(F.lit(1)).alias("n"))
    day, n = F.col("dia"), F.col("n")
    now, before = day.between(p.start, p.end), day.between(p.previous.start, p.previous.end)
    figures = counted.groupBy(F.col("fuente").alias("_fuente"), F.col("survey").alias("_survey")).agg(
        F.sum(F.when(now, n)).alias("filas"), F.sum(F.when(before, n)).alias("filas_mes_anterior"),
        F.count_if(now).alias("con_datos"), F.max("dia").alias("ultimo_dia"))
    listed = [(name, None) for name in SOURCE_DAYS] + [("survey_responses", s.name) for s in surveys.SURVEYS]
    zero = F.lit(0).cast("long")
    return (spark.createDataFrame(listed, "fuente string, survey string")
            .join(figures, (F.col("fuente") == F.col("_fuente"))
                  & F.col("survey").eqNullSafe(F.col("_survey")), "left")
            .select("fuente", "survey", F.coalesce("filas", zero).alias("filas"),
                    F.coalesce("filas_mes_anterior", zero).alias("filas_mes_anterior"),
                    (F.lit(p.end.day) - F.coalesce("con_datos", zero)).cast("int").alias("dias_sin_datos"),
                    "ultimo_dia"))


# Example SQL over the report tables with the period bound as parameters:
# payments and amount per day of the report month.
DAILY_PAYMENTS_SQL = """
SELECT CAST(created_at AS DATE) AS fecha,
       count(*) AS transacciones,
       CAST(sum(amount) AS DECIMAL(38,2)) AS monto_total
FROM payments
WHERE created_at >= CAST(:start_date AS TIMESTAMP_NTZ)
  AND created_at < CAST(date_add(:end_date, 1) AS TIMESTAMP_NTZ)
GROUP BY CAST(created_at AS DATE)
ORDER BY fecha
"""


def register_tables(spark: SparkSession, root: str, names: list[str] = PROJECT_TABLES) -> None:
    """Expose each table under ``root`` as a temporary view of its name."""
    for name in names:
        spark.read.parquet(table_path(root, name)).createOrReplaceTempView(name)


def period_query(spark: SparkSession, root: str, sql: str, period: Period | str,
                 table: str | None = None) -> DataFrame:
    """Run ``sql`` over the tables with ``:year``, ``:month``, ``:start_date``,
    ``:end_date``, ``:prev_start_date`` and ``:prev_end_date`` bound as typed
    parameters (never spliced into the text).  SQL that serves several tables
    reads ``IDENTIFIER(:table)``."""
    register_tables(spark, root)
    args = Period.parse(period).sql_args()
    return spark.sql(sql, args=args | {"table": table} if table else args)


# Jobs over the tables under ``root``.

def daily_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis(*_sources(spark, root))


def kpi_backfill_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Backfill into ``store``, by default a folder of the shared checkpoint
    area named for the source tables, so a rerun resumes."""
    import hashlib
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    path = store or stable_path(spark, "kpi_backfill", key)
    return kpi_backfill(spark, *_sources(spark, root), store=path)


def monthly_kpi_report_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                           store: str | None = None) -> DataFrame:
    import hashlib
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    return monthly_kpi_report(spark, root, month,
                              store or stable_path(spark, "monthly_kpi_report", key))


def report_source_check_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return report_source_check(spark, root, month)


def period_query_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                     sql: str = DAILY_PAYMENTS_SQL) -> DataFrame:
    return period_query(spark, root, sql, month)
