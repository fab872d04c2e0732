"""Customer-experience metrics: net promoter score over ``nps_responses``
and support load over ``support_tickets``.

A reply is a promoter at score >= 9, neutral at 7-8 and a detractor
otherwise, a NULL score included.  Shares are exact ratios rounded half away
from zero; NPS is the difference of the unrounded shares, rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions.classify import is_detractor, is_neutral, is_promoter
from tablero.functions.dates import in_days, month_key
from tablero.functions.numbers import ratio_half_up
from tablero.operators.quantiles import exact_quantiles
from tablero.operators.relational import with_share
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH
from tablero.sources.tables import read_table

# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the group.
APPROX_ACCURACY = 10_000


def nps_counts() -> list[Column]:
    """Aggregates over a ``score`` column: total and the three class counts."""
    score = F.col("score")
    return [F.count(F.lit(1)).alias("respuestas_totales"),
            F.count_if(is_promoter(score)).alias("_prom"),
            F.count_if(is_neutral(score)).alias("_neut"),
            F.count_if(is_detractor(score)).alias("_det")]


def nps_shares(total: Column, prom: Column, neut: Column, det: Column) -> list[Column]:
    return [ratio_half_up(prom, total, 1, scale=100).alias("pct_promotores"),
            ratio_half_up(neut, total, 1, scale=100).alias("pct_neutros"),
            ratio_half_up(det, total, 1, scale=100).alias("pct_detractores"),
            ratio_half_up(prom - det, total, 1, scale=100).alias("nps")]


def _share_cols() -> list[Column]:
    return nps_shares(F.col("respuestas_totales"), F.col("_prom"), F.col("_neut"),
                      F.col("_det"))


def nps_monthly(nps: DataFrame, period: Period | str) -> DataFrame:
    """One row: replies of the month and the class shares and NPS."""
    p = Period.parse(period)
    rows = nps.filter(in_days(nps, "response_date", p.start, p.end))
    return rows.agg(*nps_counts()).select("respuestas_totales", *_share_cols())


def nps_mom(nps: DataFrame, period: Period | str) -> DataFrame:
    """NPS of the month and of the month before, two rows always."""
    p = Period.parse(period)
    prev = p.previous
    rows = nps.filter(in_days(nps, "response_date", prev.start, p.end))
    cur = F.col("response_date") >= F.lit(p.start).cast("timestamp_ntz")
    score = F.col("score")
    agg = rows.agg(*[c for side in ("cur", "prev") for c in (
        F.count_if(cur if side == "cur" else ~cur).alias(f"n_{side}"),
        F.count_if((cur if side == "cur" else ~cur) & is_promoter(score)).alias(f"p_{side}"),
        F.count_if((cur if side == "cur" else ~cur) & is_neutral(score)).alias(f"u_{side}"),
        F.count_if((cur if side == "cur" else ~cur) & is_detractor(score)).alias(f"d_{side}"),
    )])

    def row(label: str, first, last, side: str) -> Column:
        shares = nps_shares(F.col(f"n_{side}"), F.col(f"p_{side}"), F.col(f"u_{side}"),
                            F.col(f"d_{side}"))
        return F.struct(F.lit(label).alias("periodo"), F.lit(first).alias("fecha_inicio"),
                        F.lit(last).alias("fecha_fin"),
                        F.col(f"n_{side}").alias("respuestas_totales"), *shares)

    return agg.select(F.inline(F.array(row("Mes actual", p.start, p.end, "cur"),
                                       row("Mes anterior", prev.start, prev.end, "prev"))))


def nps_monthly_series(nps: DataFrame) -> DataFrame:
    """NPS and class shares for every month with replies."""
    return (nps.groupBy(month_key(F.col("response_date")).alias("mes"))
            .agg(*nps_counts())
            .select("mes", "respuestas_totales", *_share_cols()))


def nps_by_touchpoint(nps: DataFrame) -> DataFrame:
    """NPS and class shares per month and touchpoint."""
    return (nps.groupBy(month_key(F.col("response_date")).alias("mes"), "touchpoint")
            .agg(*nps_counts())
            .select("mes", "touchpoint", "respuestas_totales", *_share_cols()))


def mean_hours(hours: Column) -> Column:
    """Mean of the hours, rounded to one decimal with halves away from zero.

    Hours are summed as decimals, so 0.6 and 0.7 make 0.65 and thus 0.7, and the order
    of the rows does not matter.  Null and non-finite hours do not count."""
    exact = hours.try_cast("decimal(24,6)")
    return ratio_half_up((F.sum(exact) * 1_000_000).cast("decimal(38,0)"), F.count(exact) * 1_000_000, 1)


def _ticket_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"),
        mean_hours(F.col("resolution_time_hours")).alias("tiempo_resolucion_promedio_hs"))


def tickets_by_reason(tickets: DataFrame, period: Period | str) -> DataFrame:
    """Tickets of the month per reason (as stored), share and mean hours."""
    p = Period.parse(period)
    rows = tickets.filter(in_days(tickets, "created_at", p.start, p.end))
    grouped = with_share(_ticket_groups(rows, ["motivo"]), "tickets", "pct_total", dp=2)
    return (grouped.select("motivo", "tickets", "pct_total", "tiempo_resolucion_promedio_hs")
            .orderBy(F.col("tickets").desc(), F.col("motivo").asc_nulls_last()))


def tickets_by_reason_monthly(tickets: DataFrame) -> DataFrame:
    rows = tickets.withColumn("mes", month_key(F.col("created_at")))
    grouped = with_share(_ticket_groups(rows, ["mes", "motivo"]), "tickets", "pct_total",
                         by=["mes"], dp=2)
    return grouped.select("mes", "motivo", "tickets", "pct_total",
                          "tiempo_resolucion_promedio_hs")


def tickets_by_reason_mom(tickets: DataFrame, period: Period | str) -> DataFrame:
    p = Period.parse(period)
    prev = p.previous
    rows = tickets.filter(in_days(tickets, "created_at", prev.start, p.end))
    cur = F.col("created_at") >= F.lit(p.start).cast("timestamp_ntz")
    return (rows.groupBy("motivo")
            .agg(F.count_if(cur).alias("tickets_actual"),
                 F.count_if(~cur).alias("tickets_anterior"))
            .withColumn("diferencia", F.col("tickets_actual") - F.col("tickets_anterior")))


def ticket_resolution_quantiles(tickets: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile of resolution hours."""
    hours = F.col("resolution_time_hours")
    rows = tickets.select(month_key(F.col("created_at")).alias("mes"), "motivo", hours)
    counts = rows.groupBy("mes", "motivo").agg(F.count(hours).alias("n"), F.max(hours).alias("max_hs"))
    found = exact_quantiles(rows, ["mes", "motivo"], "resolution_time_hours", {"p50_hs": 0.5, "p90_hs": 0.9})
    found = found.withColumnsRenamed({"mes": "_mes", "motivo": "_motivo"})
    same = (F.col("mes") == F.col("_mes")) & F.col("motivo").eqNullSafe(F.col("_motivo"))
    return counts.join(found, same, "left").select("mes", "motivo", "n", "p50_hs", "p90_hs", "max_hs")


def support_backlog(tickets: DataFrame) -> DataFrame:
    """Tickets open at the end of each day per channel, their mean age in hours, and the
    day's new and resolved ones.

    A ticket is resolved its hours after it was created; without hours it stays open if its
    status says so, and does not count otherwise.  Tickets are added up by the day they
    come and the day they go; running sums over days, one row each, give the rest."""
    hours = F.col("resolution_time_hours")
    known = hours.isNotNull() & ~F.isnan(hours) & (F.abs(hours) < float("inf"))
    after = F.round(F.greatest(hours, F.lit(0.0)) * 3_600_000_000).cast("bigint")
    first, last = tickets.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    since = F.timestamp_diff("MICROSECOND", F.lit(first).cast("timestamp_ntz"), F.col("created_at")).cast("decimal(38,0)")
    rows = tickets.filter(known | F.col("status").isin("open", "pending")).select(
        "channel", since.alias("since"), F.to_date("created_at").alias("created"),
        F.when(known, F.to_date(F.timestamp_add("MICROSECOND", after, F.col("created_at")))).alias("resolved"))
    moves = rows.select("channel", F.inline(F.array(
        F.struct(F.col("created").alias("fecha"), F.lit(1).alias("new"), F.lit(0).alias("done"), F.col("since")),
        F.struct(F.col("resolved").alias("fecha"), F.lit(0).alias("new"), F.lit(1).alias("done"), (-F.col("since")).alias("since")))))
    by_day = moves.groupBy(F.col("channel").alias("_channel"), F.col("fecha").alias("_fecha")).agg(
        F.sum("new").alias("new"), F.sum("done").alias("done"), F.sum("since").alias("since"))
    days = tickets.select("channel").distinct().withColumn(
        "fecha", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    running = Window.partitionBy("channel").orderBy("fecha")
    zero = F.lit(0)
    counted = days.join(by_day, F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("fecha") == F.col("_fecha")), "left").select(
        "fecha", "channel", F.coalesce("new", zero).alias("nuevos"), F.coalesce("done", zero).alias("resueltos"),
        F.sum(F.coalesce("new", zero) - F.coalesce("done", zero)).over(running).alias("abiertos"),
        F.sum(F.coalesce("since", zero)).over(running).alias("since"))
    end = (F.date_diff("fecha", F.lit(first).cast("date")) + 1).cast("double") * 24
    age = end - F.col("since").cast("double") / 3_600_000_000 / F.col("abiertos")
    return counted.select("fecha", "channel", "nuevos", "resueltos", "abiertos",
                          F.when(F.col("abiertos") > 0, age).alias("antiguedad_media_hs"))


def support_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return support_backlog(read_table(spark, root, "support_tickets",
                                      ["channel", "status", "created_at", "resolution_time_hours"]))


def tickets_by_channel_status(tickets: DataFrame) -> DataFrame:
    """Tickets per month, support channel and status, with the share of the
    month and mean resolution hours (NULL for tickets still open)."""
    rows = tickets.withColumn("mes", month_key(F.col("created_at")))
    grouped = with_share(_ticket_groups(rows, ["mes", "channel", "status"]), "tickets",
                         "pct_total", by=["mes"], dp=2)
    return grouped.select("mes", "channel", "status", "tickets", "pct_total",
                          "tiempo_resolucion_promedio_hs")


def approx_ticket_resolution_quantiles(tickets: DataFrame,
                                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Median and 90th percentile from a mergeable quantile sketch, for groups
    too large to hold their distinct values."""
    hours = F.col("resolution_time_hours")
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (tickets.filter(hours.isNotNull())
            .groupBy(month_key(F.col("created_at")).alias("mes"), "motivo")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("mes", "motivo", "n",
                    F.col("_q")[0].alias("p50_hs"), F.col("_q")[1].alias("p90_hs")))


# Jobs over the tables under ``root``.

def _nps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nps_responses", ["response_date", "score"])


def _tickets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "support_tickets",
                      ["created_at", "motivo", "resolution_time_hours"])


def nps_monthly_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return nps_monthly(_nps(spark, root), month)


def nps_mom_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return nps_mom(_nps(spark, root), month)


def nps_monthly_series_job(spark: SparkSession, root: str) -> DataFrame:
    return nps_monthly_series(_nps(spark, root))


def tickets_by_reason_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return tickets_by_reason(_tickets(spark, root), month)


def tickets_by_reason_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return tickets_by_reason_monthly(_tickets(spark, root))


def tickets_by_reason_mom_job(spark: SparkSession, root: str,
                              month: str = DEFAULT_MONTH) -> DataFrame:
    return tickets_by_reason_mom(_tickets(spark, root), month)


def ticket_resolution_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_resolution_quantiles(_tickets(spark, root))


def approx_ticket_resolution_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_ticket_resolution_quantiles(_tickets(spark, root))


def nps_by_touchpoint_job(spark: SparkSession, root: str) -> DataFrame:
    return nps_by_touchpoint(read_table(spark, root, "nps_responses",
                                        ["response_date", "score", "touchpoint"]))


def tickets_by_channel_status_job(spark: SparkSession, root: str) -> DataFrame:
    return tickets_by_channel_status(read_table(
        spark, root, "support_tickets",
        ["created_at", "channel", "status", "resolution_time_hours"]))
