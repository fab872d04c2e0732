"""What customers do around a payment, a support ticket or a visit to the app.

Joins by time ("the last open before a payment") and sessions work on one user
and day at a time: what earlier days contribute is first reduced to one row per
user and day.  So a user who holds a large share of all rows is spread over
their days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions.classify import is_detractor, is_promoter
from tablero.functions.dates import in_days, month_key
from tablero.functions.numbers import ratio_half_up
from tablero.functions.text import ascii_fold
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH
from tablero.plans.business import MONEY
from tablero.sources.tables import read_table

CREDIT_DAYS = 7     # an open is credited with payments for so long
SUPPORT_DAYS = 30   # a ticket counts as recent for so long
SESSION_GAP = "INTERVAL '30' MINUTE"
MIN_TERM = 3


def campaign_revenue(campaigns: DataFrame, events: DataFrame, payments: DataFrame,
                     period: Period | str) -> DataFrame:
    """The month's payments by the tracked campaign that the payer last opened in
    the seven days before; one row without labels for payments without an open."""
    p = Period.parse(period)
    opens = (events.filter(in_days(events, "event_ts", p.start - dt.timedelta(CREDIT_DAYS), p.end)
                           & (F.col("event_type") == "open") & F.col("user_id").isNotNull())
             .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
             .groupBy("user_id", F.col("event_ts").alias("at")).agg(F.min("campaign_id").alias("campaign_id"))
             .select("user_id", F.to_date("at").alias("day"), F.struct("at", "campaign_id").alias("open")))
    # The last open of a day also serves the payments of the days after it.
    earlier = (opens.groupBy("user_id", "day").agg(F.max("open").alias("open"))
               .select("user_id", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", CREDIT_DAYS)))
                       .alias("day"), "open"))
    paid = payments.filter(in_days(payments, "created_at", p.start, p.end)).select(
        "user_id", F.to_date("created_at").alias("day"), F.col("created_at").alias("paid_at"), "amount")
    rows = opens.unionByName(earlier).unionByName(paid, allowMissingColumns=True)
    so_far = (Window.partitionBy("user_id", "day")
              .orderBy(F.coalesce("paid_at", "open.at"), F.col("paid_at").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    recent = F.col("last.at") >= F.col("paid_at") - F.expr(f"INTERVAL '{CREDIT_DAYS}' DAY")
    credited = (rows.withColumn("last", F.last("open", ignorenulls=True).over(so_far))
                .filter(F.col("paid_at").isNotNull())
                .select("user_id", "amount", F.when(recent, F.col("last.campaign_id")).alias("campaign_id")))
    return (credited.join(campaigns, "campaign_id", "left")
            .groupBy(F.col("nombre").alias("campana"), "pais", "canal")
            .agg(F.count(F.lit(1)).alias("transacciones"), F.count_distinct("user_id").alias("usuarios"),
                 F.sum("amount").cast(MONEY).alias("revenue_total")))


def nps_after_support(replies: DataFrame, tickets: DataFrame) -> DataFrame:
    """Net promoter score by the reasons of the tickets that a customer had in the
    30 days before answering, and of those who had none.

    Per user, reason and day, the first and last ticket are enough: whole days in
    between always count, and only the two days at the ends need the time."""
    daily = (tickets.filter(F.col("user_id").isNotNull())
             .groupBy("user_id", "motivo", F.to_date("created_at").alias("opened"))
             .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")))
    recent = (daily.withColumn("day", F.explode(F.sequence("opened", F.date_add("opened", SUPPORT_DAYS))))
              .groupBy("user_id", "day", "motivo").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
              .groupBy("user_id", "day").agg(F.collect_list(F.struct("motivo", "spans")).alias("reasons")))
    at = F.col("response_date")
    since = at - F.expr(f"INTERVAL '{SUPPORT_DAYS}' DAY")
    follows = F.filter("reasons", lambda r: F.exists(
        r["spans"], lambda s: (s["first"] <= at) & (s["last"] >= since)))
    groups = F.transform(follows, lambda r: F.struct(F.lit(True).alias("con_ticket"), r["motivo"].alias("motivo")))
    none = F.array(F.struct(F.lit(False).alias("con_ticket"), F.lit(None).cast("string").alias("motivo")))
    n, score = F.count(F.lit(1)), F.col("score")
    return (replies.select("user_id", "response_date", "score", F.to_date("response_date").alias("day"))
            .join(recent, ["user_id", "day"], "left")
            .select("score", F.inline(F.when(F.size(groups) > 0, groups).otherwise(none)))
            .groupBy("con_ticket", "motivo")
            .agg(n.alias("respuestas"),
                 ratio_half_up(F.count_if(is_detractor(score)), n, 1, scale=100).alias("pct_detractores"),
                 ratio_half_up(F.count_if(is_promoter(score)) - F.count_if(is_detractor(score)), n, 1,
                               scale=100).alias("nps")))


def nps_comment_terms(replies: DataFrame) -> DataFrame:
    """Per month, every folded term (a-z0-9, 3+ characters) of the comments, with
    the score of those who use it beside the month's."""
    score = F.col("score")
    said = replies.filter(F.col("comment").isNotNull()).select(
        month_key(F.col("response_date")).alias("mes"), "comment",
        is_promoter(score).alias("promoter"), is_detractor(score).alias("detractor"))
    counts = [F.count(F.lit(1)).alias("respuestas"), F.count_if("promoter").alias("promotores"),
              F.count_if("detractor").alias("detractores")]
    nps = ratio_half_up(F.col("promotores") - F.col("detractores"), F.col("respuestas"), 1, scale=100)
    words = F.regexp_extract_all(F.lower(ascii_fold(F.col("comment"))), F.lit("[a-z0-9]+"), 0)
    terms = F.array_distinct(F.filter(words, lambda w: F.length(w) >= MIN_TERM))
    return (said.withColumn("termino", F.explode(terms)).groupBy("mes", "termino").agg(*counts)
            .withColumn("nps", nps)
            .join(said.groupBy("mes").agg(*counts).select("mes", nps.alias("nps_mes")), "mes")
            .select("mes", "termino", "respuestas", "promotores", "detractores", "nps", "nps_mes"))


def user_retention(tracks: DataFrame) -> DataFrame:
    """For the users first seen in a month, how many are active in each later one."""
    active = (tracks.filter(F.col("usr.user_id").isNotNull() & F.col("ds").isNotNull())
              .select(F.col("usr.user_id").alias("user_id"), F.trunc("ds", "month").alias("month")).distinct())
    counts = (active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n")))
    # From here on there is one row per cohort.
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("seen"), F.max("month").alias("latest"))
    months = F.sequence("cohort", F.max("latest").over(Window.partitionBy()), F.expr("INTERVAL '1' MONTH"))
    size, here = F.col("seen")[F.col("cohort")], F.coalesce(F.try_element_at("seen", F.col("month")), F.lit(0))
    return (cohorts.withColumn("months", months).withColumn("month", F.explode("months"))
            .select(month_key(F.col("cohort")).alias("cohorte"), month_key(F.col("month")).alias("mes"),
                    size.alias("usuarios_cohorte"), here.cast("long").alias("activos"),
                    (F.lit(100.0) * here / size).alias("pct_retencion")))


def section_behaviour(tracks: DataFrame) -> DataFrame:
    """Per month and app section: users, sessions, mean seconds and bounce rate.

    Sessions are found within each user's days; one row per user and day then
    tells which of them run on past midnight."""
    section = F.lower(F.regexp_extract("path", "^/*([^/?]*)", 1))
    in_day = Window.partitionBy("user_id", "day").orderBy("at", "seccion")
    views = (tracks.filter(F.col("usr.user_id").isNotNull())
             .select(F.col("usr.user_id").alias("user_id"), F.to_date("tracked_at").alias("day"),
                     F.col("tracked_at").alias("at"), F.coalesce(section, F.lit("")).alias("seccion")).distinct()
             .withColumn("before", F.lag("at").over(in_day)).withColumn("after", F.lead("at").over(in_day))
             .withColumn("opening", F.expr(f"CASE WHEN at > before + {SESSION_GAP} THEN at END")))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = (views.groupBy("user_id", "day")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("opening").alias("opening"))
            .withColumn("day_before", F.lag("last").over(by_day)).withColumn("day_after", F.lead("first").over(by_day))
            .withColumn("fresh", F.expr(f"CASE WHEN day_before IS NULL OR first > day_before + {SESSION_GAP} "
                                        "THEN first END"))
            .withColumn("running", F.last(F.coalesce("opening", "fresh"), ignorenulls=True).over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)))
            .select("user_id", "day", "day_before", "day_after", F.coalesce("fresh", "running").alias("running")))
    started = F.last("opening", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    seen = (views.withColumn("started", started).join(days, ["user_id", "day"])
            .select("user_id", "seccion", "at", F.coalesce("started", "running").alias("session"),
                    F.coalesce("before", "day_before").alias("before"), F.coalesce("after", "day_after").alias("after"))
            .withColumn("starts", F.expr(f"before IS NULL OR at > before + {SESSION_GAP}"))
            .withColumn("ends", F.expr(f"after IS NULL OR after > at + {SESSION_GAP}"))
            .withColumn("seconds", F.expr("CASE WHEN NOT ends THEN "
                                          "CAST(CAST(after - at AS INTERVAL SECOND) AS DECIMAL(18,6)) ELSE 0 END")))
    visits = seen.groupBy("user_id", "session", "seccion").agg(
        F.sum("seconds").alias("seconds"), F.bool_or(F.col("starts") & F.col("ends")).alias("single"))
    n = F.count(F.lit(1))
    return (visits.groupBy(month_key(F.col("session")).alias("mes"), "seccion")
            .agg(F.count_distinct("user_id").alias("usuarios_unicos"), n.alias("sesiones"),
                 (F.sum("seconds").cast("double") / n).alias("tiempo_promedio"),
                 (F.lit(100.0) * F.count_if("single") / n).alias("bounce_rate")))


# Jobs over the tables under ``root``.

def campaign_revenue_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return campaign_revenue(
        read_table(spark, root, "campaigns", ["campaign_id", "nombre", "pais", "canal"]),
        read_table(spark, root, "campaign_events", ["campaign_id", "user_id", "event_type", "event_ts"]),
        read_table(spark, root, "payments", ["user_id", "created_at", "amount"]), month)


def nps_after_support_job(spark: SparkSession, root: str) -> DataFrame:
    return nps_after_support(read_table(spark, root, "nps_responses", ["user_id", "response_date", "score"]),
                             read_table(spark, root, "support_tickets", ["user_id", "created_at", "motivo"]))


def nps_comment_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return nps_comment_terms(read_table(spark, root, "nps_responses", ["response_date", "score", "comment"]))


def user_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return user_retention(read_table(spark, root, "page_tracks", ["usr", "ds"]))


def section_behaviour_job(spark: SparkSession, root: str) -> DataFrame:
    return section_behaviour(read_table(spark, root, "page_tracks", ["usr", "tracked_at", "path"]))


def customer_profile(payments: DataFrame, nps: DataFrame, tickets: DataFrame, events: DataFrame,
                     tracks: DataFrame) -> DataFrame:
    """One row per customer with payments, NPS, support, messages and app use.

    Each table is reduced to a row per customer before they meet.  Payments and tickets
    count as often as they are stored, messages and days once."""
    kind = F.col("event_type")
    shown, opened = kind.isin("shown", "delivered"), kind == "open"
    # One row per event first, so that no distinct count has to hold a user's events.
    per_event = (events.filter(shown | opened | (kind == "unsubscribe")).groupBy("user_id", "event_id")
                 .agg(F.max(shown).alias("shown"), F.max(opened).alias("opened"), F.max(kind == "unsubscribe").alias("left")))
    parts = [
        payments.groupBy("user_id").agg(F.count("*").alias("pagos"), F.sum("amount").cast(MONEY).alias("revenue_total"),
                                        F.max("created_at").alias("ultimo_pago")),
        nps.groupBy("user_id").agg(F.max_by("score", F.struct("response_date", "response_id")).alias("ultimo_score")),
        tickets.groupBy("user_id").agg(F.count("*").alias("tickets"),
                                       F.count_if(F.col("status").isin("open", "pending")).alias("tickets_abiertos")),
        per_event.groupBy("user_id").agg(F.count_if("shown").alias("mensajes"), F.count_if("opened").alias("aperturas"),
                                         F.max("left").alias("baja")),
        events.select("user_id").distinct(),  # those with other events only
        tracks.select(F.col("usr.user_id").alias("user_id"), "ds").distinct().groupBy("user_id").agg(
            F.count("ds").alias("dias_activos"))]
    profile = reduce(lambda a, b: a.join(b, "user_id", "full"), [p.filter("user_id is not null") for p in parts])
    counts = ["pagos", "tickets", "tickets_abiertos", "mensajes", "aperturas", "dias_activos"]
    return profile.fillna(0, counts).fillna(False, ["baja"]).select(
        "user_id", "pagos", "revenue_total", "ultimo_pago", "ultimo_score", "tickets", "tickets_abiertos",
        "mensajes", "aperturas", "baja", "dias_activos")


def customer_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_profile(
        read_table(spark, root, "payments", ["user_id", "amount", "created_at"]),
        read_table(spark, root, "nps_responses", ["user_id", "score", "response_date", "response_id"]),
        read_table(spark, root, "support_tickets", ["user_id", "status"]),
        read_table(spark, root, "campaign_events", ["user_id", "event_id", "event_type"]),
        read_table(spark, root, "page_tracks", ["usr", "ds"]))


def revenue_bridge(payments: DataFrame) -> DataFrame:
    """Each month's change in revenue by payers who are new, regained, lost, paying more,
    less or the same.

    Every month in which a user pays is put beside their month before it and after it, so
    a user takes part in the month after their last one too, as lost."""
    month = F.trunc("created_at", "MM")
    paid = payments.groupBy("user_id", month.alias("month")).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("paid"))
    bounds = paid.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    own = Window.partitionBy("user_id").orderBy("month")  # one row for each month of a user
    rows = paid.select("month", "paid", F.lag("month").over(own).alias("before"), F.lag("paid").over(own).alias("paid_before"),
                       F.lead("month").over(own).alias("after"))
    none = F.lit(0).cast(MONEY)
    next_month = F.add_months("month", 1)
    stays = F.col("before") == F.add_months("month", -1)
    group = (F.when(F.col("before").isNull(), "nuevo").when(~stays, "recuperado")
             .when(F.col("paid") > F.col("paid_before"), "sube").when(F.col("paid") < F.col("paid_before"), "baja").otherwise("igual"))
    here = F.struct(F.col("month"), group.alias("grupo"), F.when(stays, F.col("paid_before")).otherwise(none).alias("anterior"),
                    F.col("paid").alias("actual"))
    gone = F.struct(next_month.alias("month"), F.lit("perdido").alias("grupo"), F.col("paid").alias("anterior"), none.alias("actual"))
    left = F.col("after").isNull() | (F.col("after") > next_month)
    moves = rows.select(F.inline(F.when(left, F.array(here, gone)).otherwise(F.array(here))))
    sums = moves.filter((F.col("month") > F.lit(bounds["first"]).cast("date")) & (F.col("month") <= F.lit(bounds["last"]).cast("date"))).groupBy(
        month_key(F.col("month")).alias("mes"), "grupo").agg(
        F.count("*").alias("usuarios"), F.sum("anterior").cast(MONEY).alias("revenue_anterior"),
        F.sum("actual").cast(MONEY).alias("revenue_actual"))
    return sums.withColumn("cambio", (F.col("revenue_actual") - F.col("revenue_anterior")).cast(MONEY))


def revenue_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_bridge(read_table(spark, root, "payments", ["user_id", "amount", "created_at"]))


def message_pressure(events: DataFrame) -> DataFrame:
    """Per month and number of messages a user got in it: how many users, how many of the
    messages they opened and how many users unsubscribed."""
    kind = F.col("event_type")
    shown, opened, left = kind.isin("shown", "delivered"), kind == "open", kind == "unsubscribe"
    per_event = (events.filter(F.col("user_id").isNotNull() & (shown | opened | left))
                 .groupBy(month_key(F.col("ds_dt")).alias("mes"), "user_id", "event_id")
                 .agg(F.max(shown).alias("shown"), F.max(opened).alias("opened"), F.max(left).alias("left")))
    per_user = per_event.groupBy("mes", "user_id").agg(
        F.count_if("shown").alias("mensajes"), F.count_if("opened").alias("opens"), F.max("left").alias("left"))
    n, users = F.col("mensajes"), F.col("usuarios")
    return (per_user.filter(n > 0).groupBy("mes", "mensajes")
            .agg(F.count("*").alias("usuarios"), F.sum("opens").alias("aperturas"), F.count_if("left").alias("bajas"))
            .select("mes", "mensajes", "usuarios", "aperturas", (100 * F.col("aperturas") / (users * n)).alias("pct_apertura"),
                    "bajas", (100 * F.col("bajas") / users).alias("pct_bajas")))


def message_pressure_job(spark: SparkSession, root: str) -> DataFrame:
    return message_pressure(read_table(spark, root, "campaign_events", ["user_id", "event_id", "event_type", "ds_dt"]))
