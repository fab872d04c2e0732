"""Messaging-campaign metrics over ``campaigns`` (the tracked-campaign
dimension), ``campaign_events`` and the app's ``page_tracks``.

Funnel stages are distinct users, each stage on its own: sent is an event of
type create/processed, delivered shown/delivered, opened open.  A same-day
conversion is an opener who, on the day of an open, also visited a target
section (before or after the open).

Scale notes.  Spark broadcasts the dimension as long as its size in bytes
allows, so events are not shuffled to meet it.  Distinct users are counted by first collapsing to one row per
(group, user) with a flag per stage, then summing flags; this avoids the
row-multiplying ``Expand`` of several ``countDistinct`` and spreads a hot
campaign over all its users.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)

from tablero.functions.dates import in_days, month_key
from tablero.functions.json import top_level_equals
from tablero.functions.numbers import ratio_half_up
from tablero.operators.relational import active_groups
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH
from tablero.session import stable_path
from tablero.sources.tables import read_table

# Event types of each funnel stage, matched exactly.
STAGES = {
    "enviados": ("create", "processed"),
    "entregados": ("shown", "delivered"),
    "abiertos": ("open",),
}
STAGE_COLS = list(STAGES)
FUNNEL_TYPES = [t for types in STAGES.values() for t in types]

# Target app sections of the same-day conversion.
COSTOS_PATH = "/fees_section/success"
PRICING_PATH = "/rate_plans/tiered/flow"
PRICING_STEP = "101"

LABEL = ["campana", "pais", "canal"]


DIMENSION_SCHEMA = "campaign_id bigint, nombre string, pais string, canal string"


def campaign_dimension(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """The tracked-campaign dimension from literal (id, flow, country,
    channel) rows, for deployments that keep the list in code or config."""
    return spark.createDataFrame(list(rows), DIMENSION_SCHEMA)


def labelled_events(events: DataFrame, campaigns: DataFrame,
                    types: Sequence[str] | None = None) -> DataFrame:
    """Events of tracked campaigns, labelled campana/pais/canal.

    ``types`` restricts event types early (pushed into the scan)."""
    if types is not None:
        events = events.filter(F.col("event_type").isin(list(types)))
    dim = campaigns.select("campaign_id", F.col("nombre").alias("campana"), "pais", "canal")
    return events.join(dim, "campaign_id")


def stage_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL users per stage and group of ``keys``."""
    etype = F.col("event_type")
    per_user = (events.filter(F.col("user_id").isNotNull())
                .groupBy(*keys, "user_id")
                .agg(*[F.max(etype.isin(list(types)).cast("int")).alias(stage)
                       for stage, types in STAGES.items()]))
    return per_user.groupBy(*keys).agg(*[F.sum(s).cast("long").alias(s) for s in STAGE_COLS])


def section_visits(tracks: DataFrame, first: dt.date | None = None,
                   last: dt.date | None = None) -> DataFrame:
    """Distinct (user_id, ds, section) visits to the target sections."""
    if first is not None:
        tracks = tracks.filter(in_days(tracks, "ds", first, last))
    return section_views(tracks).distinct()


def section_views(tracks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(user_id, ds, section) of every view of a target section, repeats included, and
    the columns to ``keep``.

    Paths match exactly; the pricing section also needs top-level step 101."""
    path = F.col("path")
    section = (F.when(path == COSTOS_PATH, F.lit("costos"))
               .when((path == PRICING_PATH)
                     & top_level_equals(F.col("event_data"), "step", PRICING_STEP),
                     F.lit("pricing")))
    return (tracks.filter(path.isin(COSTOS_PATH, PRICING_PATH))
            .select(F.col("usr.user_id").alias("user_id"), "ds", section.alias("section"), *keep)
            .filter(F.col("user_id").isNotNull() & F.col("section").isNotNull()))


def open_days(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct (keys, user_id, day) of opens with a known user."""
    return (events.filter((F.col("event_type") == "open") & F.col("user_id").isNotNull())
            .select(*keys, "user_id", F.col("ds_dt").alias("day"))
            .distinct())


def converted(opens: DataFrame, visits: DataFrame) -> DataFrame:
    """Openers with a visit on the same day: (keys..., user_id, day, section).

    Both sides are already distinct per user and day, so the equi-join on
    (user_id, day) is bounded by one user's activity on one day."""
    return opens.join(visits.withColumnRenamed("ds", "day"), ["user_id", "day"])


def rates(df: DataFrame, with_conversion: bool) -> DataFrame:
    df = df.withColumn("pct_open_rate",
                       ratio_half_up(F.col("abiertos"), F.col("entregados"), 1, scale=100))
    if with_conversion:
        df = df.withColumn("pct_conv_seccion", ratio_half_up(
            F.col("conv_costos") + F.col("conv_pricing"), F.col("abiertos"), 1, scale=100))
    return df


def _day_bits(day: str, kept: Column) -> Column:
    """Days of the month on which ``kept`` held, one bit each."""
    return F.bit_or(F.when(kept, F.expr(f"shiftleft(1L, day({day}) - 1)")))


def funnel(events: DataFrame, visits: DataFrame, keys: Sequence[str],
           period_keys: Sequence[str] = ()) -> DataFrame:
    """Stage counts, open rate and same-day conversions per group of ``keys``
    over labelled events (which carry ``ds_dt``) and distinct visits.

    One pass per table: events collapse to one row per (keys, user) with a
    flag per stage and a bit for each day of the month the user opened on;
    visits collapse to one row per user with such bits for each section.  The
    two meet in a single join on ``user_id`` and a conversion is a common bit.
    Events and visits must span one month, unless ``period_keys`` (also present
    on ``visits``) hold the month."""
    etype = F.col("event_type")
    per_user = (events.filter(F.col("user_id").isNotNull())
                .groupBy(*keys, "user_id")
                .agg(*[F.max(etype.isin(list(types)).cast("int")).alias(stage)
                       for stage, types in STAGES.items()],
                     _day_bits("ds_dt", etype == "open").alias("_open_days")))
    section = F.col("section")
    visit_days = visits.groupBy("user_id", *period_keys).agg(
        _day_bits("ds", section == "costos").alias("_costos_days"),
        _day_bits("ds", section == "pricing").alias("_pricing_days"))
    joined = per_user.join(visit_days, ["user_id", *period_keys], "left")

    def hit(days: str) -> Column:
        common = F.col("_open_days").bitwiseAND(F.col(days))
        return F.coalesce(common != 0, F.lit(False)).cast("int")

    counts = joined.groupBy(*keys).agg(
        *[F.sum(s).cast("long").alias(s) for s in STAGE_COLS],
        F.sum(hit("_costos_days")).cast("long").alias("conv_costos"),
        F.sum(hit("_pricing_days")).cast("long").alias("conv_pricing"))
    return rates(active_groups(counts, STAGE_COLS), with_conversion=True)


FUNNEL_COLUMNS = ["pais", "canal", "campana", "enviados", "entregados", "abiertos",
                  "pct_open_rate", "conv_costos", "conv_pricing", "pct_conv_seccion"]


def _month_events(events: DataFrame, campaigns: DataFrame, first: dt.date,
                  last: dt.date, types: Sequence[str] | None = FUNNEL_TYPES) -> DataFrame:
    rows = events.filter(in_days(events, "ds_dt", first, last))
    return labelled_events(rows, campaigns, types)


def campaign_funnel(campaigns: DataFrame, events: DataFrame, tracks: DataFrame,
                    period: Period | str) -> DataFrame:
    """Per flow, country and channel: users sent, delivered and opened in the
    month, open rate, and openers' same-day visits to the two sections."""
    p = Period.parse(period)
    labelled = _month_events(events, campaigns, p.start, p.end)
    visits = section_visits(tracks, p.start, p.end)
    return (funnel(labelled, visits, LABEL).select(*FUNNEL_COLUMNS)
            .orderBy("pais", "canal", "campana"))


def campaign_funnel_monthly(campaigns: DataFrame, events: DataFrame,
                            tracks: DataFrame) -> DataFrame:
    """``campaign_funnel`` for every month at once; users are distinct within
    a month.  A visit matches an open on the same day, hence the same month."""
    labelled = labelled_events(events, campaigns, FUNNEL_TYPES).withColumn(
        "mes", month_key(F.col("ds_dt")))
    keys = ["mes", *LABEL]
    visits = section_visits(tracks).withColumn("mes", month_key(F.col("ds")))
    return funnel(labelled, visits, keys, period_keys=["mes"]).select(
        "mes", "campana", "pais", "canal", *FUNNEL_COLUMNS[3:])


def campaign_funnel_by_campaign(campaigns: DataFrame, events: DataFrame, tracks: DataFrame,
                                period: Period | str) -> DataFrame:
    """The month's funnel per campaign id instead of per flow."""
    p = Period.parse(period)
    rows = events.filter(in_days(events, "ds_dt", p.start, p.end)
                         & F.col("event_type").isin(FUNNEL_TYPES))
    keyed = rows.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    visits = section_visits(tracks, p.start, p.end)
    counts = funnel(keyed, visits, ["campaign_id"])
    return (campaigns.join(counts, "campaign_id")
            .select("campaign_id", "nombre", "pais", "canal", "enviados", "entregados",
                    "abiertos", "pct_open_rate", "conv_costos", "conv_pricing"))


def campaign_funnel_by_platform(campaigns: DataFrame, events: DataFrame, tracks: DataFrame,
                                period: Period | str) -> DataFrame:
    """The month's funnel per flow, country, channel and the platform that
    logged the events; an open counts for the platform it was logged on."""
    p = Period.parse(period)
    labelled = _month_events(events, campaigns, p.start, p.end)
    keys = [*LABEL, "platform"]
    return (funnel(labelled, section_visits(tracks, p.start, p.end), keys)
            .select("pais", "canal", "campana", "platform", *FUNNEL_COLUMNS[3:])
            .orderBy("pais", "canal", "campana", "platform"))


def section_visitors_daily(tracks: DataFrame) -> DataFrame:
    """Exact distinct signed-in visitors per day and target section."""
    return (section_visits(tracks).groupBy("ds", "section")
            .agg(F.count(F.lit(1)).alias("usuarios")))


def campaign_trend(campaigns: DataFrame, events: DataFrame, period: Period | str,
                   months: int = 5, whole_months: bool = False) -> DataFrame:
    """Monthly stage users and open rate per country and channel over the
    window from ``end - months`` (same day, clamped) to the month's end, so
    the first month of the window is partial.  With ``whole_months`` the window
    starts on that month's first day."""
    p = Period.parse(period)
    start = p.trailing_start_of_month(months) if whole_months else p.trailing_start_from_end(months)
    labelled = _month_events(events, campaigns, start, p.end)
    keyed = labelled.withColumn("mes", month_key(F.col("ds_dt")))
    counts = active_groups(stage_counts(keyed, ["mes", "pais", "canal"]), STAGE_COLS)
    return (rates(counts, with_conversion=False)
            .select("mes", "pais", "canal", *STAGE_COLS, "pct_open_rate")
            .orderBy("mes", "pais", "canal"))


def open_rate_matrix(campaigns: DataFrame, trend: DataFrame) -> DataFrame:
    """Month x "pais canal" matrix of the trend's open rate, falling back to
    opens where the rate is missing, NULL where a series has no row.

    The series come from the dimension, one column each, so the columns are the
    same whatever months the trend covers."""
    series = sorted(f"{r.pais} {r.canal}" for r in
                    campaigns.select("pais", "canal").distinct().collect())
    value = F.coalesce(F.col("pct_open_rate"), F.col("abiertos").cast("double"))
    return (trend.withColumn("serie", F.concat_ws(" ", "pais", "canal"))
            .groupBy("mes").pivot("serie", series).agg(F.first(value))
            .orderBy("mes"))


def campaign_event_counts(campaigns: DataFrame, events: DataFrame,
                          period: Period | str) -> DataFrame:
    """Event counts by stage in the month for every tracked campaign, zeros
    for campaigns without events.  Facts are aggregated before they meet the
    dimension, so the join sees one row per campaign."""
    p = Period.parse(period)
    rows = events.filter(in_days(events, "ds_dt", p.start, p.end))
    etype = F.col("event_type")
    agg = rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("eventos"),
        *[F.count_if(etype.isin(list(t))).alias(f"{s}_ev") for s, t in STAGES.items()],
        F.count_if(~etype.isin(FUNNEL_TYPES)).alias("otros_ev"))
    counts = ["eventos", "enviados_ev", "entregados_ev", "abiertos_ev", "otros_ev"]
    return (campaigns.join(agg, "campaign_id", "left").fillna(0, counts)
            .select("campaign_id", "nombre", "pais", "canal", *counts))


def section_visit_days(tracks: DataFrame, period: Period | str) -> DataFrame:
    p = Period.parse(period)
    return section_visits(tracks, p.start, p.end).select("user_id", "ds", "section")


def open_user_days(campaigns: DataFrame, events: DataFrame, period: Period | str) -> DataFrame:
    p = Period.parse(period)
    labelled = _month_events(events, campaigns, p.start, p.end, ["open"])
    return (open_days(labelled, LABEL)
            .select(*LABEL, "user_id", F.col("day").alias("event_date")))


def converted_openers(campaigns: DataFrame, events: DataFrame, tracks: DataFrame,
                      period: Period | str) -> DataFrame:
    p = Period.parse(period)
    labelled = _month_events(events, campaigns, p.start, p.end, ["open"])
    conv = converted(open_days(labelled, LABEL), section_visits(tracks, p.start, p.end))
    return conv.select(*LABEL, "user_id", "day", "section")


def campaign_unmapped_events(campaigns: DataFrame, events: DataFrame,
                             period: Period | str) -> DataFrame:
    """Campaign ids with events in the month that the dimension lacks."""
    p = Period.parse(period)
    rows = events.filter(in_days(events, "ds_dt", p.start, p.end))
    unmapped = rows.join(campaigns.select("campaign_id"), "campaign_id", "left_anti")
    per_user = unmapped.groupBy("campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("event_type") == "open").cast("int")).alias("o"),
        F.min("ds_dt").alias("d0"), F.max("ds_dt").alias("d1"))
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("campaign_id").agg(
        F.sum("n").alias("eventos"),
        F.count("user_id").alias("usuarios"),
        F.count_if(known & (F.col("o") == 1)).alias("abiertos"),
        F.min("d0").alias("primer_dia"), F.max("d1").alias("ultimo_dia"))


def campaign_late_events(events: DataFrame) -> DataFrame:
    """Per month of ``ds_dt``: rows ingested after the month closed, their
    users, and the largest ingestion delay in days."""
    mes = month_key(F.col("ds_dt"))
    closes = F.add_months(F.trunc(F.col("ds_dt"), "month"), 1).cast("timestamp_ntz")
    late = F.col("ingested_at") >= closes
    delay = F.datediff(F.to_date("ingested_at"), F.col("ds_dt"))
    per_user = events.groupBy(mes.alias("mes"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
        F.max(delay).alias("delay"))
    agg = per_user.groupBy("mes").agg(
        F.sum("n").alias("filas"), F.sum("late").alias("filas_tardias"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("late") > 0)).alias("usuarios_tardios"),
        F.max("delay").alias("max_retraso_dias"))
    return agg.withColumn("pct_tardias", F.col("filas_tardias") * 100.0 / F.col("filas"))


# log2 of the number of HLL sketch buckets: 2^16 gives a relative standard
# error near 0.4 %, so a 3 % error bound is several deviations away.  Small
# groups stay in the sketch's exact list mode.
SKETCH_LG_K = 16


def distinct_estimate(col: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-NULL values from a mergeable HLL sketch (the
    sketch's size is bounded whatever the group's size, and repeated values
    cannot raise it)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_campaign_reach(campaigns: DataFrame, events: DataFrame,
                          lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per stage and label over all history, zero for
    labels whose events are all of other types."""
    labelled = labelled_events(events, campaigns)
    etype, user = F.col("event_type"), F.col("user_id")
    return labelled.groupBy(*LABEL).agg(*[
        distinct_estimate(F.when(etype.isin(list(t)), user), lg_k).alias(f"{s}_est")
        for s, t in STAGES.items()])


def approx_daily_active_users(tracks: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return tracks.groupBy("ds").agg(
        distinct_estimate(F.col("usr.user_id"), lg_k).alias("usuarios_est"),
        F.count(F.lit(1)).cast("double").alias("vistas"))


FUNNEL_SCHEMA = StructType([
    StructField("pais", StringType()), StructField("canal", StringType()),
    StructField("campana", StringType()), StructField("enviados", LongType()),
    StructField("entregados", LongType()), StructField("abiertos", LongType()),
    StructField("pct_open_rate", DoubleType()), StructField("conv_costos", LongType()),
    StructField("conv_pricing", LongType()), StructField("pct_conv_seccion", DoubleType()),
])


def write_funnel_json(funnel_df: DataFrame, path: str) -> DataFrame:
    """Write funnel rows as JSON Lines (NULLs written as null, non-ASCII text
    as is), replacing the folder's files, and return the records read back."""
    (funnel_df.write.mode("overwrite").option("ignoreNullFields", "false")
     .json(path))
    spark = funnel_df.sparkSession
    return spark.read.schema(FUNNEL_SCHEMA).json(path)


# Jobs over the tables under ``root``.

def _tables(spark: SparkSession, root: str):
    campaigns = read_table(spark, root, "campaigns", ["campaign_id", "nombre", "pais", "canal"])
    events = read_table(spark, root, "campaign_events",
                        ["campaign_id", "user_id", "event_type", "ds_dt"])
    tracks = read_table(spark, root, "page_tracks", ["usr", "ds", "path", "event_data"])
    return campaigns, events, tracks


def campaign_funnel_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return campaign_funnel(*_tables(spark, root), month)


def campaign_funnel_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_funnel_monthly(*_tables(spark, root))


def campaign_funnel_by_campaign_job(spark: SparkSession, root: str,
                                    month: str = DEFAULT_MONTH) -> DataFrame:
    return campaign_funnel_by_campaign(*_tables(spark, root), month)


def campaign_trend_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    campaigns, events, _ = _tables(spark, root)
    return campaign_trend(campaigns, events, month)


def open_rate_matrix_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    campaigns, events, _ = _tables(spark, root)
    return open_rate_matrix(campaigns, campaign_trend(campaigns, events, month))


def campaign_event_counts_job(spark: SparkSession, root: str,
                              month: str = DEFAULT_MONTH) -> DataFrame:
    campaigns, events, _ = _tables(spark, root)
    return campaign_event_counts(campaigns, events, month)


def section_visit_days_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return section_visit_days(_tables(spark, root)[2], month)


def open_user_days_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    campaigns, events, _ = _tables(spark, root)
    return open_user_days(campaigns, events, month)


def converted_openers_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return converted_openers(*_tables(spark, root), month)


def campaign_unmapped_events_job(spark: SparkSession, root: str,
                                 month: str = DEFAULT_MONTH) -> DataFrame:
    campaigns, events, _ = _tables(spark, root)
    return campaign_unmapped_events(campaigns, events, month)


def campaign_late_events_job(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "campaign_events", ["user_id", "ds_dt", "ingested_at"])
    return campaign_late_events(events)


def approx_campaign_reach_job(spark: SparkSession, root: str) -> DataFrame:
    campaigns, events, _ = _tables(spark, root)
    return approx_campaign_reach(campaigns, events)


def approx_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_users(read_table(spark, root, "page_tracks", ["usr", "ds"]))


def funnel_json_export_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                           out: str | None = None) -> DataFrame:
    """Export the month's funnel; by default into a folder of the shared
    checkpoint area named for the source tables and the month."""
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    path = out or stable_path(spark, "funnel_json_export", key, Period.parse(month).key)
    return write_funnel_json(campaign_funnel_job(spark, root, month), path)


def campaign_funnel_by_platform_job(spark: SparkSession, root: str,
                                    month: str = DEFAULT_MONTH) -> DataFrame:
    campaigns, _, tracks = _tables(spark, root)
    events = read_table(spark, root, "campaign_events",
                        ["campaign_id", "user_id", "event_type", "ds_dt", "platform"])
    return campaign_funnel_by_platform(campaigns, events, tracks, month)


def section_visitors_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return section_visitors_daily(_tables(spark, root)[2])
