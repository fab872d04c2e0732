"""Structured Streaming jobs that keep report figures current as rows land.

Every job reads its fact table as a file stream (new files are new rows, in
any order), keeps its running state in a checkpoint folder, and writes the
current result to a result folder.  Restarting with the same checkpoint
resumes after the last committed micro-batch: files already processed are
not read again and state is restored, so nothing is counted twice.

* ``nps_stream`` and ``daily_transactions_stream`` are streaming
  aggregations (every row counts, repeats included).
* ``campaign_trend_stream`` de-duplicates (month, country, channel, user,
  stage) facts in state and counts them, giving exact distinct users with no
  month ever closed.
* ``campaign_conversion_stream`` needs opens and visits that may arrive far
  apart; streaming joins cannot feed an aggregation, so each micro-batch
  appends its new distinct facts to stores split by day or month (and by
  batch id, so a replay rewrites only its own files), finds the conversions
  it creates by joining its new opens and visits against the other side for
  the same days only, and adds its counts to the funnel of the months it touched.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablero.functions.classify import is_detractor, is_neutral, is_promoter
from tablero.functions.dates import month_key
from tablero.operators.relational import active_groups
from tablero.plans.business import MONEY
from tablero.plans.campaigns import (FUNNEL_TYPES, LABEL, STAGE_COLS, STAGES, rates,
                                     section_views)
from tablero.plans.cx import nps_shares
from tablero.session import is_dir, stable_path
from tablero.sources.tables import read_table, table_path


# New files that one micro-batch takes, so that a long history arrives in steps.
MAX_FILES = 1000


def stream_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
                 max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream: a folder of files, or a
    single file picked out of ``root`` by name."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return df.select(*columns) if columns else df


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_complete(agg: DataFrame, checkpoint: str, result: str,
                 available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in complete mode; each trigger rewrites the
    whole (small) result folder, which replays safely after a failure."""
    writer = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_to(result)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# NPS.

def nps_stream_aggregate(replies: DataFrame) -> DataFrame:
    score = F.col("score")
    return replies.groupBy(month_key(F.col("response_date")).alias("mes")).agg(
        F.count(F.lit(1)).alias("respuestas_totales"),
        F.count_if(is_promoter(score)).alias("_prom"),
        F.count_if(is_neutral(score)).alias("_neut"),
        F.count_if(is_detractor(score)).alias("_det"))


def nps_result(state: DataFrame) -> DataFrame:
    return state.select("mes", "respuestas_totales", *nps_shares(
        F.col("respuestas_totales"), F.col("_prom"), F.col("_neut"), F.col("_det")))


# Daily payments.

def daily_payments_aggregate(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.to_date("created_at").alias("fecha")).agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.sum("amount").cast(MONEY).alias("monto_total"))


# Campaign trend.

def trend_stage_facts(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct (mes, pais, canal, user_id, stage) of tracked campaigns."""
    labelled = events.filter(F.col("event_type").isin(FUNNEL_TYPES)).join(
        campaigns.select("campaign_id", "pais", "canal"), "campaign_id")
    etype = F.col("event_type")
    stage = F.lit(None).cast("string")
    for name, types in STAGES.items():
        stage = F.when(etype.isin(list(types)), F.lit(name)).otherwise(stage)
    return (labelled.filter(F.col("user_id").isNotNull())
            .select(month_key(F.col("ds_dt")).alias("mes"), "pais", "canal", "user_id",
                    stage.alias("stage"))
            .dropDuplicates(["mes", "pais", "canal", "user_id", "stage"]))


def trend_aggregate(facts: DataFrame) -> DataFrame:
    return facts.groupBy("mes", "pais", "canal").agg(
        *[F.count_if(F.col("stage") == s).alias(s) for s in STAGE_COLS])


def trend_result(state: DataFrame) -> DataFrame:
    return rates(active_groups(state, STAGE_COLS), with_conversion=False).select(
        "mes", "pais", "canal", *STAGE_COLS, "pct_open_rate")


# Campaign funnel with conversions.

FACT_COLUMNS = ["kind", "mes", "campana", "pais", "canal", "user_id", "day", "tag"]


def conversion_facts(events: DataFrame, tracks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct stage, open and visit facts from both streams, unioned."""
    dim = campaigns.select("campaign_id", F.col("nombre").alias("campana"), "pais", "canal")
    labelled = events.filter(F.col("event_type").isin(FUNNEL_TYPES)
                             & F.col("user_id").isNotNull()).join(dim, "campaign_id")
    etype = F.col("event_type")
    stage = F.lit(None).cast("string")
    for name, types in STAGES.items():
        stage = F.when(etype.isin(list(types)), F.lit(name)).otherwise(stage)
    mes = month_key(F.col("ds_dt"))
    stages = labelled.select(F.lit("stage").alias("kind"), mes.alias("mes"), *LABEL, "user_id",
                             F.lit(None).cast("date").alias("day"), stage.alias("tag"))
    opens = labelled.filter(etype == "open").select(
        F.lit("open").alias("kind"), mes.alias("mes"), *LABEL, "user_id",
        F.col("ds_dt").alias("day"), F.lit(None).cast("string").alias("tag"))
    visits = section_views(tracks.select("usr", "ds", "path", "event_data"))
    visits = visits.select(F.lit("visit").alias("kind"), F.lit(None).cast("string").alias("mes"),
                           *[F.lit(None).cast("string").alias(c) for c in LABEL], "user_id",
                           F.col("ds").alias("day"), F.col("section").alias("tag"))
    return stages.unionByName(opens).unionByName(visits).dropDuplicates(FACT_COLUMNS)


SECTION_COUNTS = {"costos": "conv_costos", "pricing": "conv_pricing"}


def fact_counts(stage_facts: DataFrame, conv_facts: DataFrame) -> DataFrame:
    """Users per month, label, stage and section, from distinct stage facts (mes,
    label, user, tag) and distinct conversion facts (mes, label, user, section)."""
    keys = ["mes", *LABEL]
    facts = stage_facts.select(*keys, "tag").unionByName(
        conv_facts.select(*keys, F.col("section").alias("tag")))
    names = {s: s for s in STAGE_COLS} | SECTION_COUNTS
    return facts.groupBy(*keys).agg(*[F.count_if(F.col("tag") == tag).alias(name)
                                      for tag, name in names.items()])


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """The monthly funnel from the counts that each batch added."""
    columns = [*STAGE_COLS, *SECTION_COUNTS.values()]
    total = counts.groupBy("mes", *LABEL).agg(*[F.sum(c).alias(c) for c in columns])
    return rates(active_groups(total, STAGE_COLS), with_conversion=True).select(
        "mes", "campana", "pais", "canal", *STAGE_COLS, "pct_open_rate", "conv_costos",
        "conv_pricing", "pct_conv_seccion")


class ConversionStore:
    """Fact and result folders of the conversion stream.

    ``opens``, ``visits`` and ``conversions`` hold distinct facts split by
    month (days filter rows inside through Parquet statistics) and by the
    micro-batch that wrote them, so replaying a batch rewrites exactly its own
    files.  ``counts`` holds what each batch adds to the funnel, ``result`` the
    funnel by month."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        # Rows of a month go to as many tasks as their size asks for.
        (df.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "mes").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("mes", "batch_id")
         .parquet(self.path(name)))

    def read(self, name: str, schema: str, months: list, days: list | None = None,
             before_batch: int | None = None, batch: int | None = None) -> DataFrame:
        spark = SparkSession.getActiveSession()
        if not is_dir(spark, self.path(name)):
            return spark.createDataFrame([], schema)
        df = (spark.read.schema(f"{schema}, batch_id bigint").option("basePath", self.path(name))
              .parquet(self.path(name)).filter(F.col("mes").isin(months)))
        if days is not None:
            df = df.filter(F.col("day").isin(days))
        if before_batch is not None:
            df = df.filter(F.col("batch_id") < before_batch)
        if batch is not None:
            df = df.filter(F.col("batch_id") == batch)
        return df.drop("batch_id")


OPEN_SCHEMA = "campana string, pais string, canal string, user_id bigint, mes string, day date"
VISIT_SCHEMA = "user_id bigint, tag string, day date, mes string"
CONV_SCHEMA = ("campana string, pais string, canal string, user_id bigint, section string, "
               "mes string")
COUNT_SCHEMA = ("campana string, pais string, canal string, "
                + "".join(f"{c} bigint, " for c in [*STAGE_COLS, *SECTION_COUNTS.values()])
                + "mes string")


def process_conversion_batch(batch: DataFrame, batch_id: int, store: ConversionStore) -> None:
    """Fold one micro-batch of new distinct facts into the stores.

    New conversions are new opens against all visits of the same days plus
    earlier opens of those days against new visits, minus conversions already
    stored by earlier batches; only the days and months the batch touches
    are read, and only its months of the result are rewritten.  Facts never
    repeat across batches, so the counts of all batches add up."""
    kind = F.col("kind")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = batch.withColumn("mes", F.coalesce(F.col("mes"), month_key(F.col("day"))))
        # The days (and months) a batch touches: at most one row per day.
        touched = [(r[0], r[1]) for r in
                   batch.select("day", "mes").distinct().collect()]
        days = sorted({d for d, _ in touched if d is not None})
        day_months = sorted({m for d, m in touched if d is not None})
        months = {m for _, m in touched}
        stages = batch.filter(kind == "stage").select(*LABEL, "user_id", "tag", "mes")
        opens = batch.filter(kind == "open").select(*LABEL, "user_id", "mes", "day")
        visits = batch.filter(kind == "visit").select("user_id", "tag", "day", "mes")
        store.write(opens, "opens", batch_id)
        store.write(visits, "visits", batch_id)
        new_conv = batch.sparkSession.createDataFrame([], CONV_SCHEMA)
        if days:
            # New opens meet every visit of their days (new ones included);
            # earlier opens only need the new visits.
            earlier_opens = store.read("opens", OPEN_SCHEMA, day_months, days,
                                       before_batch=batch_id)
            all_visits = store.read("visits", VISIT_SCHEMA, day_months, days).drop("mes")
            pairs = (opens.join(all_visits, ["user_id", "day"])
                     .unionByName(earlier_opens.join(visits.drop("mes"), ["user_id", "day"])))
            found = (pairs.select(*LABEL, "user_id", F.col("tag").alias("section"), "mes")
                     .distinct())
            earlier = store.read("conversions", CONV_SCHEMA, day_months, before_batch=batch_id)
            new_conv = found.join(earlier, [*LABEL, "user_id", "section", "mes"], "left_anti")
        store.write(new_conv, "conversions", batch_id)
        if months:
            month_list = sorted(months)
            added = store.read("conversions", CONV_SCHEMA, month_list, batch=batch_id)
            store.write(fact_counts(stages, added), "counts", batch_id)
            result = funnel_from_counts(store.read("counts", COUNT_SCHEMA, month_list))
            (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("mes").parquet(store.path("result")))
    finally:
        batch.unpersist()


def run_conversion_stream(facts: DataFrame, base: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    store = ConversionStore(base)
    writer = (facts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: process_conversion_batch(
                  batch, batch_id, store)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_conversion_result(spark: SparkSession, base: str) -> DataFrame:
    path = ConversionStore(base).path("result")
    cols = ["mes", "campana", "pais", "canal", *STAGE_COLS, "pct_open_rate", "conv_costos",
            "conv_pricing", "pct_conv_seccion"]
    if not is_dir(spark, path):
        return funnel_from_counts(spark.createDataFrame([], COUNT_SCHEMA))
    return (spark.read.option("basePath", path).parquet(path)
            .withColumn("mes", F.col("mes").cast("string")).select(*cols))


# Jobs: run to the end of the available rows and return the current result.

def _paths(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    base = stable_path(spark, "streams", name, key)
    return f"{base}/checkpoint", f"{base}/result"


def nps_stream_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    checkpoint, result = _paths(spark, "nps_stream", root) if base is None else (
        f"{base}/checkpoint", f"{base}/result")
    replies = stream_table(spark, root, "nps_responses", ["response_date", "score"])
    run_complete(nps_stream_aggregate(replies), checkpoint, result).awaitTermination()
    return nps_result(spark.read.parquet(result))


def daily_transactions_stream_job(spark: SparkSession, root: str,
                                  base: str | None = None) -> DataFrame:
    checkpoint, result = _paths(spark, "daily_transactions_stream", root) if base is None else (
        f"{base}/checkpoint", f"{base}/result")
    payments = stream_table(spark, root, "payments", ["created_at", "amount"])
    run_complete(daily_payments_aggregate(payments), checkpoint, result).awaitTermination()
    return spark.read.parquet(result).select("fecha", "transacciones", "monto_total")


def campaign_trend_stream_job(spark: SparkSession, root: str,
                              base: str | None = None) -> DataFrame:
    checkpoint, result = _paths(spark, "campaign_trend_stream", root) if base is None else (
        f"{base}/checkpoint", f"{base}/result")
    campaigns = read_table(spark, root, "campaigns", ["campaign_id", "pais", "canal"])
    events = stream_table(spark, root, "campaign_events",
                          ["campaign_id", "user_id", "event_type", "ds_dt"])
    agg = trend_aggregate(trend_stage_facts(events, campaigns))
    run_complete(agg, checkpoint, result).awaitTermination()
    return trend_result(spark.read.parquet(result))


def campaign_conversion_stream_job(spark: SparkSession, root: str,
                                   base: str | None = None) -> DataFrame:
    checkpoint, result = _paths(spark, "campaign_conversion_stream", root) if base is None else (
        f"{base}/checkpoint", f"{base}/result")
    store = result.rsplit("/", 1)[0] + "/store"
    campaigns = read_table(spark, root, "campaigns", ["campaign_id", "nombre", "pais", "canal"])
    events = stream_table(spark, root, "campaign_events",
                          ["campaign_id", "user_id", "event_type", "ds_dt"])
    tracks = stream_table(spark, root, "page_tracks", ["usr", "ds", "path", "event_data"])
    facts = conversion_facts(events, tracks, campaigns)
    run_conversion_stream(facts, store, checkpoint).awaitTermination()
    return read_conversion_result(spark, store)
