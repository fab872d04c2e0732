"""Monthly campaign reach that is published when a month closes and corrected later.

Events arrive as a stream in any order.  The users of each month and stage are kept as
bits in a store of parts by month, so the stream itself holds no state, and a batch that
runs again after a stop changes nothing.  A month closes when the next one begins; rows
that arrive from then on are late.  They change the month's figures, but not those that
it closed with, and both stand side by side."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablero.functions.dates import month_key
from tablero.period import Period
from tablero.plans.campaigns import FUNNEL_TYPES, STAGE_COLS, STAGES, labelled_events
from tablero.session import checkpoint_root, stable_path
from tablero.sources.tables import read_table
from tablero.sources.versioned_store import VersionedStore
from tablero.streaming.jobs import stream_table

GROUP = ["mes", "pais", "canal"]
BITS = "mes string, pais string, canal string, late boolean, word bigint, " + ", ".join(f"{s} bigint" for s in STAGE_COLS)
FIGURES = ("mes string, pais string, canal string, " + ", ".join(f"{s}_cierre bigint" for s in STAGE_COLS) + ", "
           + ", ".join(f"{s} bigint" for s in STAGE_COLS) + ", revisado boolean")


class MonthRevisions:
    def __init__(self, spark: SparkSession, path: str, campaigns: DataFrame):
        self.spark, self.campaigns = spark, campaigns
        self.users, self.published, self.clock = (VersionedStore(spark, f"{path.rstrip('/')}/{name}")
                                                  for name in ("users", "published", "clock"))

    def add(self, events: DataFrame, batch_id: int = 0) -> None:
        """Take in a batch and publish the closed months that it closes or changes."""
        month_end = F.add_months(F.trunc("ds_dt", "MM"), 1).cast("timestamp_ntz")
        bit = F.expr("shiftleft(1L, cast(user_id & 63 as int))")
        checkpoint_root(self.spark)
        new = (labelled_events(events.filter("user_id is not null"), self.campaigns, FUNNEL_TYPES)
               .groupBy(month_key(F.col("ds_dt")).alias("mes"), "pais", "canal", (F.col("ingested_at") >= month_end).alias("late"),
                        F.shiftright("user_id", 6).alias("word"))
               .agg(*[F.coalesce(F.bit_or(F.when(F.col("event_type").isin(list(types)), bit)), F.lit(0)).alias(stage)
                      for stage, types in STAGES.items()])).checkpoint()
        months = sorted(r["mes"] for r in new.select("mes").distinct().collect())
        if months:
            merged = self.users.read(BITS, months).unionByName(new).groupBy(*GROUP, "late", "word").agg(
                *[F.bit_or(s).alias(s) for s in STAGE_COLS])
            self.users.replace(merged, "mes", months, order=["word"])
        clock = (self.clock.read("at timestamp_ntz").union(events.select("ingested_at")).agg(F.max("at").alias("at"))).checkpoint()
        self.clock.replace(clock, "'latest'", ["latest"])
        now = clock.first()["at"]
        known = set(self.published.parts())
        closed = [m for m in self.users.parts() if now is not None and Period.parse(m).shift(1).start <= now.date()]
        due = [m for m in closed if m in months or m not in known]
        if due:
            self.published.replace(self._count(due), "mes", due)

    def _count(self, months: list[str]) -> DataFrame:
        on_time = ~F.col("late")
        words = self.users.read(BITS, months).groupBy(*GROUP, "word").agg(
            *[F.bit_or(s).alias(s) for s in STAGE_COLS],
            *[F.coalesce(F.bit_or(F.when(on_time, F.col(s))), F.lit(0)).alias(f"{s}_cierre") for s in STAGE_COLS])
        columns = [f"{s}_cierre" for s in STAGE_COLS] + STAGE_COLS
        counts = words.groupBy(*GROUP).agg(*[F.sum(F.bit_count(c)).alias(c) for c in columns])
        changed = F.lit(False)
        for s in STAGE_COLS:
            changed |= F.col(s) != F.col(f"{s}_cierre")
        return counts.filter(F.greatest(*STAGE_COLS) > 0).withColumn("revisado", changed)

    def figures(self) -> DataFrame:
        """Published figures of the closed months, and those of open months so far."""
        still_open = [m for m in self.users.parts() if m not in self.published.parts()]
        found = self.published.read(FIGURES)
        return found.unionByName(self._count(still_open)) if still_open else found


def run_month_revisions(events: DataFrame, revisions: MonthRevisions, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(revisions.add)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def campaign_month_revisions_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or stable_path(spark, "streams", "campaign_month_revisions", hashlib.sha1(root.encode()).hexdigest()[:16])
    revisions = MonthRevisions(spark, f"{base}/store", read_table(spark, root, "campaigns"))
    events = stream_table(spark, root, "campaign_events", ["campaign_id", "user_id", "event_type", "ds_dt", "ingested_at"])
    run_month_revisions(events, revisions, f"{base}/checkpoint").awaitTermination()
    return revisions.figures()
