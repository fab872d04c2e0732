"""Stores of campaign events by day, so that reports read only the days they need.

``EventStore`` keeps one row per event: copies that arrive twice or late are merged.
``ReachStore`` keeps the users that campaigns reached each day as bitmaps, from which
the distinct users of any range of days follow without reading events again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.plans.campaigns import STAGES, labelled_events
from tablero.session import checkpoint_root, scratch_path
from tablero.sources.tables import read_table
from tablero.sources.versioned_store import VersionedStore

# Columns of an event that its copies may state differently, with their types.
MERGED = {"campaign_id": "bigint", "user_id": "bigint", "event_type": "string", "event_ts": "timestamp_ntz",
          "ds_dt": "date", "platform": "string"}
EVENT_COLUMNS = ["event_id", *MERGED, "ingested_at"]

# Stored beside each value: how long before this time its copy arrived.
HORIZON = "TIMESTAMP_NTZ'9999-12-31 00:00:00'"
STORED = ("event_id bigint, ingested_at timestamp_ntz, "
          + ", ".join(f"{c} struct<age:interval day to second,value:{kind}>" for c, kind in MERGED.items()))
NO_DAY = "none"


def _merged(copies: DataFrame) -> DataFrame:
    """One row per event.  Each column has the value of the latest copy that has one,
    the smallest if several came at once.  Merging is a minimum, so neither the order
    of the copies matters nor how often they are merged."""
    return copies.groupBy("event_id").agg(F.max("ingested_at").alias("ingested_at"),
                                          *[F.min(c).alias(c) for c in MERGED])


class EventStore:
    """One row per event, in parts by the event's day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.store = spark, VersionedStore(spark, path)

    def load(self, events: DataFrame) -> list[str]:
        """Add new rows and late copies; returns the days that were written anew.

        A copy may name another day than those before it.  The days where the stored
        events lie are found by their ids alone, and only these days and those of the
        new rows are read whole and replaced."""
        age = F.expr(f"{HORIZON} - ingested_at")
        checkpoint_root(self.spark)
        new = _merged(events.select("event_id", "ingested_at", *[
            F.when(F.col(c).isNotNull(), F.struct(age.alias("age"), F.col(c).alias("value"))).alias(c)
            for c in MERGED])).checkpoint()
        least, most = new.agg(F.min("event_id"), F.max("event_id")).first()
        if least is None:
            return []
        day = F.coalesce(F.col("ds_dt.value").cast("string"), F.lit(NO_DAY)).alias("day")
        stored = (self.store.read(STORED).filter(F.col("event_id").between(least, most))
                  .select("event_id", day).join(new.select("event_id"), "event_id", "left_semi"))
        days = sorted(r["day"] for r in new.select(day).union(stored.select("day")).distinct().collect())
        merged = _merged(self.store.read(STORED, days).unionByName(new))
        self.store.replace(merged, f"coalesce(string(ds_dt.value), '{NO_DAY}')", days, order=["event_id"])
        return days

    def events(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Clean events of the days from ``first`` to ``last``; other days are not opened.
        Events without a day come only if neither is given."""
        days = None
        if first is not None or last is not None:
            days = [d for d in self.store.parts() if d != NO_DAY
                    and (first is None or d >= first.isoformat()) and (last is None or d <= last.isoformat())]
        return self.store.read(STORED, days).select(
            "event_id", *[F.col(c)["value"].alias(c) for c in MERGED], "ingested_at")


def campaign_event_store_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load all events into a store and return its rows."""
    events = EventStore(spark, store or scratch_path(spark, "event_store"))
    events.load(read_table(spark, root, "campaign_events", EVENT_COLUMNS))
    return events.events()


REACH = "fecha date, pais string, canal string, word bigint, reached bigint, opened bigint"
GROUP = ["pais", "canal"]


class ReachStore:
    """Users reached and users who opened, per day, country and channel.

    The users of a day are bits: each row holds those of 64 neighbouring ids, and ids
    without any are left out.  A row without ``word`` marks a day that has events."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.store = spark, VersionedStore(spark, path)

    def load(self, campaigns: DataFrame, events: DataFrame) -> list[str]:
        """Add the users of new events; returns the days that were written anew."""
        kind, user = F.col("event_type"), F.col("user_id")
        reached, opened = kind.isin(list(STAGES["entregados"])), kind.isin(list(STAGES["abiertos"]))
        bit = F.expr("shiftleft(1L, cast(user_id & 63 as int))")
        checkpoint_root(self.spark)
        new = (labelled_events(events, campaigns)
               .groupBy(F.col("ds_dt").alias("fecha"), *GROUP, F.when(reached | opened, F.shiftright(user, 6)).alias("word"))
               .agg(*[F.coalesce(F.bit_or(F.when(kept & user.isNotNull(), bit)), F.lit(0)).alias(name)
                      for name, kept in (("reached", reached), ("opened", opened))])).checkpoint()
        days = sorted(str(r["fecha"]) for r in new.select("fecha").distinct().collect())
        if days:
            merged = self.store.read(REACH, days).unionByName(new).groupBy("fecha", *GROUP, "word").agg(
                F.bit_or("reached").alias("reached"), F.bit_or("opened").alias("opened"))
            self.store.replace(merged, "fecha", days, order=["word"])
        return days

    def reach(self, first: dt.date, last: dt.date) -> DataFrame:
        """Distinct users reached and opening from ``first`` to ``last`` per country and channel."""
        days = [d for d in self.store.parts() if first.isoformat() <= d <= last.isoformat()]
        words = self.store.read(REACH, days).groupBy(*GROUP, "word").agg(
            F.bit_or("reached").alias("reached"), F.bit_or("opened").alias("opened"))
        return (words.groupBy(*GROUP).agg(F.sum(F.bit_count("reached")).alias("alcance"), F.sum(F.bit_count("opened")).alias("abiertos"))
                .filter("alcance > 0 or abiertos > 0"))

    def rolling(self, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
        """For each day the distinct users reached in the ``windows`` of days that end with
        it, and those who opened in the longest one.

        A user counts from a day they were reached until the window has passed or they
        are reached again.  So each user day adds one where it begins and takes one where
        it ends, and running sums over days give all windows at once."""
        days = self.store.read(REACH)
        longest = max(windows)
        columns = {f"alcance_{n}d": ("reached", n) for n in windows} | {f"abiertos_{longest}d": ("opened", longest)}
        changes = None
        for bits in ("reached", "opened"):
            counted = {name: n for name, (kept, n) in columns.items() if kept == bits}
            part = _changes(days, bits, counted).select("fecha", *GROUP, *[
                (F.col(c) if c in counted else F.lit(0).cast("bigint")).alias(c) for c in columns])
            changes = part if changes is None else changes.union(part)
        first, last = days.agg(F.min("fecha"), F.max("fecha")).first()
        every_day = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
        spine = days.select(*GROUP).distinct().withColumn("fecha", F.explode(every_day))
        running = Window.partitionBy(*GROUP).orderBy("fecha")  # one row for each day
        summed = changes.groupBy("fecha", *GROUP).agg(*[F.sum(c).alias(c) for c in columns])
        return (spine.join(summed, ["fecha", *GROUP], "left")
                .select("fecha", *GROUP, *[F.sum(F.coalesce(c, F.lit(0))).over(running).alias(c) for c in columns])
                .filter(F.col(f"alcance_{longest}d") > 0))


def _changes(days: DataFrame, bits: str, windows: dict[str, int]) -> DataFrame:
    """Where the number of distinct users in each window rises and falls."""
    def is_set(i: Column) -> Column:
        return F.getbit(bits, i) == 1
    users = days.filter(F.col(bits) != 0).select("fecha", *GROUP, "word", F.explode(
        F.filter(F.sequence(F.lit(0), F.lit(63)), is_set)).alias("bit"))
    again = F.lead("fecha").over(Window.partitionBy(*GROUP, "word", "bit").orderBy("fecha"))
    users = users.withColumn("again", again)
    ends = F.array(*[F.struct(F.least(F.date_add("fecha", n), "again").alias("end"), F.lit(c).alias("name"))
                     for c, n in windows.items()])
    begun = users.groupBy("fecha", *GROUP).agg(*[F.count("*").alias(c) for c in windows])
    ended = (users.select(*GROUP, F.inline(ends)).groupBy(F.col("end").alias("fecha"), *GROUP)
             .agg(*[-F.count_if(F.col("name") == c).alias(c) for c in windows]))
    ended = ended.toDF("fecha", *GROUP, *windows)
    return begun.unionByName(ended)


def campaign_rolling_reach_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct users reached in the 1, 7 and 28 days up to each day."""
    reach = ReachStore(spark, store or scratch_path(spark, "reach_store"))
    reach.load(read_table(spark, root, "campaigns"),
               read_table(spark, root, "campaign_events", ["campaign_id", "user_id", "event_type", "ds_dt"]))
    return reach.rolling()
