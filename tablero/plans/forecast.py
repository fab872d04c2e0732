"""Expected payments and revenue for each of the next days, with a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.sources.tables import read_table

HORIZON = 28  # days that are forecast
WEEKS = 8     # before the forecast, from which a weekday's value is taken
TRIALS = 6    # earlier forecasts whose errors give the range
RANGE = (0.1, 0.9)


def daily_values(payments: DataFrame) -> DataFrame:
    """``medida``, ``fecha`` and ``valor`` for every day from the first payment to the last."""
    sums = payments.groupBy(F.to_date("created_at").alias("fecha")).agg(
        F.count("*").cast("double").alias("transacciones"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
    first, last = sums.agg(F.min("fecha"), F.max("fecha")).first()
    days = payments.sparkSession.range(0, 0 if first is None else (last - first).days + 1).select(
        F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")).alias("fecha"))
    return days.join(sums, "fecha", "left").fillna(0.0).unpivot("fecha", ["transacciones", "revenue"], "medida", "valor")


def forecasts(daily: DataFrame, origins: list[dt.date]) -> DataFrame:
    """What is expected, after each origin, for the days that follow: the median of the
    same weekday in the weeks up to the origin, which single huge payments do not move."""
    known = daily.withColumn("origen", F.explode(F.array(*map(F.lit, origins)))).filter(
        (F.col("fecha") <= F.col("origen")) & (F.col("fecha") > F.date_sub("origen", 7 * WEEKS)))
    usual = known.groupBy("medida", "origen", F.weekday("fecha").alias("dia")).agg(F.median("valor").alias("esperado"))
    ahead = F.explode(F.sequence(F.date_add("origen", 1), F.date_add("origen", HORIZON)))
    return usual.withColumn("fecha", ahead).filter(F.weekday("fecha") == F.col("dia")).drop("dia")


def payments_forecast(payments: DataFrame) -> DataFrame:
    """The next 28 days, and the last 28 as they would have been forecast before them.

    The range comes from the errors of forecasts made every four weeks before: it leaves
    out one error in ten on either side.  Nothing after a forecast's origin enters it."""
    daily = daily_values(payments)
    last = daily.agg(F.max("fecha")).first()[0]
    if last is None:
        return daily.select("medida", "fecha", F.lit(None).cast("boolean").alias("es_prueba"), F.col("valor").alias("real"),
                            *[F.lit(None).cast("double").alias(c) for c in ("esperado", "bajo", "alto")])
    step = dt.timedelta(days=HORIZON)
    tested = last - step
    made = forecasts(daily, [last - i * step for i in range(TRIALS + 2)]).join(
        daily.withColumnRenamed("valor", "real"), ["medida", "fecha"], "left")
    errors = made.withColumn("final", F.explode(F.array(F.lit(tested), F.lit(last)))).filter(
        (F.col("origen") < F.col("final")) & (F.col("origen") >= F.date_sub("final", TRIALS * HORIZON)))
    spread = errors.groupBy("medida", F.col("final").alias("origen")).agg(
        F.percentile(F.col("real") - F.col("esperado"), F.array(*map(F.lit, RANGE))).alias("error"))
    zero = F.lit(0.0)
    return made.filter(F.col("origen") >= tested).join(spread, ["medida", "origen"], "left").select(
        "medida", "fecha", (F.col("origen") == tested).alias("es_prueba"), "real", "esperado",
        (F.col("esperado") + F.least(F.coalesce(F.col("error")[0], zero), zero)).alias("bajo"),
        (F.col("esperado") + F.greatest(F.coalesce(F.col("error")[1], zero), zero)).alias("alto"))


def payments_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return payments_forecast(read_table(spark, root, "payments", ["created_at", "amount"]))
