"""Customer-effort survey metrics over the landed ``survey_responses`` table
(one all-string row per response, every survey in one table).

A response is valid when its lower-cased ``finished`` is one of
verdadero/true/1 and its lower-cased ``status`` is not a preview (a NULL
status passes).  ``start_date`` is read strictly as ``yyyy-MM-dd HH:mm:ss``;
other layouts drop out of every dated metric.

Each survey keeps its answers in its own columns; :class:`SurveySpec` maps
them to common roles so every metric runs over all surveys in one pass.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.classify import DIFICIL, FACIL, NEUTRO, UNCLASSIFIED, ces_class
from tablero.functions.dates import month_key, month_label, parse_start, ts_in_days
from tablero.functions.numbers import lenient_double, ratio_half_even
from tablero.functions.text import strip_ws
from tablero.operators.relational import with_share, with_share_of_many
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH
from tablero.session import path_exists, scratch_path, stable_path
from tablero.sources.survey_exports import (as_landed, merge_responses, read_export_archives,
                                            select_exports, stored_records, with_known_columns)
from tablero.sources.tables import read_table

# Accepted spellings of a finished response, and status values of previews.
FINISHED_VALUES = ["verdadero", "true", "1"]
PREVIEW_STATUSES = ["vista previa de encuesta", "survey preview"]

# Plausible response durations in seconds; others are dropped as outliers.
MIN_SECONDS, MAX_SECONDS = 20, 3600

NO_DURATION_NOTE = "Sin datos de duracion"


@dataclass(frozen=True)
class SurveySpec:
    """Which column of a survey holds each role."""

    name: str
    ces: str = "q1"
    doubts: str | None = "q3"
    doubts_mode: str = "text"          # "text" or "multichoice"
    other: str | None = None           # free text of the "other" option
    awareness: str | None = None


SURVEYS: tuple[SurveySpec, ...] = (
    SurveySpec("fee_simulator_lite"),
    SurveySpec("fee_simulator"),
    SurveySpec("fees", doubts="q2", doubts_mode="multichoice", other="q2_6_text"),
    SurveySpec("rate_plans", awareness="q2"),
)

QUESTION_COLUMNS = {"Q1": "q1", "Q2": "q2", "Q3": "q3", "Q2_6_TEXT": "q2_6_text"}


def survey_names(specs: Sequence[SurveySpec] = SURVEYS) -> list[str]:
    return [s.name for s in specs]


def role(role_name: str, specs: Sequence[SurveySpec] = SURVEYS) -> Column:
    """The column holding ``role_name`` for each row's survey (NULL if none)."""
    expr = None
    for spec in specs:
        column = getattr(spec, role_name)
        if column is None:
            continue
        cond = F.col("survey") == spec.name
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return F.lit(None).cast("string") if expr is None else expr


def doubts_mode(specs: Sequence[SurveySpec] = SURVEYS) -> Column:
    expr = F.lit(None).cast("string")
    for spec in specs:
        expr = F.when(F.col("survey") == spec.name, F.lit(spec.doubts_mode)).otherwise(expr)
    return expr


def is_finished(col: Column | None = None) -> Column:
    col = F.col("finished") if col is None else col
    return F.coalesce(F.lower(col).isin(FINISHED_VALUES), F.lit(False))


def is_preview(col: Column | None = None) -> Column:
    col = F.col("status") if col is None else col
    return F.coalesce(F.lower(col).isin(PREVIEW_STATUSES), F.lit(False))


def valid_responses(df: DataFrame) -> DataFrame:
    """Finished, non-preview responses with a parseable start, as ``start_ts``.  A table
    without ``finished`` or ``status`` is not tested for it."""
    if "finished" in df.columns:
        df = df.filter(is_finished())
    if "status" in df.columns:
        df = df.filter(~is_preview())
    return df.withColumn("start_ts", parse_start(F.col("start_date"))).filter("start_ts is not null")


def start_text_between(first, last) -> Column:
    """Pushdown-friendly prefilter on the raw ``start_date`` text.

    Only text of the exact shape ``yyyy-MM-dd HH:mm:ss`` is ever valid, and
    for that shape text order is time order, so a string range on the stored
    column keeps every valid row of the days [first, last] and lets Parquet
    skip row groups (the parsed filter still decides)."""
    nxt = last + dt.timedelta(days=1)
    col = F.col("start_date")
    return (col >= F.lit(first.isoformat())) & (col < F.lit(nxt.isoformat()))


def responses_between(df: DataFrame, first, last) -> DataFrame:
    valid = valid_responses(df.filter(start_text_between(first, last)))
    return valid.filter(ts_in_days(F.col("start_ts"), first, last))


def month_responses(df: DataFrame, period: Period | str) -> DataFrame:
    p = Period.parse(period)
    return responses_between(df, p.start, p.end)


def survey_clean_responses(responses: DataFrame, period: Period | str,
                           specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    """Valid responses of the month with each survey's columns mapped to roles."""
    rows = month_responses(responses, period)
    return rows.select("survey", "response_id", "start_ts",
                       role("ces", specs).alias("ces"),
                       role("doubts", specs).alias("doubts"),
                       role("other", specs).alias("other_text"),
                       role("awareness", specs).alias("awareness"),
                       F.col("duration_seconds").alias("duration"))


# Effort (CES) metrics.

def ces_labels(responses: DataFrame) -> DataFrame:
    return responses.select("survey", "response_id", "q1", ces_class(F.col("q1")).alias("ces_class"))


def _ces_shares(classified: DataFrame, keys: Sequence[str], with_counts: bool) -> DataFrame:
    cls = F.col("ces_class")
    counts = classified.groupBy(*keys).agg(
        F.count_if(cls == FACIL).alias("facil"),
        F.count_if(cls == NEUTRO).alias("neutro"),
        F.count_if(cls == DIFICIL).alias("dificil"),
        F.count(F.lit(1)).alias("respuestas"))
    n = F.col("respuestas")
    shares = [ratio_half_even(F.col(c), F.when(F.col(c) > 0, n), 1, scale=100).alias(f"{c}_pct")
              for c in ("facil", "neutro", "dificil")]
    if with_counts:
        return counts.select(*keys, "facil", "neutro", "dificil", "respuestas", *shares)
    return counts.select(*keys, *shares, "respuestas")


def _classified(valid: DataFrame) -> DataFrame:
    return (valid.withColumn("ces_class", ces_class(F.col("q1")))
            .filter(F.col("ces_class") != UNCLASSIFIED)
            .withColumn("mes", month_key(F.col("start_ts"))))


def ces_monthly_trend(responses: DataFrame, period: Period | str, months: int = 5) -> DataFrame:
    """Per survey, effort shares in each month from the first day of the month
    ``months`` back to the end of the report month.  Unclassified answers are
    left out of the denominator; an absent class is NULL, not 0."""
    p = Period.parse(period)
    valid = responses_between(responses, p.trailing_start_of_month(months), p.end)
    classified = _classified(valid)
    shares = _ces_shares(classified, ["survey", "mes"], with_counts=False)
    label = month_label(F.to_date(F.concat(F.col("mes"), F.lit("-01"))))
    return (shares.withColumn("mes_label", label)
            .select("survey", "mes", "mes_label", "facil_pct", "neutro_pct", "dificil_pct",
                    "respuestas")
            .orderBy("survey", "mes"))


def ces_trend_all_months(responses: DataFrame) -> DataFrame:
    classified = _classified(valid_responses(responses))
    return _ces_shares(classified, ["survey", "mes"], with_counts=False)


def ces_pooled_monthly(responses: DataFrame) -> DataFrame:
    classified = _classified(valid_responses(responses))
    return _ces_shares(classified, ["mes"], with_counts=True)


# Response times.

def _minutes(valid: DataFrame) -> DataFrame:
    seconds = lenient_double(F.col("duration_seconds"))
    kept = F.when(seconds.between(MIN_SECONDS, MAX_SECONDS), seconds)
    return valid.withColumns({"minutes": kept / 60, "_ms": F.round(kept * 1000).cast("long")})


def _time_stats(keys: Sequence[str]) -> list[Column]:
    """Minutes rounded from whole milliseconds, so that ties are exact."""
    ms, minute = F.col("_ms"), F.lit(60_000)
    return [ratio_half_even(F.sum(ms), F.count(ms) * minute, 1).alias("promedio_min"),
            ratio_half_even((F.median(ms) * 2).cast("long"), 2 * minute, 1).alias("mediana_min"),
            ratio_half_even(F.min(ms), minute, 1).alias("min_min"),
            ratio_half_even(F.max(ms), minute, 1).alias("max_min"),
            F.count(ms).alias("respuestas")]


def response_time_stats(responses: DataFrame, period: Period | str,
                        specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    """Per configured survey: mean, median, min and max minutes of the
    month's plausible durations; surveys without valid rows get a note.

    The exact median keeps one counter per distinct duration of a survey,
    and durations are bounded to [20 s, 1 h], so its state stays small."""
    names = survey_names(specs)
    rows = _minutes(month_responses(responses.filter(F.col("survey").isin(names)), period))
    # At most one row per configured survey, so broadcasting it is bounded.
    stats = rows.groupBy("survey").agg(F.count(F.lit(1)).alias("_valid"), *_time_stats(["survey"]))
    spine = responses.sparkSession.createDataFrame([(n,) for n in names], "survey string")
    joined = spine.join(F.broadcast(stats), "survey", "left")
    return joined.select(
        "survey", "promedio_min", "mediana_min", "min_min", "max_min",
        F.coalesce(F.col("respuestas"), F.lit(0)).alias("respuestas"),
        F.when(F.coalesce(F.col("_valid"), F.lit(0)) == 0, F.lit(NO_DURATION_NOTE))
        .alias("nota"))


def response_time_monthly(responses: DataFrame) -> DataFrame:
    rows = _minutes(valid_responses(responses)).withColumn("mes", month_key(F.col("start_ts")))
    return (rows.groupBy("survey", "mes").agg(*_time_stats(["survey", "mes"]))
            .select("survey", "mes", "promedio_min", "mediana_min", "min_min", "max_min",
                    "respuestas"))


def approx_response_time_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = (_minutes(valid_responses(responses)).filter(F.col("minutes").isNotNull())
            .withColumn("mes", month_key(F.col("start_ts"))))
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (rows.groupBy("survey", "mes")
            .agg(F.count(F.lit(1)).alias("respuestas"), q.alias("_q"))
            .select("survey", "mes", "respuestas", F.col("_q")[0].alias("p50_min"),
                    F.col("_q")[1].alias("p90_min")))


# Answer distributions.

def _kept_answer(col: Column) -> Column:
    stripped = strip_ws(col)
    return F.when(F.length(stripped) > 1, stripped)


def awareness_distribution(responses: DataFrame, period: Period | str,
                           survey: str = "rate_plans", column: str = "q2") -> DataFrame:
    rows = month_responses(responses.filter(F.col("survey") == survey), period)
    answers = rows.select(_kept_answer(F.col(column)).alias("respuesta")).filter(
        F.col("respuesta").isNotNull())
    counts = answers.groupBy("respuesta").agg(F.count(F.lit(1)).alias("respuestas"))
    return (with_share_of_many(counts, "respuestas", "pct_total", dp=1)
            .orderBy(F.col("respuestas").desc(), "respuesta"))


def awareness_monthly(responses: DataFrame, survey: str = "rate_plans",
                      column: str = "q2") -> DataFrame:
    rows = valid_responses(responses.filter(F.col("survey") == survey))
    answers = rows.select(month_key(F.col("start_ts")).alias("mes"),
                          _kept_answer(F.col(column)).alias("respuesta")).filter(
        F.col("respuesta").isNotNull())
    counts = answers.groupBy("mes", "respuesta").agg(F.count(F.lit(1)).alias("respuestas"))
    return with_share(counts, "respuestas", "pct_total", by=["mes"], dp=1, half_even=True)


def answer_frequencies(responses: DataFrame, period: Period | str) -> DataFrame:
    """Every answer to every question of the month's valid responses."""
    rows = month_responses(responses, period)
    cells = F.array(*[F.struct(F.lit(q).alias("pregunta"), F.col(c).alias("valor"))
                      for q, c in QUESTION_COLUMNS.items()])
    long = rows.select("survey", F.inline(cells)).select(
        "survey", "pregunta", _kept_answer(F.col("valor")).alias("respuesta")).filter(
        F.col("respuesta").isNotNull())
    counts = long.groupBy("survey", "pregunta", "respuesta").agg(
        F.count(F.lit(1)).alias("respuestas"))
    return with_share_of_many(counts, "respuestas", "pct_total", by=["survey", "pregunta"], dp=1)


# Data quality.

def _validity_flags(df: DataFrame) -> DataFrame:
    start = parse_start(F.col("start_date"))
    return df.select("*", (~is_finished()).alias("_nf"), is_preview().alias("_pv"),
                     start.isNull().alias("_bad_date"), month_key(start).alias("mes"))


def survey_quality_report(responses: DataFrame) -> DataFrame:
    checked = _validity_flags(responses)
    return checked.groupBy("survey", "mes").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if("_nf").alias("no_finalizadas"),
        F.count_if("_pv").alias("previas"),
        F.count_if("_bad_date").alias("fecha_invalida"),
        F.count_if(~F.col("_nf") & ~F.col("_pv") & ~F.col("_bad_date")).alias("validas"))


def with_reject_reason(responses: DataFrame) -> DataFrame:
    """Add ``motivo`` (first failing test, NULL when valid) and ``valor``."""
    checked = _validity_flags(responses)
    motivo = (F.when(F.col("_nf"), F.lit("no_finalizada"))
              .when(F.col("_pv"), F.lit("previa"))
              .when(F.col("_bad_date"), F.lit("fecha_invalida")))
    valor = (F.when(F.col("_nf"), F.col("finished"))
             .when(F.col("_pv"), F.col("status"))
             .when(F.col("_bad_date"), F.col("start_date")))
    return checked.withColumn("motivo", motivo).withColumn("valor", valor).drop(
        "_nf", "_pv", "_bad_date", "mes")


def survey_rejects(responses: DataFrame) -> DataFrame:
    return (with_reject_reason(responses).filter(F.col("motivo").isNotNull())
            .select("survey", "response_id", "motivo", "valor"))


def write_valid_and_rejects(responses: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Route each row to ``<path>/estado=valid`` or ``<path>/estado=rejected``
    in one scan and one write, and return both stores read back."""
    routed = with_reject_reason(responses).withColumn(
        "estado", F.when(F.col("motivo").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    (routed.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("estado").parquet(path))
    spark = responses.sparkSession
    valid = spark.read.parquet(f"{path}/estado=valid") if path_exists(spark, f"{path}/estado=valid") \
        else routed.limit(0).drop("estado")
    rejected = spark.read.parquet(f"{path}/estado=rejected") \
        if path_exists(spark, f"{path}/estado=rejected") else routed.limit(0).drop("estado")
    return valid, rejected


def survey_typed_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        "survey", "response_id",
        parse_start(F.col("start_date")).alias("start_ts"),
        lenient_double(F.col("duration_seconds")).alias("duracion_s"),
        is_finished().alias("finalizada"),
        is_preview().alias("previa"),
        ces_class(F.col("q1")).alias("ces_class"))


def survey_duplicate_responses(responses: DataFrame) -> DataFrame:
    """(survey, response_id) landed more than once; ``identicas`` when every
    copy is equal in every column.  Identical copies collapse map-side in the
    first aggregation, so a heavily repeated response costs one row."""
    distinct_rows = responses.groupBy(*responses.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("survey", "response_id")
            .agg(F.sum("_n").alias("copias"), (F.count(F.lit(1)) == 1).alias("identicas"))
            .filter(F.col("copias") > 1))


# Jobs over the tables under ``root``.

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_responses")


def survey_clean_responses_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return survey_clean_responses(_responses(spark, root), month)


def ces_labels_job(spark, root) -> DataFrame:
    return ces_labels(_responses(spark, root))


def ces_monthly_trend_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return ces_monthly_trend(_responses(spark, root), month)


def ces_trend_all_months_job(spark, root) -> DataFrame:
    return ces_trend_all_months(_responses(spark, root))


def ces_pooled_monthly_job(spark, root) -> DataFrame:
    return ces_pooled_monthly(_responses(spark, root))


def response_time_stats_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return response_time_stats(_responses(spark, root), month)


def response_time_monthly_job(spark, root) -> DataFrame:
    return response_time_monthly(_responses(spark, root))


def approx_response_time_quantiles_job(spark, root) -> DataFrame:
    return approx_response_time_quantiles(_responses(spark, root))


def awareness_distribution_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return awareness_distribution(_responses(spark, root), month)


def awareness_monthly_job(spark, root) -> DataFrame:
    return awareness_monthly(_responses(spark, root))


def answer_frequencies_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return answer_frequencies(_responses(spark, root), month)


def survey_quality_report_job(spark, root) -> DataFrame:
    return survey_quality_report(_responses(spark, root))


def survey_rejects_job(spark, root, out: str | None = None) -> DataFrame:
    """Quarantine: valid and rejected rows are written apart; returns the
    rejected rows with their first failing test."""
    path = out or scratch_path(spark, "survey_quarantine")
    _, rejected = write_valid_and_rejects(_responses(spark, root), path)
    return rejected.select("survey", "response_id", "motivo", "valor")


def survey_typed_responses_job(spark, root) -> DataFrame:
    return survey_typed_responses(_responses(spark, root))


def survey_duplicate_responses_job(spark, root) -> DataFrame:
    return survey_duplicate_responses(_responses(spark, root))


# Responses from the export archives.

def _merged_exports(spark: SparkSession, root: str, store: str | None) -> DataFrame:
    """Merged responses of all exports.  Jobs over the same tables share one
    store of decoded records, so each archive is decoded once."""
    exports = read_table(spark, root, "survey_exports",
                         ["file_id", "survey", "exported_at", "archive"])
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    return merge_responses(stored_records(exports, store or stable_path(spark, "survey_exports", key)))


def survey_response_merge_job(spark, root, store: str | None = None) -> DataFrame:
    """One row per (survey, response_id) of all exports, with the newest values."""
    return _listed(_merged_exports(spark, root, store))


def _listed(records: DataFrame) -> DataFrame:
    """Records with the columns that surveys share, and all cells as a list."""
    return with_known_columns(records).withColumn("cells", F.map_entries("cells"))


def survey_grid(records: DataFrame) -> DataFrame:
    """Every cell of the valid responses of landed exports, whatever columns a file has.

    A response must be finished and no preview; a file without the column for one of
    these tests is not tested for it.  Dates do not matter, and responses that several
    files repeat all stay."""
    def tested(column: str, passed: Column) -> Column:
        return ~F.map_contains_key("cells", column) | passed
    cells = F.col("cells")
    return (records.filter(tested("Finished", is_finished(cells["Finished"])) & tested("Status", ~is_preview(cells["Status"])))
            .select("file_id", "survey", (F.col("record_no") + 1).alias("registro"),
                    F.explode("cells").alias("columna", "valor")))


def export_ces_monthly(merged: DataFrame) -> DataFrame:
    """Effort shares per survey and month over merged exports."""
    return ces_trend_all_months(as_landed(merged))


def export_ces_monthly_job(spark, root, store: str | None = None) -> DataFrame:
    return export_ces_monthly(_merged_exports(spark, root, store))


def survey_export_range(exports: DataFrame, first: dt.date, last: dt.date,
                        questions: Sequence[str] | None = None) -> DataFrame:
    """Answers to ``questions`` (default: all) of the responses that began between
    two days, a row for each answer; archives of other days are not opened."""
    merged = merge_responses(read_export_archives(select_exports(exports, first, last)), keep_file=True)
    start = parse_start(F.col("cells")["StartDate"])
    asked = F.col("pregunta").startswith("Q")
    if questions is not None:
        asked &= F.col("pregunta").isin(list(questions))
    return (merged.filter((F.trim("response_id") != "") & ts_in_days(start, first, last))
            .select("survey", "response_id", start.alias("start_ts"), "file_id",
                    F.explode("cells").alias("pregunta", "respuesta"))
            .filter(asked)
            .select("survey", "response_id", "pregunta", F.nullif("respuesta", F.lit("")).alias("respuesta"),
                    "start_ts", "file_id"))


def survey_export_range_job(spark, root, first: dt.date | None = None, last: dt.date | None = None,
                            questions: Sequence[str] | None = None) -> DataFrame:
    month = Period.parse(DEFAULT_MONTH)
    exports = read_table(spark, root, "survey_exports",
                         ["file_id", "survey", "range_start", "range_end", "exported_at", "archive"])
    return survey_export_range(exports, first or month.start, last or month.end, questions)


def survey_export_records_job(spark, root) -> DataFrame:
    """Every response record of every export archive, before merging, with
    its file, export time and position: the audit trail of re-exports."""
    exports = read_table(spark, root, "survey_exports",
                         ["file_id", "survey", "exported_at", "archive"])
    return _listed(read_export_archives(exports))
