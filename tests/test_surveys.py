import pytest
from pyspark.sql import functions as F

from tablero.plans import expected_sql
from tablero.plans import surveys as sv
from tests.compare import assert_same_rows

MONTHLY = {
    "survey_clean_responses": sv.survey_clean_responses_job,
    "ces_monthly_trend": sv.ces_monthly_trend_job,
    "response_time_stats": sv.response_time_stats_job,
    "awareness_distribution": sv.awareness_distribution_job,
    "answer_frequencies": sv.answer_frequencies_job,
}
WHOLE = {
    "ces_labels": sv.ces_labels_job,
    "survey_quality_report": sv.survey_quality_report_job,
    "survey_rejects": sv.survey_rejects_job,
    "survey_duplicate_responses": sv.survey_duplicate_responses_job,
    "ces_trend_all_months": sv.ces_trend_all_months_job,
    "ces_pooled_monthly": sv.ces_pooled_monthly_job,
    "response_time_monthly": sv.response_time_monthly_job,
    "awareness_monthly": sv.awareness_monthly_job,
    "survey_typed_responses": sv.survey_typed_responses_job,
}


@pytest.mark.parametrize("month", ["2026-03", "2025-07"])
@pytest.mark.parametrize("name", sorted(MONTHLY))
def test_monthly_matches_sql(spark, duck, root, name, month):
    assert_same_rows(MONTHLY[name](spark, root, month), duck, expected_sql(name, month))


def test_ces_label_cases(spark):
    answers = ["😥 Muito difícil", "😐 Nem difícil nem fácil", "😊 Fácil", "😁 Muito fácil",
               "", "😊", "5", "não é fácil", None, "  DIFÍCIL ", "diﬁcil"]
    df = spark.createDataFrame([("s", str(i), a) for i, a in enumerate(answers)],
                               "survey string, response_id string, q1 string")
    got = [r.ces_class for r in sv.ces_labels(df).orderBy(F.col("response_id").cast("int")).collect()]
    assert got == ["Dificil", "Neutro", "Facil", "Facil", "Sin clasificar", "Sin clasificar",
                   "Sin clasificar", "Facil", "Sin clasificar", "Dificil", "Dificil"]


def _rows(spark, rows):
    cols = ["survey", "response_id", "start_date", "status", "finished", "duration_seconds",
            "q1", "q2", "q3", "q2_6_text"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_absent_class_is_null_and_half_even(spark):
    rows = [("fees", str(i), "2026-03-02 10:00:00", "IP Address", "True", "60",
             "Difícil", "", None, "") for i in range(15)]
    rows += [("fees", "e", "2026-03-03 10:00:00", "IP Address", "1", "60", "Fácil", "", None, ""),
             ("fees", "b", "2026-03-03 10:00:00", "IP Address", "1", "60", "", "", None, "")]
    row = sv.ces_monthly_trend(_rows(spark, rows), "2026-03").first()
    assert (row.facil_pct, row.neutro_pct, row.dificil_pct, row.respuestas) == (6.2, None, 93.8, 16)


def test_duration_cases(spark):
    durations = ["19", "20", "120", "3600", "3601", "abc", " NaN ", "1e2"]
    rows = [("fees", str(i), "2026-03-02 10:00:00", None, "True", d, "", "", None, "")
            for i, d in enumerate(durations)]
    stats = {r.survey: r for r in sv.response_time_stats(_rows(spark, rows), "2026-03").collect()}
    fees = stats["fees"]
    assert fees.respuestas == 4 and fees.nota is None
    assert (fees.min_min, fees.max_min) == (0.3, 60.0)
    assert stats["rate_plans"].nota == "Sin datos de duracion"
    assert stats["rate_plans"].respuestas == 0


def test_quarantine_writes_apart(spark, root, tmp_path):
    out = str(tmp_path / "q")
    rejected = sv.survey_rejects_job(spark, root, out)
    valid = spark.read.parquet(f"{out}/estado=valid")
    total = spark.read.parquet(f"{root}/survey_responses.parquet").count()
    assert rejected.count() + valid.count() == total
    assert valid.filter(F.col("motivo").isNotNull()).count() == 0


def test_typed_and_approx(spark, root):
    typed = sv.survey_typed_responses_job(spark, root)
    assert typed.count() == spark.read.parquet(f"{root}/survey_responses.parquet").count()
    exact = {(r.survey, r.mes): r for r in sv.response_time_monthly_job(spark, root).collect()}
    for r in sv.approx_response_time_quantiles_job(spark, root).collect():
        assert r.respuestas == exact[(r.survey, r.mes)].respuestas
    durations = {}
    for r in sv._minutes(sv.valid_responses(spark.read.parquet(f"{root}/survey_responses.parquet"))).filter(
            "minutes is not null").select("survey", F.date_format("start_ts", "yyyy-MM").alias("mes"), "minutes").collect():
        durations.setdefault((r.survey, r.mes), []).append(r.minutes)
    for r in sv.approx_response_time_quantiles_job(spark, root).collect():
        kept = durations[r.survey, r.mes]
        for value, share in ((r.p50_min, 0.5), (r.p90_min, 0.9)):
            below, upto = sum(m < value for m in kept), sum(m <= value for m in kept)
            assert below <= share * len(kept) + 1 and upto >= share * len(kept) - 1


def test_shares_add_up(spark, root):
    for df, keys in [(sv.answer_frequencies_job(spark, root), ["survey", "pregunta"]),
                     (sv.awareness_monthly_job(spark, root), ["mes"])]:
        for r in df.groupBy(*keys).agg(F.sum("pct_total").alias("t")).collect():
            assert abs(r.t - 100) < 1.5
    pooled = sv.ces_pooled_monthly_job(spark, root).collect()
    assert all(r.facil + r.neutro + r.dificil == r.respuestas for r in pooled)
