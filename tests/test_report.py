import pytest
from pyspark.sql import functions as F

from tablero.plans import expected_sql, report
from tests.compare import assert_same_rows


def test_daily_kpis_matches_sql(spark, duck, root):
    assert_same_rows(report.daily_kpis_job(spark, root), duck, expected_sql("daily_kpis"))


def test_backfill_resumes_a_stopped_run_and_recomputes_after_a_finished_one(
        spark, duck, root, tmp_path, monkeypatch):
    store = str(tmp_path / "kpis")
    payments, nps, tickets = report._sources(spark, root)
    figures, asked = report.monthly_kpis, []

    def stopping(*args):
        if len(asked) == 2:
            raise KeyboardInterrupt
        asked.append(args[3])
        return figures(*args)
    monkeypatch.setattr(report, "monthly_kpis", stopping)
    with pytest.raises(KeyboardInterrupt):
        report.kpi_backfill(spark, payments, nps, tickets, store, months_per_job=5)
    monkeypatch.setattr(report, "monthly_kpis", lambda *args: asked.append(args[3]) or figures(*args))
    full = report.kpi_backfill(spark, payments, nps, tickets, store, months_per_job=5)
    assert len(sum(asked, [])) == len(set(sum(asked, []))) == full.count()
    assert_same_rows(full, duck, expected_sql("kpi_backfill"))
    before = {r.mes: r for r in full.collect()}

    late = payments.filter("txn_id is not null and created_at >= '2025-03-01'").limit(1)
    month = late.first().created_at.strftime("%Y-%m")
    again = {r.mes: r for r in report.kpi_backfill(spark, payments.union(late), nps, tickets, store).collect()}
    assert again[month].transacciones == before[month].transacciones + 1
    report.kpi_backfill(spark, payments.filter(F.lit(False)), nps, tickets, store, months=["2025-04"])
    after = {r.mes: r for r in report.read_kpi_store(spark, store).collect()}
    assert after["2025-04"].transacciones == 0
    assert all(after[m] == again[m] for m in again if m != "2025-04")


def test_an_empty_rerun_replaces_the_stored_month(spark, tmp_path):
    path = str(tmp_path / "card")
    rows = spark.createDataFrame([(1,)], "n int")
    for month in ("2026-02", "2026-03"):
        report.write_period_snapshot(rows, path, month)
    report.write_period_snapshot(rows.limit(0), path, "2026-03")
    assert report.read_period_snapshot(spark, path, "2026-02").count() == 1
    assert report.read_period_snapshot(spark, path, "2026-03") is None


def test_a_full_backfill_returns_only_months_with_data(spark, root, tmp_path):
    sources = report._sources(spark, root)
    store = str(tmp_path / "kpis")
    assert report.kpi_backfill(spark, *sources, store).count() == 18
    recent = [df.filter(F.col(day) >= "2026-01-01")
              for df, day in zip(sources, ("created_at", "response_date", "created_at"))]
    months = [r.mes for r in report.kpi_backfill(spark, *recent, store).orderBy("mes").collect()]
    assert months == [f"2026-{m:02d}" for m in range(1, 7)]
    none = [df.limit(0) for df in sources]
    assert report.kpi_backfill(spark, *none, store).collect() == []


def test_monthly_report_replaces_only_its_month(spark, root, tmp_path):
    store = str(tmp_path / "report")
    first = {r.card: r.filas for r in report.monthly_kpi_report(spark, root, "2026-02", store).collect()}
    report.monthly_kpi_report(spark, root, "2026-03", store)
    again = report.monthly_kpi_report(spark, root, "2026-03", store)
    assert again.filter(F.col("filas") < 0).count() == 0
    for month in ("2026-02", "2026-03"):
        assert report.read_period_snapshot(spark, f"{store}/revenue_mom", month).count() == 2
    assert first["revenue_mom"] == 2


def test_monthly_report_of_an_empty_month(spark, root, tmp_path):
    counts = {r.card: r.filas for r in
              report.monthly_kpi_report(spark, root, "2030-01", str(tmp_path / "r")).collect()}
    assert counts["revenue_mom"] == 2 and counts["top_categories"] == 0
