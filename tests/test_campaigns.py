import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablero.plans import campaigns as cp

MONTHLY = {
    "campaign_funnel": cp.campaign_funnel_job,
    "campaign_funnel_by_campaign": cp.campaign_funnel_by_campaign_job,
    "campaign_trend": cp.campaign_trend_job,
    "campaign_event_counts": cp.campaign_event_counts_job,
    "section_visit_days": cp.section_visit_days_job,
    "open_user_days": cp.open_user_days_job,
    "converted_openers": cp.converted_openers_job,
    "campaign_unmapped_events": cp.campaign_unmapped_events_job,
    "campaign_funnel_by_platform": cp.campaign_funnel_by_platform_job,
}
WHOLE = {
    "campaign_funnel_monthly": cp.campaign_funnel_monthly_job,
    "campaign_late_events": cp.campaign_late_events_job,
    "section_visitors_daily": cp.section_visitors_daily_job,
}


def _frames(spark, events, tracks):
    campaigns = spark.createDataFrame([(1, "FLOW_A", "AR", "PUSH"), (2, "FLOW_A", "AR", "PUSH")],
                                      "campaign_id long, nombre string, pais string, canal string")
    ev = spark.createDataFrame(events, "campaign_id long, user_id long, event_type string, ds_dt date")
    tr = spark.createDataFrame(tracks, "user_id long, ds date, path string, event_data string") \
        .select(F.struct("user_id").alias("usr"), "ds", "path", "event_data")
    return campaigns, ev, tr


def test_double_conversion_and_next_day(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    events = [(1, 7, "open", d1), (2, 7, "open", d1), (1, 8, "open", d1),
              (1, 8, "create", d1), (1, None, "open", d1)]
    tracks = [(7, d1, "/fees_section/success", None),
              (7, d1, "/rate_plans/tiered/flow", '{"step":"101"}'),
              (8, d2, "/fees_section/success", None),
              (8, d1, "/rate_plans/tiered/flow", '{"ctx":{"step":101}}'),
              (8, d1, "/rate_plans/tiered/flow", '{step:101')]
    row = cp.campaign_funnel(*_frames(spark, events, tracks), "2026-03").first()
    assert (row.enviados, row.entregados, row.abiertos) == (1, 0, 2)
    assert row.pct_open_rate is None
    assert (row.conv_costos, row.conv_pricing) == (1, 1)
    assert row.pct_conv_seccion == 100.0


def test_trend_window_starts_on_clamped_day(spark):
    events = [(1, 1, "open", dt.date(2025, 10, 30)), (1, 2, "open", dt.date(2025, 10, 31)),
              (1, 3, "shown", dt.date(2026, 3, 31))]
    campaigns, ev, _ = _frames(spark, events, [])
    rows = {r.mes: r for r in cp.campaign_trend(campaigns, ev, "2026-03").collect()}
    assert sorted(rows) == ["2025-10", "2026-03"]
    assert rows["2025-10"].abiertos == 1


def test_repeated_events_leave_funnel_unchanged(spark, root):
    campaigns, events, tracks = cp._tables(spark, root)
    once = cp.campaign_funnel(campaigns, events, tracks, "2026-03")
    twice = cp.campaign_funnel(campaigns, events.unionByName(events), tracks, "2026-03")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_plan_broadcasts_dimension_and_pushes_filters(spark, root):
    plan = cp.campaign_funnel_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters" in plan and "ds_dt" in plan


def test_json_export_round_trip(spark, root, tmp_path):
    out = str(tmp_path / "funnel")
    back = cp.funnel_json_export_job(spark, root, "2026-03", out)
    assert sorted(back.collect()) == sorted(cp.campaign_funnel_job(spark, root, "2026-03").collect())
    lines = [line for f in os.listdir(out) if f.endswith(".json")
             for line in open(os.path.join(out, f), encoding="utf-8")]
    assert lines and all(line.count(":") >= 10 for line in lines)
    again = cp.funnel_json_export_job(spark, root, "2026-03", out)
    rewritten = [f for f in os.listdir(out) if f.endswith(".json")]
    assert again.count() == len(lines) and rewritten


def test_approx_reach_within_bound(spark, root):
    exact = {(r.campana, r.pais, r.canal): r for r in
             cp.campaign_funnel_monthly_job(spark, root).groupBy("campana", "pais", "canal")
             .agg(F.lit(0)).collect()}
    approx = cp.approx_campaign_reach_job(spark, root).collect()
    assert {(r.campana, r.pais, r.canal) for r in approx} >= set(exact)
    campaigns, events, _ = cp._tables(spark, root)
    labelled = cp.labelled_events(events, campaigns, cp.FUNNEL_TYPES)
    truth = {(r.campana, r.pais, r.canal): r for r in cp.stage_counts(labelled, cp.LABEL).collect()}
    for r in approx:
        t = truth[(r.campana, r.pais, r.canal)]
        for stage in cp.STAGE_COLS:
            assert abs(getattr(r, f"{stage}_est") - getattr(t, stage)) <= 0.03 * max(getattr(t, stage), 1)


def test_open_rate_matrix_columns(spark, root):
    df = cp.open_rate_matrix_job(spark, root)
    assert df.columns[0] == "mes" and len(df.columns) > 1
    trend = cp.campaign_trend_job(spark, root).collect()
    want = {(r.mes, f"{r.pais} {r.canal}"): r.abiertos if r.pct_open_rate is None else r.pct_open_rate
            for r in trend}
    rows = df.collect()
    assert {r.mes for r in rows} == {r.mes for r in trend}
    assert all(r[c] == want.get((r.mes, c)) for r in rows for c in df.columns[1:])


def test_daily_active_users_within_bound(spark, root):
    tracks = spark.read.parquet(f"{root}/page_tracks.parquet")
    exact = {r.ds: (r.u, r.v) for r in tracks.groupBy("ds").agg(
        F.countDistinct("usr.user_id").alias("u"), F.count(F.lit(1)).alias("v")).collect()}
    for r in cp.approx_daily_active_users_job(spark, root).collect():
        u, v = exact[r.ds]
        assert abs(r.usuarios_est - u) <= 0.03 * max(u, 1) and r.vistas == v


def test_dimension_from_rows_matches_table(spark, root):
    table = spark.read.parquet(f"{root}/campaigns.parquet")
    rows = [tuple(r) for r in table.collect()]
    dim = cp.campaign_dimension(spark, rows)
    _, events, tracks = cp._tables(spark, root)
    a = cp.campaign_funnel(dim, events, tracks, "2026-03").collect()
    b = cp.campaign_funnel(table, events, tracks, "2026-03").collect()
    assert sorted(a) == sorted(b)


def test_trend_over_whole_months(spark, root):
    campaigns, events, _ = cp._tables(spark, root)
    first = {whole: {(r.pais, r.canal): r.enviados for r in
                     cp.campaign_trend(campaigns, events, "2026-03", whole_months=whole)
                     .filter("mes = '2025-10'").collect()} for whole in (False, True)}
    assert sum(first[True].values()) > sum(first[False].values())
