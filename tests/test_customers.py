import datetime as dt

import pytest

from tablero.plans import customers, expected_sql, report
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["nps_after_support", "nps_comment_terms", "user_retention", "section_behaviour",
                                  "customer_profile", "revenue_bridge", "message_pressure"])
def test_whole_matches_sql(spark, duck, root, name):
    assert_same_rows(getattr(customers, f"{name}_job")(spark, root), duck, expected_sql(name))


@pytest.mark.parametrize("month", ["2026-03", "2025-01"])
def test_monthly_matches_sql(spark, duck, root, month):
    assert_same_rows(customers.campaign_revenue_job(spark, root, month), duck,
                     expected_sql("campaign_revenue", month))
    assert_same_rows(report.report_source_check_job(spark, root, month), duck,
                     expected_sql("report_source_check", month))


def test_session_over_midnight(spark):
    at = dt.datetime(2026, 1, 31, 23, 50)
    rows = [((7,), at + dt.timedelta(minutes=m), path) for m, path in
            [(0, "/Home?x=/a"), (20, "//fees/b"), (45, "/home"), (76, "/home")]]
    tracks = spark.createDataFrame(rows, "usr struct<user_id:bigint>, tracked_at timestamp_ntz, path string")
    got = {(r.mes, r.seccion): (r.sesiones, r.tiempo_promedio, r.bounce_rate)
           for r in customers.section_behaviour(tracks).collect()}
    assert got == {("2026-01", "home"): (1, 1200.0, 0.0), ("2026-01", "fees"): (1, 1500.0, 0.0),
                   ("2026-02", "home"): (1, 0.0, 100.0)}


def test_table_name_as_parameter(spark, root):
    got = report.period_query(spark, root, "SELECT count(*) AS n FROM IDENTIFIER(:table)", "2026-03", "payments")
    assert got.first().n == spark.read.parquet(f"{root}/payments.parquet").count()
