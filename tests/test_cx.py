import duckdb
import pytest
from pyspark.sql import functions as F

from tablero.plans import cx, expected_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

MONTHLY = {
    "nps_monthly": cx.nps_monthly_job,
    "nps_mom": cx.nps_mom_job,
    "tickets_by_reason": cx.tickets_by_reason_job,
    "tickets_by_reason_mom": cx.tickets_by_reason_mom_job,
}
WHOLE = {
    "nps_monthly_series": cx.nps_monthly_series_job,
    "tickets_by_reason_monthly": cx.tickets_by_reason_monthly_job,
    "ticket_resolution_quantiles": cx.ticket_resolution_quantiles_job,
    "nps_by_touchpoint": cx.nps_by_touchpoint_job,
    "tickets_by_channel_status": cx.tickets_by_channel_status_job,
}


@pytest.mark.parametrize("month", ["2026-03", "2025-01"])
@pytest.mark.parametrize("name", sorted(MONTHLY))
def test_monthly_matches_sql(spark, duck, root, name, month):
    assert_same_rows(MONTHLY[name](spark, root, month), duck, expected_sql(name, month))


def test_nps_hand_case(spark):
    # Scores 10, 9, 8, 7, 6 and NULL: a third in each class, NPS 0.
    df = spark.createDataFrame(
        [(f"2026-03-0{i + 1} 10:00:00", s) for i, s in enumerate([10, 9, 8, 7, 6, None])],
        "response_date string, score int",
    ).withColumn("response_date", F.to_timestamp_ntz("response_date"))
    row = cx.nps_monthly(df, "2026-03").first()
    assert row.respuestas_totales == 6
    assert (row.pct_promotores, row.pct_neutros, row.pct_detractores, row.nps) == (
        33.3, 33.3, 33.3, 0.0)
    empty = cx.nps_monthly(df, "2026-04").first()
    assert empty.respuestas_totales == 0 and empty.nps is None


def test_approx_quantiles_close_to_exact(spark, root):
    exact = {(r.mes, r.motivo): r for r in cx.ticket_resolution_quantiles_job(spark, root).collect()}
    approx = cx.approx_ticket_resolution_quantiles_job(spark, root).collect()
    assert approx
    for r in approx:
        e = exact[(r.mes, r.motivo)]
        assert r.n == e.n
    tickets = spark.read.parquet(f"{root}/support_tickets.parquet").filter(
        "resolution_time_hours is not null").toPandas()
    tickets["mes"] = tickets["created_at"].dt.strftime("%Y-%m")
    for r in approx:
        hours = tickets.loc[tickets["mes"] == r.mes, "resolution_time_hours"]
        assert hours.min() <= r.p50_hs <= r.p90_hs <= hours.max()
        e = exact[(r.mes, r.motivo)]
        assert r.n < 30 or (abs(r.p50_hs - e.p50_hs) <= 0.15 * e.p50_hs and abs(r.p90_hs - e.p90_hs) <= 0.15 * e.p90_hs)


def test_mean_hours_are_exact_decimals(spark):
    rows = spark.createDataFrame([("a", 0.6), ("a", 0.7), ("b", 0.0), ("c", None), ("d", float("nan")), ("d", 2.25)],
                                 "motivo string, h double")
    found = {r.motivo: r.m for r in rows.groupBy("motivo").agg(cx.mean_hours(F.col("h")).alias("m")).collect()}
    assert found == {"a": 0.7, "b": 0.0, "c": None, "d": 2.3}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backlog_equals_a_comparison_of_all_tickets_and_days(spark, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW support_tickets AS SELECT * FROM read_parquet('{root}/support_tickets.parquet')")
    got = cx.support_backlog_job(spark, root)
    assert_same_rows(got.withColumn("antiguedad_media_hs", F.round("antiguedad_media_hs", 6)), con,
                     expected_sql("support_backlog"))
