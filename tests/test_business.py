import pytest

from tablero.plans import business, expected_sql
from tests.compare import assert_same_rows

MONTHLY = {
    "revenue_mom": business.revenue_mom_job,
    "top_categories": business.top_categories_job,
    "category_mom": business.category_mom_job,
    "daily_transactions": business.daily_transactions_job,
}
WHOLE = {
    "top_categories_monthly": business.top_categories_monthly_job,
    "category_monthly_share": business.category_monthly_share_job,
    "revenue_monthly_series": business.revenue_monthly_series_job,
    "payments_by_method": business.payments_by_method_job,
}


@pytest.mark.parametrize("month", ["2026-03", "2025-01"])
@pytest.mark.parametrize("name", sorted(MONTHLY))
def test_monthly_matches_sql(spark, duck, root, name, month):
    assert_same_rows(MONTHLY[name](spark, root, month), duck, expected_sql(name, month))


def test_empty_month_keeps_two_rows(spark, root):
    rows = business.revenue_mom_job(spark, root, "2030-01").collect()
    assert [r.periodo for r in rows] == ["Mes actual", "Mes anterior"]
    assert all(r.transacciones == 0 and r.revenue_total is None
               and r.ticket_promedio is None for r in rows)
    assert str(rows[1].fecha_inicio) == "2029-12-01"


def test_top_categories_schema_and_limit(spark, root):
    df = business.top_categories_job(spark, root, "2026-03")
    assert [f.simpleString() for f in df.schema.fields] == [
        "category:string", "transacciones:bigint", "revenue_total:decimal(38,2)",
        "pct_transacciones:double"]
    assert df.count() <= 10
