import datetime as dt

import pytest

from tablero.plans.forecast import daily_values, payments_forecast, payments_forecast_job
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_as_good_as_repeating_a_week_and_a_fair_range(spark, scale):
    payments = spark.read.parquet(f"{data_dir(scale)}/payments.parquet")
    found = payments_forecast_job(spark, data_dir(scale)).collect()
    assert len(found) == 4 * 28 and all(r.bajo <= r.esperado <= r.alto for r in found)
    actual = {(r.medida, r.fecha): r.valor for r in daily_values(payments).collect()}
    last = max(day for _, day in actual)
    week = dt.timedelta(days=7)
    for medida in ("transacciones", "revenue"):
        tested = [r for r in found if r.medida == medida and r.es_prueba]
        assert [r.real for r in tested] == [actual[medida, r.fecha] for r in tested]
        assert sum(r.bajo <= r.real <= r.alto for r in tested) >= 14
        assert {r.real for r in found if r.medida == medida and not r.es_prueba} == {None}
    repeated = []
    for day in (last - dt.timedelta(days=i) for i in range(28)):
        before = day
        while before > last - 4 * week:
            before -= week
        repeated.append(abs(actual["transacciones", day] - actual["transacciones", before]))
    errors = [abs(r.real - r.esperado) for r in found if r.es_prueba and r.medida == "transacciones"]
    assert sum(errors) <= 1.15 * sum(repeated)


def test_no_payments(spark, root):
    assert payments_forecast(spark.read.parquet(f"{root}/payments.parquet").limit(0)).collect() == []
