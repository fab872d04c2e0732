import datetime as dt

from pyspark.sql import functions as F

from tablero.functions.dates import month_bounds, parse_start
from tablero.functions.numbers import lenient_double, ratio_half_even, ratio_half_up
from tablero.functions.text import fold_text, strip_ws
from tablero.period import Period


def test_month_bounds_columns(spark):
    df = spark.createDataFrame([(2024, 1), (2024, 3), (2026, 12)], "y int, m int")
    got = [tuple(r.b) for r in df.select(month_bounds(F.col("y"), F.col("m")).alias("b")).collect()]
    assert got[0] == (dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2023, 12, 1), dt.date(2023, 12, 31))
    assert got[1][3] == dt.date(2024, 2, 29)
    for (y, m), bounds in zip([(2024, 1), (2024, 3), (2026, 12)], got):
        p = Period(y, m)
        assert bounds == (p.start, p.end, p.previous.start, p.previous.end)


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 16), (15, 16), (1, 8), (3, 8), (1, 3), (0, 5), (-1, 8), (2, 0)],
                               "n long, d long")
    rows = df.select(ratio_half_up(F.col("n"), F.col("d"), 1, scale=100).alias("up"),
                     ratio_half_even(F.col("n"), F.col("d"), 1, scale=100).alias("even")).collect()
    assert [r.up for r in rows] == [6.3, 93.8, 12.5, 37.5, 33.3, 0.0, -12.5, None]
    assert [r.even for r in rows[:6]] == [6.2, 93.8, 12.5, 37.5, 33.3, 0.0]


def test_text_and_number_parsing(spark):
    # Made-up cells with odd white space, accents, ligatures and number forms.
    cells = ["  Não sabia ", "ÉÇÃ ﬁm", " 12.5 ", "NaN", "1e3", "30d", "", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(strip_ws(F.col("c")).alias("s"), fold_text(F.col("c")).alias("f"),
                     lenient_double(F.col("c")).alias("d")).collect()
    assert rows[0].s == "Não sabia" and rows[0].f == "nao sabia"
    assert rows[1].f == "eca fim"
    assert [r.d for r in rows] == [None, None, 12.5, None, 1000.0, None, None, None]


def test_strict_start_parse(spark):
    cells = ["2026-03-02 10:00:00", "02/03/2026 10:00", "2026-02-30 10:00:00", "2026-3-2 10:00:00",
             " 2026-03-02 10:00:00", "n/a"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.t for r in df.select(parse_start(F.col("c")).alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 10), None, None, None, None, None]
