from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablero.plans.discovery import doubt_option_rules, event_data_profile, event_data_profile_job, json_paths
from tablero.plans.surveys import valid_responses
from tests.conftest import data_dir


@pytest.mark.parametrize("scale, min_support", [("sf0.01", 0.01), ("odd", 0.03)])
def test_rules_equal_brute_force(spark, scale, min_support):
    responses = spark.read.parquet(f"{data_dir(scale)}/survey_responses.parquet")
    rows = valid_responses(responses.filter("survey = 'fees'")).select("response_id", "q2").collect()
    baskets = {r.response_id: frozenset(o.strip() for o in (r.q2 or "").split(",") if len(o.strip()) > 3) for r in rows}
    baskets = [b for b in baskets.values() if b]
    counts = Counter(c for b in baskets for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    n, want = len(baskets), {}
    for together, k in counts.items():
        if len(together) > 1 and k >= 2 and k >= min_support * n:
            for last in together:
                rest = tuple(o for o in together if o != last)
                want[rest, last] = (k, k / n, k / counts[rest], k / counts[rest] / (counts[(last,)] / n))
    got = {(tuple(r.antecedente), r.consecuente): r[2:] for r in doubt_option_rules(responses, min_support).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_paths_and_types_of_json_texts():
    assert json_paths('{"step": 101, "ctx": [{"step": "a"}, null, true]}') == {
        ("", "objeto"), ("step", "numero"), ("ctx", "lista"), ("ctx.[]", "objeto"), ("ctx.[].step", "texto"),
        ("ctx.[]", "nulo"), ("ctx.[]", "booleano")}
    assert json_paths("12345678901234567890123") == {("", "numero")} and json_paths("1" * 5000) == {("", "numero")}
    for text in (None, "", " \n"):
        assert json_paths(text) == {(None, "vacio")}
    for text in ('{"a": 1, "a": 2}', '{"a": NaN}', "{'a': 1}", '{"a": 01}', '{"a": 1} x', '{"a"', "[1,]"):
        assert json_paths(text) == {(None, "invalido")}


def test_every_row_has_a_top_value(spark, root):
    profile = event_data_profile_job(spark, root)
    tops = profile.filter("clave is null or clave = ''").groupBy("ruta").agg(F.round(F.sum("pct_filas"), 6).alias("p"))
    assert profile.count() > 10 and {r.p for r in tops.collect()} == {100.0}
    tracks = spark.createDataFrame([("/a?b", '{"x": 1}')] * 3 + [("/a", "{")], "path string, event_data string")
    assert {tuple(r) for r in event_data_profile(tracks).collect()} == {
        ("/a", "", "objeto", 3, 75.0), ("/a", "x", "numero", 3, 75.0), ("/a", None, "invalido", 1, 25.0)}
