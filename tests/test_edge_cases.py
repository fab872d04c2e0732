"""Hand-computed cases for rules that are easy to get wrong, and plan checks."""

from pyspark.sql import functions as F

from tablero.functions.json import top_level_equals
from tablero.plans import business, campaigns, cx, surveys, topics

COLS = ["survey", "response_id", "start_date", "status", "finished", "duration_seconds",
        "q1", "q2", "q3", "q2_6_text"]


def _responses(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))


def test_awareness_strips_and_drops_short(spark):
    answers = ["Sim", " Sim ", "Nao", "1", "", None, " Sim "]
    rows = [("rate_plans", str(i), "2026-03-05 09:00:00", "IP Address", "TRUE", "60", "", a, "", None)
            for i, a in enumerate(answers)]
    got = {r.respuesta: (r.respuestas, r.pct_total)
           for r in surveys.awareness_distribution(_responses(spark, rows), "2026-03").collect()}
    assert got == {"Sim": (3, 75.0), "Nao": (1, 25.0)}


def test_multichoice_splits_options_with_commas(spark):
    rows = [("fees", "a", "2026-03-05 09:00:00", None, "1", "60", "", "Taxas, IOF,Prazos", None, "curto"),
            ("fees", "a", "2026-03-05 09:00:00", None, "1", "60", "", "Taxas, IOF,Prazos", None, "curto"),
            ("fees", "b", "2026-03-06 09:00:00", None, "verdadero", "60", "", " ab ", None, "outro texto longo")]
    df = _responses(spark, rows)
    texts = sorted((r.response_id, r.source, r.position, r.text)
                   for r in topics.doubt_texts(df, "2026-03").collect())
    assert texts == [("a", "choice", 0, "Taxas"), ("a", "choice", 0, "Taxas"),
                     ("a", "choice", 2, "Prazos"), ("a", "choice", 2, "Prazos"),
                     ("b", "other", 0, "outro texto longo")]
    counts = {r.opcion: (r.menciones, r.respondentes)
              for r in topics.multichoice_option_counts(df, "2026-03").collect()}
    assert counts == {"Taxas": (2, 1), "Prazos": (2, 1)}


def test_volume_notes(spark):
    rows = [("fees", "a", "2026-03-05 09:00:00", None, "1", "60", "", "", None, ""),
            ("rate_plans", "b", "2026-03-05 09:00:00", None, "1", "60", "", "", "uma dúvida longa", None)]
    got = {r.survey: (r.respuestas, r.pct_total, r.nota)
           for r in topics.doubt_volume(_responses(spark, rows), "2026-03").collect()}
    assert got["fees"] == (0, None, "Sin respuestas de texto")
    assert got["rate_plans"] == (1, 100.0, None)
    assert got["fee_simulator"] == (0, None, "Sin respuestas en el periodo")


def test_null_groups_and_last_microsecond(spark):
    df = spark.createDataFrame(
        [("2026-03-31 23:59:59.999999", "10.00", None), ("2026-04-01 00:00:00", "5.00", None),
         ("2026-03-01 00:00:00", None, "a"), ("2026-03-02 00:00:00", "-2.50", "a ")],
        "created_at string, amount string, category string").select(
        F.to_timestamp_ntz("created_at").alias("created_at"),
        F.col("amount").cast("decimal(18,2)").alias("amount"), "category")
    top = {r.category: (r.transacciones, r.revenue_total) for r in
           business.top_categories(df, "2026-03").collect()}
    assert top == {None: (1, 10), "a": (1, None), "a ": (1, -2.5)}
    daily = {str(r.fecha): r.transacciones for r in business.daily_transactions(df, "2026-03").collect()}
    assert daily["2026-03-31"] == 1 and "2026-04-01" not in daily


def test_tickets_keep_reason_spelling(spark):
    df = spark.createDataFrame(
        [("2026-03-01 10:00:00", "Cobro", 1.25), ("2026-03-01 11:00:00", "cobro ", None),
         ("2026-03-02 10:00:00", "Cobro", 1.3), ("2026-03-02 10:00:00", None, 0.0)],
        "created_at string, motivo string, resolution_time_hours double").withColumn(
        "created_at", F.to_timestamp_ntz("created_at"))
    got = {r.motivo: (r.tickets, r.pct_total, r.tiempo_resolucion_promedio_hs)
           for r in cx.tickets_by_reason(df, "2026-03").collect()}
    assert got == {"Cobro": (2, 50.0, 1.3), "cobro ": (1, 25.0, None), None: (1, 25.0, 0.0)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_metrics_stay_in_the_jvm(spark, root):
    for df in [campaigns.campaign_funnel_job(spark, root), surveys.ces_monthly_trend_job(spark, root),
               business.top_categories_job(spark, root), topics.doubt_texts_job(spark, root),
               cx.nps_monthly_job(spark, root)]:
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "PythonUDF" not in plan


def test_month_filters_reach_the_scan(spark, root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    assert "LessThan(created_at" in _plan(business.top_categories_job(spark, root))
    assert "GreaterThanOrEqual(start_date" in _plan(surveys.response_time_stats_job(spark, root))
    assert "GreaterThanOrEqual(response_date" in _plan(cx.nps_monthly_job(spark, root))


def _scans(df, table):
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(1 for i in range(leaves.size())
               if f"{table}.parquet" in leaves.apply(i).toString())


def test_funnel_reads_each_table_once(spark, root):
    for df in [campaigns.campaign_funnel_job(spark, root),
               campaigns.campaign_funnel_monthly_job(spark, root)]:
        assert _scans(df, "campaign_events") == 1
        assert _scans(df, "page_tracks") == 1


def test_response_times_round_exact_ties_to_even(spark):
    # 279 s and 39 s average 2.65 minutes.
    rows = [("fees", str(i), "2026-03-05 09:00:00", None, "1", d, "", "", None, None)
            for i, d in enumerate(["279", "39", "30\n", "NaN"])]
    for df in (surveys.response_time_monthly(_responses(spark, rows)),
               surveys.response_time_stats(_responses(spark, rows), "2026-03").filter("survey = 'fees'")):
        r = df.first()
        assert (r.promedio_min, r.mediana_min, r.min_min, r.max_min, r.respuestas) == (2.6, 2.6, 0.6, 4.6, 2)


def test_only_strict_json_events_match(spark):
    # Corrupted event data, made up for the test.
    good = ['{"step":101}', '{"step":"101"}', ' {"a":{"b":[1]},"step":101} ']
    bad = ["{'step':101}", '{"step":101} xyz', '{"step":101}}', '{"step":101},{"a":1}', '{"a":{"step":101}}', "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(top_level_equals(F.col("t"), "step", "101")).collect()] == [True] * 3 + [False] * 7


def test_theme_replies_are_rows_or_empty_or_rejected(spark):
    # Model replies made up for the test.
    one = '{"categoria":"x","cantidad":1,"porcentaje":2.5}'
    replies = ["[" + one + "]", "text [" + one + "," + one + "] text", "[]", '{"temas":[' + one + "]} Nota [1]", '["{x}"]',
               '["{\\"a\\":1}"]', "[" + one + ",3]", "none", "[" + one]
    df = spark.createDataFrame([(i, "fees", None, r) for i, r in enumerate(replies)],
                               "reply_id long, survey string, requested_at timestamp_ntz, reply string")
    rows, rejected = topics.parse_theme_replies(df)
    assert sorted(r.reply_id for r in rows.collect()) == [0, 1, 1]
    assert sorted(r.reply_id for r in rejected.collect()) == [3, 4, 5, 6, 7, 8]


def test_reach_keeps_labels_without_funnel_events(spark):
    dim = campaigns.campaign_dimension(spark, [(1, "flow", "AR", "PUSH")])
    events = spark.createDataFrame([(1, 5, "click")], "campaign_id long, user_id long, event_type string")
    assert [tuple(r) for r in campaigns.approx_campaign_reach(dim, events).collect()] == [("flow", "AR", "PUSH", 0, 0, 0)]


def test_an_empty_rerun_leaves_no_old_rejects(spark, tmp_path):
    rows = _responses(spark, [("fees", "1", "n/a", None, "1", "60", "", "", None, None)])
    assert surveys.write_valid_and_rejects(rows, str(tmp_path / "q"))[1].count() == 1
    assert surveys.write_valid_and_rejects(rows.limit(0), str(tmp_path / "q"))[1].count() == 0


def test_plans_of_funnel_and_free_text_shares(spark, root):
    funnel = campaigns.campaign_funnel_monthly_job(spark, root)._jdf.queryExecution().toString()
    assert "ObjectHashAggregate" not in funnel
    assert "Window" not in surveys.answer_frequencies_job(spark, root)._jdf.queryExecution().toString()
