import pytest
from pyspark.sql import functions as F

from tablero.plans import expected_sql
from tablero.plans import topics as tp
from tests.compare import assert_same_rows

MONTHLY = {
    "doubt_texts": tp.doubt_texts_job,
    "doubt_volume": tp.doubt_volume_job,
    "multichoice_option_counts": tp.multichoice_option_counts_job,
    "doubt_sample_per_survey": tp.doubt_sample_per_survey_job,
    "doubt_term_frequencies": tp.doubt_term_frequencies_job,
    "doubt_topics_from_replies": tp.doubt_topics_from_replies_job,
}
WHOLE = {"theme_reply_parse": tp.theme_reply_parse_job}


@pytest.mark.parametrize("name", sorted(WHOLE))
def test_whole_matches_sql(spark, duck, root, name):
    assert_same_rows(WHOLE[name](spark, root), duck, expected_sql(name))


def test_reply_edge_cases(spark):
    # Replies made up for the test: prose around arrays, notes, cut-off text.
    replies = [(1, "Aqui: [{\"categoria\": \"A\", \"cantidad\": 3}] ok"),
               (2, "[{\"categoria\": \"A\"}]\nNota: [revisar]"),
               (3, "sin datos"),
               (4, "[]"),
               (5, "[{\"categoria\": \"Acreditaci\\u00f3n\", \"porcentaje\": 5}, {\"extra\": 1}]"),
               (6, "[1, {\"categoria\": \"B\"}]"),
               (7, "[{\"categoria\": \"C\", \"cantidad\": 2"),
               (8, "[{'categoria': 'D'}]"),
               (9, "[{\"categoria\": \"E\"}], \"b\": [2]"),
               (10, "[null]"),
               (11, "texto [{\"categoria\": \"F\", \"cantidad\": 1}] ] fin")]
    df = spark.createDataFrame([(i, "s", r) for i, r in replies],
                               "reply_id long, survey string, reply string") \
        .withColumn("requested_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
    rows, rejected = tp.parse_theme_replies(df)
    got = sorted((r.reply_id, r.position, r.categoria, r.cantidad, r.porcentaje) for r in rows.collect())
    assert got == [(1, 0, "A", 3, 0.0), (5, 0, "Acreditación", 0, 5.0), (5, 1, "", 0, 0.0)]
    assert sorted(r.reply_id for r in rejected.collect()) == [2, 3, 6, 7, 8, 9, 10, 11]


def test_classifier_quality(spark, root):
    rows = tp.doubt_theme_classifier_job(spark, root).collect()
    assert rows and all(r.predicted in tp.THEMES for r in rows)
    accuracy = sum(r.theme == r.predicted for r in rows) / len(rows)
    assert accuracy >= (0.85 if len(rows) >= 100 else 0.70)
    assert all(r.example_id % 5 == 0 for r in rows)


def test_topics_add_up_to_volume(spark, root):
    topics = tp.doubt_topics_job(spark, root, "2026-03")
    volume = {r.survey: r.respuestas for r in tp.doubt_volume_job(spark, root, "2026-03").collect()}
    sums = {r.survey: (r.n, r.p) for r in topics.groupBy("survey").agg(
        F.sum("respuestas").alias("n"), F.sum("pct_total").alias("p")).collect()}
    for survey, (n, p) in sums.items():
        assert n == volume[survey] and abs(p - 100) < 1.0
    assert {r.tema for r in topics.collect()} <= set(tp.THEMES)


def test_clusters_cover_all_texts(spark, root):
    clusters = tp.doubt_theme_clusters_job(spark, root, "2026-03")
    texts = tp.doubt_texts_job(spark, root, "2026-03").count()
    assert clusters.agg(F.sum("respuestas")).first()[0] == texts


def test_top_n_per_group_matches_plain_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("v"), "id")
    fast = tp.top_n_per_group(df, ["g"], [F.col("v"), F.col("id")], 25, F.col("id"), buckets=16)
    from pyspark.sql import Window
    slow = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))) \
        .filter("rank <= 25")
    assert sorted(fast.collect()) == sorted(slow.collect())


def test_batch_model_hook_labels_every_row(spark, root):
    texts = tp.doubt_texts_job(spark, root, "2026-03")

    def predict(series):
        return series.str.contains("prazo|receber", case=False).map(
            {True: "prazos", False: "outros"})
    labelled = tp.label_with_batch_model(texts, predict)
    assert labelled.count() == texts.count()
    assert {r.predicted for r in labelled.collect()} <= {"prazos", "outros"}


def test_saved_labeller_is_reused(spark, root, tmp_path):
    path = str(tmp_path / "labeller")
    first = tp.doubt_topics_job(spark, root, "2026-03", model_path=path).collect()
    examples = spark.read.parquet(f"{root}/theme_examples.parquet").filter(F.lit(False))
    # An empty training set cannot train: the saved model must be the one used.
    again = tp.doubt_topics(spark.read.parquet(f"{root}/survey_responses.parquet"), examples,
                            "2026-03", model=tp.theme_labeller(examples, path)).collect()
    assert sorted(first) == sorted(again)


def test_clusters_of_an_empty_month(spark, root):
    assert tp.doubt_theme_clusters_job(spark, root, "2030-01").count() == 0
