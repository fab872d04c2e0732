from pyspark.sql import functions as F

from tablero.llm import toxicity
from tablero.llm.toxicity import document_toxicity, fit
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    found = document_toxicity(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    held = found.filter("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held["toxic"]).mean() > 0.95
    assert held.loc[held["toxic"] == 1, "predicted"].mean() > 0.8
    assert held.loc[held["toxic"] == 0, "predicted"].mean() < 0.02


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "word " * 200_000, "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = docs.select(toxicity.toxicity(spark, fit(docs, known), F.col("text")).alias("p")).collect()
        assert len(scores) == 3 and all(0 <= r.p < 0.5 for r in scores)
