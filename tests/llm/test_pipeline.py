import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablero.llm.mixing import mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies string, row string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, int(i % 2)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def documents(spark):
    """Texts made up for this test: without ids, with repeated ones, empty, missing and very long."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 7:i * 7 + 30]), "en", "ab"[i % 2], 5, "x", "y") for i in range(40)]
    rows += [(None, f"no id {i} " + " ".join(words[i::9]), "en", None, 5, "x", "y") for i in range(4)]
    rows += [(7, "same id " + " ".join(words[5::11]), "en", "a", 5, "x", "y")] * 3
    rows += [(50, None, None, "a", None, None, None), (51, "", "en", "b", 0, "x", "y"),
             (52, "long text " * 100_000, "en", "b", 1_000_000, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_and_take_no_documents(spark, folder, name, stage):
    docs = documents(spark)
    assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_one_of_each_group_stays(spark, folder):
    docs = documents(spark)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).collect()
    texts = [r["text"] for r in kept]
    assert sum(t is not None and t.startswith("same id") for t in texts) == 1
    assert sum(t is not None and t.startswith("no id") for t in texts) == 4
    assert sum(t in (None, "") for t in texts) == 1 and len(kept) == 40 + 4 + 1 + 1 + 1


def test_the_mix_takes_rows_as_often_as_planned(spark, folder):
    docs = documents(spark).filter("text is null or length(text) < 1000000")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    planned = mix(docs)
    assert mixed.count() == planned.agg(F.sum("copies")).first()[0]
    assert mixed.groupBy("text").count().agg(F.max("count")).first()[0] <= 2 * 3
    assert mixed.filter("doc_id is null").count() >= 4  # no source gives less than its words here


def test_secrets_are_masked_without_a_count_column(spark, folder):
    # The password is made up for this test.
    docs = spark.createDataFrame([(1, "password = abcdefgh12345678 end"), (2, None)], "doc_id long, text string")
    masked = corpus_pipeline.mask_secrets(spark, docs, folder).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["[secret] end", None]


def test_tokens_of_odd_documents(spark, folder):
    coded = corpus_pipeline.encode_tokens(spark, documents(spark), folder)
    assert coded.count() == 50 and coded.filter("n_tokens = 0").count() == 2
