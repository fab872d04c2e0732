import math
from collections import Counter

import pandas as pd

from tablero.llm.language import CodeLengths, identify, train
from tests.conftest import data_dir
from tablero.llm.frames import labelled_sample
from tablero.llm.language import document_languages


def plain_bits(text, training):
    """Code length by the definition, one byte after the other."""
    counts = [Counter() for _ in range(4)]
    for t in training:
        data = b"   " + t.encode()
        for i in range(3, len(data)):
            for order in range(4):
                counts[order][data[i - order:i + 1]] += 1
    data, bits = b"   " + text.encode(), 0.0
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            context = data[i - order:i]
            after = {g: n for g, n in counts[order].items() if g[:-1] == context}
            total = sum(after.values()) + len(after)
            if data[i - order:i + 1] in after:
                bits -= math.log2(after[data[i - order:i + 1]] / total)
                break
            if after:
                bits -= math.log2(len(after) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_match_the_definition():
    sample = pd.DataFrame({"label": ["a", "a", "b"], "text": ["the cat sat on the mat", "that hat", "der Hut ist schön"]})
    prices = CodeLengths(train(sample))
    for text in ("the hat", "schön ist er", "Zebra 9", "x", "é"):
        found = prices.score(text)
        assert abs(found[0] - plain_bits(text, ["the cat sat on the mat", "that hat"])) < 1e-2
        assert abs(found[1] - plain_bits(text, ["der Hut ist schön"])) < 1e-2


def test_odd_texts(spark):
    model = train(pd.DataFrame({"label": ["en", "de"], "text": ["the cat and the dog", "der Hund und die Katze"]}))
    rows = [(1, None, 5), (2, "", 5), (3, "123 !!", 5), (4, "the dog " * 100_000, 5), (5, "und die Katze", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    assert [(r.doc_id, r.lang_pred) for r in identify(docs, model).orderBy("doc_id").collect()] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de")]
    nothing = train(pd.DataFrame({"label": [], "text": []}))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}


def test_held_out_accuracy(spark):
    found = document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    held = found.filter("held_out and lang_pred <> 'und'").join(truth, "doc_id").toPandas()
    assert (held["lang_pred"] == held["lang"]).mean() > 0.96
    assert held["score"].between(0, 1).all() and found.count() == truth.count()


def test_a_label_with_long_texts_only_is_learned(spark):
    docs = spark.createDataFrame([(i, "a", "short words " * 5) for i in range(20)]
                                 + [(100 + i, "b", "langsam " * 9000) for i in range(3)],
                                 "doc_id long, label string, text string")
    sample = labelled_sample(docs.select("doc_id", "label"), docs.select("doc_id", "text"), 10, 20_000)
    assert set(sample["label"]) == {"a", "b"}
    assert sample["text"].str.len().max() == 20_000
