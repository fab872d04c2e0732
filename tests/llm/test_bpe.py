import os
import random
from array import array

import pytest
import tiktoken
from pyspark.sql import functions as F

from tablero.llm.bpe import PATTERN, VOCABULARY, Codec, Encoder, PrefixEncoding, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def odd_texts():
    rng = random.Random(1)
    parts = [" ", " ", "\n", "\t", "a", "'s", "é", "1", "!", "　", "\x1c", "the ", "<|endoftext|>", "日本", "zzq"]
    return ["", " ", "   ", "x" * 3000, " " * 3000, *("".join(rng.choices(parts, k=rng.randrange(20)))
                                                   for _ in range(5000))]


def test_same_ids_as_the_library(vocabulary, library):
    texts, encoder = odd_texts(), Encoder(vocabulary)
    found = list(encoder.encode_all(texts))
    assert [list(array("I", ids)) for ids in found] == library.encode_ordinary_batch(texts)
    assert [encoder.decode(ids).decode() for ids in found] == texts


def test_every_letter_is_split_alike(vocabulary, library):
    text = "".join(f" a{chr(i)}b  {chr(i)}{chr(i)}" for i in range(0x20000) if not 0xD800 <= i < 0xE000)
    assert list(array("I", Encoder(vocabulary).encode(text))) == library.encode_ordinary(text)


def test_appends_and_edits_equal_a_fresh_encoding(vocabulary):
    rng, data = random.Random(2), b" internationalisation of thnttingly"
    grown = PrefixEncoding(vocabulary)
    for i in range(0, len(data), 3):
        grown.append(data[i:i + 3])
    assert grown.last == PrefixEncoding(vocabulary, data).last
    edited = PrefixEncoding(vocabulary, data * 40)
    for _ in range(60):
        start = rng.randrange(len(edited.data))
        anew = edited.replace(start, start + rng.randrange(5), rng.choice([b"", b"x", b"tion", b" a b"]))
        assert edited.last == PrefixEncoding(vocabulary, edited.data).last
        assert anew < 400


def test_columns(spark, vocabulary):
    codec = Codec(spark, vocabulary)
    rows = [(1, None), (2, ""), (3, "Hello  world\n"), (3, "Hello  world\n")]
    coded = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", codec.encode(F.col("text")))
    found = coded.select("text", codec.decode(F.col("ids")).cast("string").alias("back")).collect()
    assert sorted(r.back for r in found) == ["", "", "Hello  world\n", "Hello  world\n"]
