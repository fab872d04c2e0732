"""Language of a text, by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes holds how often
each byte followed.  The tree prices every byte of a text in bits: the longest
context that the language knows predicts it, or escapes to the next shorter
one, down to equal odds for all 256 bytes.  The statistics stay frozen while
scoring, so a text's code length is a plain sum, and the language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.frames import labelled_sample, remainder
from tablero.sources.tables import read_table

UNKNOWN = "und"

# Training texts per language and the longest that is drawn.
TEXTS_PER_LANGUAGE = 300
MAX_TRAINING_CHARS = 20_000

# Bytes scored at once.
BLOCK = 1 << 18


@dataclass
class LanguageModel:
    """For each language, runs of four bytes (as numbers) and their counts."""

    languages: list[str]
    grams: list[np.ndarray]
    counts: list[np.ndarray]


def train(sample: pd.DataFrame) -> LanguageModel:
    """Count the byte runs of a sample with columns ``label`` and ``text``."""
    languages, grams, counts = sorted(sample["label"].unique()), [], []
    for language in languages:
        found = [_runs(np.frombuffer(_padded(t), np.uint8).astype(np.uint32))
                 for t in sample.loc[sample["label"] == language, "text"]]
        gram, n = np.unique(np.concatenate(found), return_counts=True)
        grams.append(gram)
        counts.append(n)
    return LanguageModel(languages, grams, counts)


def _padded(text: str) -> bytes:
    return b"   " + text.encode()


def _runs(data: np.ndarray, base: int = 256) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    return ((data[:-3] * base + data[1:-2]) * base + data[2:-1]) * base + data[3:]


class CodeLengths:
    """Prices of all bytes after all known contexts, as tables for lookup."""

    def __init__(self, model: LanguageModel):
        seen = np.unique(np.concatenate(
            [((g[:, None] >> np.array([24, 16, 8, 0], np.uint32)) & 0xFF).ravel()
             for g in model.grams]))
        self.symbol = np.zeros(256, np.int64)  # zero stands for bytes not in the sample
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        s = self.size = len(seen) + 1
        runs = [(self.symbol[g >> 24] * s + self.symbol[g >> 16 & 0xFF]) * s * s
                + self.symbol[g >> 8 & 0xFF] * s + self.symbol[g & 0xFF] for g in model.grams]
        longest = np.unique(np.concatenate([r // s for r in runs]))
        # Rows of prices: one for each context of two symbols, then those of three.
        self.row = np.tile(np.arange(s * s), s)
        self.row[longest] = s * s + np.arange(len(longest))
        self.bits = np.empty((s * s + len(longest), s, len(model.grams)), np.float32)
        for i, (run, n) in enumerate(zip(runs, model.counts)):
            price = np.full((1, s), 8.0)
            for order in range(3):  # contexts of none, one and two symbols
                price = _refine(np.tile(price, (s if order else 1, 1)), run % s ** (order + 1), n, s)
            self.bits[:s * s, :, i] = price
            known = np.searchsorted(longest, run // s) * s + run % s
            self.bits[s * s:, :, i] = _refine(price[longest % (s * s)], known, n, s)

    def score(self, text: str) -> np.ndarray:
        """Bits that each language's code takes for the text."""
        data = self.symbol[np.frombuffer(_padded(text), np.uint8)]
        total, prices = np.zeros(self.bits.shape[2]), self.bits.reshape(-1, self.bits.shape[2])
        for i in range(0, len(data) - 3, BLOCK):
            part = data[i:i + BLOCK + 3]
            context = (part[:-3] * self.size + part[1:-2]) * self.size + part[2:-1]
            found = prices.take(self.row.take(context) * self.size + part[3:], axis=0)
            total += np.ones(len(found), np.float32) @ found
        return total


def _refine(price: np.ndarray, runs: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Prices one symbol further back: ``price`` holds those of the shorter
    contexts, ``runs`` the context's row times ``size`` plus the symbol.  A
    context's odds of an escape are the number of its different symbols."""
    n = np.bincount(runs, counts, minlength=price.size).reshape(price.shape)
    kinds = (n > 0).sum(axis=1, keepdims=True)
    total = n.sum(axis=1, keepdims=True) + kinds
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(kinds == 0, price, np.where(
            n > 0, -np.log2(n / total), price - np.log2(kinds / total)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from ``text`` alone.

    ``score`` is the language's probability when all are equally likely before.
    Null texts, texts without a letter and an empty model give ``und`` and 0.
    Columns of these two names are replaced."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        prices = CodeLengths(model) if model.languages else None
        for texts in batches:
            rows = []
            for text in texts:
                if prices is None or text is None or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0))
                    continue
                bits = prices.score(text)
                best = int(bits.argmin())
                rows.append((model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])
    found = docs.withColumn("__found", of(F.col("text")))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"),
                              "score": F.col("__found.score")}).drop("__found")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them is held out of training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    keys = docs.filter(remainder("doc_id", 3) != 1).select("doc_id", F.col("lang").alias("label"))
    model = train(labelled_sample(keys, docs, TEXTS_PER_LANGUAGE, MAX_TRAINING_CHARS))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
