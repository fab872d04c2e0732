"""Toxicity by compression distance.

Two zstandard dictionaries are made, one from toxic and one from ordinary text.
A text is cut into windows, and each window is compressed with either: what the
toxic dictionary saves over the other tells how much the window has in common
with toxic text alone.  Both dictionaries end in the same ordinary text, so that
common words cost the same with either and only the rest decides.  Words are
written as codes of eight bytes, so that only whole words match.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.frames import labelled_sample, remainder
from tablero.sources.tables import read_table

# Training texts of either label and the longest that is drawn.
TEXTS_PER_LABEL = 2500
MAX_TRAINING_CHARS = 20_000

WINDOW = 32          # words
LEVEL = 9            # of compression
OWN_WORDS = 1000     # that set one kind of text apart
SHARED_WORDS = 2000  # of ordinary text in both dictionaries
RATIO, LEAST = 8, 6  # how much more often, and how often, such a word occurs

# A toxic text that is missed weighs as much as so many ordinary ones rejected.
MISS_COST = 3


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray  # of the features and, last, the constant

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.toxic, self.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                 write_dict_id=False))
        return made


BREAKS = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(BREAKS).split()


def coded(words: Iterable[bytes]) -> bytes:
    return b"".join(map(xxhash.xxh64_digest, words))


def contexts(texts: list[str]) -> Counter:
    """How many different words follow each word.  Copies of a text add nothing."""
    pairs = set()
    for text in texts:
        words = words_of(text)
        pairs.update(zip(words, words[1:] + [b""]))
    return Counter(word for word, _ in pairs)


def own_words(own: Counter, other: Counter, own_texts: int, other_texts: int) -> bytes:
    """Codes of words that one kind of text uses far more often, the most frequent
    last, where a dictionary's content is cheapest to refer to."""
    found = [w for w, n in own.items() if n >= LEAST and n / own_texts >= RATIO * (other[w] + 2) / other_texts]
    return coded(sorted(found, key=lambda w: (own[w], w))[-OWN_WORDS:])


def features(text: str | None, compressors: list) -> tuple[float, float, float]:
    """Of the bytes that the toxic dictionary saves in each window: the mean and
    the most, gains only, and the mean with losses."""
    data = coded(words_of(text))
    toxic, ordinary = compressors
    windows = (data[i:i + 8 * WINDOW] for i in range(0, len(data), 8 * WINDOW))
    saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows] or [0], float)
    gains = np.maximum(saved, 0)
    return float(np.log1p(gains.mean())), float(np.log1p(gains.max())), float(np.tanh(saved.mean() / 4))


def train(sample: pd.DataFrame, share: float = 0.5) -> ToxicityModel:
    """From ``text`` and ``label`` (1: toxic).  Two thirds of the texts make the
    dictionaries, the rest calibrates the score: at 0.5 the expected cost of
    rejecting a text equals that of keeping it, if ``share`` of all are toxic."""
    sample = sample.sample(frac=1, random_state=5)
    held = np.arange(len(sample)) % 3 == 0
    texts = {kind: sample.loc[~held & (sample["label"] == kind), "text"].tolist() for kind in (0, 1)}
    if not texts[0] or not texts[1]:
        return ToxicityModel(b" " * 8, b" " * 8, np.array([0, 0, 0, 4.0 if texts[1] else -4.0]))
    seen = {kind: contexts(t) for kind, t in texts.items()}
    shared = coded([w for w, _ in seen[0].most_common(SHARED_WORDS)][::-1])
    model = ToxicityModel(own_words(seen[1], seen[0], len(texts[1]), len(texts[0])) + shared,
                          own_words(seen[0], seen[1], len(texts[0]), len(texts[1])) + shared, np.zeros(4))
    compressors = model.compressors()
    x = np.array([(*features(t, compressors), 1.0) for t in sample.loc[held, "text"]])
    label = sample.loc[held, "label"].to_numpy(float)
    model.weights = logistic(x, label)
    odds = label.mean() / (1 - label.mean()) if 0 < label.mean() < 1 else 1.0
    share = min(max(share, 1e-3), 1 - 1e-3)
    model.weights[-1] += np.log(min(1.0, MISS_COST * share / (1 - share)) / min(odds, 1.0))
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``toxic``) and the
    texts of ``docs``."""
    keys = labels.select("doc_id", F.col("toxic").alias("label"))
    share = keys.agg(F.avg("label")).first()[0] or 0.0
    return train(labelled_sample(keys, docs, TEXTS_PER_LABEL, MAX_TRAINING_CHARS), share)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that a whole text is toxic; null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = sent.value.compressors()
        for texts in batches:
            x = np.array([(*features(t, compressors), 1.0) for t in texts]).reshape(-1, 4)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ sent.value.weights, -30, 30))))
    return of(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).filter(remainder("doc_id", 5) != 0)
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"),
                         toxicity(spark, fit(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
