"""Steps that several corpus operators share."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.session import checkpoint_root, scratch_path

# Up to so many ids and labels are sent to all executors instead of shuffling the texts.
BROADCAST_ROWS = 200_000


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from its copy in the shared checkpoint
    folder: later steps neither repeat the work nor lose it with an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``settle``, for large tables: the copy is a compressed table of columns, of
    which later steps read those they need."""
    path = scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_uneven(many: DataFrame, one: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``many`` with ``one``, which has each key once and in ``n`` the number
    of rows of ``many`` that have it.  Both are read repeatedly, so they should be stored.

    Keys with over a thousandth of all rows, of which there are less than a thousand, are
    sent to all executors, so that no task gets all rows of a frequent key."""
    total = one.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(one.filter(F.col("n") * 1000 > total).drop("n"))
    rare = one.filter(F.col("n") * 1000 <= total).drop("n")
    return many.join(frequent, keys).unionByName(many.join(frequent, keys, "left_anti").join(rare, keys))


def remainder(key: str, divisor: int) -> Column:
    """``crc32`` of a key written as text, modulo ``divisor``: a fixed split of
    the documents into training and held-out rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def labelled_sample(keys: DataFrame, texts: DataFrame, per_label: int,
                    max_chars: int) -> pd.DataFrame:
    """Passages of texts with their label, about ``per_label`` for each label.

    ``keys`` holds (doc_id, label), ``texts`` (doc_id, text).  Rows are drawn by
    a hash of the id, so a rerun draws the same ones.  A text of more than
    ``max_chars`` characters gives a passage of that size from a place that the hash
    picks.  The sample is what a classifier is fitted on: it is bounded by
    ``per_label`` passages for each label, whatever the size of the corpus.  Rows
    without an id, a label or a text are not drawn."""
    keys = keys.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    counts = keys.groupBy("label").agg(F.count("*").alias("n"))
    hashed = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    drawn = settle(keys.join(counts, "label")
                   .filter(F.pmod(hashed, F.lit(1_000_003)) * F.col("n") < F.lit(per_label * 1_000_003))
                   .select("doc_id", "label"))
    if drawn.count() <= BROADCAST_ROWS:
        drawn = F.broadcast(drawn)
    start = F.pmod(hashed, F.greatest(F.length("text") - max_chars, F.lit(0)) + 1) + 1
    found = texts.select("doc_id", "text").filter("text is not null").join(drawn, "doc_id").select(
        "doc_id", "label", F.substring("text", start.cast("int"), F.lit(max_chars)).alias("text"))
    found = found.groupBy("doc_id", "label").agg(F.min("text").alias("text"))  # ids may repeat
    return found.toPandas().sort_values("doc_id").reset_index(drop=True)
