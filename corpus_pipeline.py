"""From raw documents to training tokens, in stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other tables.  Its result is written to the shared checkpoint
folder and read again, so a lost executor costs one stage at most.  All stages
but the last return the columns of ``documents``, and columns of other names too.

Ids may be missing or repeated: stages that pick documents number the rows.  A null
text is kept as an ordinary one, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import bpe, mixing, secret_scan, simhash, toxicity
from tablero.llm.frames import stored
from tablero.session import scratch_path
from tablero.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    model = toxicity.fit(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))
    return docs.filter(toxicity.toxicity(spark, model, F.col("text")) < 0.5)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a number, ``row``.  The rows are written first, since
    numbers could change if a task had to run again."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.
    Documents without an id come last, those that share an id in any order."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    kept = (rows.select("row", order.alias("order")).join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id").agg(F.min("order")["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars``, if there is
    such a column, counted anew."""
    network = secret_scan.train(secret_scan.rule_findings(docs))
    masked = secret_scan.mask(docs, network)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = numbered(docs)
    taken = mixing.mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), keep=["row"])
    taken = taken.filter("copies > 0").select("row", F.sequence(F.lit(1), "copies").alias("copies"))
    return rows.join(taken, "row").select("doc", F.explode("copies")).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document (four little-endian bytes each) and their number."""
    codec = bpe.Codec(spark, bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)))
    coded = docs.select("doc_id", "source", codec.encode(F.col("text")).alias("token_ids"))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
