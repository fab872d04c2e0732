"""Document fingerprints from polynomial hashes of prefixes.

One pass over a text gives a hash of every prefix.  The hash of any span follows
from two of them, so equal spans are told in constant time and the longest
common extension of two positions by binary search.

A fingerprint holds the hash of the whole text and a sketch: the hashes of all
spans of 24 characters are dealt into 64 bins, and each bin keeps its smallest.
The share of bins in which two fingerprints agree estimates how many of their
spans both texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.sources.tables import read_table

PRIME = (1 << 31) - 1
BASES = (1_000_003, 716_197_391)  # two hashes side by side tell 62 bits
SPAN = 24
BINS = 64
NONE = np.uint64(1 << 32)  # above all hashes of a sketch

# Texts are hashed this many characters at a time; the longest has BLOCK squared.
BLOCK_BITS = 16
BLOCK = 1 << BLOCK_BITS


def _mod(x: np.ndarray) -> np.ndarray:
    """Remainder by the prime of numbers below 2**62."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return x - np.uint64(PRIME) * (x >= PRIME)


class Powers:
    """Powers of the bases and of their inverses: those up to a block's size, and those
    of whole blocks, which together give any."""

    def __init__(self):
        steps = [(b, pow(b, -1, PRIME)) for b in BASES]
        self.low = [[self._row(x, 1) for x in pair] for pair in steps]
        self.high = [[self._row(x, BLOCK) for x in pair] for pair in steps]

    @staticmethod
    def _row(base: int, step: int) -> np.ndarray:
        row, base = np.ones(1, np.uint64), pow(base, step, PRIME)
        while len(row) < BLOCK:
            row = np.concatenate([row, _mod(row * np.uint64(pow(base, len(row), PRIME)))])
        return row

    def at(self, which: int, down: int, places) -> np.ndarray:
        low, high = self.low[which][down], self.high[which][down]
        return _mod(low[places & (BLOCK - 1)] * high[places >> BLOCK_BITS])


class PrefixHashes:
    """Hashes of all prefixes of a text (by code points), eight bytes for each."""

    def __init__(self, text: str, powers: Powers):
        self.size, self.powers = len(text), powers
        self.sums = [np.zeros(self.size + 1, np.uint32) for _ in BASES]
        for start in range(0, self.size, BLOCK):
            codes = np.frombuffer(text[start:start + BLOCK].encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
            for which, sums in enumerate(self.sums):
                up = powers.low[which][0][:len(codes)]
                if start:
                    up = _mod(up * powers.high[which][0][start >> BLOCK_BITS])
                found = np.cumsum(_mod(codes * up)) + np.uint64(sums[start])
                sums[start + 1:start + 1 + len(codes)] = _mod(found)

    def span(self, start, end, which: int = 0) -> np.ndarray:
        """Hash of the spans from ``start`` to ``end`` (numbers or arrays)."""
        sums, start = self.sums[which], np.asarray(start)
        ahead = sums[end].astype(np.uint64) + np.uint64(PRIME) - sums[start]
        return _mod(_mod(ahead) * self.powers.at(which, 1, start))

    def key(self, start: int, end: int) -> int:
        """Both hashes of one span as one number."""
        found = 0
        for sums, low, high in zip(self.sums, self.powers.low, self.powers.high):
            down = int(low[1][start & (BLOCK - 1)]) * int(high[1][start >> BLOCK_BITS])
            found = found << 31 | (int(sums[end]) - int(sums[start])) * down % PRIME
        return found

    def common_extension(self, start: int, other: PrefixHashes, there: int) -> int:
        """How many characters agree from ``start`` here and ``there`` in the other."""
        least, most = 0, min(self.size - start, other.size - there)
        while least < most:
            size = (least + most + 1) // 2
            if self.key(start, start + size) == other.key(there, there + size):
                least = size
            else:
                most = size - 1
        return least

    def sketch(self) -> np.ndarray:
        """The least span hash of each bin as a number from 1 to 65535; 0 if none."""
        least = np.full(BINS, NONE, np.uint64)
        width, sums = min(SPAN, self.size), self.sums[0]
        low, high = self.powers.low[0][1], self.powers.high[0][1]
        for start in range(0, self.size - width + 1 if self.size else 0, BLOCK):
            end = min(start + BLOCK, self.size - width + 1)
            ahead = _mod(sums[start + width:end + width].astype(np.uint64) + np.uint64(PRIME) - sums[start:end])
            hashes = _mod(ahead * low[:end - start])
            if start:
                hashes = _mod(hashes * high[start >> BLOCK_BITS])
            mixed = np.sort((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32))
            first = np.searchsorted(mixed, np.arange(BINS, dtype=np.uint64) << np.uint64(32 - 6))
            found = mixed[np.minimum(first, len(mixed) - 1)]
            full = (first < len(mixed)) & (found >> np.uint64(32 - 6) == np.arange(BINS))
            least = np.where(full, np.minimum(least, found), least)
        return np.where(least < NONE, 1 + least % 65535, 0).astype(np.uint16)

    def fingerprint(self) -> str:
        """16 hex digits for the whole text, then four for each bin."""
        return f"{self.key(0, self.size) if self.size else 0:016x}" + self.sketch().astype(">u2").tobytes().hex()


def likeness(one: str, two: str) -> float:
    """Share of the bins used by either fingerprint in which both agree; 1 for
    equal fingerprints."""
    if one == two:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x[16:]), ">u2") for x in (one, two))
    used = (a > 0) | (b > 0)
    return float(((a == b) & used).sum() / max(used.sum(), 1))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``fingerprint`` of the whole ``text`` (null: empty)."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        powers = Powers()
        for texts in batches:
            yield pd.Series([PrefixHashes(t or "", powers).fingerprint() for t in texts])
    return docs.withColumn("fingerprint", of("text"))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``text`` dealt into ranges of descending ids, each sorted and
    followed by a copy (``guest``) of the row that comes next in the whole order;
    after the smallest id comes the largest.

    A text is shuffled once; only one row for each range is sent twice.  Rows
    without an id come last, rows with equal ids by their text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges may be cut by rounded ids; the order within them is that of the ids themselves.
    rank = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    docs = docs.withColumn("rank", rank)
    cuts = sorted(set(docs.filter("doc_id is not null").approxQuantile(
        "rank", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    if cuts:
        docs = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="rank",
                          outputCol="range").transform(docs)
        docs = docs.withColumn("part", len(cuts) - F.col("range").cast("int")).drop("range")
    else:
        docs = docs.withColumn("part", F.lit(0))
    # The first row of each range goes to the range before it as well.
    heads = {r["part"]: r["head"] for r in docs.groupBy("part").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads)
    before = dict(zip(order, [*order[-1:], *order[:-1]]))

    def by_part(known: dict, kind: str) -> Column:
        return F.get(F.array(*[F.lit(known.get(p)).cast(kind) for p in range(len(cuts) + 1)]), F.col("part"))
    guest = F.when(F.col("doc_id").eqNullSafe(by_part(heads, "long")), by_part(before, "int"))
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("guest")),
                     F.struct(guest.alias("part"), F.lit(True).alias("guest")))
    return (docs.select("doc_id", "text", F.explode(
                F.filter(places, lambda p: p["part"].isNotNull())).alias("place"))
            .select("doc_id", "text", "place.part", "place.guest")
            .repartitionById(len(cuts) + 1, "part")
            .sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text"))


EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double, kept_chars long")


def compare_edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text against its edited form and the next text, from sorted rows."""
    powers, held = Powers(), None  # the row that waits for its next one
    for batch in batches:
        rows = []
        for doc_id, text, part, guest in zip(batch["doc_id"], batch["text"], batch["part"], batch["guest"]):
            hashes = PrefixHashes(text, powers)
            mark = hashes.fingerprint()
            if held and held[0] == part:
                rows.append(_compared(*held[1:], text, mark, powers))
            held = None if guest else (part, doc_id, text, hashes, mark)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in EDITED.split(", ")])


def _compared(doc_id, text, hashes, mark, next_text, next_mark, powers) -> tuple:
    moved = len(text) // 3
    edited = text[:len(text) - moved] + next_text[:moved]
    other = PrefixHashes(edited, powers)
    edited_mark = other.fingerprint()
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark,
            likeness(mark, edited_mark), likeness(mark, next_mark), hashes.common_extension(0, other, 0))


def edited_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, whose last third
    is replaced by the beginning of the next document (descending ids), and how
    much alike they are.  ``kept_chars``: how far both texts agree."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_next(docs, parts).mapInPandas(compare_edited, EDITED)
