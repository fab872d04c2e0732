"""Near-duplicate documents by SimHash fingerprints compared in tiles.

A fingerprint holds, for each of 64 bits, whether most of the text's shingle
hashes have it.  Documents whose fingerprints differ in few bits are linked,
and linked documents form a group.

All distinct fingerprints are compared exactly, in tiles: a tile holds
fingerprints with the same number of set bits in either half, and a pair of
tiles is skipped when these numbers alone differ by more than the radius.  The
rest is an exclusive-or and a bit count in numpy.  The comparisons grow with
the square of the number of *distinct* fingerprints; exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.components import connected_components
from tablero.llm.frames import settle
from tablero.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints that one task holds of either group it compares (16 bytes each).
GROUP_ROWS = 1 << 18
# Rows of a tile and of what it is compared with at once.
TILE, ACROSS = 256, 4096
# Shingles hashed at once, pairs gathered before they are merged.
HASHES, PAIRS = 1 << 16, 1 << 20


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as an unsigned integer.

    Only ASCII letters change case and only ASCII white space parts words.  A
    text with fewer words than a shingle is one shingle; without words (or
    null) the fingerprint is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    total = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES):
        part = words[start:min(start + HASHES, total) + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long)."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(prints.view(np.int64))
    return docs.select("doc_id", of(F.col("text")).alias("fingerprint"))


class Forest:
    """Groups of numbered items, merged by pairs."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int,
                same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints that differ in at most ``radius`` bits.

    Both arrays are sorted by ``tile_keys``; ``same`` says that they are one
    array, of which each pair is given once or twice, never an item with itself."""
    keys, others = tile_keys(left), tile_keys(right)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    for first, end in zip(starts, [*starts[1:], len(keys)]):
        for spare in range(-radius, radius + 1):  # set bits more in the upper half
            near = keys[first] + 128 * spare
            rest = radius - abs(spare)
            lo, hi = np.searchsorted(others, [near - rest, near + rest + 1])
            lo = max(lo, first) if same else lo
            for i in range(first, end, TILE):
                rows = left[i:min(i + TILE, end), None]
                for j in range(lo, hi, ACROSS):
                    apart = np.bitwise_count(rows ^ right[None, j:min(j + ACROSS, hi)])
                    a, b = np.nonzero(apart <= radius)
                    a, b = a + i, b + j
                    if same:
                        a, b = a[a != b], b[a != b]
                    if len(a):
                        yield a, b


def tile_keys(prints: np.ndarray) -> np.ndarray:
    """Set bits of the upper half times 128, plus those of the lower half."""
    upper = np.bitwise_count(prints >> np.uint64(32)).astype(np.int64)
    return 128 * upper + np.bitwise_count(prints & np.uint64(0xFFFFFFFF))


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` ids of distinct ``fingerprint``
    values: not every close pair, but enough to join all that are connected.

    The fingerprints are dealt into groups by hash, and each pair of groups is
    one task's work, so tasks are alike whatever the data."""
    spark = nodes.sparkSession
    size = nodes.count()
    groups = max(-(-size // GROUP_ROWS), int((4 * spark.sparkContext.defaultParallelism) ** 0.5), 8)
    own = F.pmod(F.xxhash64("fingerprint", "node"), F.lit(groups)).cast("int")
    dealt = (nodes.select("node", "fingerprint", own.alias("own"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
             .select("node", "fingerprint", "own", F.least("own", "other").alias("one"),
                     F.greatest("own", "other").alias("two")))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.assign(bits=cell["fingerprint"].to_numpy().view(np.uint64))
        cell = cell.iloc[np.argsort(tile_keys(cell["bits"].to_numpy()), kind="stable")]
        one, two = int(cell["one"].iloc[0]), int(cell["two"].iloc[0])
        left, right = cell[cell["own"] == one], cell[cell["own"] == two]
        shift = 0 if one == two else len(left)
        nodes_here = left["node"].to_numpy() if one == two else np.r_[left["node"], right["node"]]
        forest, held, waiting = Forest(len(nodes_here)), [], 0
        for a, b in close_pairs(left["bits"].to_numpy(), right["bits"].to_numpy(), max_bits,
                                same=one == two):
            held.append((a, b + shift))
            waiting += len(a)
            if waiting >= PAIRS:
                forest.merge(*map(np.concatenate, zip(*held)))
                held, waiting = [], 0
        if held:
            forest.merge(*map(np.concatenate, zip(*held)))
        linked = np.flatnonzero(forest.root != np.arange(len(nodes_here)))
        return pd.DataFrame({"a": nodes_here[linked], "b": nodes_here[forest.root[linked]]})

    return dealt.groupBy("one", "two").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_bits`` bits, the document's own
    included.  Null and wordless texts share the fingerprint zero and are linked
    like any other.  Repeated rows stay; a document without an id takes the
    group's id but never gives one.  Other columns of ``docs`` are not read."""
    prints = settle(fingerprints(docs, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    groups = connected_components(near_links(nodes.filter("node is not null"), max_bits))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
