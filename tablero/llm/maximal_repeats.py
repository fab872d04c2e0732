"""Strings of bytes that occur more than once in a corpus, and texts without them.

Every string of ``length`` bytes that occurs again, in another text or in the same
one, is found wherever it stands.

*Anchors.*  Each such string contains the lowest hash among its runs of GRAM bytes:
its anchor, which lies at the same place in all its occurrences.  Neighbouring
strings share their anchor, so a text has one in about 70 bytes, with a stretch of
strings around it.  An anchor that occurs once in the corpus settles all of its
strings; so does a stretch that occurs again as a whole.

*Suffix array.*  What is left are stretches that agree in part.  They are gathered
by anchor, and an enhanced suffix array is built over them: the sorted suffixes
with the length of the prefix that neighbours have in common.  A scan with a stack
gives the tree of common-prefix intervals.  An interval whose members follow upon
different bytes cannot be extended to either side: it is a maximal repeat, and its
members are all occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.frames import settle, stored
from tablero.sources.tables import read_table

LENGTH = 200
GRAM = 32

# An anchor with more different stretches than this is not gathered in one place;
# its strings are counted one by one.
GATHERED = 2_000

# Suffix arrays are built over this many bytes at a time, or one anchor's stretches.
BATCH = 1 << 21

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, without a pattern in its bits


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes, put together from runs of powers
    of two."""
    power, factor, span = data.astype(np.uint64) + np.uint64(1), MULTIPLIER, 1
    whole, size = None, 0
    while True:
        if length & span:
            if whole is None:
                whole = power
            else:
                n = len(data) - size - span + 1
                whole = whole[:n] * np.uint64(factor) + power[size:size + n]
            size += span
        if size == length:
            return (whole ^ (whole >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        power = power[:-span] * np.uint64(factor) + power[span:]
        factor, span = factor * factor % (1 << 64), span * 2


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors of ``data``, and the first and last start of the strings
    that have each."""
    hashes = string_hashes(data, GRAM)
    # The hash's upper half decides, then the place: the first of equal runs.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    window, span = length - GRAM + 1, 1
    while span * 2 <= window:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = window - span
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:]).astype(np.uint32)
    first = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
    return hashes[lowest[first]], first, np.append(first[1:], len(lowest)) - 1


class SuffixArray:
    """Sorted suffixes of several texts that are at least ``length`` bytes long, and
    the length of the prefix that each has in common with the one before."""

    def __init__(self, texts: list[bytes], length: int):
        codes = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        codes[ends] = 0
        self.starts = np.r_[0, ends[:-1] + 1]
        sizes = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(codes))
        padded = np.concatenate([codes, np.zeros(8, np.int64)])
        first = np.zeros(len(codes), np.int64)
        for i in range(7):  # nine bits for each of the first seven bytes
            first = first << 9 | padded[i:i + len(codes)]
        ranks, span = [_ranks(first)], 7
        longest = int(sizes.max())
        while span < longest:
            ahead = np.zeros(len(codes), np.int64)
            ahead[:-span] = ranks[-1][span:]
            ranks.append(_ranks(ranks[-1].astype(np.int64) * (len(codes) + 1) + ahead))
            span *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self.order = order[sizes[order] >= length]
        self.common = self._common(ranks, padded, sizes)
        before = np.r_[0, codes[:-1]][self.order]
        # How often the byte before has changed so far; none (0) differs from all.
        self.changes = np.cumsum((np.diff(before, prepend=-1) != 0) | (before == 0))

    def _common(self, ranks, padded, sizes) -> np.ndarray:
        a, b = self.order[:-1], self.order[1:]
        size = np.zeros(len(b), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            known = np.append(ranks[level], -1)
            at_a, at_b = np.minimum(a + size, len(known) - 1), np.minimum(b + size, len(known) - 1)
            size += (known[at_a] == known[at_b]) * (7 << level)
        for _ in range(6):
            at_a, at_b = np.minimum(a + size, len(padded) - 1), np.minimum(b + size, len(padded) - 1)
            size += padded[at_a] == padded[at_b]
        return np.r_[0, np.minimum(size, np.minimum(sizes[a], sizes[b]))] if len(self.order) else size

    def repeats(self, length: int) -> list[tuple[int, int, int]]:
        """Maximal repeats of at least ``length`` bytes: their size and the range of
        their occurrences in the array (end exclusive).  Those inside others come first."""
        found, stack = [], []
        places = np.flatnonzero(self.common >= length)
        common, changes = self.common[places].tolist(), self.changes
        last = -1
        for place, size in zip(places.tolist(), common):
            start = place - 1
            if place != last + 1:
                self._close(stack, 0, last + 1, found)
            while stack and stack[-1][0] > size:
                size_above, start = stack.pop()
                if changes[place - 1] > changes[start]:
                    found.append((size_above, start, place))
            if not stack or stack[-1][0] < size:
                stack.append((size, start))
            last = place
        self._close(stack, 0, last + 1, found)
        return found

    def _close(self, stack, size, end, found) -> None:
        while stack and stack[-1][0] > size:
            size_above, start = stack.pop()
            if self.changes[end - 1] > self.changes[start]:
                found.append((size_above, start, end))


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return ranks


def repeated_parts(texts: list[bytes], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each text the parts (start, end) that are occurrences of maximal repeats."""
    array = SuffixArray(texts, length)
    size = np.zeros(len(array.order), np.int64)
    for common, start, end in sorted(array.repeats(length)):
        size[start:end] = common  # the longest is written last
    kept = np.flatnonzero(size)
    places = array.order[kept]
    whose = np.searchsorted(array.starts, places, "right") - 1
    parts: list[list[tuple[int, int]]] = [[] for _ in texts]
    for text, start, n in zip(whose.tolist(), (places - array.starts[whose]).tolist(), size[kept].tolist()):
        parts[text].append((start, start + n))
    return [merged(p) for p in parts]


def merged(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of the parts as runs that do not touch."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(parts):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


WHERE = ["doc", "text_id"]  # tells texts apart, also without an id and with repeated ones


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
                             "text_id": F.xxhash64("text")})


def text_anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors (``key``) of all texts, with a hash of the whole ``stretch`` of strings
    that share it and the ``first`` and ``last`` start of these strings."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owners, sizes, stretches = [], [], [], []
            for owner, text in enumerate(batch["text"]):
                raw = text.encode()
                if len(raw) < length:
                    continue
                found.append(anchors(np.frombuffer(raw, np.uint8), length))
                _, first, last = found[-1]
                stretches += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
                owners.append(owner)
                sizes.append(len(first))
            if found:
                keys, first, last = (np.concatenate(x) for x in zip(*found))
                rows = batch[WHERE].iloc[np.repeat(owners, sizes)].reset_index(drop=True)
                yield rows.assign(key=keys.view(np.int64), stretch=np.array(stretches, np.uint64).view(np.int64),
                                  first=first.astype(np.int32), last=last.astype(np.int32))
    return texts.filter(F.octet_length("text") >= length).select(*WHERE, "text").mapInPandas(
        find, "doc long, text_id long, key long, stretch long, first int, last int")


def _strings(texts: DataFrame, leads: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch in ``leads``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text_id, text, wanted in zip(batch["doc"], batch["text_id"], batch["text"], batch["wanted"]):
                raw = text.encode()
                rows += [(w["key"], w["crowded"], w["once"], doc, text_id, w["first"], raw[w["first"]:w["last"] + length])
                         for w in wanted]
            yield pd.DataFrame(rows, columns=["key", "crowded", "once", *WHERE, "first", "bytes"])
    wanted = leads.groupBy(*WHERE).agg(F.collect_list(F.struct("key", "crowded", "once", "first", "last")).alias("wanted"))
    return texts.select(*WHERE, "text").join(wanted, WHERE).mapInPandas(
        cut, "key long, crowded boolean, once boolean, doc long, text_id long, first int, bytes binary")


PARTS = "doc long, text_id long, start int, end int"


def _parts_by_suffix_array(strings: DataFrame, length: int) -> DataFrame:
    """Repeated parts of stretches, those with the same anchor in one suffix array."""
    def parts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates([*WHERE, "first"])  # rows of the same document and text
        found = [(doc, text_id, first + start, first + end)
                 for doc, text_id, first, once, runs in zip(rows["doc"], rows["text_id"], rows["first"], rows["once"],
                                                            repeated_parts(rows["bytes"].tolist(), length))
                 if once for start, end in runs]
        return pd.DataFrame(found, columns=[*WHERE, "start", "end"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["bytes"].map(len).sum())
            if size < BATCH:
                continue
            rows = pd.concat(held)
            while size >= BATCH:  # up to the last anchor that is complete
                sizes = rows["bytes"].map(len).cumsum().to_numpy()
                keys = rows["key"].to_numpy()
                ends = np.flatnonzero(np.diff(keys)) + 1
                if not len(ends):
                    break
                end = ends[max(np.searchsorted(sizes[ends - 1], BATCH) - 1, 0)]
                yield parts(rows.iloc[:end])
                size -= int(sizes[end - 1])
                rows = rows.iloc[end:]
            held = [rows]
        if held:
            yield parts(pd.concat(held))
    return strings.repartition("key").sortWithinPartitions("key").mapInPandas(scan, PARTS)


def _parts_by_count(strings: DataFrame, length: int) -> DataFrame:
    """Repeated parts of stretches whose anchor has too many others: each of their
    strings is counted by its hash, so no task gets more than its share."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [string_hashes(np.frombuffer(b, np.uint8), length).view(np.int64) for b in batch["bytes"]]
            sizes = [len(x) for x in found]
            rows = batch[[*WHERE, "once"]].iloc[np.repeat(np.arange(len(batch)), sizes)].reset_index(drop=True)
            starts = np.concatenate([np.arange(a, a + n) for a, n in zip(batch["first"], sizes)])
            yield rows.assign(start=starts.astype(np.int32), string=np.concatenate(found))
    rows = stored(strings.mapInPandas(hashes, "doc long, text_id long, once boolean, start int, string long").distinct())
    repeated = rows.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1")
    return rows.filter("once").join(repeated, "string", "left_semi").select(
        *WHERE, "start", (F.col("start") + length).alias("end"))


def repeated_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Parts (``start``, ``end`` in bytes) of ``texts`` that strings of ``length`` bytes
    cover which occur again.  Parts may overlap."""
    found = stored(text_anchors(texts, length))
    # Keys are settled before they are joined: Spark then splits an anchor with very many rows.
    shared = settle(found.groupBy("key").agg(F.count("*").alias("n"), F.min("stretch").alias("least"), F.max("stretch").alias("most"))
                    .filter("n > 1").select("key", (F.col("least") != F.col("most")).alias("mixed")))
    again = stored(found.join(shared, "key"))
    kinds = settle(again.filter("mixed").groupBy("key", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct(*WHERE, "first", "last")).alias("lead")))
    once = kinds.filter("n = 1").select("key", "stretch")
    whole = again.join(once, ["key", "stretch"], "left_anti").select(
        *WHERE, F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    open_keys = settle(kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("open"))
                       .filter("open > 0").select("key", (F.col("kinds") > GATHERED).alias("crowded")))
    leads = kinds.join(open_keys, "key").select("key", "crowded", (F.col("n") == 1).alias("once"), "lead.*")
    strings = stored(_strings(texts, leads, length))
    parts = [whole, _parts_by_suffix_array(strings.filter("not crowded"), length)]
    if not strings.filter("crowded").isEmpty():
        parts.append(_parts_by_count(strings.filter("crowded"), length))
    return parts[0].union(parts[1]) if len(parts) == 2 else parts[0].union(parts[1]).union(parts[2])


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``repeats``, the runs of bytes (``start``, ``end``) of their ``text`` that
    strings of ``length`` bytes cover which also start elsewhere in the corpus, and
    ``kept``, the other bytes.  Columns of these names are replaced.

    Overlapping occurrences count, and texts are judged as they are given: all copies
    of a passage go, the first one too.  A null text is empty.  Equal rows are
    copies of each other."""
    docs = docs.drop("repeats", "kept", "doc_key", "text_key", "parts")
    texts = _identified(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    parts = repeated_strings(texts, length).groupBy(
        F.col("doc").alias("doc_key"), F.col("text_id").alias("text_key")).agg(F.collect_set(packed).alias("parts"))

    @F.pandas_udf("repeats array<struct<start:int,end:int>>, kept binary")
    def cut(texts: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, parts):
            raw = (text or "").encode()
            runs = merged([(p >> 32, p & 0xFFFFFFFF) for p in packed.tolist()]) if packed is not None else []
            edges = [0, *(x for run in runs for x in run), len(raw)]
            rows.append(([{"start": a, "end": b} for a, b in runs],
                         b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["repeats", "kept"])
    keyed = docs.withColumns({"doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
                              "text_key": F.xxhash64(F.coalesce("text", F.lit("")))})
    found = keyed.join(parts, ["doc_key", "text_key"], "left").withColumn("cut", cut("text", "parts"))
    return found.select(*docs.columns, "cut.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur again."""
    cut = cut_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
