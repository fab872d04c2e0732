"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over a text.  A chunk starts where the hash is the lowest of some
window, and ends at the lowest hash of a short stretch further on.  Both depend on
nearby text alone, so text that is inserted or removed elsewhere changes no chunk
inside a passage.  Chunks vary in length, overlap, and are deduplicated by digest.
Chunks that another document holds too make up passages, whose ends are then moved
as far as any of the documents with the same chunk goes along.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.llm.frames import join_uneven, settle, stored
from tablero.sources.tables import read_table

# Chunks, and so passages, have at least this many characters.  A passage that is longer
# by WINDOW, SPREAD and the 16 bytes of the hash holds a whole chunk: it is always found.
MIN_CHARS = 80

# Every stretch of this many characters has the start of a chunk.
WINDOW = 64

# A chunk ends at one of this many places.
SPREAD = 32

# No passage goes on for this many characters beyond its outer chunks: there would be
# room for another chunk.
REACH = WINDOW + SPREAD + 16

PASSAGES = "array<struct<start:int,end:int,other:bigint,later:boolean>>"
CONTEXT = ["digest", "ahead", "near"]


def gear_table() -> np.ndarray:
    """A fixed random 16-bit number for each byte value."""
    return np.array([xxhash.xxh64_intdigest(bytes([b]), 1) & 0xFFFF for b in range(256)], np.uint16)


def rolling_hash(data: np.ndarray, gear: np.ndarray) -> np.ndarray:
    """The hash of the 16 bytes up to each position.

    It is the sum of their numbers, each shifted by its distance; doubling the span
    four times gives it for all positions at once."""
    rolled = gear[data]
    for span in (1, 2, 4, 8):
        rolled[span:] += rolled[:-span] << np.uint16(span)
    return rolled


def chunk_bounds(hashes: np.ndarray, chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the chunks of a text, in characters, from the hash up to and
    including each character.  Neither starts nor ends ever go back."""
    starts = np.zeros(1, np.int64)
    if len(hashes) > WINDOW:
        lowest, span = hashes, 1
        while span < WINDOW:  # lowest of the window that starts at each position
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        # A position is chosen if it is the lowest of any window that holds it.
        rim = np.zeros(WINDOW - 1, np.uint16)
        highest, span = np.concatenate([rim, lowest, rim]), 1
        while span < WINDOW:
            highest = np.maximum(highest[:-span], highest[span:])
            span *= 2
        starts = np.r_[0, np.flatnonzero(hashes == highest) + 1]
    starts = starts[starts + chars <= len(hashes)]
    padded = np.r_[hashes, np.full(SPREAD - 1, 0xFFFF, np.uint16)]
    if not len(starts):
        return starts, starts
    choices = np.lib.stride_tricks.sliding_window_view(padded, SPREAD)[starts + chars - 1]
    return starts, starts + chars + choices.argmin(axis=1)


def chunks(docs: DataFrame, chars: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (in characters) and ``digest`` of each chunk."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gear = gear_table()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if len(text) < chars:
                    continue
                raw = text.encode()
                data = np.frombuffer(raw, np.uint8)
                hashes = rolling_hash(data, gear)
                if len(raw) == len(text):
                    starts, ends = chunk_bounds(hashes, chars)
                    places = zip(starts.tolist(), ends.tolist())
                else:
                    offsets = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
                    starts, ends = chunk_bounds(hashes[offsets[1:] - 1], chars)
                    places = zip(offsets[starts].tolist(), offsets[ends].tolist())
                digests = [xxhash.xxh64_intdigest(raw[a:b]) for a, b in places]
                yield pd.DataFrame({"doc_id": doc_id, "start": starts.astype(np.int32), "end": ends.astype(np.int32),
                                    "digest": np.array(digests, np.uint64).view(np.int64)})
    return _known(docs).mapInPandas(_gathered(cut), "doc_id long, start int, end int, digest long")


def _known(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text <> ''")


def _gathered(cut, rows: int = 100_000):
    """Join small frames, so that Spark gets few large batches."""
    def run(batches):
        held, size = [], 0
        for frame in cut(batches):
            held.append(frame)
            size += len(frame)
            if size >= rows:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)
    return run


def repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents that share a passage with another: ``doc_id``, ``passages``.

    Each passage has ``start`` and ``end`` in characters, one ``other`` document
    (as a rule one that holds its beginning), and ``later``: whether smaller ``doc_id``s
    hold all of it, so that this copy can go.  A passage ends where ``later``
    changes.  Rows with the same id count as one document; rows
    without an id, null and empty texts have no passages."""
    held = shared_chunks(stored(chunks(docs, min_chars)))
    near = surroundings(docs, held)
    edges = join_uneven(near.filter("edge"), common_reach(near), CONTEXT)
    own, first, last = F.col("doc_id"), F.col("first"), F.col("last")
    same = F.length("near").alias("length")  # another document may hold just this text
    edges = edges.select("doc_id", F.struct(
        "ahead", "at", "later", "run",
        F.when(first < last, F.struct(same, F.when(first < own, first).otherwise(last).alias("holder")))
        .otherwise(F.col("any")).alias("any"),
        F.when(first < own, F.struct(same, first.alias("holder"))).otherwise(F.col("smaller")).alias("smaller")
    ).alias("edge"))

    @F.pandas_udf(PASSAGES)
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([join_edges(edges) for edges in batch])
    return edges.groupBy("doc_id").agg(F.collect_list("edge").alias("edges")).select(
        "doc_id", joined("edges").alias("passages"))


def shared_chunks(pieces: DataFrame) -> DataFrame:
    """The chunks that several documents hold, and whether this copy is ``later`` than one
    with a smaller id.  Chunks that overlap make a run, named by its start; later ones and the
    rest make separate runs.

    ``opens`` and ``closes`` mark the chunks near the ends of a run.  Which chunks a passage has
    depends on the text around it up to WINDOW characters from its ends, so the document that
    goes along furthest may lack the outermost chunk, but not all of those marked."""
    shared = settle(pieces.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).filter("first <> last"))
    held = join_uneven(pieces, shared, ["digest"]).select(
        "doc_id", "start", "end", "digest", (F.col("first") < F.col("doc_id")).alias("later"))
    along = Window.partitionBy("doc_id", "later").orderBy("start", "end")
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    held = held.withColumn("first_of", F.when(before.isNull() | (F.col("start") > before), F.col("start")))
    held = held.withColumn("run", F.last("first_of", ignorenulls=True).over(so_far)).drop("first_of")
    run_end = F.max("end").over(Window.partitionBy("doc_id", "later", "run"))
    return stored(held.select("*", (F.col("start") < F.col("run") + WINDOW + 16).alias("opens"),
                              (F.col("end") > run_end - WINDOW - SPREAD).alias("closes")))


def surroundings(docs: DataFrame, held: DataFrame) -> DataFrame:
    """The text beside each chunk that is near the end of a run in any document: what follows
    it (``ahead``), or what stands before it, read backwards.  ``edge`` tells whether it is
    near that end of a run in this document."""
    outer = settle(held.groupBy("digest").agg(F.max("opens").alias("any_opens"), F.max("closes").alias("any_closes"),
                                              F.count("*").alias("n")).filter("any_opens or any_closes"))
    asked = join_uneven(held, outer, ["digest"]).groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "end", "digest", "later", "run", "opens", "closes", "any_opens", "any_closes")).alias("places"))

    @F.pandas_udf("array<struct<digest:bigint,ahead:boolean,near:string,edge:boolean,at:int,later:boolean,run:int>>")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, places in batches:
            yield pd.Series([list(_beside(text, asked)) for text, asked in zip(texts, places)])
    return stored(_known(docs).join(asked, "doc_id").select("doc_id", F.explode(read("text", "places")).alias("n"))
                  .select("doc_id", "n.*"))


def _beside(text: str, places) -> Iterator[dict]:
    for p in places:
        about = {"digest": p["digest"], "later": p["later"], "run": p["run"]}
        if p["any_opens"]:
            at = p["start"]
            yield about | {"ahead": False, "at": at, "edge": p["opens"], "near": text[max(at - REACH, 0):at][::-1]}
        if p["any_closes"]:
            at = p["end"]
            yield about | {"ahead": True, "at": at, "edge": p["closes"], "near": text[at:at + REACH]}


def common_reach(near: DataFrame) -> DataFrame:
    """For each different text beside a chunk, how far any other document with that chunk
    goes along, and which (``any``), and the same of those with a smaller id than its
    ``first`` holder (``smaller``).

    In sorted order the texts that begin alike are neighbours, so one sweep in each direction
    finds the longest common beginnings.  The order is cut into even ranges, however many
    texts stand beside one chunk.  What a range must know of those before and after it
    is at most one entry for each length, which passes through the driver."""
    order = ["digest", "ahead", "near"]
    texts = near.groupBy(order).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                    F.count("*").alias("n"))
    texts = settle(texts.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("part", F.spark_partition_id()))

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(batches) or [pd.DataFrame()])
        if len(frame):
            rows = _rows(frame)
            yield pd.DataFrame({"part": [frame["part"].iloc[0]] * 2, "forward": [True, False], "state": [
                json.dumps(sweep([r for r in rows if r[0] == rows[-1][0]])[1]),
                json.dumps(sweep([r for r in reversed(rows) if r[0] == rows[0][0]])[1])]})
    found = texts.mapInPandas(ends, "part int, forward boolean, state string").collect()
    forward = carried((r.part, json.loads(r.state)) for r in sorted(found) if r.forward)
    backward = carried((r.part, json.loads(r.state)) for r in sorted(found, reverse=True) if not r.forward)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(batches) or [pd.DataFrame()])
        if len(frame):
            rows, part = _rows(frame), int(frame["part"].iloc[0])
            both = zip(sweep(rows, forward[part])[0], reversed(sweep(rows[::-1], backward[part])[0]))
            reach = [[max(a, b) for a, b in zip(*found)] for found in both]
            for i, name in enumerate(["any", "smaller"]):
                frame[name] = [{"length": r[i][0], "holder": r[i][1]} for r in reach]
            yield frame.drop(columns="part")
    best = "struct<length:int,holder:bigint>"
    return settle(texts.mapInPandas(compare, "digest long, ahead boolean, near string, first long, last long, n long, "
                                    f"any {best}, smaller {best}"))


def _rows(frame: pd.DataFrame) -> list[tuple]:
    keys = map(list, zip(frame["digest"].tolist(), frame["ahead"].tolist()))
    return list(zip(keys, frame["near"].tolist(), frame["first"].tolist(), frame["last"].tolist()))


def sweep(rows: Iterable[tuple], state: list | None = None) -> tuple[list[tuple], list]:
    """How far each of the sorted ``rows`` (key, text, first and last holder) agrees with any
    earlier one of the same key that another document holds, and with one that a smaller id
    holds, each with that id (0 and 0 if there is none).  Also the state after the last row, from which a further sweep can go on.

    The state keeps the last key and text, and for each length the smallest and largest id
    among the rows that share just so much with that text."""
    key, near, shared = state or [None, "", []]
    shared = list(shared)
    found = []
    for row_key, text, first, last in rows:
        shared = narrowed(shared, len(os.path.commonprefix([near, text]))) if row_key == key else []
        found.append((
            next(((n, low if low != first else high) for n, low, high in reversed(shared) if low != first or high != first),
                 (0, 0)),
            next(((n, low) for n, low, _ in reversed(shared) if low < first), (0, 0))))
        shared.append([len(text), first, last])
        key, near = row_key, text
    return found, [key, near, shared]


def narrowed(shared: list[list[int]], length: int) -> list[list[int]]:
    """``shared`` for a text that has only ``length`` characters in common with the last."""
    kept = [s for s in shared if s[0] < length]
    rest = shared[len(kept):]
    return kept + [[length, min(s[1] for s in rest), max(s[2] for s in rest)]] if rest else kept


def carried(states: Iterable[tuple[int, list]]) -> dict[int, list | None]:
    """The state in which the sweep enters each range, from the state each range ends with
    when swept alone."""
    entering, before = {}, None
    for part, (key, near, shared) in states:
        entering[part] = before
        if before and before[0] == key:  # so all of this range has that key
            lengths = {}
            for n, low, high in shared + narrowed(before[2], len(os.path.commonprefix([before[1], near]))):
                known = lengths.get(n, (low, high))
                lengths[n] = min(low, known[0]), max(high, known[1])
            shared = [[n, *ids] for n, ids in sorted(lengths.items())]
        before = [key, near, shared]
    return entering


def join_edges(edges) -> list[dict]:
    """Passages from the outer chunks of runs, each moved as far as another document agrees."""
    low: dict[tuple, tuple] = {}
    high: dict[tuple, tuple] = {}
    for edge in edges:
        for by in ("any", "smaller")[:1 + bool(edge["later"])]:
            key, reach, holder = (bool(edge["later"]), int(edge["run"]), by), edge[by]["length"], int(edge[by]["holder"])
            if edge["ahead"]:
                high[key] = max(high.get(key, (0, 0)), (int(edge["at"] + reach), holder))
            else:
                low[key] = min(low.get(key, (edge["at"], holder)), (int(edge["at"] - reach), holder))
    removable, runs = [], []
    for later, run, by in sorted(low):
        (start, holder), (end, last_holder) = low[later, run, by], high[later, run, by]
        passage = {"start": start, "end": end, "other": holder, "later": by == "smaller"}
        if by == "smaller":
            removable.append(passage)
        elif later:  # what only larger ids hold lies before and behind
            runs += [passage | {"end": low[later, run, "smaller"][0]},
                     passage | {"start": high[later, run, "smaller"][0], "other": last_holder}]
        else:
            runs.append(passage)
    removable, rest = _merged(removable), []
    for run in runs:
        at = run["start"]
        for gone in removable:  # what smaller ids hold is told once
            if gone["end"] > at and gone["start"] < run["end"]:
                if gone["start"] > at:
                    rest.append(run | {"start": at, "end": gone["start"]})
                at = gone["end"]
        if at < run["end"]:
            rest.append(run | {"start": at})
    return sorted(removable + _merged(rest), key=lambda p: p["start"])


def _merged(runs: list[dict]) -> list[dict]:
    found: list[dict] = []
    for run in sorted(runs, key=lambda r: (r["start"], r["end"])):
        if found and run["start"] <= found[-1]["end"]:
            found[-1]["end"] = max(found[-1]["end"], run["end"])
        else:
            found.append(dict(run))
    return found


def without_repeats(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every passage cut that a smaller ``doc_id`` holds too.

    Rows and columns stay; a text that is all repeats becomes empty."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, p) for t, p in zip(texts, passages)], dtype=object)
    found = repeated_passages(docs, min_chars).select(
        F.col("doc_id").alias("__id"), F.col("passages").alias("__passages"))
    return (docs.join(found, docs["doc_id"] == found["__id"], "left")
            .withColumn("text", F.when(F.col("__passages").isNull(), F.col("text"))
                        .otherwise(cut("text", "__passages"))).select(*docs.columns))


def _cut(text, passages):
    if text is None or passages is None:
        return text
    kept, at = [], 0
    for p in passages:
        if p["later"]:
            kept.append(text[at:p["start"]])
            at = p["end"]
    return "".join(kept) + text[at:]


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of another document, how many characters
    repeat, how many of them an earlier document holds, and which documents."""
    found = repeated_passages(read_table(spark, root, "documents", ["doc_id", "text"]))
    length = "aggregate(filter(passages, p -> {}), 0L, (n, p) -> n + p.end - p.start)"
    return found.select(
        "doc_id", F.size("passages").alias("n_passages"),
        F.expr(length.format("true")).alias("repeated_chars"),
        F.expr(length.format("p.later")).alias("later_chars"),
        F.expr("array_sort(array_distinct(passages.other))").alias("other_doc_ids"),
        F.expr("array_join(transform(passages, p -> concat(p.start, ':', p.end)), ',')").alias("spans"))
