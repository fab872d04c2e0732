"""Tokens of two tokenizers aligned over the same text.

Two tokenizers cut a text into different tokens.  Where both end a token at the
same byte lies a cut: the text between two cuts is the smallest stretch that
either tokenizer covers with whole tokens, and the two tokens that end at a cut
are linked.  Counted over a corpus, the links tell which token of one vocabulary
stands for which of the other, for example to carry over embeddings.

All documents of a batch are merged in lockstep: a vector of positions, one pair
for each stretch of text, advances on the side that lies behind.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.bpe import PATTERN
from tablero.llm.frames import settle
from tablero.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# Long documents are merged in stretches of this many bytes, side by side.
STRETCH = 1024

# Texts are tokenized this many bytes at a time, which bounds a worker's memory.
SLICE = 1 << 21

ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself where
    it can be seen in Latin-1, else the next one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), which writes a space
    before the text by itself.  Travels to the executors as the files' contents."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.files = byte_level, pieces
        self._built = False

    @classmethod
    def read(cls, folder: str) -> TokenizerPair:
        contents = []
        for name in (BYTE_LEVEL, PIECES):
            with open(os.path.join(folder, name), "rb") as file:
                contents.append(file.read())
        return cls(*contents)

    def __getstate__(self):
        return {"files": self.files, "_built": False}

    def build(self) -> TokenizerPair:
        if not self._built:
            alphabet, known = byte_alphabet(), json.loads(self.files[0])
            special = {t["id"] for t in known["added_tokens"]}
            ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in known["model"]["vocab"].items()
                     if i not in special}
            self.a = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.b = sentencepiece.SentencePieceProcessor(model_proto=self.files[1])
            self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
            size = max(ranks.values()) + 1
            self.lengths_a, self.lengths_b = np.zeros(size, np.int64), np.array([*map(len, self.bytes_b)], np.int64)
            for token, i in ranks.items():
                self.lengths_a[i] = len(token)
            self.link_type = "<u4" if size * len(self.bytes_b) < 1 << 32 else "<u8"
            width = f"S{len(str(max(size, len(self.bytes_b)))) + 1}"
            self.written = [np.array([f"{i}{mark}" for i in range(n)], width)
                            for n, mark in ((size, ","), (size, "|"), (len(self.bytes_b), ","), (len(self.bytes_b), ";"))]
            self._built = True
        return self

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """Ids of both tokenizers; none for a text that is empty or that either
        tokenizer changes."""
        b = self.b.encode(texts, num_threads=1)
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        for i, text in enumerate(texts):
            data = b" " + text.encode()
            if not text or b"".join(map(self.bytes_b.__getitem__, b[i])) != data or self.a.decode_bytes(a[i]) != data:
                a[i], b[i] = [], []
        return a, b


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two increasing lists at which both hold the same number.

    The numbers up to ``size`` are parted into stretches.  A state vector holds a
    position in either list for each stretch; every step moves all of them on at
    once and takes out the stretches that are finished."""
    edges = np.arange(0, size + STRETCH, STRETCH)
    a, b = np.searchsorted(ends_a, edges, "right"), np.searchsorted(ends_b, edges, "right")
    state = np.stack([a[:-1], b[:-1], a[1:], b[1:]])
    state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
    found = []
    while state.shape[1]:
        at_a, at_b = ends_a[state[0]], ends_b[state[1]]
        found.append(state[:2, at_a == at_b])
        state[0] += at_a <= at_b
        state[1] += at_b <= at_a
        going = (state[0] < state[2]) & (state[1] < state[3])
        if not going.all():
            state = state[:, going]
    cuts = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return tuple(cuts[:, np.argsort(cuts[0])])


def align(texts: list[str], pair: TokenizerPair) -> list[tuple]:
    """A row of ``ALIGNMENT`` for each text.  ``links`` packs a number for each link:
    the id of A times the size of B's vocabulary, plus the id of B."""
    pair.build()
    lists_a, lists_b = pair.encode(texts)
    n_a, n_b = (np.array([0, *map(len, x)]).cumsum() for x in (lists_a, lists_b))
    ids_a, ids_b = (np.fromiter((i for x in lists for i in x), np.int64) for lists in (lists_a, lists_b))
    ends_a, ends_b = pair.lengths_a[ids_a].cumsum(), pair.lengths_b[ids_b].cumsum()
    last_a, last_b = common_ends(ends_a, ends_b, int(ends_a[-1]) if len(ends_a) else 0)
    links = (ids_a[last_a] * len(pair.lengths_b) + ids_b[last_b]).astype(pair.link_type)

    # Tokens of both sides in the order in which the groups list them.
    place_a = np.arange(len(ids_a)) + np.repeat(np.r_[0, last_b[:-1] + 1], np.diff(last_a, prepend=-1))
    place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    comma_a, bar, comma_b, semicolon = pair.written
    listed = np.zeros(len(ids_a) + len(ids_b), comma_a.dtype)
    listed[place_a], listed[place_b] = comma_a[ids_a], comma_b[ids_b]
    listed[place_a[last_a]], listed[place_b[last_b]] = bar[ids_a[last_a]], semicolon[ids_b[last_b]]

    first = np.searchsorted(last_a, n_a)  # of the groups of each text
    rows = []
    for i in range(len(texts)):
        groups = listed[n_a[i] + n_b[i]:n_a[i + 1] + n_b[i + 1]].tobytes().translate(None, b"\0")[:-1]
        count = int(first[i + 1] - first[i])
        rows.append((len(lists_a[i]), len(lists_b[i]), count, count,
                     hashlib.sha256(groups).hexdigest() if groups else "", links[first[i]:first[i + 1]].tobytes()))
    return rows


def slices(values: pd.Series) -> Iterator[list]:
    """Texts (null: empty) or packed links, in lists of about SLICE characters or bytes."""
    held, size = [], 0
    for value in values:
        held.append("" if value is None else value)
        size += len(held[-1])
        if size >= SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``docs`` with the columns of ``ALIGNMENT`` for its ``text``; columns of these
    names are replaced.

    A text that is null, empty or changed by a tokenizer has no tokens: zeros and ''.
    Strings of special tokens are ordinary text.  Repeated rows stay as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(pair)

    @F.pandas_udf(ALIGNMENT)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ALIGNMENT.split(", ")]
        for texts in batches:
            yield pd.DataFrame([row for part in slices(texts) for row in align(part, sent.value)], columns=names)
    found = docs.withColumn("alignment", aligned("text"))
    return found.withColumns({c.split()[0]: F.col("alignment")[c.split()[0]]
                              for c in ALIGNMENT.split(", ")}).drop("alignment")


def link_counts(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``link`` and ``n``: how often each pair of ids is linked in all documents."""
    link_type = pair.build().link_type

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            for part in slices(batch["links"]):
                links, n = np.unique(np.frombuffer(b"".join(part), link_type), return_counts=True)
                held = held.add(pd.Series(n, links.astype(np.int64)), fill_value=0)
        yield pd.DataFrame({"link": held.index.astype("int64"), "n": held.to_numpy().astype("int64")})
    return (aligned.select("links").mapInPandas(count, "link long, n long")
            .groupBy("link").agg(F.sum("n").alias("n")))


def weigh_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``aligned`` with ``n_best``, how many links of a document are the most frequent
    ones of their B id in all documents (ties included), and ``count_sum``, the sum of
    their counts.

    The table of counts goes to every executor.  Two linked tokens end at the same
    byte, so one ends with the other: there are at most as many pairs as both
    vocabularies have bytes (about a million), whatever the size of the corpus."""
    counts = link_counts(aligned, pair).toPandas().sort_values("link")
    best = counts["n"] == counts.groupby(counts["link"] % len(pair.lengths_b))["n"].transform("max")
    link_type = pair.link_type
    sent = aligned.sparkSession.sparkContext.broadcast(
        (counts["link"].to_numpy().astype(link_type), counts["n"].to_numpy(), best.to_numpy()))

    def weigh_part(links: list[bytes]) -> np.ndarray:
        known, n, best = sent.value
        at = np.searchsorted(known, np.frombuffer(b"".join(links), link_type))
        ends = np.cumsum([0, *map(len, links)]) // np.dtype(link_type).itemsize
        return np.stack([np.diff(np.r_[0, x[at].cumsum()][ends]) for x in (best, n)], axis=1)

    @F.pandas_udf("n_best long, count_sum long")
    def weigh(links: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.concatenate([weigh_part(part) for part in slices(links)]),
                            columns=["n_best", "count_sum"])
    weighed = aligned.withColumn("weights", weigh("links"))
    return weighed.withColumns({c: F.col("weights")[c] for c in ("n_best", "count_sum")}).drop("weights")


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its
    links are in all documents.  ``folder`` holds the vocabularies (default: the
    folder that the environment names in TOKENIZER_DIR)."""
    pair = TokenizerPair.read(folder or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    aligned = settle(align_tokens(docs, pair).drop("text"))
    return weigh_links(aligned, pair).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
