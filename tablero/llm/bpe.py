"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a text has one encoding, and its last token is all that must be
stored: of the tokens that end at a position, exactly one is a valid neighbour
of the last token of the prefix before it.  Bytes can so be appended without
looking back further than the longest token, and an edit is encoded anew only
until the stored tokens agree again.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.sources.tables import read_table

# The split pattern that belongs to the vocabulary: parts are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

# Different words whose tokens a worker remembers, and words it holds at once.
REMEMBERED = 1 << 20
WORDS = 1 << 19


class Vocabulary:
    """Tokens by rank, and for each the two tokens that it is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.parts = {rank: self._parts(token, rank) for token, rank in ranks.items()}
        self.merged = {parts: rank for rank, parts in self.parts.items() if parts[0] != rank}
        self.neighbours = Neighbours(self.parts, self.merged)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file of lines with a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _parts(self, token: bytes, rank: int) -> tuple[int, int]:
        """What is left of a token before its last merge; itself if it has none."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            order = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            i = order.index(min(order))
            if order[i] >= rank:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else (rank, rank)


class Neighbours(dict):
    """Whether the encoding of two tokens' bytes is these two tokens, by pair: no
    merge across their border comes before the merges that made them."""

    def __init__(self, parts: dict, merged: dict):
        super().__init__()
        self.parts, self.merged = parts, merged

    def __reduce__(self):
        return type(self), (self.parts, self.merged)

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = found = self._valid(*pair)
        return found

    def _valid(self, a: int, b: int) -> bool:
        first = len(self.parts) + 1  # merges from this rank on come too late to matter
        while True:
            if self.merged.get((a, b), first) < first:
                return False
            # Undo the later of the two merges that touch the border.
            made_a, made_b = self.parts[a][0] != a, self.parts[b][0] != b
            if made_a and (a > b or not made_b):
                first, a = a, self.parts[a][1]
            elif made_b:
                first, b = b + 1, self.parts[b][0]
            else:
                return True


class PrefixEncoding:
    """The encoding of one part, open to appends and edits.

    ``last[i]`` is the last token of the first ``i`` bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        start, self.data = len(self.data), self.data + data
        self._extend(start + 1, len(self.data))

    def turn_to(self, data: bytes) -> None:
        """Encode ``data`` instead, from where it departs from the present bytes."""
        same, most = 0, min(len(data), len(self.data))
        while same < most and data[same] == self.data[same]:
            same += 1
        del self.last[same + 1:]
        self.data = data
        self._extend(same + 1, len(data))

    def _extend(self, first: int, final: int) -> None:
        """Store the last tokens of the prefixes that end at ``first`` to ``final``.

        Only one token fits each prefix, so the search may begin with the shortest."""
        rank, valid = self.vocabulary.ranks.get, self.vocabulary.neighbours
        data, last, longest = self.data, self.last, self.vocabulary.longest
        for end in range(first, final + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = rank(data[start:end])
                if token is not None and (not start or valid[last[start], token]):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``end``; gives how many
        positions were encoded anew."""
        old, shift = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last, agreed = old[:start + 1], 0
        for at in range(start + 1, len(self.data) + 1):
            self._extend(at, at)
            same = at > start + len(data) and self.last[at] == old[at - shift]
            agreed = agreed + 1 if same else 0
            if agreed == self.vocabulary.longest:  # nothing further depends on the edit
                self.last += old[at - shift + 1:]
                return at - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        found, end, last, known = [], len(self.data), self.last, self.vocabulary.tokens
        while end:
            token = last[end]
            found.append(token)
            end -= len(known[token])
        return found[::-1]


class Encoder:
    """Encodes and decodes texts; remembers the tokens of words it has seen.

    The split pattern always parts a text before a space that has a character
    other than white space before or after it.  So texts are cut there first, and
    only new words go through the pattern, unless they are letters alone."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self.known: dict[str, bytes] = {}  # words without the space before them

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text.  The new words of several texts are encoded in sorted
        order, each from where it departs from the one before."""
        held, size = [], 0
        for text in texts:
            words = [text or ""] if regex.search(r"\s \s", text or "") else (text or "").split(" ")
            held.append(words)
            size += len(words)
            if size >= WORDS:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, coder = self.known, PrefixEncoding(self.vocabulary)
        firsts = [self._parts(words[0], coder) for words in texts]
        for words in texts:
            del words[0]
        for word in sorted(set().union(*texts).difference(known)):
            known[word] = self._parts(" " + word, coder)
        for first, words in zip(firsts, texts):
            yield first + b"".join(map(known.__getitem__, words))

    def _parts(self, text: str, coder: PrefixEncoding) -> bytes:
        # A space and letters are one part.
        parts = [text] if text[1:].isalpha() and text[0] == " " else self.pattern.findall(text)
        ids = []
        for part in parts:
            data = part.encode()
            rank = self.vocabulary.ranks.get(data)
            if rank is None:
                coder.turn_to(data)
                ids += coder.tokens()
            else:
                ids.append(rank)
        return array("I", ids).tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, array("I", ids)))


class Codec:
    """Column functions over one encoder, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = PATTERN):
        sent = spark.sparkContext.broadcast(Encoder(vocabulary, pattern))

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series(list(sent.value.encode_all(texts)), dtype=object)

        @F.pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            return pd.Series([sent.value.decode(i or b"") for i in ids], dtype=object)
        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts, four little-endian bytes each; null and empty
        texts have none.  Strings of special tokens are ordinary text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that the ids stand for."""
        return self._decode(ids)


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text
    decoded from them.  ``folder`` holds the vocabulary (default: the folder that
    the environment names in TOKENIZER_DIR)."""
    codec = Codec(spark, Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)))
    return token_digests(read_table(spark, root, "documents", ["doc_id", "text"]), codec)


def token_digests(docs: DataFrame, codec: Codec) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of ids and decoded text, a row for each row."""
    coded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))
