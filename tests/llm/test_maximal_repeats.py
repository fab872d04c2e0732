import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablero.llm import maximal_repeats
from tablero.llm.maximal_repeats import SuffixArray, anchors, cut_repeats, repeated_parts


def covered(texts, length):
    """Which bytes of each text lie in a string that starts at two places or more."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    marks = [bytearray(len(t)) for t in texts]
    for text, mark in zip(texts, marks):
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                mark[i:i + length] = b"\1" * length
    return [bytes(m) for m in marks]


def marked(text, parts):
    mark = bytearray(len(text))
    for start, end in parts:
        mark[start:end] = b"\1" * (end - start)
    return bytes(mark)


def test_parts_equal_brute_force():
    rng = random.Random(2)
    for trial in range(60):
        texts = [bytes(rng.choices(b"ab\0\xff"[:rng.choice([1, 2, 4])], k=rng.randrange(1, 120)))
                 for _ in range(rng.randrange(1, 9))]
        length = rng.choice([3, 8, 20])
        assert [marked(t, p) for t, p in zip(texts, repeated_parts(texts, length))] == covered(texts, length)


def test_maximal_repeats_have_all_their_occurrences():
    rng = random.Random(4)
    for _ in range(40):
        texts = [bytes(rng.choices(b"ab", k=rng.randrange(1, 60))) for _ in range(4)]
        array = SuffixArray(texts, 5)
        joined = b"\n".join(texts) + b"\n"
        found = {(joined[array.order[start]:][:size], frozenset(array.order[start:end].tolist()))
                 for size, start, end in array.repeats(5)}
        places = defaultdict(set)
        for i in range(len(joined)):
            for j in range(i + 5, len(joined)):
                if b"\n" not in joined[i:j]:
                    places[joined[i:j]].add(i)
        def sides(string, at):
            ends = [("text end", i) if joined[i + len(string)] == 10 else joined[i + len(string)] for i in at]
            begins = [("text start", i) if i == 0 or joined[i - 1] == 10 else joined[i - 1] for i in at]
            return len(set(ends)) > 1 and len(set(begins)) > 1
        assert found == {(s, frozenset(at)) for s, at in places.items() if len(at) > 1 and sides(s, at)}


def test_equal_strings_have_equal_anchors():
    rng = np.random.default_rng(1)
    shared = rng.integers(97, 123, 400, np.uint8)
    texts = [np.concatenate([rng.integers(97, 123, n, np.uint8), shared, rng.integers(97, 123, 50, np.uint8)])
             for n in (0, 77)]
    keys = []
    for text, shift in zip(texts, (0, 77)):
        hashes, first, last = anchors(text, 200)
        assert first[0] == 0 and last[-1] == len(text) - 200 and (first[1:] == last[:-1] + 1).all()
        by_start = np.repeat(hashes, last - first + 1)
        keys.append(by_start[shift:shift + 201].tolist())
    assert keys[0] == keys[1]


def corpus():
    """Made-up texts with copies, shared passages with differing surroundings, and runs."""
    rng = random.Random(8)
    def prose(size):
        return "".join(rng.choices(["ab ", "é", "word ", "x", "lorem ", "\n"], k=size))
    passages = [prose(n) for n in (30, 60, 90, 200)]
    texts = [prose(rng.randrange(20)) + rng.choice(passages) + prose(rng.randrange(90)) + rng.choice(passages)
             + prose(rng.randrange(5)) for _ in range(60)]
    texts += texts[:7] + [None, "", "short", "=" * 900, "-+" * 300, prose(3000) * 2]
    rows = [(i if i % 9 else None, t, "mine") for i, t in enumerate(texts)]
    return rows + rows[20:23] + [(5, "another text of the same id " * 9, "mine")]


@pytest.mark.parametrize("gathered", [maximal_repeats.GATHERED, 3])
def test_cut_documents_equal_brute_force(spark, monkeypatch, gathered):
    monkeypatch.setattr(maximal_repeats, "GATHERED", gathered)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(6)
    found = sorted((r["doc_id"] or 0, r["text"] or "", [tuple(x) for x in r["repeats"]], bytes(r["kept"]))
                   for r in cut_repeats(docs).collect())
    texts = [(t or "").encode() for _, t, _ in rows]
    expected = []
    for (doc_id, text, _), raw, mark in zip(rows, texts, covered(texts, 200)):
        edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + mark + b"\0", np.int8))).tolist()
        expected.append((doc_id or 0, text or "", list(zip(edges[::2], edges[1::2])),
                         bytes(b for b, m in zip(raw, mark) if not m)))
    assert found == sorted(expected)


def test_no_documents(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
