import os
import random

import numpy as np

from tablero.llm.repeated_passages import (SPREAD, WINDOW, carried, chunk_bounds, gear_table, repeated_passages,
                                           rolling_hash, sweep, without_repeats)

SCHEMA = "doc_id long, text string, passages string"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(words))


def test_chunks_start_and_end_at_lowest_hashes():
    rng = random.Random(1)
    text = prose(rng, 150) + "a" * 90 + prose(rng, 60)
    gear = gear_table()
    hashes, rolled = [], 0
    for byte in text.encode():
        rolled = (rolled * 2 + int(gear[byte])) % 2**16
        hashes.append(rolled)
    assert rolling_hash(np.frombuffer(text.encode(), np.uint8), gear).tolist() == hashes
    expected = {0}
    for i in range(len(text) - WINDOW + 1):
        window = hashes[i:i + WINDOW]
        expected |= {i + j + 1 for j, h in enumerate(window) if h == min(window)}
    expected = sorted(s for s in expected if s + 80 <= len(text))
    starts, ends = chunk_bounds(np.array(hashes, np.uint16), 80)
    assert starts.tolist() == expected
    assert ends.tolist() == [min(range(s + 80, min(s + 80 + SPREAD, len(text) + 1)), key=lambda e: hashes[e - 1])
                             for s in expected]
    assert [len(b) for b in chunk_bounds(np.zeros(0, np.uint16), 80)] == [0, 0]


def test_finds_long_passages_and_leaves_other_documents(spark):
    rng = random.Random(8)
    shared = [prose(rng, 70) for _ in range(30)]
    rows = []
    for i, passage in enumerate(shared):  # at different places in two documents each
        rows += [(i, prose(rng, i) + " " + passage, "x"), (100 + i, passage + prose(rng, 40) + "é", "x")]
    rows += [(200 + i, prose(rng, 100), "x") for i in range(30)] + [(300, None, "x"), (301, "", "x"), (None, shared[0], "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.passages for r in repeated_passages(docs).collect()}
    assert not [i for i in found if i >= 200]
    assert len(found) >= 58  # chunks at the ends may hide one in a hundred
    text = {i: t for i, t, _ in rows}
    for i, passages in found.items():
        for p in passages:
            assert p.other == (i + 100 if i < 100 else i - 100)
            assert text[i][p.start:p.end] in shared[i % 100] and p.later == (i >= 100)
    kept = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert kept[5] == text[5] and kept[300] is None and len(kept) == len(rows)
    assert sum(len(kept[100 + i]) for i in range(30)) < 0.6 * sum(len(text[100 + i]) for i in range(30))


def test_repeats_within_one_document_and_empty_table(spark):
    line = "the same line stands in one document only, over and over. "
    docs = spark.createDataFrame([(1, line * 50, "x"), (1, line * 50, "x")], SCHEMA)
    assert repeated_passages(docs).count() == 0
    assert repeated_passages(docs.limit(0)).count() == 0


def test_every_passage_of_fifty_words_is_found_whole(spark):
    rng = random.Random(50)
    rows, spans = [], {}
    for i in range(400):
        passage = prose(rng, 51) + ("é" if i % 2 else "")
        before, after = prose(rng, 20), prose(rng, 20)
        rows += [(i, before + "<" + passage + ">" + after, "x"), (1000 + i, "ü(" + passage + ")" + prose(rng, 9), "x")]
        spans[i] = (len(before) + 1, len(before) + 1 + len(passage), 1000 + i, False)
        spans[1000 + i] = (2, 2 + len(passage), i, True)
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in
             repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: [(start, end, other, later)] for i, (start, end, other, later) in spans.items()}


def repeated_places(texts, later):
    """Characters of each text within 80 that another text (one with a smaller id, if ``later``) holds."""
    grams = {i: {t[k:k + 80] for k in range(len(t) - 79)} for i, t in texts.items()}
    found = {}
    for i, text in texts.items():
        others = set().union(*(g for j, g in grams.items() if (j < i if later else j != i)))
        found[i] = {k + n for k in range(len(text) - 79) if text[k:k + 80] in others for n in range(80)}
    return found


def test_passages_with_many_holders_end_where_a_full_comparison_says(spark):
    rng = random.Random(3)
    texts = {}
    for group in range(25):  # all hold the middle; some share more of what surrounds it
        whole = prose(rng, 40) + "ñ" * (group % 2) + prose(rng, 70) + prose(rng, 40)
        for copy in range(rng.randrange(2, 7)):
            cut = whole[rng.randrange(150):len(whole) - rng.randrange(150)]
            texts[len(texts) * 7 % 1009] = prose(rng, rng.randrange(30)) + "|" + cut + "|" * copy + prose(rng, 20)
    texts[2000] = texts[2001] = texts[7]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.passages for r in repeated_passages(docs).collect()}
    for later in (False, True):
        assert {i: {k for p in found.get(i, []) if p.later or not later for k in range(p.start, p.end)}
                for i in texts} == repeated_places(texts, later)


def test_a_sweep_in_ranges_equals_comparing_all():
    rng = random.Random(4)
    texts = sorted({(rng.randrange(2), "".join(rng.choices("ab", k=rng.randrange(9)))) for _ in range(150)})
    rows = [([k, True], t, *sorted(rng.choices(range(6), k=2))) for k, t in texts]
    cuts = [0, 3, 4, 30, 31, 70, len(rows)]
    ranges = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
    entering = carried((i, sweep(r)[1]) for i, r in enumerate(ranges))
    found = [reach for i, r in enumerate(ranges) for reach in sweep(r, entering[i])[0]]

    def longest(row, earlier):
        return max((len(os.path.commonprefix([row[1], e[1]])) for e in earlier), default=0)
    for i, row in enumerate(rows):
        same = [e for e in rows[:i] if e[0] == row[0]]
        assert (found[i][0][0], found[i][1][0]) == (longest(row, [e for e in same if {e[2], e[3]} != {row[2]}]),
                                                    longest(row, [e for e in same if e[2] < row[2]]))
