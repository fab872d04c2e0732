import hashlib
import random
import tracemalloc

import pandas as pd

from tablero.llm.prefix_hashes import (EDITED, Powers, PrefixHashes, compare_edited, fingerprints, likeness,
                                       with_next)


def test_spans_and_common_extensions():
    rng, powers = random.Random(7), Powers()
    a = "".join(rng.choices("abé😀", k=400))
    b = a[50:300] + "".join(rng.choices("ab", k=90))
    one, two = PrefixHashes(a, powers), PrefixHashes(b, powers)
    for _ in range(300):
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        n = 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        assert one.common_extension(i, two, j) == n
        k = rng.randrange(1, 5)
        if i + k <= len(a) and j + k <= len(b):
            assert (one.key(i, i + k) == two.key(j, j + k)) == (a[i:i + k] == b[j:j + k])


def test_likeness():
    rng, powers = random.Random(9), Powers()
    text, other = ("".join(rng.choices("abcdefgh ", k=4000)) for _ in range(2))
    mark = lambda t: PrefixHashes(t, powers).fingerprint()
    assert likeness(mark(text), mark(text)) == 1.0 == likeness(mark(""), mark(""))
    assert likeness(mark(text), mark(other)) < 0.1
    assert 0.6 < likeness(mark(text), mark(text[:2000] + "x" + text[2000:3600])) < 1
    assert mark("short") != mark("shorT") and likeness(mark("short"), mark("")) == 0


def test_every_document_meets_the_next_one(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(10**9), "".join(rng.choices("xyzé", k=rng.randrange(60)))) for _ in range(400)]
    rows = list(dict(rows).items()) + [(-5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = sorted(rows, reverse=True)
    for parts in (1, 16):
        found = {r.doc_id: r for r in with_next(docs, parts).mapInPandas(compare_edited, EDITED).collect()}
        assert len(found) == len(rows)
        for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
            text, following = text or "", following or ""
            edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
            assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert found[i].n_chars == len(text)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string, fingerprint string"
    docs = spark.createDataFrame([(None, "a", ""), (3, "b" * 9, ""), (3, "b" * 9, ""), (1, "", "")], schema)
    assert with_next(docs, 4).mapInPandas(compare_edited, EDITED).count() == 4
    assert with_next(docs.limit(0), 4).mapInPandas(compare_edited, EDITED).count() == 0
    marks = fingerprints(docs).filter("doc_id = 3").collect()
    assert marks[0].fingerprint == marks[1].fingerprint != ""


def test_large_and_negative_ids_keep_their_order(spark):
    ids = [*range(2**60, 2**60 + 40), *range(-2**62, -2**62 + 40), 0, -1, 5]
    docs = spark.createDataFrame([(i, f"text of {i} " * 3) for i in ids], "doc_id long, text string").repartition(7)
    order = sorted(ids, reverse=True)
    for parts in (1, 8):
        found = {r.doc_id: r for r in with_next(docs, parts).mapInPandas(compare_edited, EDITED).collect()}
        for i, after in zip(order, order[1:] + order[:1]):
            text, following = f"text of {i} " * 3, f"text of {after} " * 3
            edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
            assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_a_very_long_text_takes_bounded_memory():
    text = "lorem ipsum dolor " * 1_111_111  # 20 million characters
    batch = pd.DataFrame({"doc_id": [1, 1], "text": [text, text], "part": [0, 0], "guest": [False, True]})
    tracemalloc.start()
    assert len(next(compare_edited(iter([batch])))) == 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1e9
