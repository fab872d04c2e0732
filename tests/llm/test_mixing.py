import random

import numpy as np

from tablero.llm import mixing
from tablero.llm.mixing import cube_sample, land, mix, source_targets

SCHEMA = "doc_id long, source string, text string, size string"


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def documents(rng, n):
    sources = ["b", "a", "é", None, "Z", "tiny"]
    rows = [(i, rng.choices(sources, [40, 10, 10, 10, 5, 1])[0], "w " * rng.randrange(0, 60), "x") for i in range(n)]
    return rows + [(n, "a", None, "x"), (n + 1, "empty", "", "x")]


def test_both_totals_hold_while_units_are_settled():
    rng = np.random.default_rng(1)
    chance, size = np.full(2000, 0.37), rng.integers(0, 500, 2000).astype(float)
    size[:300] = 7  # equal sizes
    done = cube_sample(chance, size, rng.random(2000))
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert abs(done.sum() - chance.sum()) < 1e-6 and abs((done * size).sum() - (chance * size).sum()) < 1e-3
    assert set(land(done, size)) <= {0.0, 1.0}


def test_each_unit_keeps_its_chance():
    rng = np.random.default_rng(3)
    size, hits = rng.integers(1, 50, 12).astype(float), np.zeros(12)
    for _ in range(4000):
        hits += cube_sample(np.full(12, 0.4), size, rng.random(12))
    assert np.abs(hits / 4000 - 0.4).max() < 0.04


def test_sources_meet_their_targets(spark, monkeypatch):
    rows = documents(random.Random(5), 3000)
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    wanted = plain_targets(sizes)
    for units in (mixing.UNITS, 100):  # in one pass, and in several
        monkeypatch.setattr(mixing, "UNITS", units)
        found = mix(docs).toPandas().merge(docs.toPandas()[["doc_id", "source"]], on="doc_id")
        assert len(found) == len(rows) and found["copies"].between(0, 2).all()
        for source, part in found.groupby("source", dropna=False):
            source = None if source != source else source
            assert abs(part["target"].iloc[0] - wanted[source]) < 1e-6
            assert (part["source_size"] == sizes[source]).all()
            assert abs((part["copies"] * part["size"]).sum() - wanted[source]) <= 60
        again = mix(docs.repartition(7)).toPandas()
        assert dict(zip(found["doc_id"], found["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_nothing_to_mix(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mix(spark.createDataFrame([(1, None, None, None), (None, "a", "", None)], SCHEMA)).collect()
    assert [(r.size, r.target) for r in rows] == [(0, 0.0)] * 2
    sizes = spark.createDataFrame([("a", 10), ("a", 10), ("b", 5)], "source string, size long")
    assert {r.source: r.target for r in source_targets(sizes).collect()} == {"a": 28.125, "b": 9.375}
