import random

import numpy as np
import xxhash

from tablero.llm.components import connected_components
from tablero.llm.simhash import close_pairs, near_duplicates, simhash, tile_keys

SCHEMA = "doc_id long, text string, component_id string"  # the last clashes with a result column


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \n\t", "One", "one TWO", "a b c d a b c", "É é x y z w", "x " * 200_000):
        assert simhash(text) == plain_simhash(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(25)]
    for text in texts[:12]:
        for _ in range(6):
            parts = text.split()
            parts[rng.randrange(120)] = "changed"
            texts.append(" ".join(parts))
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate([*texts, *texts[:5], None, "", "  "])]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = plain_groups({i: plain_simhash(t) for i, t, _ in rows})
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(found) == len(rows)
    assert len(set(expected.values())) < len(rows) - 20


def test_tiles_lose_no_close_pair():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 500).astype(np.uint64)
    near = prints ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    prints = np.concatenate([prints, near, near ^ np.uint64(5)])
    prints = prints[np.argsort(tile_keys(prints), kind="stable")]
    wanted = {(i, j) for i in range(len(prints)) for j in range(i)
              if int(prints[i] ^ prints[j]).bit_count() <= 3}
    found = [(max(a, b), min(a, b)) for x, y in close_pairs(prints, prints, 3, same=True)
             for a, b in zip(x.tolist(), y.tolist())]
    assert set(found) == wanted
    half = {(a, b) for x, y in close_pairs(prints[:700], prints[700:], 3) for a, b in zip(x.tolist(), y.tolist())}
    assert half == {(j, i - 700) for i, j in wanted if i >= 700 > j}


def test_components_of_a_path_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (7, None)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1100)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", ""), (3, "a b c", ""), (3, "a b c", ""), (None, "d e f", "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 3), (3, 3), (3, 3)]
