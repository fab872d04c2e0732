import hashlib
import random

from pyspark.sql import functions as F

from tablero.llm.manifest import FIELDS, fold, leaf, manifest, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """Root, and for each leaf the siblings level by level."""
    level, paths = list(leaves), [[] for _ in leaves]
    at = list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for path, i in zip(paths, at):
            run = runs[i // 8]
            path.append("".join(run[:i % 8] + run[i % 8 + 1:]))
        at, level = [i // 8 for i in at], [digest(*run) for run in runs]
    return level[0], paths


def plain(rows):
    """(subroot, root, digest of the siblings) of each (lang, leaf)."""
    trees = {}
    for row in set(rows):
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: plain_tree([x[2] for x in sorted(trees[lang])]) for lang in order}
    root, above = plain_tree([built[lang][0] for lang in order])
    return {(lang, x[2]): (built[lang][0], root, digest(*path, *up)) for lang, up in zip(order, above)
            for x, path in zip(sorted(trees[lang]), built[lang][1])}


def check(spark, rows):
    expected = plain(rows)
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), ["lang"]).withColumns({
        "proof": siblings_digest(F.col("siblings")), "folded": fold(F.col("leaf"), F.col("siblings"))}).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["proof"]) == expected[r["lang"], r["leaf"]]
        assert r["folded"] == r["root"]


def test_equals_a_plain_tree(spark):
    rng = random.Random(5)
    ids = [*range(-70, 130), *{rng.randrange(-2**63, 2**63) for _ in range(60)}, 2**63 - 1, -2**63, *range(2**40, 2**40 + 70)]
    rows = [(i, rng.choice([None, "a"]), rng.choice([None, "", "de", "en", "en", "en", "é"]), i % 7, f"Text É {i}")
            for i in ids]
    rows += [(5, None, "one", None, None)]
    check(spark, rows)


def test_null_and_repeated_ids_have_an_order(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, 1, 2, 3, 500]), "s", "en", 1, f"text {rng.randrange(60)}") for _ in range(150)]
    check(spark, rows + [(9, "s", "en", 1, "")] * 20 + [(i, "s", "de", 1, "x") for i in range(9)])


def test_one_document_and_none(spark):
    check(spark, [(7, "s", "en", 3, "abc")])
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_changed_document_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 3, f"Abc {i}") for i in range(20)], SCHEMA)
    changed = leaf([F.lower("text") if c == "text" else F.col(c) for c in FIELDS])
    clashing = manifest(docs.withColumn("root", F.lit("mine")), ["root"])
    assert clashing.columns.count("root") == 1 and clashing.filter("root = 'mine'").isEmpty()
    found = manifest(docs.withColumn("changed", changed), ["changed"])
    assert found.filter(fold(F.col("changed"), F.col("siblings")) == F.col("root")).count() == 0
