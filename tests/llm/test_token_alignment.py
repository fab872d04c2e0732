import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablero.llm.token_alignment import (BYTE_LEVEL, TokenizerPair, align_tokens, byte_alphabet,
                                         common_ends, weigh_links)


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.read(os.environ["TOKENIZER_DIR"]).build()


def plain(text, pair, tokenizer):
    """Groups and links of one text, found token by token."""
    alphabet, data = byte_alphabet(), b" " + (text or "").encode()
    if not text:
        return "", []
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, len(bytes(alphabet[c] for c in t))) for i, t in zip(a.ids, a.tokens)]
    b = [(i, len(pair.bytes_b[i])) for i in pair.b.encode(text)]
    if b"".join(pair.bytes_b[i] for i, _ in b) != data:
        return "", []
    groups, links, held_a, held_b, end_a, end_b = [], [], [], [], 0, 0
    while a or b:
        if end_a <= end_b:
            i, size = a.pop(0)
            held_a.append(i)
            end_a += size
        else:
            i, size = b.pop(0)
            held_b.append(i)
            end_b += size
        if end_a == end_b:
            groups.append(",".join(map(str, held_a)) + "|" + ",".join(map(str, held_b)))
            links.append((held_a[-1], held_b[-1]))
            held_a, held_b = [], []
    return ";".join(groups), links


def odd_texts():
    rng = random.Random(3)
    parts = ["the ", "house", " ", "  ", "\n", "é", "ﬁ", "日本語", "🙂", "<|endoftext|>", "<s>", "1234", "qzx", "▁"]
    return [None, "", " ", "a", "word " * 3000, "x" * 5000, *["".join(rng.choices(parts, k=rng.randrange(1, 40)))
                                                             for _ in range(150)], "the house", "the house"]


def test_groups_and_counts_equal_a_plain_merge(spark, pair):
    texts = odd_texts()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r["doc_id"]: r for r in weigh_links(align_tokens(docs, pair), pair).collect()}
    expected = [plain(t, pair, tokenizer) for t in texts]
    counts = Counter(link for _, links in expected for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    assert sum(bool(groups) for groups, _ in expected) > 50
    for i, (groups, links) in enumerate(expected):
        row = rows[i]
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row["n_groups"] == row["n_links"] == len(links)
        assert row["count_sum"] == sum(counts[x] for x in links)
        assert row["n_best"] == sum(counts[x] == most[x[1]] for x in links)
        sizes = [sum(len(g.split("|")[side].split(",")) for g in groups.split(";")) if groups else 0 for side in (0, 1)]
        assert [row["n_a"], row["n_b"]] == sizes


def test_lockstep_finds_all_common_ends():
    rng = np.random.default_rng(0)
    for size in (1, 50, 20_000):
        a, b = (np.unique(rng.integers(1, size + 1, size // 3 + 1)) for _ in range(2))
        at_a, at_b = common_ends(a, b, size)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_no_documents_and_clashing_columns(spark, pair):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(align_tokens(none, pair), pair).collect() == []
    docs = spark.createDataFrame([(None, "one two", "mine", 7)], "doc_id long, text string, lang string, n_a int")
    row = weigh_links(align_tokens(docs, pair), pair).first()
    assert row["lang"] == "mine" and row["n_a"] > 0 and row["doc_id"] is None
