"""Secrets in texts: plain rules, and a character network for what they miss.

The rules find assignments, access keys and long hexadecimal runs.  Every other
long run of key-like characters is a candidate: a convolutional network in numpy
reads its characters with those around it and gives the odds that it is a secret.
The network learns from all labelled findings, in parts whose networks are averaged
after each pass; its odds are calibrated on findings set aside, and the threshold is
the highest that still keeps the wanted share of the true ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.frames import settle
from tablero.sources.tables import read_table

# The rules' kinds in their order, each with a pattern and the least length.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # the same as whole runs of 16 and more
KINDS = ("assign", "access", "hex", "model")
ASSIGN_WORDS = ("passw", "secret", "token", "api")

# Candidates of the network: long runs of key characters, words included.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# What the network sees: characters before, of and after the candidate.
BEFORE, VALUE, AFTER = 16, 40, 8
WIDTH = BEFORE + VALUE + AFTER

# Longer candidates are seen in several views, each so many characters further on.
STEP = 10

# Findings of either label that one task learns from in a pass, and the passes.
FINDINGS = 3000
EPOCHS = 6
MIN_RECALL = 0.98

# Raw odds are whole multiples of this, so that all of them can be counted.
GRAIN = 1 / 256

# What the network learns, in the order of ``Network.learned``.
LEARNED = ("embed", "conv", "conv_bias", "out", "out_bias")


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``start``, ``end`` and kind of what the rules find, in order.

    Matches of a kind don't overlap; those that are too short are dropped."""
    found = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def candidates(text: str, rules: list[tuple[int, int, str]] = ()) -> np.ndarray:
    """Start and end of each candidate, or of its parts that no span of ``rules``
    (in order) covers."""
    spans = []
    for match in CANDIDATE.finditer(text):
        at, end = match.span()
        for start, stop, _ in rules:
            if start < end and at < stop:
                if start > at:
                    spans.append((at, start))
                at = stop
        if at < end:
            spans.append((at, end))
    return np.array(spans, np.int64).reshape(-1, 2)


def stretches(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping stretches of at most 40 characters that cover each span to its
    end, and the number of the span that each belongs to."""
    start, end = spans[:, 0], spans[:, 1]
    count = 1 + np.maximum(end - start - VALUE + STEP - 1, 0) // STEP
    owner = np.repeat(np.arange(len(spans)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.minimum(start[owner] + nth * STEP, np.maximum(end - VALUE, start)[owner])
    return np.stack([begin, np.minimum(begin + VALUE, end[owner])], axis=1), owner


def views(text: str, spans: np.ndarray) -> np.ndarray:
    """A row of symbols for each span of at most 40 characters: those before it, its
    own, and those after it.  ASCII stands for itself, 128 for all others, 0 for none."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    padded = np.zeros(len(codes) + BEFORE + VALUE + AFTER, np.uint8)
    padded[BEFORE:BEFORE + len(codes)] = np.minimum(codes, 128)
    start, end = spans[:, :1], spans[:, 1:]
    value = padded[start + BEFORE + np.arange(VALUE)]
    value[np.arange(VALUE) >= end - start] = 0
    return np.concatenate([padded[start + np.arange(BEFORE)], value,
                           padded[end + BEFORE + np.arange(AFTER)]], axis=1)


@dataclass
class Network:
    """Character vectors, one convolution with the highest answer kept over the
    value and over its surroundings, and a linear layer; then a scale and a shift
    that calibrate the odds, and the threshold."""

    embed: np.ndarray
    conv: np.ndarray
    conv_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    SPAN = 5

    @classmethod
    def new(cls, vector: int = 8, filters: int = 24, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (129, vector)).astype(np.float32),
                   rng.normal(0, 0.2, (cls.SPAN * vector, filters)).astype(np.float32),
                   np.zeros(filters, np.float32), np.zeros(2 * filters, np.float32), 0.0)

    def forward(self, seen: np.ndarray) -> tuple:
        """Raw odds of each view, and what the training step needs."""
        n = len(seen)
        vectors = self.embed[seen]
        steps = WIDTH - self.SPAN + 1
        windows = np.concatenate([vectors[:, i:i + steps] for i in range(self.SPAN)], axis=2)
        answers = np.maximum(windows @ self.conv + self.conv_bias, 0)
        inside = slice(BEFORE, BEFORE + VALUE - self.SPAN + 1)
        around = np.r_[0:BEFORE, inside.stop:steps]
        best_in = answers[:, inside].argmax(axis=1) + BEFORE
        best_out = around[answers[:, around].argmax(axis=1)]
        best = np.concatenate([best_in, best_out], axis=1)
        rows, filters = np.arange(n)[:, None], np.tile(np.arange(self.conv.shape[1]), 2)[None]
        kept = answers[rows, best, filters]
        return kept @ self.out + self.out_bias, kept, best, windows

    def learned(self) -> np.ndarray:
        """All that the network has learned, as one row of numbers."""
        return np.concatenate([np.ravel(getattr(self, name)) for name in LEARNED])

    def with_learned(self, numbers: np.ndarray) -> Network:
        """This network with other ``learned`` numbers."""
        found, at = {}, 0
        for name in LEARNED:
            old = np.asarray(getattr(self, name))
            found[name] = numbers[at:at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size
        return replace(self, **found | {"out_bias": float(found["out_bias"])})

    def raw_odds(self, seen: np.ndarray) -> np.ndarray:
        """Odds of each view before calibration, from -30 to 30 in steps of ``GRAIN``."""
        raw = np.concatenate([self.forward(seen[i:i + 512])[0] for i in range(0, len(seen), 512)]) \
            if len(seen) else np.zeros(0)
        return np.round(np.clip(raw, -30, 30).astype(float) / GRAIN) * GRAIN

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        """Probability of a secret for raw odds."""
        return 1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30)))

    def odds(self, seen: np.ndarray) -> np.ndarray:
        """Calibrated probability that each view shows a secret."""
        return self.calibrated(self.raw_odds(seen))


def in_long_runs(seen: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Each view as it would be if its value stood late in a longer run, after
    characters of one of the ``plain`` values."""
    if not len(plain):
        return seen
    rng, found = np.random.default_rng(5), seen.copy()
    for row, other in zip(found, plain[rng.integers(len(plain), size=len(seen))]):
        value, filler = row[BEFORE:BEFORE + VALUE], other[BEFORE:BEFORE + VALUE]
        value, filler = value[value > 0], filler[filler > 0]
        lead = max(VALUE - len(value), int(rng.integers(VALUE // 2)))
        run = np.concatenate([np.resize(filler, BEFORE + lead), value, row[BEFORE + VALUE:]])
        row[:] = run[:WIDTH]
    return found


def practise(net: Network, seen: np.ndarray, late: np.ndarray, secret: np.ndarray,
             epoch: int, rate: float = 0.01) -> Network:
    """``net`` after one pass over findings: as they are, and late in longer runs."""
    net, rng = replace(net), np.random.default_rng([11, epoch])
    own, goal = np.concatenate([seen, late]), np.tile(secret.astype(np.float32), 2)
    moments = {k: [np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))]
               for k in ("embed", "conv", "conv_bias", "out")}
    order = rng.permutation(len(own))
    for step, i in enumerate(range(0, len(order), 64), 1):
        rows = order[i:i + 64]
        views = own[rows].copy()
        # Hide what stands before half of the values: their own characters must do.
        views[rng.random(len(rows)) < 0.5, :BEFORE] = 0
        raw, kept, best, windows = net.forward(views)
        slope = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - goal[rows]) / len(rows)
        back = slope[:, None] * net.out * (kept > 0)
        filters, size = net.conv.shape[1], net.embed.shape[1]
        grads = {"out": kept.T @ slope, "conv": np.zeros_like(net.conv),
                 "embed": np.zeros_like(net.embed),
                 "conv_bias": back[:, :filters].sum(0) + back[:, filters:].sum(0)}
        for half in (0, 1):
            part, at = back[:, half * filters:][:, :filters], best[:, half * filters:][:, :filters]
            picked = windows[np.arange(len(rows))[:, None], at]
            grads["conv"] += np.einsum("nf,nfd->df", part, picked)
            flow = (part[:, :, None] * net.conv.T[None]).reshape(len(rows), filters, net.SPAN, size)
            symbols = views[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(net.SPAN)]
            np.add.at(grads["embed"], symbols, flow)
        for name, grad in grads.items():  # Adam
            first, second = moments[name]
            first += 0.1 * (grad - first)
            second += 0.001 * (grad * grad - second)
            setattr(net, name, (getattr(net, name) - rate * (first / (1 - 0.9 ** step)) /
                                (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32))
        net.out_bias -= rate * float(slope.sum()) * 5
    return net


def trial(net: Network, seen: np.ndarray, late: np.ndarray, secret: np.ndarray) -> pd.DataFrame:
    """Raw odds (``raw``, ``secret``) of findings as they are, with what stands before
    them hidden, and late in longer runs."""
    bare = seen.copy()
    bare[:, :BEFORE] = 0
    return pd.DataFrame({"raw": net.raw_odds(np.concatenate([seen, bare, late])), "secret": np.tile(secret, 3)})


def calibrate(net: Network, counts: pd.DataFrame, min_recall: float) -> Network:
    """``net`` with scale, shift and threshold from the number ``n`` of each raw odds
    and label.  Either label weighs the same in the odds, however rare it is."""
    net, counts = replace(net), counts.sort_values(["raw", "secret"])
    raw, truth, n = counts["raw"].to_numpy(), counts["secret"].to_numpy(bool), counts["n"].to_numpy()
    weight = n / np.where(truth, n[truth].sum(), n[~truth].sum()) / 2
    for _ in range(300):  # gradient descent on the log loss
        miss = weight * (net.calibrated(raw) - truth)
        net.scale -= 0.1 * float((miss * raw).sum() / (1 + (weight * raw * raw).sum()) * 4)
        net.shift -= 0.1 * float(miss.sum() * 4)
    below = np.cumsum(n[truth])
    lowest = raw[truth][np.searchsorted(below, int((1 - min_recall) * below[-1]), side="right")]
    net.threshold = float(net.calibrated(lowest - GRAIN / 2))
    return net


def fit(seen: np.ndarray, secret: np.ndarray, epochs: int = EPOCHS, min_recall: float = MIN_RECALL) -> Network:
    """``train`` for findings in memory: every fifth of either label is set aside."""
    net, secret = Network.new(), secret.astype(bool)
    if min(secret.sum(), (~secret).sum()) < 2:
        return replace(net, threshold=2.0)
    held = np.zeros(len(seen), bool)
    for label in (False, True):
        held[np.flatnonzero(secret == label)[::5]] = True
    late = in_long_runs(seen, seen[~secret])
    for epoch in range(epochs):
        net = practise(net, seen[~held], late[~held], secret[~held], epoch)
    odds = trial(net, seen[held], late[held], secret[held])
    return calibrate(net, odds.value_counts().rename("n").reset_index(), min_recall)


def rule_findings(docs: DataFrame) -> DataFrame:
    """``seen`` (the symbols of a view) and ``secret`` for the candidates of all
    documents, labelled by whether a rule finds them.

    For use where no reviewed findings exist."""
    @F.pandas_udf("array<struct<seen:binary,secret:boolean>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([label_by_rules(t) for t in texts])
    return (docs.filter(F.col("text").isNotNull())
            .select(F.explode(of("text")).alias("f")).select("f.*"))


def label_by_rules(text: str) -> list[dict]:
    """Views of all candidates.  Of a long one, each view has its own label, and
    those that hold only the edge of a finding are left out."""
    rules = rule_spans(text)
    spans, owner = stretches(candidates(text))
    several = np.bincount(owner)[owner] > 1 if len(owner) else owner
    found = []
    for (a, b), many, seen in zip(spans.tolist(), several.tolist(), views(text, spans)):
        held = max((min(b, e) - max(a, s) for s, e, _ in rules), default=0)
        if held <= 0 or not many or held >= STEP:
            found.append({"seen": seen.tobytes(), "secret": held > 0})
    return found


def train(findings: DataFrame, per_label: int = FINDINGS, min_recall: float = MIN_RECALL) -> Network:
    """Fit the network on all different labelled findings (``seen``, ``secret``).

    About a fifth of them is set aside.  The others are dealt to tasks, about
    ``per_label`` of either label to each; the rarer label is repeated to match the
    other.  In each pass every task goes on from the same network, and the results are
    averaged.  Scale, shift and threshold come from all findings set aside.  With fewer
    than two of a label the network adds nothing."""
    net, findings = Network.new(), settle(findings.select("seen", "secret").dropna().distinct())
    draw = F.xxhash64("seen", F.lit("fit"))
    labels = {r["secret"]: r for r in findings.groupBy("secret").agg(
        F.count("*").alias("n"), F.min(draw).alias("first"), F.max(draw).alias("last")).collect()}
    if len(labels) < 2 or min(r["n"] for r in labels.values()) < 2:
        return replace(net, threshold=2.0)
    most = max(r["n"] for r in labels.values())
    of_label = lambda value: F.when(F.col("secret"), F.lit(value(labels[True]))).otherwise(F.lit(value(labels[False])))
    # The first of a label is always set aside and the last never, so that both sides have some.
    held = (((F.pmod(draw, F.lit(5)) == 0) | (draw == of_label(lambda r: r["first"])))
            & (draw != of_label(lambda r: r["last"])))
    copies = F.when(F.col("held"), 1).otherwise(of_label(lambda r: most // r["n"]))
    dealt = (findings.withColumn("held", held).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
             .repartition(-(-most // per_label), "seen", "copy"))
    parts = settle(dealt.mapInPandas(_with_late_views, "seen binary, late binary, secret boolean, held boolean"))
    for epoch in range(EPOCHS):
        net = _averaged_pass(parts.filter("not held"), net, epoch)
    return calibrate(net, _odds_counts(parts.filter("held"), net), min_recall)


def _with_late_views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Findings of a task in a fixed order, with each as it looks late in a longer run."""
    rows = pd.concat([pd.DataFrame(columns=["seen", "secret", "held", "copy"]), *batches])
    if len(rows):
        rows = rows.sort_values(["seen", "secret", "copy"])
        seen = _symbols(rows["seen"])
        late = in_long_runs(seen, seen[~rows["secret"].to_numpy(bool)])
        yield rows.assign(late=[v.tobytes() for v in late])[["seen", "late", "secret", "held"]]


def _symbols(views: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(views), np.uint8).reshape(-1, WIDTH)


def _averaged_pass(parts: DataFrame, net: Network, epoch: int) -> Network:
    """The mean of the networks that the tasks get when each goes on from ``net``."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if sum(map(len, batches)):
            rows = pd.concat(batches)
            numbers = practise(net, _symbols(rows["seen"]), _symbols(rows["late"]), rows["secret"].to_numpy(bool),
                               epoch).learned()
            # Sums of such multiples are exact, so the order of the tasks doesn't matter.
            yield pd.DataFrame({"place": np.arange(len(numbers)), "value": np.round(numbers * 2.0 ** 20) / 2 ** 20})
    means = parts.mapInPandas(learn, "place int, value double").groupBy("place").agg(F.avg("value").alias("value"))
    return net.with_learned(means.toPandas().sort_values("place")["value"].to_numpy())


def _odds_counts(held: DataFrame, net: Network) -> pd.DataFrame:
    """How often each raw odds occur for either label."""
    def tried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield trial(net, _symbols(rows["seen"]), _symbols(rows["late"]), rows["secret"].to_numpy(bool))
    return (held.mapInPandas(tried, "raw double, secret boolean").groupBy("raw", "secret")
            .agg(F.count("*").alias("n")).toPandas())


def find_spans(texts: pd.Series, net: Network) -> Iterator[list[tuple[int, int, str]]]:
    """All spans of each text: the rules', and those that the network adds."""
    for text in texts:
        found = rule_spans(text or "")
        spans = candidates(text or "", found)
        if len(spans):
            seen, owner = stretches(spans)
            odds = np.zeros(len(spans))
            np.maximum.at(odds, owner, net.odds(views(text, seen)))
            found += [(a, b, "model") for a, b in spans[odds >= net.threshold].tolist()]
            found.sort(key=_order)
        yield found


def scan(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``secrets``: an array of kind, start and end (characters, end
    exclusive) by start.  Null and empty texts have none; a column of that name
    is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in spans]
                             for spans in find_spans(texts, sent.value)])
    return docs.withColumn("secrets", of("text"))


def mask(docs: DataFrame, net: Network, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_masked(t, s, mark) for t, s in zip(texts, find_spans(texts, sent.value))],
                            dtype=object)
    return docs.withColumn("text", of("text"))


def _masked(text: str | None, spans: list[tuple[int, int, str]], mark: str) -> str | None:
    if not spans:
        return text
    kept, at = [], 0
    for start, end, _ in spans:
        if end <= at:
            continue
        if start >= at:
            kept += [text[at:start], mark]
        at = end
    return "".join(kept) + text[at:]


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by rule, a digest of the rules' spans,
    and all spans."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = scan(docs, train(rule_findings(docs)))
    joined = "array_join(transform(filter(secrets, s -> {}), s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    count = "size(filter(secrets, s -> s.kind = '{}'))"
    return found.select(
        "doc_id", *[F.expr(count.format(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.expr(joined.format("s.kind <> 'model'")), 256).alias("base_sha256"),
        F.expr(joined.format("true")).alias("spans"))
