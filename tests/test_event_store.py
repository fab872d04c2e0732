import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablero.plans.event_store import (EVENT_COLUMNS, EventStore, ReachStore, campaign_event_store_job,
                                       campaign_rolling_reach_job)
from tablero.sources.versioned_store import VersionedStore
from tests.conftest import data_dir


def merged(rows):
    """The rule for copies, column by column."""
    copies = defaultdict(list)
    for r in rows:
        copies[r.event_id].append(r)
    out = set()
    for event_id, found in copies.items():
        values = []
        for c in EVENT_COLUMNS[1:-1]:
            known = [r for r in found if r[c] is not None]
            latest = max((r.ingested_at for r in known), default=None)
            values.append(min((r[c] for r in known if r.ingested_at == latest), default=None))
        out.add((event_id, *values, max(r.ingested_at for r in found)))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_copies_merge_whatever_their_order_and_runs(spark, tmp_path, scale):
    events = spark.read.parquet(f"{data_dir(scale)}/campaign_events.parquet").select(*EVENT_COLUMNS)
    events = events.filter("event_id % 4 = 0") if scale == "odd" else events
    want = merged(events.collect())
    assert set(map(tuple, campaign_event_store_job(spark, data_dir(scale)).collect())) >= want
    store = EventStore(spark, str(tmp_path / "store"))
    split = events.withColumn("run", F.abs(F.hash("ingested_at", "event_type")) % 3)
    for run in (2, 0, 1, 0):
        store.load(split.filter(F.col("run") == run).orderBy(F.rand(run)))
    found = store.events().collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_a_late_copy_moves_its_event_and_touches_two_days_only(spark, tmp_path):
    # Events made up for this test.
    def event(i, day, came, **other):
        row = {"campaign_id": 1, "user_id": 5, "event_type": "open", "event_ts": None, "platform": "ios"} | other
        return (i, *[row.get(c, dt.date(2026, 3, day)) for c in EVENT_COLUMNS[1:-1]], dt.datetime(2026, 4, came))
    schema = spark.read.parquet(f"{data_dir()}/campaign_events.parquet").select(*EVENT_COLUMNS).schema
    store = EventStore(spark, str(tmp_path / "store"))
    assert store.load(spark.createDataFrame([], schema)) == [] and store.events().count() == 0
    store.load(spark.createDataFrame([event(i, i, 1) for i in range(1, 9)], schema))
    before = store.store.parts()
    days = store.load(spark.createDataFrame([event(3, 6, 2, user_id=None)], schema))
    after = store.store.parts()
    assert days == ["2026-03-03", "2026-03-06"] == sorted(d for d in after if after[d] != before.get(d))
    moved = store.events(dt.date(2026, 3, 6), dt.date(2026, 3, 6)).orderBy("event_id").collect()
    assert [(r.event_id, r.user_id) for r in moved] == [(3, 5), (6, 5)]
    assert store.events(last=dt.date(2026, 3, 3)).count() == 2


def test_a_stopped_run_leaves_the_parts_as_they_were(spark, tmp_path, monkeypatch):
    store = VersionedStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    store.replace(rows, "k", ["a", "b"])
    from tablero.sources import versioned_store

    def stopped(*_):
        raise KeyboardInterrupt
    monkeypatch.setattr(versioned_store, "make_dir", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.replace(rows.filter("k = 'a'").withColumn("n", F.lit(9)), "k", ["a"])
    monkeypatch.undo()
    assert sorted(r.n for r in store.read("k string, n int").collect()) == [1, 2]
    store.replace(rows.limit(0), "k", ["a"])
    assert [r.n for r in store.read("k string, n int").collect()] == [2]


def test_reach_of_any_range_equals_a_full_count(spark, tmp_path):
    root = data_dir()
    campaigns = spark.read.parquet(f"{root}/campaigns.parquet")
    events = spark.read.parquet(f"{root}/campaign_events.parquet")
    store = ReachStore(spark, str(tmp_path / "reach"))
    for part in (0, 1, 1):
        store.load(campaigns, events.filter(F.col("event_id") % 2 == part))
    known = {r.campaign_id: (r.pais, r.canal) for r in campaigns.collect()}
    rows = [(known[r.campaign_id], r.ds_dt, r.user_id, r.event_type)
            for r in events.select("campaign_id", "ds_dt", "user_id", "event_type").collect() if r.campaign_id in known]

    def users(group, first, last, types):
        return len({u for g, d, u, t in rows if g == group and first <= d <= last and u is not None and t in types})
    day = dt.timedelta(days=1)
    rng = random.Random(1)
    for _ in range(2):
        first = dt.date(2025, 1, 1) + rng.randrange(500) * day
        last = first + rng.randrange(60) * day
        for r in store.reach(first, last).collect():
            assert r.alcance == users((r.pais, r.canal), first, last, ("shown", "delivered"))
            assert r.abiertos == users((r.pais, r.canal), first, last, ("open",))
    rolling = store.rolling().collect()
    assert len(rolling) == campaign_rolling_reach_job(spark, root).count()
    first_day, last_day = min(r[1] for r in rows), max(r[1] for r in rows)
    assert min(r.fecha for r in rolling) >= first_day and max(r.fecha for r in rolling) == last_day
    for r in rng.sample(rolling, 60):
        group = (r.pais, r.canal)
        counts = [users(group, r.fecha - (n - 1) * day, r.fecha, ("shown", "delivered")) for n in (1, 7, 28)]
        assert [r.alcance_1d, r.alcance_7d, r.alcance_28d] == counts
        assert r.abiertos_28d == users(group, r.fecha - 27 * day, r.fecha, ("open",))
