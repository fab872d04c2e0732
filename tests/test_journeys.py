from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tablero.plans import journeys
from tests.conftest import data_dir

TYPES = [("create", "processed"), ("shown", "delivered"), ("open",)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ordered_funnel_equals_a_plain_loop(spark, scale):
    root = data_dir(scale)
    flows = {r.campaign_id: (r.nombre, r.pais, r.canal) for r in spark.read.parquet(f"{root}/campaigns.parquet").collect()}
    rows = spark.read.parquet(f"{root}/campaign_events.parquet").filter(
        "ds_dt between '2026-03-01' and '2026-03-31' and user_id is not null and event_ts is not null").collect()
    by_user = defaultdict(list)
    for r in rows:
        if r.campaign_id in flows:
            by_user[r.campaign_id, r.user_id].append(r)
    users, waits = defaultdict(lambda: [set(), set(), set()]), defaultdict(lambda: [[], []])
    for (campaign, user), found in by_user.items():
        since = None
        for i, types in enumerate(TYPES):
            times = [r.event_ts for r in found if r.event_type in types and (since is None or r.event_ts >= since)]
            if not times:
                break
            users[flows[campaign]][i].add(user)
            if i:
                waits[flows[campaign]][i - 1].append((min(times) - since).total_seconds())
            since = min(times)
    got = {(r.campana, r.pais, r.canal): r for r in journeys.campaign_ordered_funnel_job(spark, root).collect()}
    assert set(got) == set(users) and len(got) > 5
    for flow, r in got.items():
        assert [r.enviados, r.entregados, r.abiertos] == [len(u) for u in users[flow]]
        for value, seconds in zip((r.seg_entrega, r.seg_apertura), waits[flow]):
            assert value == (pytest.approx(median(seconds), abs=1e-6) if seconds else None)


def test_ordered_funnel_of_a_listed_campaign(spark, root):
    found = journeys.campaign_ordered_funnel_job(spark, root, campaigns=[(-1, "none", "BR", "PUSH")])
    assert found.collect() == []


def test_removal_effects_of_a_hand_solved_case():
    # Half of all journeys are a, then a visit; the others b, then lost, or b, then a, then a visit.
    steps = [("start", None, "touch", "a", 2), ("start", None, "touch", "b", 2), ("touch", "b", "loss", None, 1),
             ("touch", "b", "touch", "a", 1), ("touch", "a", "conversion", None, 3)]
    effects, chance = journeys.removal_effects(steps)
    assert chance == pytest.approx(0.75)
    assert effects == {"a": pytest.approx(1.0), "b": pytest.approx(1 - 0.5 / 0.75)}


def test_credits_add_up_to_all_conversions(spark, root):
    credit = journeys.campaign_conversion_credit_job(spark, root).collect()
    opens = spark.read.parquet(f"{root}/campaign_events.parquet")
    assert credit and all(r.recorridos > 0 and 0 <= r.efecto <= 1 for r in credit)
    total = sum(r.credito for r in credit)
    assert total > 0 and total == pytest.approx(round(total))
    doubled = journeys.campaign_conversion_credit(
        spark.read.parquet(f"{root}/campaigns.parquet"), opens.union(opens),
        spark.read.parquet(f"{root}/page_tracks.parquet"), "2026-03").collect()
    assert {r.campana: (r.recorridos, round(r.credito, 6)) for r in doubled} == {
        r.campana: (r.recorridos, round(r.credito, 6)) for r in credit}
    assert journeys.campaign_conversion_credit_job(spark, root, "2031-01").collect() == []


def test_a_journey_ends_with_the_first_later_visit(spark):
    touches = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, 9, "a"), (2, 3, "a")], "user_id int, at int, place string")
    visits = spark.createDataFrame([(1, 2), (1, 7), (1, 9), (2, 1)], "user_id int, at int")
    steps = journeys.journey_steps(touches, visits).orderBy("user_id", F.desc("kind"), "place").collect()
    assert [tuple(r) for r in steps] == [
        (1, "touch", "a", "touch", "b"), (1, "touch", "b", "conversion", None), (1, "start", None, "touch", "a"),
        (2, "touch", "a", "loss", None), (2, "start", None, "touch", "a")]
