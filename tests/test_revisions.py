from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablero.period import Period
from tablero.plans.campaigns import STAGES
from tablero.sources.versioned_store import VersionedStore
from tablero.streaming.revisions import MonthRevisions, campaign_month_revisions_job
from tests.conftest import data_dir


def plain(root, spark):
    flows = {r.campaign_id: (r.pais, r.canal) for r in spark.read.parquet(f"{root}/campaigns.parquet").collect()}
    users = defaultdict(set)
    for r in spark.read.parquet(f"{root}/campaign_events.parquet").collect():
        for stage, types in STAGES.items():
            if r.campaign_id in flows and r.user_id is not None and r.event_type in types:
                mes = r.ds_dt.strftime("%Y-%m")
                users[(mes, *flows[r.campaign_id]), stage].add(r.user_id)
                if r.ingested_at.date() < Period.parse(mes).shift(1).start:
                    users[(mes, *flows[r.campaign_id]), f"{stage}_cierre"].add(r.user_id)
    columns = [f"{s}_cierre" for s in STAGES] + list(STAGES)
    rows = {group: [len(users[group, c]) for c in columns] for group, _ in list(users)}
    return {(*group, *n, n[:3] != n[3:]) for group, n in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_figures_equal_a_plain_count(spark, tmp_path, scale):
    found = campaign_month_revisions_job(spark, data_dir(scale), str(tmp_path / "base")).collect()
    assert {tuple(r) for r in found} == plain(data_dir(scale), spark)


def test_batches_in_any_order_and_a_stop_change_nothing(spark, root, tmp_path, monkeypatch):
    events = spark.read.parquet(f"{root}/campaign_events.parquet")
    revisions = MonthRevisions(spark, str(tmp_path / "store"), spark.read.parquet(f"{root}/campaigns.parquet"))
    late = F.col("ingested_at") > "2026-04-02"
    revisions.add(events.filter(~late))
    before = set(map(tuple, revisions.figures().filter("mes = '2026-03'").collect()))
    assert before and "2026-04" not in revisions.published.parts()
    with monkeypatch.context() as stopped:
        def stop(*_, **__):
            raise KeyboardInterrupt
        stopped.setattr(VersionedStore, "replace", stop)
        with pytest.raises(KeyboardInterrupt):
            revisions.add(events.filter(late))
    assert set(map(tuple, revisions.figures().filter("mes = '2026-03'").collect())) == before
    for _ in range(2):  # the batch runs again, and once more
        revisions.add(events.filter(late))
    assert set(map(tuple, revisions.figures().collect())) == plain(root, spark)
