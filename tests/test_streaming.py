import os
import shutil

import pytest
from pyspark.sql import functions as F

from tablero.plans import business, campaigns, cx
from tablero.streaming import jobs


def _split_table(spark, root, name, folder, parts=4, key="ds"):
    """Write a table as ``parts`` files (arrival units) and return their paths."""
    staged = os.path.join(folder, "staged")
    df = spark.read.parquet(f"{root}/{name}.parquet")
    df.repartition(parts).write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _land(files, root, name, upto):
    target = os.path.join(root, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files[:upto]:
        shutil.copy(f, target)


def _copy_tables(root, land, *names):
    """Copy whole tables into a new folder of its own, whatever the mode of ``root``."""
    os.makedirs(land)
    for name in names:
        shutil.copyfile(f"{root}/{name}.parquet", f"{land}/{name}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name,table,batch", [
    ("nps", "nps_responses", lambda s, r: cx.nps_monthly_series_job(s, r)),
    ("daily", "payments", None),
])
def test_aggregation_streams_resume_without_double_counting(spark, root, tmp_path, name, table, batch):
    land = str(tmp_path / "land")
    files = _split_table(spark, root, table, str(tmp_path))
    base = str(tmp_path / "stream")
    job = jobs.nps_stream_job if name == "nps" else jobs.daily_transactions_stream_job
    _land(files, land, table, 2)
    partial = job(spark, land, base).count()
    _land(files, land, table, len(files))
    full = job(spark, land, base)
    again = job(spark, land, base)
    if name == "nps":
        want = cx.nps_monthly_series_job(spark, root)
    else:
        want = business.daily_transactions(spark.read.parquet(f"{root}/payments.parquet"), "2026-03")
        full = full.filter(F.col("fecha").between("2026-03-01", "2026-03-31"))
        again = again.filter(F.col("fecha").between("2026-03-01", "2026-03-31"))
    assert partial > 0
    assert _rows(full) == _rows(want) == _rows(again)


def test_trend_stream_matches_batch(spark, root, tmp_path):
    land = str(tmp_path / "land")
    _copy_tables(root, land, "campaigns")
    files = _split_table(spark, root, "campaign_events", str(tmp_path), parts=5)
    base = str(tmp_path / "stream")
    _land(files, land, "campaign_events", 3)
    jobs.campaign_trend_stream_job(spark, land, base).count()
    _land(files, land, "campaign_events", 5)
    got = jobs.campaign_trend_stream_job(spark, land, base)
    camps, events, _ = campaigns._tables(spark, root)
    labelled = campaigns.labelled_events(events, camps, campaigns.FUNNEL_TYPES) \
        .withColumn("mes", F.date_format("ds_dt", "yyyy-MM"))
    want = campaigns.rates(campaigns.active_groups(
        campaigns.stage_counts(labelled, ["mes", "pais", "canal"]), campaigns.STAGE_COLS),
        with_conversion=False).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_conversion_stream_matches_monthly_funnel(spark, root, tmp_path):
    land = str(tmp_path / "land")
    _copy_tables(root, land, "campaigns")
    ev = _split_table(spark, root, "campaign_events", str(tmp_path / "e"), parts=3)
    tr = _split_table(spark, root, "page_tracks", str(tmp_path / "t"), parts=3)
    base = str(tmp_path / "stream")
    # Opens land before most visits, and the rest of the opens come last.
    _land(ev, land, "campaign_events", 1)
    _land(tr, land, "page_tracks", 1)
    jobs.campaign_conversion_stream_job(spark, land, base).count()
    _land(tr, land, "page_tracks", 3)
    jobs.campaign_conversion_stream_job(spark, land, base).count()
    _land(ev, land, "campaign_events", 3)
    got = jobs.campaign_conversion_stream_job(spark, land, base)
    again = jobs.campaign_conversion_stream_job(spark, land, base)
    want = campaigns.campaign_funnel_monthly_job(spark, root)
    assert _rows(got) == _rows(want.select(*got.columns)) == _rows(again)
