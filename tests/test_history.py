"""Replay and membership history equal a run-by-run simulation of the loader."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhist import jobs, schemas
from reelhist.operators import history as hist
from reelhist.operators import membership as mem
from reelhist.operators import snapshot as snap
from reelhist.sources.tables import read_input

from helpers import norm
from simulate import replay_memberships, replay_metrics


def _inputs(spark, data_dir):
    return (read_input(spark, data_dir, "manifest_lines"), read_input(spark, data_dir, "export_files"),
            read_input(spark, data_dir, "export_rows"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_equals_run_by_run_loader(spark, data_root, scale):
    m, f, r = _inputs(spark, str(data_root / scale))
    snapshot_rows = [x.asDict() for x in snap.export_snapshot(m, f, r).collect()]
    run_dates = {x["run_id"]: x["run_date"] for x in snap.run_dates(m, f).collect()}
    want = replay_metrics(snapshot_rows, run_dates)
    got = {(x["yt_reel_id"], x["data_date"]): x.asDict() for x in hist.replay(m, f, r).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        for c, val in v.items():
            assert norm(got[k][c]) == norm(val), (k, c, got[k][c], val)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_laws(spark, data_root, scale):
    stats = jobs.replay_runs(spark, str(data_root / scale))
    assert stats.groupBy("yt_reel_id", "data_date").count().where("count > 1").count() == 0
    first = stats.withColumn("rn", F.row_number().over(
        Window.partitionBy("yt_reel_id").orderBy("data_date")))
    bad = first.where((F.col("rn") == 1) & ~F.col("views_delta").eqNullSafe(F.col("views")))
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_memberships_equal_run_by_run_loader(spark, data_root, scale):
    m, f, r = _inputs(spark, str(data_root / scale))
    s = snap.export_snapshot(m, f, r)
    chan = mem.channel_runs(s, m, f, r)
    dates = {(x["run_id"], x["yt_channel_id"]): x["file_date"] for x in chan.collect()}
    want = replay_memberships([x.asDict() for x in s.collect()], dates)
    got = {(x["yt_reel_id"], x["yt_channel_id"]): [x["yt_reel_date_add"], x["yt_reel_date_removed"]]
           for x in mem.history(s, chan).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_run_on_earlier_state_equals_replay(spark, data_root, scale):
    data_dir = str(data_root / scale)
    appended = jobs.load_latest_run(spark, data_dir)
    m, f, r = _inputs(spark, data_dir)
    latest = m.select(F.max("run_id")).first()[0]
    full = hist.replay(m, f, r)
    before = hist.replay(m, f, r, before_run=latest)
    want = full.join(before.select("yt_reel_id", "data_date"), ["yt_reel_id", "data_date"], "left_anti")
    cols = schemas.METRIC_COLUMNS
    assert sorted(map(tuple, appended.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_membership_run_on_earlier_state_equals_history(spark, data_root, scale):
    data_dir = str(data_root / scale)
    got = jobs.load_run_memberships(spark, data_dir)
    want = jobs.backfill_memberships(spark, data_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
