"""Forecasts against made-up growth curves, and against what past runs were followed by."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reelhist import jobs
from reelhist.plans.forecast import base_runs, forecast_views

SCHEMA = "run_id string, yt_reel_id string, views long, date string"


def test_runs_to_forecast_from():
    assert base_runs([], 14) == []
    assert base_runs(["20240301-1000"], 14) == [("20240301-1000", dt.date(2024, 3, 15))]
    assert base_runs(["20240301-1000", "20240302-0100", "20240302-2300", "20240316-0000"], 14)[1] == ("20240302-2300", dt.date(2024, 3, 16))


def test_levelling_curves_are_continued_and_later_runs_change_nothing(spark):
    start, rows = dt.datetime(2024, 3, 1, 12), []
    curve = lambda days, pace: round(10_000 * (1 - math.exp(-days / pace)))
    for pace in (4, 30):
        rows += [(f"{start + dt.timedelta(d):%Y%m%d-%H%M}", f"pace {pace}", curve(d, pace), str(start)) for d in range(1, 30)]
    rows += [("20240310-1200", "still", 0, None), ("20240310-1200", "odd", 5, "soon"), ("20240310-1200", "early", 5, "2025-01-01 00:00:00"),
             ("20240310-1200", "unknown", None, str(start))]
    made = "20240315-1200"
    whole = spark.createDataFrame(rows, SCHEMA)
    got = {r.yt_reel_id: r.views_forecast for r in forecast_views(whole, made, dt.date(2024, 3, 29)).collect()}
    assert got["pace 4"] == pytest.approx(curve(28, 4), rel=0.03) and got["pace 30"] == pytest.approx(curve(28, 30), rel=0.1)
    assert got["still"] == 0 and got["odd"] >= 5 and got["early"] >= 5 and "unknown" not in got
    earlier = forecast_views(whole.where(F.col("run_id") <= made), made, dt.date(2024, 3, 29)).collect()
    assert {r.yt_reel_id: r.views_forecast for r in earlier} == pytest.approx(got)


def test_past_forecasts_halve_the_error_of_repeating_views(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    snapshot = jobs._snapshot(jobs._inputs(spark, data_dir).with_own_ids())
    latest = snapshot.agg(F.max("run_id")).first()[0]
    made = jobs.forecast_views(spark, data_dir).where(F.col("made_at") < latest)
    past = made.select(F.max("made_at")).first()[0]
    known = snapshot.where((F.col("run_id") <= past) & F.col("views").isNotNull()).groupBy("yt_reel_id").agg(
        F.max(F.struct("run_id", "views"))["views"].alias("known"))
    truth = snapshot.where(F.col("run_id") == latest).groupBy("yt_reel_id").agg(F.max("views").alias("views"))
    error = lambda c: F.avg(F.abs(F.log1p(c) - F.log1p("views")))
    row = made.join(known, "yt_reel_id").join(truth, "yt_reel_id").agg(error("views_forecast").alias("ours"), error("known").alias("repeated")).first()
    assert row.ours <= row.repeated / 2, row
