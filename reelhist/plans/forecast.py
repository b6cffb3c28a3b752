"""Forecasts of total views from the pace at which each video's growth slows down."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhist.functions.text import PUBLISH_FORMAT, PUBLISH_SHAPE

# Days in which a video gains about two thirds of the views it has yet to get: the paces that are tried.
PACES = [round(2 * 1.3 ** i, 2) for i in range(14)]
# The pace of a video that shows none of its own yet, and how firmly it holds against a few sightings.
USUAL_PACE, PRIOR = 12.0, 0.01
RUN_FORMAT = "yyyyMMdd-HHmm"


def run_day(run_id: str) -> dt.date:
    return dt.datetime.strptime(run_id[:8], "%Y%m%d").date()


def base_runs(run_ids: list[str], days: int) -> list[tuple[str, dt.date]]:
    """When to forecast, and for which day: ``days`` after the latest run, and from the last run that lies ``days`` before it."""
    if not run_ids:
        return []
    latest = max(run_ids)
    day = run_day(latest)
    earlier = [r for r in run_ids if run_day(r) <= day - dt.timedelta(days)]
    return [(latest, day + dt.timedelta(days)), *([(max(earlier), day)] if earlier else [])]


def _reached(age: Column, pace: Column) -> Column:
    """The part of its final views that a video has at an age in days."""
    return 1 - F.exp(-F.greatest(age, F.lit(0.05)) / pace)


def _misfit(sightings: Column, pace: Column) -> Column:
    """How far the sightings stray from one curve of this pace, whatever its height."""
    offset = lambda s: F.log1p(s["views"]) - F.log(_reached(s["age"], pace))
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("squares"))
    add = lambda acc, x: F.struct((acc["total"] + x).alias("total"), (acc["squares"] + x * x).alias("squares"))
    spread = F.aggregate(F.transform(sightings, offset), start, add, lambda a: a["squares"] - a["total"] * a["total"] / F.size(sightings))
    return spread + PRIOR * F.pow(F.log(pace) - math.log(USUAL_PACE), 2)


def forecast_views(snapshot: DataFrame, made_at: str, target: dt.date) -> DataFrame:
    """Each video's total views on ``target``, from the runs up to ``made_at`` alone.

    Views grow fast after publishing and then level off.  Of several paces, each video gets the one that fits its
    sightings best, and its last known views grow along that curve.  Without a publish date its first
    sighting counts as its second day.  A video has few sightings a run, so its array stays small.
    """
    moment = lambda c, form: F.unix_timestamp(F.try_to_timestamp(c, F.lit(form))) / 86400
    seen = snapshot.where((F.col("run_id") <= made_at) & F.col("views").isNotNull()).select(
        "yt_reel_id", "run_id", "views", moment(F.col("run_id"), RUN_FORMAT).alias("at"),
        F.when(F.col("date").rlike(PUBLISH_SHAPE), moment(F.col("date"), PUBLISH_FORMAT)).alias("published"))
    videos = seen.groupBy("yt_reel_id").agg(
        F.max(F.struct("run_id", "views", "at")).alias("last"), F.collect_list(F.struct("views", "at")).alias("seen"),
        F.coalesce(F.min("published"), F.min("at") - 1).alias("published"))
    aged = videos.select("yt_reel_id", "last", (F.col("last.at") - F.col("published")).alias("age"), F.transform(
        "seen", lambda s: F.struct(s["views"].alias("views"), (s["at"] - F.col("published")).alias("age"))).alias("seen"))
    paces = F.array(*map(F.lit, PACES))
    best = F.array_min(F.transform(paces, lambda p: F.struct(_misfit(F.col("seen"), p).alias("misfit"), p.alias("pace"))))["pace"]
    ahead = F.datediff(F.lit(target), F.to_date(F.substring("last.run_id", 1, 8), "yyyyMMdd"))
    fitted = aged.select("yt_reel_id", "last", "age", ahead.alias("ahead"), best.alias("pace"))
    growth = _reached(F.greatest("age", F.lit(0.05)) + F.col("ahead"), F.col("pace")) / _reached(F.col("age"), F.col("pace"))
    return fitted.select(F.lit(made_at).alias("made_at"), "yt_reel_id", F.lit(target).alias("target_date"),
                         (F.col("last.views") * growth).alias("views_forecast"))
