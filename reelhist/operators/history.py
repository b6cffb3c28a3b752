"""Metric history over many runs.

``replay`` gives the metric table that loading every run in order from an
empty table produces.  The loader's rules couple all videos through two
table-wide dates per run: the baseline is the table's latest date before the
run, and a video is carried forward when its own latest date is before the
table's latest date after the run's new rows.  Those dates form a small
per-run table (one row per run).  Given it, every video evolves on its own,
so the history is one shuffle by video followed by a fold over the video's
sightings and runs in their order.  A group holds one video's observations, at most
a few per run, so no group grows with the data or with a hot channel.

``history_by_run_date`` is the loader's date-override mode, where each run is
dated by one run date; it needs no state walk and is plain window functions
over a video x run-date grid.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhist import schemas, session
from reelhist.functions.text import days_between
from reelhist.operators import snapshot as snap

NEW, EXISTING, CARRIED = "new", "existing", "carried"


@dataclass(frozen=True)
class RunDates:
    """Table-wide dates of one run, in run order.

    ``baseline``: latest date of the table before the run (None when empty).
    ``after_new``: latest date once the run's new rows are in.
    ``run_date``: date of carried-forward rows (None: nothing is carried).
    """

    run_id: str
    baseline: _dt.date | None
    after_new: _dt.date | None
    run_date: _dt.date | None


def sightings(observations: DataFrame, run_ids: list[str]) -> DataFrame:
    """One row per video with its observations as one array, ``seen``; ``run`` is the run's place in ``run_ids``."""
    index = observations.sparkSession.createDataFrame([(r, i) for i, r in enumerate(run_ids)], "run_id string, run int")
    seen = F.struct("run", F.col("data_date").alias("day"), "views", "likes", "comments", "er")
    return observations.join(F.broadcast(index), "run_id").groupBy("yt_reel_id").agg(F.collect_list(seen).alias("seen"))


def latest_sightings(videos: DataFrame) -> dict[int, _dt.date]:
    """Each run's greatest observation date, by the run's number."""
    days = videos.select(F.explode(F.transform("seen", lambda s: F.struct(s["run"].alias("run"), s["day"].alias("day")))).alias("s"))
    return {r["run"]: r["day"] for r in days.groupBy("s.run").agg(F.max("s.day").alias("day")).collect()}


def chain_dates(rows, carry_skipped: frozenset[str] = frozenset()) -> list[RunDates]:
    """Chain the table-wide dates through the runs, in run order.

    ``rows`` are (run_id, max_obs, run_date) for each run.  The table's
    latest date grows with each run's observations, and with its run date
    when carried rows are written.  Carried rows are written whenever some
    video is stale, which is assumed except for runs in ``carry_skipped``.
    """
    out = []
    latest = None
    seen = False
    for run_id, max_obs, run_date in sorted(rows, key=lambda r: r[0]):
        baseline = latest
        cands = [d for d in (latest, max_obs) if d is not None]
        after_new = max(cands) if cands else None
        seen = seen or max_obs is not None
        carry_date = run_date if seen else None
        out.append(RunDates(run_id, baseline, after_new, carry_date))
        latest = after_new
        if carry_date is not None and run_id not in carry_skipped:
            latest = carry_date if latest is None else max(latest, carry_date)
    return out


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _metric_row(day: Column, source: Column, likes_delta, views_delta, delta_days, removed, run: Column, kind: str) -> Column:
    whole = lambda c: (c if isinstance(c, Column) else F.lit(c)).cast("long")
    return F.struct(day.alias("data_date"), *(source[c].alias(c) for c in ("views", "likes", "comments", "er")),
                    whole(likes_delta).alias("likes_delta"), whole(views_delta).alias("views_delta"),
                    whole(delta_days).alias("delta_days"), whole(removed).alias("removed"), run.alias("run_idx"), F.lit(kind).alias("kind"))


def _step(state: Column, event: Column) -> Column:
    """The state after an event: a sighting of the video, or the end of a run.

    ``rows`` are the video's metric rows so far and ``dates`` their dates, ``last`` is the row at its latest date
    and ``base`` the one at the running run's baseline date.
    """
    base, last = state["base"], state["last"]
    sighting = F.when(base.isNull(), _metric_row(event["day"], event, event["likes"], event["views"], 0, 0, event["run"], NEW)).otherwise(
        _metric_row(event["day"], event, event["likes"] - base["likes"], event["views"] - base["views"],
                    F.datediff(event["day"], base["data_date"]), base["removed"], event["run"], EXISTING))
    carried = _metric_row(event["day"], last, 0, 0, F.datediff(event["day"], last["data_date"]), 1, event["run"], CARRIED)
    stored = F.array_contains(state["dates"], event["day"])
    row = F.when(~event["ends"], F.when(~stored, sighting)).otherwise(
        F.when(event["day"].isNotNull() & (last["data_date"] < event["after_new"]) & ~stored, carried))

    def added(r: Column) -> Column:
        later = last.isNull() | (r["data_date"] > last["data_date"])
        return F.when(r.isNull(), state).otherwise(F.struct(
            F.concat(state["rows"], F.array(r)).alias("rows"), F.concat(state["dates"], F.array(r["data_date"])).alias("dates"),
            F.when(later, r).otherwise(last).alias("last"), base.alias("base")))

    def next_run(s: Column) -> Column:
        day = event["next_baseline"]
        found = (F.when(s["last"]["data_date"] == day, s["last"])
                 .when(s["last"]["data_date"] > day, F.get(F.filter(s["rows"], lambda r: r["data_date"] == day), F.lit(0))))
        return F.struct(s["rows"].alias("rows"), s["dates"].alias("dates"), s["last"].alias("last"), found.alias("base"))

    after = _let(row, added)
    return F.when(event["ends"], _let(after, next_run)).otherwise(after)


ROW = ("struct<data_date: date, views: bigint, likes: bigint, comments: bigint, er: double, likes_delta: bigint, "
       "views_delta: bigint, delta_days: bigint, removed: bigint, run_idx: int, kind: string>")
EVENT = ("struct<run: int, ends: boolean, day: date, views: bigint, likes: bigint, comments: bigint, er: double, "
         "after_new: date, next_baseline: date>")


def replay_walk(videos: DataFrame, runs: list[RunDates]) -> DataFrame:
    """Metric rows of every run, with the run index and kind of each row, from the videos' ``sightings``.

    A video's sightings and the ends of all runs since its first one form one sorted list of events,
    which a fold turns into its rows.
    """
    spark = videos.sparkSession
    following = [r.baseline for r in runs[1:]] + [None]
    ends = spark.createDataFrame([(i, True, r.run_date, None, None, None, None, r.after_new, n)
                                  for i, (r, n) in enumerate(zip(runs, following))], EVENT.removeprefix("struct<").removesuffix(">"))
    all_ends = ends.select(F.collect_list(F.struct(*ends.columns).cast(EVENT))).scalar()
    sighting = lambda s: F.struct(s["run"], F.lit(False), *(s[c] for c in ("day", "views", "likes", "comments", "er")),
                                  F.lit(None), F.lit(None)).cast(EVENT)
    videos = videos.select("yt_reel_id", F.transform("seen", sighting).alias("seen"),
                           F.array_min("seen")["run"].alias("first"), all_ends.alias("ends"))
    events = F.array_sort(F.concat("seen", F.filter("ends", lambda e: e["run"] >= F.col("first"))))
    empty = F.lit(None).cast(f"struct<rows: array<{ROW}>, dates: array<date>, last: {ROW}, base: {ROW}>")
    start = F.struct(F.array().cast(f"array<{ROW}>").alias("rows"), F.array().cast("array<date>").alias("dates"),
                     empty["last"].alias("last"), empty["base"].alias("base"))
    rows = F.aggregate(events, start, _step, lambda s: s["rows"])
    return videos.select("yt_reel_id", F.explode(rows).alias("row")).select("yt_reel_id", "row.*")


def replay(manifest: DataFrame, files: DataFrame, rows: DataFrame,
           before_run: str | None = None, *, with_kind: bool = False,
           materialize: bool = True) -> DataFrame:
    """The metric table after loading every run (before ``before_run``) from empty.

    The per-run table is collected to the driver: it has one row per
    collector run, however large the exports grow.  If a run's carried rows
    are assumed but no video turns out stale, the chain is corrected and the
    walk recomputed; this only arises in runs whose last file is dated after
    all of the run's observations.  The observations feed both the per-run
    table and the walk, so they are written once under the checkpoint folder
    (``materialize``), one row per video, instead of being recomputed from the
    raw exports or dealt out by video again.
    """
    if before_run is not None:
        manifest = manifest.where(F.col("run_id") < F.lit(before_run))
    snapshot_df = snap.slim_snapshot(manifest, files, rows)
    dates = {r["run_id"]: r["run_date"] for r in snap.run_dates(manifest, files).collect()}
    videos = sightings(snap.video_observations(snapshot_df), sorted(dates))
    if materialize:
        path = session.scratch_path(videos.sparkSession, "sightings")
        videos.write.parquet(path)
        videos = videos.sparkSession.read.schema(videos.schema).parquet(path)
    latest = latest_sightings(videos)
    table = [(run_id, latest.get(i), dates[run_id]) for i, run_id in enumerate(sorted(dates))]
    skipped: frozenset[str] = frozenset()
    while True:
        runs = chain_dates(table, skipped)
        walked = replay_walk(videos, runs)
        doubtful = [i for i, r in enumerate(runs)
                    if r.run_date is not None and r.run_id not in skipped
                    and (r.after_new is None or r.run_date > r.after_new)]
        if not doubtful:
            break
        carried = {row["run_idx"] for row in walked.where(
            (F.col("kind") == CARRIED) & F.col("run_idx").isin(doubtful))
            .select("run_idx").distinct().collect()}
        wrong = [i for i in doubtful if i not in carried]
        if not wrong:
            break
        skipped = skipped | {runs[wrong[0]].run_id}
    cols = schemas.METRIC_COLUMNS + (["run_idx", "kind"] if with_kind else [])
    return walked.select(*cols)


# Date-override mode -----------------------------------------------------------

def history_by_run_date(manifest: DataFrame, files: DataFrame, rows: DataFrame,
                        revive: bool = False) -> DataFrame:
    """Metric history with every run dated by its single run date.

    Observation per (video, run date): the snapshot row of the greatest run,
    then lowest line, then lowest sheet row.  Each video gets one row per
    distinct run date from its first observation on; absent dates repeat the
    previous values with zero deltas and are flagged removed (for good, unless
    ``revive``).
    """
    snapshot_df = snap.slim_snapshot(manifest, files, rows)
    dates = snap.run_dates(manifest, files).where(F.col("run_date").isNotNull()).select(
        "run_id", "run_date")
    obs = snapshot_df.join(dates, "run_id")
    obs = obs.groupBy("yt_reel_id", "run_date").agg(
        F.max_by(F.struct("views", "likes", "comments", "er"),
                 F.struct(F.col("run_id"), -F.col("line_no"), -F.col("sheet_row"))).alias("m"))
    all_dates = dates.select(F.sort_array(F.collect_set("run_date"))).scalar()
    videos = obs.groupBy("yt_reel_id").agg(
        F.min("run_date").alias("first_date"), F.map_from_entries(F.collect_list(F.struct("run_date", "m"))).alias("seen"))
    g = videos.withColumn("_dates", all_dates).select(
        "yt_reel_id", "seen", F.explode(F.filter("_dates", lambda d: d >= F.col("first_date"))).alias("data_date"))
    g = g.select("yt_reel_id", "data_date", F.try_element_at("seen", F.col("data_date")).alias("m"))
    w = Window.partitionBy("yt_reel_id").orderBy("data_date")
    present = F.col("m").isNotNull()
    filled = F.last("m", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    g = g.select("yt_reel_id", "data_date", present.alias("present"), filled.alias("f"))
    prev_f = F.lag("f").over(w)
    prev_d = F.lag("data_date").over(w)
    absent_so_far = F.max(F.when(~F.col("present"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    first_row = prev_d.isNull()
    out = g.select(
        "yt_reel_id", "data_date",
        F.col("f.views").alias("views"), F.col("f.likes").alias("likes"),
        F.col("f.comments").alias("comments"), F.col("f.er").alias("er"),
        F.when(first_row, F.col("f.likes")).when(~F.col("present"), F.lit(0))
        .otherwise(F.col("f.likes") - prev_f["likes"]).alias("likes_delta"),
        F.when(first_row, F.col("f.views")).when(~F.col("present"), F.lit(0))
        .otherwise(F.col("f.views") - prev_f["views"]).alias("views_delta"),
        F.when(first_row, F.lit(0)).otherwise(days_between("data_date", prev_d)).alias("delta_days"),
        (F.when(~F.col("present"), 1).otherwise(0) if revive else absent_so_far).alias("removed"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.METRICS.fields])
