"""Incremental metric operators: one run against the stored metric table.

The stored table has one row per (video, date).  A run compares its videos
with the baseline, the rows at the table-wide latest date, and appends a row
per observed video.  It then carries forward every video whose own latest row is
older than the table's latest date.

Both steps only need each video's latest row, so they take either the whole
history or a table of latest rows (``latest_rows``), which grows with the
videos and not with the runs.  With the latter, ``stored`` gives the keys to
skip: the history at the dates that the run writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhist import schemas
from reelhist.functions.text import days_between

KEY = ["yt_reel_id", "data_date"]


def _metrics(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.METRICS.fields])


def latest_date(stats: DataFrame) -> DataFrame:
    """One row: the greatest ``data_date`` of the table, null when empty."""
    return stats.agg(F.max("data_date").alias("latest_date"))


def latest_date_value(stats: DataFrame) -> Column:
    """The table-wide latest date as a scalar subquery column."""
    return stats.select(F.max("data_date")).scalar()


def last_dates(stats: DataFrame) -> DataFrame:
    """Each video's own greatest ``data_date``; carried rows count."""
    return stats.groupBy("yt_reel_id").agg(F.max("data_date").alias("last_date"))


def stale_videos(stats: DataFrame) -> DataFrame:
    """Videos whose own latest date is before the table-wide latest date."""
    return last_dates(stats).where(F.col("last_date") < latest_date_value(stats))


def latest_snapshot(stats: DataFrame) -> DataFrame:
    """Rows at the table-wide latest date: the baseline of the next run."""
    return stats.where(F.col("data_date") == latest_date_value(stats))


def last_rows_of_stale(stats: DataFrame) -> DataFrame:
    """Every row of a stale video at its own latest date (ties all kept)."""
    stale = stale_videos(stats).withColumnRenamed("last_date", "data_date")
    return stats.join(stale, KEY, "left_semi")


def match_baseline(observations: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach each observed video's baseline row, if it has one.

    ``observations`` has one row per (video, data_date).  Baseline columns
    are prefixed with ``b_``; ``b_date`` is null for a video without one.
    """
    base = latest_snapshot(stats).select(
        "yt_reel_id", F.col("data_date").alias("b_date"), F.col("views").alias("b_views"),
        F.col("likes").alias("b_likes"), F.col("removed").alias("b_removed"))
    return observations.join(base, "yt_reel_id", "left")


def first_stats(new: DataFrame) -> DataFrame:
    """Rows of videos without a baseline: deltas equal the counters."""
    return _metrics(new.select(
        "yt_reel_id", "data_date", "views", "likes", "comments", "er",
        F.col("likes").alias("likes_delta"), F.col("views").alias("views_delta"),
        F.lit(0).alias("delta_days"), F.lit(0).alias("removed")))


def delta_stats(existing: DataFrame, revive: bool = False) -> DataFrame:
    """Rows of videos with a baseline: deltas against it, the flag inherited.

    Deltas may be negative and are null when either side is null; comments
    have no delta.  ``removed`` stays 1 once set, unless ``revive``.
    """
    return _metrics(existing.select(
        "yt_reel_id", "data_date", "views", "likes", "comments", "er",
        (F.col("likes") - F.col("b_likes")).alias("likes_delta"),
        (F.col("views") - F.col("b_views")).alias("views_delta"),
        days_between("data_date", "b_date").alias("delta_days"),
        (F.lit(0) if revive else F.col("b_removed")).alias("removed")))


def latest_rows(*stats: DataFrame) -> DataFrame:
    """Each video's row at its own latest date, over one or more metric tables."""
    rows = run_stats(*stats)
    place = F.row_number().over(Window.partitionBy("yt_reel_id").orderBy(F.desc("data_date")))
    return rows.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def run_metric_rows(observations: DataFrame, stats: DataFrame, *, stored: DataFrame | None = None,
                    with_kind: bool = False) -> DataFrame:
    """New and changed rows a run appends; keys already stored are skipped."""
    m = match_baseline(observations, stats)
    new = first_stats(m.where(F.col("b_date").isNull()))
    old = delta_stats(m.where(F.col("b_date").isNotNull()))
    if with_kind:
        new = new.withColumn("kind", F.lit("new"))
        old = old.withColumn("kind", F.lit("existing"))
    rows = new.unionByName(old)
    if stored is None:
        first = observations.select(F.min("data_date")).scalar()
        stored = stats.where(F.col("data_date") >= first)  # leaves out the partitions of earlier dates
    return rows.join(stored.select(*KEY), KEY, "left_anti")


def carry_forward(state: DataFrame, run_date: Column, *, stored: DataFrame | None = None,
                  newest: Column | None = None) -> DataFrame:
    """Rows repeating each stale video's last row at ``run_date``, flagged removed.

    ``state`` is the stored table plus the run's new rows.  Copies whose key
    already exists are dropped.  If ``state`` holds latest rows only, ``newest`` is
    the table's latest date.
    """
    last = last_rows_of_stale(state) if newest is None else state.where(F.col("data_date") < newest)
    carried = _metrics(last.select(
        "yt_reel_id", run_date.alias("data_date"), "views", "likes", "comments", "er",
        F.lit(0).alias("likes_delta"), F.lit(0).alias("views_delta"),
        days_between(run_date, "data_date").alias("delta_days"), F.lit(1).alias("removed")))
    carried = carried.where(F.col("data_date").isNotNull())
    stored = state.where(F.col("data_date") == run_date) if stored is None else stored
    return carried.join(stored.select(*KEY), KEY, "left_anti")


def thin(stats: DataFrame, keep_days: int = 30) -> DataFrame:
    """The metric table with one row per video and calendar week where it is older than ``keep_days``.

    Of a week's older rows the last one stays, and takes over the sums of all their deltas.
    So no total changes, each video keeps its last row, and thinning again changes nothing.
    """
    latest = latest_date_value(stats)
    recent = F.datediff(latest, "data_date") < keep_days
    deltas = ["likes_delta", "views_delta", "delta_days"]
    kept = [c for c in schemas.METRIC_COLUMNS if c not in ("yt_reel_id", *deltas)]
    weeks = stats.where(~recent).groupBy("yt_reel_id", F.trunc("data_date", "week").alias("_week")).agg(
        F.max_by(F.struct(*kept), "data_date").alias("_last"), *(F.sum(c).alias(c) for c in deltas))
    return _metrics(stats.where(recent)).unionByName(_metrics(weeks.select("yt_reel_id", "_last.*", *deltas)))


def run_stats(*parts: DataFrame) -> DataFrame:
    """Combine new, changed and carried rows of one run."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def negative_deltas(stats: DataFrame) -> DataFrame:
    """Rows whose views or likes went down since the baseline."""
    return stats.where((F.col("views_delta") < 0) | (F.col("likes_delta") < 0)).select(
        "yt_reel_id", "data_date", "views", "views_delta", "likes", "likes_delta")
