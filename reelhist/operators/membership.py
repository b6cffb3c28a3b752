"""Channel membership: when each video joined and left each channel.

A row is opened when a (channel, video) pair is first exported and closed
when the video goes missing.  The loader closes by video: when a loaded
channel that had the video no longer exports it, every open row of that
video is closed, in every channel, dated by the earliest file of the
channels it went missing from.  Closed rows never reopen.

The history over many runs is computed in set form rather than run by run.
Runs are numbered, and each pair keeps the numbers of the runs that showed it
in one array.  Beside it stands, for each run, the next one its channel was loaded in.
A pair has a gap where that next run is not the pair's own next sighting.  So no pair is ever
spread over a row per run.  The channels' runs are copied to several
salts, so the pairs of a channel with very many videos are spread over as many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhist import schemas
from reelhist.operators import snapshot as snap
from reelhist.session import broadcast_if_small

PAIR = ["yt_channel_id", "yt_reel_id"]
SALTS = 32


def as_membership(df: DataFrame) -> DataFrame:
    """Cast to the stored membership schema."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MEMBERSHIP.fields])


def channel_runs(snapshot: DataFrame, manifest: DataFrame, files: DataFrame,
                 rows: DataFrame) -> DataFrame:
    """Per (run, loaded channel): the earliest date among its loaded files.

    A channel is loaded in a run when the snapshot has rows for it there.
    """
    loaded = snapshot.select("run_id", "yt_channel_id").distinct()
    filled = rows.select("path").distinct()
    dates = (snap.loaded_lines(manifest, files).join(filled, "path", "left_semi")
             .groupBy("run_id", "yt_channel_id").agg(F.min("data_date").alias("file_date")))
    return loaded.join(dates, ["run_id", "yt_channel_id"], "left")


def _sightings(snapshot: DataFrame, chan_runs: DataFrame) -> DataFrame:
    """Each pair with the runs that showed it, and its channel's loaded runs.

    ``seen`` holds run number and file date, in run order.  ``loaded`` has the numbers of the
    channel's runs, and ``after`` for each run number the next loaded run, number and file date.
    """
    runs = [r["run_id"] for r in chan_runs.select("run_id").distinct().orderBy("run_id").collect()]  # one per collector run
    index = snapshot.sparkSession.createDataFrame([(r, i) for i, r in enumerate(runs)], "run_id string, run int")
    numbered = snapshot.join(F.broadcast(index), "run_id")
    pairs = numbered.groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct("run", F.col("data_date").alias("day")))).alias("seen"))

    dates = F.array_sort(F.collect_list(F.struct("run", F.col("file_date").alias("day"))))
    channels = chan_runs.join(F.broadcast(index), "run_id").groupBy("yt_channel_id").agg(dates.alias("dates"))
    later = F.transform(F.sequence(F.lit(0), F.lit(max(len(runs) - 1, 0))),
                        lambda i: F.get(F.filter("dates", lambda d: d["run"] > i), F.lit(0)))
    channels = channels.select("yt_channel_id", "dates", later.alias("after"),
                               F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("yt_reel_id"), F.lit(SALTS)).cast("int"))
    return salted.join(channels, ["yt_channel_id", "salt"]).drop("salt")


def _intervals() -> Column:
    """The unbroken stretches of a pair's sightings: first and last sighting of each."""
    seen = F.col("seen")
    following = lambda i: F.get(seen, i + 1)["run"]
    last = F.filter(seen, lambda s, i: ~F.get("after", s["run"])["run"].eqNullSafe(following(i)) | following(i).isNull())
    first = F.filter(seen, lambda s, i: (i == 0) | ~F.get("after", F.get(seen, i - 1)["run"])["run"].eqNullSafe(s["run"]))
    return F.arrays_zip(first.alias("first"), last.alias("last"))


def history(snapshot: DataFrame, chan_runs: DataFrame, scope: str = "video") -> DataFrame:
    """Membership table after applying every run of ``snapshot`` in order.

    ``scope='video'`` closes as the loader does (a video missing from one
    channel closes its open rows in every channel); ``scope='channel'``
    closes only the row of the channel it went missing from.
    """
    pairs = _sightings(snapshot, chan_runs)
    added = F.get("seen", F.lit(0))["day"].alias("yt_reel_date_add")
    if scope == "channel":
        left = F.get(_intervals(), F.lit(0))["last"]["run"]
        return as_membership(pairs.select(*PAIR, added, F.get("after", left)["day"].alias("yt_reel_date_removed")))
    if scope != "video":
        raise ValueError(f"unknown scope {scope!r}")
    # A missing event is one number, run before date, so that the least one is the earliest run and its first date.
    first = F.get("seen", F.lit(0))["run"]
    events = F.transform(F.filter("dates", lambda d: (d["run"] > first) & ~F.array_contains(F.col("seen.run"), d["run"])),
                         lambda d: F.shiftleft(d["run"].cast("long"), 32) + F.unix_date(d["day"]))
    videos = pairs.select("yt_reel_id", F.struct("yt_channel_id", first.alias("first"), added).alias("pair"), events.alias("events"))
    videos = videos.groupBy("yt_reel_id").agg(F.collect_list("pair").alias("pairs"), F.flatten(F.collect_list("events")).alias("events"))
    out = videos.select("yt_reel_id", "events", F.explode("pairs").alias("pair"))
    close = F.array_min(F.filter("events", lambda e: e >= F.shiftleft((F.col("pair.first") + 1).cast("long"), 32)))
    return as_membership(out.select("yt_reel_id", "pair.yt_channel_id", "pair.yt_reel_date_add",
                                    F.date_from_unix_date(close.bitwiseAND(0xFFFFFFFF).cast("int")).alias("yt_reel_date_removed")))


def history_reopen(snapshot: DataFrame, chan_runs: DataFrame) -> DataFrame:
    """Channel-scoped history where a returning video opens a new interval.

    Over the runs its channel was loaded in, a pair's presence forms stretches;
    each is one interval, closed by the next loaded run without the video.
    """
    pairs = _sightings(snapshot, chan_runs).select(*PAIR, "after", F.explode(_intervals()).alias("i"))
    return as_membership(pairs.select(*PAIR, F.col("i.first.day").alias("yt_reel_date_add"),
                                      F.get("after", F.col("i.last.run"))["day"].alias("yt_reel_date_removed")))


# Incremental operators for one run -------------------------------------------

def new_memberships(run_snapshot: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of the run with no stored row, open or closed, and their file date."""
    first = run_snapshot.groupBy(*PAIR).agg(F.min(F.struct("line_no", "data_date")).alias("f"))
    first = first.select("yt_reel_id", "yt_channel_id", F.col("f.data_date").alias("data_date"))
    return first.join(members.select(*PAIR), PAIR, "left_anti")


def missing_memberships(run_snapshot: DataFrame, members: DataFrame) -> DataFrame:
    """Stored rows of loaded channels whose video the channel no longer exports.

    The loaded channels, one row each, are broadcast if they are few, so a channel with very many
    videos is not gathered in one task.
    """
    loaded = broadcast_if_small(run_snapshot.select("yt_channel_id").distinct())
    return (members.join(loaded, "yt_channel_id", "left_semi")
            .join(run_snapshot.select(*PAIR), PAIR, "left_anti"))


OPENED, CLOSED = "opened", "closed"


def apply_run(run_snapshot: DataFrame, run_channels: DataFrame, members: DataFrame, *, with_change: bool = False) -> DataFrame:
    """The membership table after one run, closing by video.

    ``run_channels`` has the run's (yt_channel_id, file_date).  Rows opened
    by the run stay open; closed rows are never reopened.  ``with_change`` adds what
    the run did to each row: ``change`` is 'opened', 'closed' or null.
    """
    missing = missing_memberships(run_snapshot, members)
    close = (missing.join(broadcast_if_small(run_channels), "yt_channel_id")
             .groupBy("yt_reel_id").agg(F.min("file_date").alias("close_date")))
    closed = F.col("yt_reel_date_removed").isNull() & F.col("close_date").isNotNull()
    kept = members.join(close, "yt_reel_id", "left").select(
        "yt_reel_id", "yt_channel_id", "yt_reel_date_add",
        F.coalesce("yt_reel_date_removed", "close_date").alias("yt_reel_date_removed"),
        F.when(closed, CLOSED).alias("change"))
    opened = new_memberships(run_snapshot, members).select(
        "yt_reel_id", "yt_channel_id", F.col("data_date").alias("yt_reel_date_add"),
        F.lit(None).cast("date").alias("yt_reel_date_removed"), F.lit(OPENED).alias("change"))
    both = kept.unionByName(opened)
    return both if with_change else as_membership(both)


def churn(members: DataFrame) -> DataFrame:
    """Per channel and day: rows opened and rows closed that day."""
    opened = members.select("yt_channel_id", F.col("yt_reel_date_add").alias("day"),
                            F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = members.where(F.col("yt_reel_date_removed").isNotNull()).select(
        "yt_channel_id", F.col("yt_reel_date_removed").alias("day"),
        F.lit(0).alias("o"), F.lit(1).alias("c"))
    return opened.unionByName(closed).groupBy("yt_channel_id", "day").agg(
        F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed"))
