"""Channel bookkeeping of the collector: work lists and channel checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhist.functions.text import rstrip_whitespace, strip_whitespace
from reelhist.operators import snapshot as snap

WORK_COLUMNS = ["url", "status", "path", "name", "category", "yt_channel_id"]


def active_channels(channels: DataFrame) -> DataFrame:
    """Channels with ``flag_closed = 0``; an unknown flag is not active."""
    return channels.where(F.col("flag_closed") == 0)


def work_list(channels: DataFrame) -> DataFrame:
    """The collector's work list: every active channel, starting as failed."""
    return active_channels(channels).select(
        "url", F.lit(snap.FAILED).alias("status"), F.lit(snap.NO_PATH).alias("path"),
        "name", "category", "yt_channel_id")


def work_list_from_file(channel_list: DataFrame) -> DataFrame:
    """Work list from a channel-list file, which carries no channel id."""
    return channel_list.select(
        rstrip_whitespace("url").alias("url"), F.lit(snap.FAILED).alias("status"),
        F.lit(snap.NO_PATH).alias("path"), rstrip_whitespace("name").alias("name"), "category",
        F.lit(None).cast("string").alias("yt_channel_id"))


def unknown_listed_channels(channel_list: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel-list URLs the channel table does not know, with line counts."""
    listed = channel_list.select(rstrip_whitespace("url").alias("url"),
                                 rstrip_whitespace("name").alias("name"))
    known = channels.select(rstrip_whitespace("url").alias("url"))
    return (listed.where(F.col("url").isNotNull()).join(known, "url", "left_anti")
            .groupBy("url").agg(F.min("name").alias("name"), F.count("*").alias("n_lines")))


def unregistered_manifest_channels(manifest: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel ids in manifest data lines that the channel table does not hold."""
    ids = snap.data_lines(manifest).select("run_id", snap.channel_id().alias("yt_channel_id"))
    ids = ids.where(F.col("yt_channel_id").isNotNull())
    known = channels.select(strip_whitespace("yt_channel_id").alias("yt_channel_id"))
    return ids.join(known, "yt_channel_id", "left_anti").groupBy("yt_channel_id").agg(
        F.count("*").alias("n_lines"), F.max("run_id").alias("last_run"))


def stale_channels(channels: DataFrame, manifest: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Active channels whose exports stopped arriving before the latest run."""
    active = active_channels(channels).select(
        strip_whitespace("yt_channel_id").alias("yt_channel_id")).distinct()
    last = snapshot.groupBy("yt_channel_id").agg(F.max("run_id").alias("last_loaded_run"))
    j = active.join(last, "yt_channel_id", "left")
    latest = snap.latest_run_id(manifest)
    return j.where(F.col("last_loaded_run").isNull() | (F.col("last_loaded_run") < latest))
