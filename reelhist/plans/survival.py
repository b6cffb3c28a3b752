"""How long videos stay online, estimated with the videos that still are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_online(members: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per video the days from its first membership to its removal, or to its last sighting if it is still online.

    ``members`` close by channel; a video is taken down once it has left all its channels.
    """
    spans = members.groupBy("yt_reel_id").agg(
        F.min("yt_reel_date_add").alias("start"), F.max("yt_reel_date_removed").alias("left"),
        F.every(F.col("yt_reel_date_removed").isNotNull()).alias("removed"))
    seen = snapshot.groupBy("yt_reel_id").agg(F.max("data_date").alias("last_seen"))
    end = F.when(F.col("removed"), F.col("left")).otherwise(F.col("last_seen"))
    return spans.join(seen, "yt_reel_id").select(
        "yt_reel_id", "removed", F.greatest(F.datediff(end, "start"), F.lit(0)).cast("long").alias("days"))


def survival_by_franchise(members: DataFrame, snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per franchise tag and number of days at which videos were taken down: the share that outlasts it.

    Each such day multiplies the share by the part of the videos at risk that stayed.  A video that is
    still online is at risk up to its last sighting and doesn't count as removed.  The windows run over
    counts per day, so they stay small for a tag with very many videos.
    """
    tagged = days_online(members, snapshot).join(catalog.select("yt_reel_id", "cartoon"), "yt_reel_id")
    per_day = tagged.groupBy("cartoon", "days").agg(F.count("*").alias("n"), F.count_if("removed").alias("n_removed"))
    longest_first = Window.partitionBy("cartoon").orderBy(F.desc("days"))
    ends = per_day.withColumn("n_at_risk", F.sum("n").over(longest_first)).where(F.col("n_removed") > 0)
    share = F.product(1 - F.col("n_removed") / F.col("n_at_risk")).over(Window.partitionBy("cartoon").orderBy("days"))
    return ends.select("cartoon", "days", "n_at_risk", "n_removed", share.alias("share_online"))
