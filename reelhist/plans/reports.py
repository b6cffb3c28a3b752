"""Reports over snapshots, the metric history, the catalog and memberships.

Each function takes DataFrames and returns one; none collects data.  Rows are
grouped by keys that keep groups small (a video, a (run, channel) pair, a date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhist.functions import text as tx
from reelhist.operators import snapshot as snap
from reelhist.operators.ranking import with_place

WORD_SPLIT = f"{tx.WHITESPACE_CLASS}+"


# Snapshot reports ----------------------------------------------------------------

def channel_run_summary(snapshot: DataFrame) -> DataFrame:
    """Per (run, channel): videos, total views, first-seen videos, first date."""
    s = snapshot.withColumn("_first_run", F.min("run_id").over(Window.partitionBy("yt_reel_id")))
    return s.groupBy("run_id", "yt_channel_id").agg(
        F.count("*").alias("n_videos"),
        F.sum("views").alias("total_views"),
        F.count(F.when(F.col("run_id") == F.col("_first_run"), 1)).alias("n_first_seen"),
        F.min("data_date").alias("first_date"))


def video_lifecycle(snapshot: DataFrame) -> DataFrame:
    """Per video: first and last run, runs seen, channels, peak views."""
    return snapshot.groupBy("yt_reel_id").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        F.countDistinct("run_id").alias("n_runs"),
        F.countDistinct("yt_channel_id").alias("n_channels"),
        F.max("views").alias("max_views"))


def cross_channel_videos(snapshot: DataFrame) -> DataFrame:
    """Videos exported under two or more channels in one run."""
    per_run = snapshot.groupBy("yt_reel_id", "run_id").agg(
        F.collect_set("yt_channel_id").alias("chs"))
    shared = per_run.where(F.size("chs") >= 2)
    return shared.groupBy("yt_reel_id").agg(
        F.count("*").alias("n_shared_runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("chs")))).alias("channels"))


def duplicate_snapshot_keys(candidates: DataFrame) -> DataFrame:
    """Metric keys that several candidate export rows of one run compete for.

    Hardly any rows share a key, so counting before the shuffle would only hold them all in memory.
    """
    g = candidates.repartition("yt_reel_id").groupBy("run_id", "yt_reel_id", "data_date").agg(
        F.count("*").alias("n_rows"), F.countDistinct("path").alias("n_files"))
    return g.where(F.col("n_rows") > 1)


def run_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """OK data lines whose file is listed, with the file date."""
    return (snap.ok_lines(manifest).select("run_id", "line_no", "path")
            .join(snap.dated_files(files), "path"))


def midnight_runs(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Runs whose files carry two or more dates."""
    g = run_files(manifest, files).groupBy("run_id").agg(
        F.min("data_date").alias("first_date"), F.max("data_date").alias("last_date"),
        F.countDistinct("data_date").alias("n_dates"))
    return g.where(F.col("n_dates") >= 2)


def late_export_files(manifest: DataFrame, files: DataFrame, hours: float = 24.0) -> DataFrame:
    """OK lines whose file was modified more than ``hours`` after the run started."""
    lines = snap.ok_lines(manifest).select("run_id", "line_no", "path")
    j = lines.join(files.select("path", "modified"), "path")
    start = F.to_timestamp_ntz(F.col("run_id"), F.lit("yyyyMMdd-HHmm"))
    lag = F.timestamp_diff("MICROSECOND", start, F.col("modified")) / F.lit(3.6e9)
    return (j.select("run_id", "line_no", "path", "modified", lag.alias("lag_hours"))
            .where(F.col("lag_hours") > hours))


def failed_download_impact(manifest: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per failed download: the channel's previous loaded run and its video count."""
    failed = (snap.data_lines(manifest).where(F.col("flag") == snap.FAILED)
              .select("run_id", snap.channel_id().alias("yt_channel_id"))
              .where(F.col("yt_channel_id").isNotNull()).distinct())
    loaded = snapshot.groupBy("run_id", "yt_channel_id").agg(F.count("*").alias("n"))
    failed = failed.join(loaded.select("run_id", "yt_channel_id"),
                         ["run_id", "yt_channel_id"], "left_anti")
    prev = loaded.select("yt_channel_id", F.col("run_id").alias("p_run"), F.col("n").alias("p_n"))
    cand = failed.join(prev, "yt_channel_id", "left").where(
        F.col("p_run").isNull() | (F.col("p_run") < F.col("run_id")))
    best = cand.groupBy("run_id", "yt_channel_id").agg(F.max(F.struct("p_run", "p_n")).alias("b"))
    out = failed.join(best, ["run_id", "yt_channel_id"], "left")
    return out.select("run_id", "yt_channel_id", F.col("b.p_run").alias("prev_run_id"),
                      F.coalesce(F.col("b.p_n"), F.lit(0)).cast("long").alias("n_videos"))


def channel_growth_ranking(snapshot: DataFrame) -> DataFrame:
    """Channels ranked by views gained between their first and last loaded run."""
    per_run = snapshot.groupBy("yt_channel_id", "run_id").agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("v"))
    g = per_run.groupBy("yt_channel_id").agg(
        F.count("*").alias("n"),
        F.min(F.struct("run_id", "v")).alias("f"), F.max(F.struct("run_id", "v")).alias("l"))
    g = g.where(F.col("n") >= 2).select(
        "yt_channel_id", F.col("f.run_id").alias("first_run"), F.col("l.run_id").alias("last_run"),
        F.col("f.v").cast("long").alias("views_first"), F.col("l.v").cast("long").alias("views_last"))
    g = g.withColumn("gain", F.col("views_last") - F.col("views_first"))
    return with_place(g, [F.desc("gain")], ties=True)


def returning_videos(snapshot: DataFrame) -> DataFrame:
    """Videos that were missing from some runs between their first and last."""
    runs = snapshot.select("run_id").distinct()
    index = runs.withColumn("idx", F.row_number().over(Window.orderBy("run_id")))
    v = snapshot.groupBy("yt_reel_id").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        F.countDistinct("run_id").alias("k"))
    f = index.select(F.col("run_id").alias("first_run"), F.col("idx").alias("fi"))
    lst = index.select(F.col("run_id").alias("last_run"), F.col("idx").alias("li"))
    v = v.join(F.broadcast(f), "first_run").join(F.broadcast(lst), "last_run")
    v = v.select("yt_reel_id", "first_run", "last_run",
                 (F.col("li") - F.col("fi") + 1 - F.col("k")).cast("long").alias("n_missed"))
    return v.where(F.col("n_missed") > 0)


def snapshot_run_diff(snapshot: DataFrame) -> DataFrame:
    """Per channel and run: videos added, dropped and kept since its previous run.

    A video was kept if the run before it in which the channel showed it is the channel's previous run.
    So one pass over the snapshot counts the videos by that run, and the rest follows from the counts.
    """
    before = F.lag("run_id").over(Window.partitionBy("yt_reel_id", "yt_channel_id").orderBy("run_id"))
    counts = (snapshot.select("yt_channel_id", "run_id", before.alias("before"))
              .groupBy("yt_channel_id", "run_id", "before").agg(F.count("*").alias("n")))
    runs = counts.groupBy("yt_channel_id", "run_id").agg(
        F.sum("n").alias("n"), F.max(F.struct("before", "n")).alias("latest"))
    order = Window.partitionBy("yt_channel_id").orderBy("run_id")
    runs = runs.select("*", F.lag("run_id").over(order).alias("prev_run"), F.lag("n").over(order).alias("n_prev"))
    kept = F.when(F.col("latest.before") == F.col("prev_run"), F.col("latest.n")).otherwise(0)
    return runs.where(F.col("prev_run").isNotNull()).select(
        "run_id", "yt_channel_id", "prev_run", (F.col("n") - kept).alias("n_added"),
        (F.col("n_prev") - kept).alias("n_dropped"), kept.alias("n_kept"))


def approx_distinct_videos_per_channel(snapshot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each channel's distinct videos."""
    return snapshot.groupBy("yt_channel_id").agg(
        F.approx_count_distinct("yt_reel_id", rsd).cast("double").alias("n_videos_est"))


# Metric history reports ------------------------------------------------------------

def views_gain_by_franchise(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily views and likes gained per franchise tag."""
    j = stats.join(catalog.select("yt_reel_id", "cartoon"), "yt_reel_id")
    return j.groupBy("data_date", "cartoon").agg(
        F.sum("views_delta").alias("views_gain"), F.sum("likes_delta").alias("likes_gain"),
        F.countDistinct("yt_reel_id").alias("n_videos"))


def engagement_by_franchise(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean engagement rate per franchise and date over videos still present."""
    s = stats.where((F.col("removed") == 0) & F.col("er").isNotNull())
    j = s.join(catalog.select("yt_reel_id", "cartoon"), "yt_reel_id")
    return j.groupBy("data_date", "cartoon").agg(
        F.avg("er").alias("avg_er"), F.count("*").alias("n_rows"))


def top_videos_by_views_gain(stats: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the videos with the ``k`` greatest view gains, ties kept.

    ``rank() <= k`` lets Spark cut each date's rows to the top ``k`` on the
    map side before the shuffle, so a date never sends all its rows to one task.
    """
    s = stats.where(F.col("views_delta").isNotNull()).select("data_date", "yt_reel_id", "views_delta")
    r = F.rank().over(Window.partitionBy("data_date").orderBy(F.desc("views_delta")))
    return s.withColumn("rank", r).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long"))


def approx_views_delta_quantiles(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: exact row count and approximate 50th, 90th, 99th percentiles."""
    s = stats.where(F.col("views_delta").isNotNull())
    q = F.percentile_approx("views_delta", [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("data_date").agg(F.count("*").alias("n"), q.alias("q"))
    return g.select("data_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


# Catalog and tagging reports --------------------------------------------------------

def title_words(catalog: DataFrame) -> DataFrame:
    """Distinct (video, word) pairs of catalog titles.

    Words: the lower-cased title split on runs of Unicode white space,
    tokens shorter than two characters dropped.
    """
    c = catalog.where(F.col("reel_name").isNotNull())
    words = c.select("yt_reel_id", F.explode(F.split(F.lower("reel_name"), WORD_SPLIT)).alias("word"))
    return words.where(F.length("word") >= 2).distinct()


def untagged_title_words(catalog: DataFrame) -> DataFrame:
    """Title words of untagged videos, counted by videos."""
    untagged = catalog.where(F.col("cartoon") == tx.NO_PROJECT)
    return title_words(untagged).groupBy("word").agg(F.count("*").alias("n_videos"))


def frequent_title_words(catalog: DataFrame, share: float = 0.0075) -> DataFrame:
    """Title words found in at least ``share`` of titled catalog videos.

    Counts come from one distributed aggregate over (video, word) pairs, so
    they are exact; the default threshold sits between the 0.5% and 1% marks.
    """
    n = catalog.where(F.col("reel_name").isNotNull()).select(F.count("*")).scalar()
    counts = title_words(catalog).groupBy("word").agg(F.count("*").alias("n_videos_est"))
    return counts.where(F.col("n_videos_est") >= F.lit(share) * n)


def keyword_rule_hits(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """How many catalog videos each rule fired on, rules that never fire included."""
    c = catalog.withColumn("_rules", tx.rules_array(rules))
    fired = c.select("yt_reel_id", F.explode(
        tx.fired_rules("reel_name", F.col("_rules"))).alias("rule_no"))
    counts = fired.groupBy(F.col("rule_no").cast("int").alias("rule_no")).agg(
        F.countDistinct("yt_reel_id").alias("n"))
    return rules.select("rule_no").join(counts, "rule_no", "left").select(
        "rule_no", F.coalesce("n", F.lit(0)).cast("long").alias("n_videos"))


def keyword_rule_audit(rules: DataFrame) -> DataFrame:
    """Classify each rule: 'empty', 'unmatchable', 'repeated', 'shadowed' or 'live'.

    Earlier rules are compared through one array of all rules (a scalar
    subquery), not a self-join.
    """
    all_rules = rules.select(F.sort_array(F.collect_list(F.struct("rule_no", "key")))).scalar()
    key = F.col("key")
    no = F.col("rule_no")
    empty = key.isNull() | (F.length(key) == 0)
    unmatchable = (tx.clean_text(key) != key) | (F.lower(key) != key)
    rules = rules.withColumn("_all", all_rules)
    earlier = F.filter("_all", lambda r: r["rule_no"] < no)
    repeated = F.exists(earlier, lambda r: r["key"] == key)
    shadowed = F.exists(earlier, lambda r: (F.length(r["key"]) > 0) & F.contains(key, r["key"]))
    status = (F.when(empty, "empty").when(unmatchable, "unmatchable")
              .when(repeated, "repeated").when(shadowed, "shadowed").otherwise("live"))
    return rules.select("rule_no", "key", "project", status.alias("status"))


def franchise_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Pairs of franchises tagged together on compilations, with video counts.

    A video's projects are few (bounded by the rule list), so pairing them
    inside the row is cheap.
    """
    c = catalog.where(F.col("cartoon_collection") != tx.NO_PROJECT).select(
        "yt_reel_id", F.array_sort(F.array_distinct(
            F.split("cartoon_collection", r"\|"))).alias("p"))
    idx = c.select("yt_reel_id", "p", F.posexplode("p").alias("i", "a"))
    pairs = idx.select("yt_reel_id", "a", F.explode(F.slice("p", F.col("i") + 2, 1 << 20)).alias("b"))
    return pairs.groupBy(F.col("a").alias("project_a"), F.col("b").alias("project_b")).agg(
        F.countDistinct("yt_reel_id").alias("n_videos"))


def channel_franchise_share(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per channel, each franchise tag's share of its distinct videos."""
    j = members.select("yt_channel_id", "yt_reel_id").distinct().join(
        catalog.select("yt_reel_id", "cartoon"), "yt_reel_id")
    g = j.groupBy("yt_channel_id", "cartoon").agg(F.count("*").alias("n_videos"))
    total = F.sum("n_videos").over(Window.partitionBy("yt_channel_id"))
    return g.withColumn("share", F.col("n_videos") / total)


def publish_to_first_seen(catalog: DataFrame, members: DataFrame) -> DataFrame:
    """Days from a video's publish date to its first membership row."""
    first = members.groupBy("yt_reel_id").agg(F.min("yt_reel_date_add").alias("first_seen"))
    c = catalog.where(F.col("date").isNotNull()).select("yt_reel_id", "date")
    return c.join(first, "yt_reel_id").select(
        "yt_reel_id", "date", "first_seen", tx.days_between("first_seen", "date").alias("lag_days"))


# Raw input checks ------------------------------------------------------------------

def quarantine_export_rows(rows: DataFrame) -> DataFrame:
    """Export rows that are unusable or suspicious, with the first reason found.

    Dates and texts are judged before the rows are dealt out by file, so neither is sent.
    """
    judged = rows.select("path", "sheet_row", tx.video_id("url").alias("yt_reel_id"),
                         tx.publish_date("date").isNull().alias("bad_date"), F.col("text").isNull().alias("no_text"))
    g = judged.repartition("path").groupBy("path", "sheet_row").agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("yt_reel_id", "bad_date", "no_text")))
    first_row = F.min("sheet_row").over(Window.partitionBy("path", "yt_reel_id"))
    g = g.withColumn("_first", first_row)
    no_id = F.col("yt_reel_id").isNull() | (F.length("yt_reel_id") == 0)
    reason = (F.when(no_id, "no video id")
              .when(F.col("n") > 1, "repeated row")
              .when(F.col("_first") < F.col("sheet_row"), "repeated video")
              .when(F.col("bad_date"), "bad date")
              .when(F.col("no_text"), "no text"))
    return g.select("path", "sheet_row", reason.alias("reason")).where(F.col("reason").isNotNull())


def unlisted_export_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files that no OK manifest line names."""
    named = manifest.where(F.col("flag") == snap.OK).select("path")
    return files.join(named, "path", "left_anti").select(
        "path", F.to_date("modified").alias("data_date"), "size_bytes")


def fetch_status_by_run(manifest: DataFrame) -> DataFrame:
    """Per run: data lines, OK lines and failed lines."""
    return snap.data_lines(manifest).groupBy("run_id").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(F.col("flag") == snap.OK, 1)).alias("n_ok"),
        F.count(F.when(F.col("flag") == snap.FAILED, 1)).alias("n_failed"))


# Calendar ------------------------------------------------------------------------

def daily_views_calendar(snapshot: DataFrame) -> DataFrame:
    """Views of each video on every day from its first to its last observation.

    Days between two observations lie on the straight line between them.
    """
    seen = snapshot.where(F.col("views").isNotNull()).groupBy("yt_reel_id", "data_date").agg(F.max("views").alias("views"))
    order = Window.partitionBy("yt_reel_id").orderBy("data_date")
    spans = seen.select("*", F.lead("views").over(order).alias("_next"),
                        F.coalesce(F.datediff(F.lead("data_date").over(order), "data_date"), F.lit(1)).alias("_days"))
    days = spans.withColumn("_day", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
    rise = F.coalesce(F.col("_next") - F.col("views"), F.lit(0)) * F.col("_day") / F.col("_days")
    return days.select("yt_reel_id", F.date_add("data_date", F.col("_day")).alias("day"),
                       (F.col("views") + rise).cast("double").alias("views_est"), (F.col("_day") == 0).alias("observed"))


def release_curve_by_franchise(calendar: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per franchise tag and age in days: videos of that age and their median views.

    The median is taken from rows sorted by views, which can spill to disk; an
    aggregate would keep every distinct value of a popular tag in memory.
    """
    dated = catalog.where(F.col("date").isNotNull()).select("yt_reel_id", "cartoon", "date")
    aged = calendar.join(dated, "yt_reel_id").select(
        "cartoon", F.datediff("day", "date").cast("long").alias("age_days"), "views_est").where("age_days >= 0")
    group = Window.partitionBy("cartoon", "age_days")
    ranked = aged.select("*", F.row_number().over(group.orderBy("views_est")).alias("_at"),
                         F.count("*").over(group).alias("n_videos"))
    middle = ranked.where("2 * _at BETWEEN n_videos AND n_videos + 2")
    return middle.groupBy("cartoon", "age_days", "n_videos").agg(F.avg("views_est").alias("median_views"))
