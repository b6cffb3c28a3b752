"""Jobs: each reads the raw input tables of one data folder and returns a result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``.  Jobs that need stored state build it from the
same inputs (the loader's state before the latest run, or after all runs),
so each one can run on its own.  Jobs that write tables put them in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhist import schemas, session
from reelhist.functions import text as tx
from reelhist.operators import catalog as cat
from reelhist.operators import channels as chn
from reelhist.operators import history as hist
from reelhist.operators import ledger
from reelhist.operators import membership as mem
from reelhist.operators import metrics as met
from reelhist.operators import missed_tags
from reelhist.operators import snapshot as snap
from reelhist.plans import forecast
from reelhist.plans import load as ld
from reelhist.plans import reports as rep
from reelhist.plans import survival
from reelhist.sources import manifest as mf
from reelhist.sources.store import ParquetStore
from reelhist.sources.tables import read_input, read_rules
from reelhist.sources.workbooks import ARRIVED, decode_arrived, decode_workbooks
from reelhist.streaming import ingest as stream


def _inputs(spark: SparkSession, data_dir: str) -> ld.Inputs:
    session.prepare(spark)
    return ld.Inputs(read_input(spark, data_dir, "manifest_lines"),
                     read_input(spark, data_dir, "export_files"),
                     read_input(spark, data_dir, "export_rows"),
                     read_input(spark, data_dir, "keyword_rules"))


def _latest_run(inputs: ld.Inputs) -> str:
    return inputs.manifest.select(F.max("run_id")).first()[0]


def _materialize(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage where a result feeds several later steps, and a
    lost executor then recomputes from the written table, not from scratch.
    Every task writes its own rows, also with ``partition_by``.
    """
    path = session.scratch_path(df.sparkSession, purpose)
    df.write.partitionBy(*[partition_by] if partition_by else []).parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return out.select(*df.columns)


def _snapshot(inputs: ld.Inputs) -> DataFrame:
    return _materialize(inputs.snapshot(), "snapshot")


def _replay(inputs: ld.Inputs) -> DataFrame:
    """The metric table for reports, in the order it is worked out: sorting it into dates would move every row again."""
    return _materialize(hist.replay(inputs.manifest, inputs.files, inputs.rows), "metrics")


def _catalog(inputs: ld.Inputs, snapshot_df: DataFrame) -> DataFrame:
    return _materialize(cat.as_catalog(cat.backfill_catalog(snapshot_df, inputs.rules, inputs.rows)), "catalog")


def _members(inputs: ld.Inputs, snapshot_df: DataFrame, scope: str = "video") -> DataFrame:
    chan = mem.channel_runs(snapshot_df, inputs.manifest, inputs.files, inputs.rows)
    return mem.history(snapshot_df, chan, scope)


# Snapshots ---------------------------------------------------------------------

def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row attributed to its run, channel, file date and video id."""
    i = _inputs(spark, data_dir)
    return snap.export_snapshot(i.manifest, i.files, i.rows)


def export_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK manifest lines whose export cannot be loaded, with the reason."""
    i = _inputs(spark, data_dir)
    return snap.snapshot_problems(i.manifest, i.files, i.rows)


def run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: files with a listing, their date range and the carry-forward date."""
    i = _inputs(spark, data_dir)
    return snap.run_dates(i.manifest, i.files)


def video_id_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video id of every distinct export link."""
    rows = _inputs(spark, data_dir).rows
    urls = rows.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", tx.video_id("url").alias("yt_reel_id"))


def tag_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text, title and franchise tags of every distinct export text."""
    i = _inputs(spark, data_dir)
    return cat.tag_titles(i.rows, i.rules)


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows set aside as unusable or suspicious, written to their own table."""
    out = rep.quarantine_export_rows(_inputs(spark, data_dir).rows)
    return _materialize(out, "quarantine")


def duplicate_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric keys that several export rows of one run compete for."""
    i = _inputs(spark, data_dir)
    return rep.duplicate_snapshot_keys(snap.candidate_rows(i.manifest, i.files, i.rows))


def cross_channel_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos exported under two or more channels in the same run."""
    return rep.cross_channel_videos(_inputs(spark, data_dir).snapshot())


def channel_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and channel: videos, total views, first-seen videos, first date."""
    return rep.channel_run_summary(_inputs(spark, data_dir).snapshot())


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: first and last run, runs seen, channels and peak views."""
    return rep.video_lifecycle(_inputs(spark, data_dir).snapshot())


def snapshot_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and run: videos added, dropped and kept since its previous run."""
    return rep.snapshot_run_diff(_inputs(spark, data_dir).snapshot())


def returning_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos that were missing from some runs and came back."""
    return rep.returning_videos(_inputs(spark, data_dir).snapshot())


def channel_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked by views gained between their first and last loaded run."""
    return rep.channel_growth_ranking(_inputs(spark, data_dir).snapshot())


def failed_download_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failed download: the channel's previous loaded run and its videos."""
    i = _inputs(spark, data_dir)
    return rep.failed_download_impact(i.manifest, i.snapshot())


def approx_distinct_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per channel over all runs."""
    return rep.approx_distinct_videos_per_channel(_inputs(spark, data_dir).snapshot())


def daily_views_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's views on every day between its first and last observation."""
    return rep.daily_views_calendar(_inputs(spark, data_dir).snapshot())


def release_curve_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median views of each franchise's videos at each age in days."""
    i = _inputs(spark, data_dir)
    s = i.snapshot()
    return rep.release_curve_by_franchise(rep.daily_views_calendar(s), cat.backfill_catalog(s, i.rules, i.rows))


# Manifest and files ------------------------------------------------------------------

def read_manifest_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of the latest collector run, channel ids stripped."""
    m = _inputs(spark, data_dir).manifest
    latest = snap.latest_run_id(m)
    lines = snap.data_lines(m.where(F.col("run_id") == latest))
    return lines.select("run_id", "line_no", "urls", "flag", "path", "name", "type",
                        tx.strip_whitespace("ch_id").alias("ch_id"))


def fetch_status_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: data lines, OK lines and failed lines."""
    return rep.fetch_status_by_run(_inputs(spark, data_dir).manifest)


def midnight_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose files carry more than one date."""
    i = _inputs(spark, data_dir)
    return rep.midnight_runs(i.manifest, i.files)


def late_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files modified more than a day after their run started."""
    i = _inputs(spark, data_dir)
    return rep.late_export_files(i.manifest, i.files)


def unlisted_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded files that no OK manifest line names."""
    i = _inputs(spark, data_dir)
    return rep.unlisted_export_files(i.manifest, i.files)


def _latest_lines(i: ld.Inputs) -> DataFrame:
    return snap.data_lines(i.manifest.where(F.col("run_id") == snap.latest_run_id(i.manifest)))


def write_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest run's statuses as a manifest file; return its lines."""
    i = _inputs(spark, data_dir)
    path = session.scratch_path(spark, "manifest")
    mf.write_run_manifest(_latest_lines(i), path)
    return mf.read_lines(spark, path)


def write_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest run's failed channels as a retry list; return its lines."""
    i = _inputs(spark, data_dir)
    path = session.scratch_path(spark, "retry")
    mf.write_retry_list(_latest_lines(i), path)
    return mf.read_lines(spark, path)


def manifest_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run as a cp1251 manifest file and read the files back."""
    i = _inputs(spark, data_dir)
    path = session.scratch_path(spark, "manifests")
    mf.write_manifests(i.manifest, path)
    return mf.read_manifests(spark, path)


# Channels --------------------------------------------------------------------------

def collect_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's work list from the channel table."""
    return chn.work_list(read_input(spark, data_dir, "channels"))


def work_list_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's work list from a channel-list file."""
    return chn.work_list_from_file(read_input(spark, data_dir, "channel_list"))


def unknown_listed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-list channels the channel table does not know."""
    return chn.unknown_listed_channels(read_input(spark, data_dir, "channel_list"),
                                       read_input(spark, data_dir, "channels"))


def unregistered_manifest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest channel ids missing from the channel table."""
    i = _inputs(spark, data_dir)
    return chn.unregistered_manifest_channels(i.manifest, read_input(spark, data_dir, "channels"))


def stale_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active channels whose exports stopped arriving before the latest run."""
    i = _inputs(spark, data_dir)
    return chn.stale_channels(read_input(spark, data_dir, "channels"), i.manifest, i.snapshot())


# Keyword rules -----------------------------------------------------------------------

def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagging rule classified as live or as one that can never fire."""
    return rep.keyword_rule_audit(_inputs(spark, data_dir).rules)


# Catalog -----------------------------------------------------------------------------

def backfill_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after loading all runs: one tagged row per video."""
    i = _inputs(spark, data_dir)
    return _catalog(i, i.snapshot())


def load_run_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows for the videos the latest run sees first."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    latest = _latest_run(i)
    catalog0 = cat.backfill_catalog(s.where(F.col("run_id") < latest), i.rules, i.rows)
    return cat.run_catalog_rows(s.where(F.col("run_id") == latest), catalog0, i.rules, i.rows)


def reconcile_snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video labelled as only in the latest snapshot, only in the catalog, or both."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    latest = _latest_run(i)
    catalog0 = cat.backfill_catalog(s.where(F.col("run_id") < latest), i.rules, i.rows)
    return cat.reconcile(s.where(F.col("run_id") == latest), catalog0, ["yt_reel_id"])


def retag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog video re-tagged from its latest text, with changes flagged."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    return cat.retag_catalog(_catalog(i, s), s, i.rules, i.rows)


def suggest_missed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Franchises for untagged videos whose titles miss a rule's key by one character."""
    i = _inputs(spark, data_dir)
    return missed_tags.suggest_missed_tags(_catalog(i, i.snapshot()), i.rules)


def untagged_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words of untagged catalog videos, counted by videos."""
    i = _inputs(spark, data_dir)
    return rep.untagged_title_words(cat.backfill_catalog(i.snapshot(), i.rules, i.rows))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words found in many catalog videos."""
    i = _inputs(spark, data_dir)
    return rep.frequent_title_words(_catalog(i, i.snapshot()))


def keyword_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalog videos each tagging rule fired on."""
    i = _inputs(spark, data_dir)
    return rep.keyword_rule_hits(cat.backfill_catalog(i.snapshot(), i.rules, i.rows), i.rules)


def franchise_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Franchise pairs tagged together on compilation videos."""
    i = _inputs(spark, data_dir)
    return rep.franchise_cooccurrence(cat.backfill_catalog(i.snapshot(), i.rules, i.rows))


# Memberships --------------------------------------------------------------------------

def backfill_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The membership table after applying every run, written as a new version."""
    i = _inputs(spark, data_dir)
    return _materialize(_members(i, _snapshot(i)), "membership")


def membership_channel_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership history closing only the channel a video left."""
    i = _inputs(spark, data_dir)
    return _members(i, _snapshot(i), scope="channel")


def membership_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-scoped membership history where returning videos reopen."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    chan = mem.channel_runs(s, i.manifest, i.files, i.rows)
    return mem.history_reopen(s, chan)


def _members_before_latest(i: ld.Inputs, s: DataFrame, latest: str) -> DataFrame:
    earlier = s.where(F.col("run_id") < latest)
    chan = mem.channel_runs(earlier, i.manifest, i.files, i.rows)
    return _materialize(mem.history(earlier, chan), "membership")


def new_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the latest run with no membership row yet."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    latest = _latest_run(i)
    return mem.new_memberships(s.where(F.col("run_id") == latest),
                               _members_before_latest(i, s, latest))


def missing_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows whose video left a channel loaded in the latest run."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    latest = _latest_run(i)
    return mem.missing_memberships(s.where(F.col("run_id") == latest),
                                   _members_before_latest(i, s, latest))


def load_run_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The membership table after applying the latest run to the earlier state."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    latest = _latest_run(i)
    run = s.where(F.col("run_id") == latest)
    chan = mem.channel_runs(run, i.manifest, i.files, i.rows).drop("run_id")
    return mem.apply_run(run, chan, _members_before_latest(i, s, latest))


def channel_membership_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day: videos that joined and videos that left."""
    i = _inputs(spark, data_dir)
    return mem.churn(_members(i, _snapshot(i)))


def channel_franchise_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: how its videos split across franchise tags."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    return rep.channel_franchise_share(_members(i, s), cat.backfill_catalog(s, i.rules, i.rows))


def publish_to_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a video's publish date to its first sighting in any channel."""
    i = _inputs(spark, data_dir)
    s = _snapshot(i)
    return rep.publish_to_first_seen(cat.backfill_catalog(s, i.rules, i.rows), _members(i, s))


def survival_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per franchise and number of days: the share of its videos that stay online longer."""
    i = _inputs(spark, data_dir).with_own_ids()
    s = _snapshot(i)
    return survival.survival_by_franchise(_members(i, s, scope="channel"), s, cat.backfill_catalog(s, i.rules, i.rows))


def forecast_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's views two weeks after the latest run, and the forecasts that were possible two weeks before it."""
    s = _snapshot(_inputs(spark, data_dir).with_own_ids())
    runs = [r["run_id"] for r in s.select("run_id").distinct().collect()]  # one per collector run
    made = [forecast.forecast_views(s, run, target) for run, target in forecast.base_runs(runs, 14)]
    if not made:
        return spark.createDataFrame([], "made_at string, yt_reel_id string, target_date date, views_forecast double")
    return functools.reduce(DataFrame.unionByName, made)


# Metric history -------------------------------------------------------------------------

def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric table from loading every run in order, written partitioned by date."""
    i = _inputs(spark, data_dir)
    return _materialize(hist.replay(i.manifest, i.files, i.rows), "metrics", "data_date")


def stats_history_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric history with each run dated by its single run date."""
    i = _inputs(spark, data_dir)
    return hist.history_by_run_date(i.manifest, i.files, i.rows)


def stats_history_revive(spark: SparkSession, data_dir: str) -> DataFrame:
    """As stats_history_by_run_date, with returning videos no longer flagged removed."""
    i = _inputs(spark, data_dir)
    return hist.history_by_run_date(i.manifest, i.files, i.rows, revive=True)


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric table's latest date: the next run's baseline date."""
    return met.latest_date(_replay(_inputs(spark, data_dir)))


def last_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's own latest metric date."""
    return met.last_dates(_replay(_inputs(spark, data_dir)))


def stale_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos whose latest row is older than the table's latest date."""
    return met.stale_videos(_replay(_inputs(spark, data_dir)))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric rows at the table's latest date."""
    return met.latest_snapshot(_replay(_inputs(spark, data_dir)))


def last_rows_of_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stale video's last metric row, which carry-forward repeats."""
    return met.last_rows_of_stale(_replay(_inputs(spark, data_dir)))


def negative_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows where views or likes went down."""
    return met.negative_deltas(_replay(_inputs(spark, data_dir)))


def top_videos_by_views_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten videos with the greatest view gains on each date, ties kept."""
    return rep.top_videos_by_views_gain(_replay(_inputs(spark, data_dir)))


def approx_views_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: approximate median, 90th and 99th percentile of view gains."""
    return rep.approx_views_delta_quantiles(_replay(_inputs(spark, data_dir)))


def views_gain_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views and likes gained per franchise tag."""
    i = _inputs(spark, data_dir)
    return rep.views_gain_by_franchise(_replay(i), cat.backfill_catalog(i.snapshot(), i.rules, i.rows))


def engagement_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement rate per franchise tag and date over present videos."""
    i = _inputs(spark, data_dir)
    return rep.engagement_by_franchise(_replay(i), cat.backfill_catalog(i.snapshot(), i.rules, i.rows))


def append_metrics(stats: DataFrame, path: str) -> None:
    """Add metric rows with their declared types; files of stored dates stay as they are.

    A video has a row on most dates, so every task holds a share of each date.  It writes that share
    itself: gathering the dates first would give fewer files, but move the whole table once more.
    """
    typed = stats.select(*[F.col(f.name).cast(f.dataType) for f in schemas.METRICS.fields])
    typed.write.mode("append").partitionBy("data_date").parquet(path)


def typed_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric table written with declared types by date, its latest date appended, read back."""
    stats = _replay(_inputs(spark, data_dir))
    path = session.scratch_path(spark, "typed-metrics")
    latest = met.latest_date_value(stats)
    append_metrics(stats.where(F.col("data_date") < latest), path)
    append_metrics(stats.where(F.col("data_date") == latest), path)
    back = spark.read.schema(schemas.METRICS).parquet(path)
    return back.select(*schemas.METRIC_COLUMNS)


# Latest run against the stored state -------------------------------------------------------

def _state_before_latest(i: ld.Inputs) -> tuple[DataFrame, DataFrame, str]:
    latest = _latest_run(i)
    stats = hist.replay(i.manifest, i.files, i.rows, before_run=latest)
    stats = _materialize(stats, "metrics")
    run = i.manifest.where(F.col("run_id") == latest)
    obs = snap.video_observations(snap.slim_snapshot(run, i.files, i.rows))
    return stats, obs, latest


def run_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed metric rows the latest run appends."""
    stats, obs, _ = _state_before_latest(_inputs(spark, data_dir))
    return met.run_metric_rows(obs, stats)


def carry_forward_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the latest run appends for vanished videos."""
    i = _inputs(spark, data_dir)
    stats, obs, latest = _state_before_latest(i)
    new = _materialize(met.run_metric_rows(obs, stats), "run-metrics")
    run_date = (snap.run_dates(i.manifest.where(F.col("run_id") == latest), i.files)
                .select(F.max("run_date")).scalar())
    return met.carry_forward(stats.unionByName(new), run_date)


def _store_before_latest(i: ld.Inputs) -> tuple[ParquetStore, str]:
    spark = i.manifest.sparkSession
    store = ParquetStore(spark, session.scratch_path(spark, "store"))
    latest = _latest_run(i)
    ld.backfill(store, i.before(latest))
    return store, latest


def load_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest run into the stored tables; return the metric rows appended."""
    i = _inputs(spark, data_dir)
    store, latest = _store_before_latest(i)
    result = ld.load_run(store, i, latest)
    for action in ld.ACTIONS:
        print(f"{latest} {action}: {result.counts[action]}")
    return result.metric_rows


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what loading the latest run changed in each table."""
    i = _inputs(spark, data_dir)
    store, latest = _store_before_latest(i)
    return ld.load_summary(ld.load_run(store, i, latest))


def undo_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the run with the most failed downloads out of the tables; return the metric table."""
    i = _inputs(spark, data_dir)
    store = ParquetStore(spark, session.scratch_path(spark, "store"))
    ld.backfill(store, i)
    worst = rep.fetch_status_by_run(i.manifest).orderBy(F.desc("n_failed"), "run_id").first()
    ld.undo_run(store, i, worst["run_id"])
    return store.metrics()


def repair_link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three tables with one id per video, whatever parameters its links carry; return the metric table."""
    store = ParquetStore(spark, session.scratch_path(spark, "store"))
    ld.backfill(store, _inputs(spark, data_dir).with_own_ids())
    return store.metrics()


def thin_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored metric table by one that keeps old history weekly, with the same totals."""
    store = ParquetStore(spark, session.scratch_path(spark, "store"))
    ld.backfill(store, _inputs(spark, data_dir))
    ld.compact(store, met.thin)
    return store.metrics()


def load_collector_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a collector's raw files into the three tables; return metric rows with their videos' tags.

    Workbooks that cannot be read, are empty or are missing are written to a
    table of their own, and the rest is loaded.
    """
    session.prepare(spark)
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/collector_files.parquet")
    raw = raw.withColumn("path", tx.normalize_path("path"))
    store = ParquetStore(spark, session.scratch_path(spark, "folder-store"))
    _load_folder(store, raw)
    videos = store.catalog().select("yt_reel_id", "reel_name", "cartoon", "cartoon_collection")
    return store.metrics().join(videos, "yt_reel_id", "left")


def _load_folder(store: ParquetStore, raw: DataFrame) -> DataFrame:
    """Load the runs of a folder that the store lacks; return the workbooks that gave no rows, and why."""
    manifest = _materialize(mf.decode_manifests(raw.where(F.col("path").startswith("./manifests/"))), "manifest")
    books = _materialize(decode_workbooks(raw.where(F.col("path").endswith(".xlsx"))), "workbooks")
    rows = books.where(~F.col("unreadable")).drop("unreadable")
    files = raw.select("path", F.col("modified").cast("timestamp_ntz").alias("modified"),
                       F.octet_length("content").cast("long").alias("size_bytes"))
    broken = books.where("unreadable").select("path", F.lit("unreadable file").alias("_broken"))
    problems = snap.snapshot_problems(manifest, files, rows).join(broken, "path", "left").select(
        "run_id", "line_no", "path", F.coalesce("_broken", "problem").alias("problem"))
    problems = _materialize(problems, "workbook-problems")
    stream.apply_runs(store, ld.Inputs(manifest, files, rows, read_rules(raw)))
    return problems


# Streams ------------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = session.scratch_path(spark, purpose)
    return f"{base}/sink", f"{base}/checkpoint"


def ingest_export_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick up listed export files and their rows as streams, counting each row once."""
    session.prepare(spark)
    files, rows = (stream.stream_table(spark, data_dir, name) for name in ("export_files", "export_rows"))
    sink, checkpoint = _stream_paths(spark, "ingest-files")
    stream.count_files(files, rows, sink, checkpoint)
    return stream.counted_files(spark, sink)


def stream_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each workbook of a collector's folder once, as it arrives; bad ones give a row with the problem."""
    session.prepare(spark)
    sink, checkpoint = _stream_paths(spark, "workbooks")
    stream.run_available(decode_arrived(stream.stream_table(spark, data_dir, "collector_files")), sink, checkpoint)
    return spark.read.schema(ARRIVED).parquet(sink)


def stream_dedupe_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows as they stream in, repeated copies dropped."""
    session.prepare(spark)
    root = session.scratch_path(spark, "dedupe-rows")
    stream.land(spark, data_dir, root, ("export_rows",))
    stream.find_copies(stream.landed_stream(spark, root, "export_rows"), f"{root}/copies", f"{root}/checkpoints/copies")
    return stream.without_copies(spark, stream.landed(spark, root, "export_rows"), f"{root}/copies")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every manifest line and export row as loaded or skipped, by reason.

    The outcome of each single line and row is written to the shared folder.
    """
    i = _inputs(spark, data_dir)
    lines = _materialize(ledger.line_outcomes(i.manifest, i.files, i.rows), "line-outcomes")
    rows = _materialize(ledger.row_outcomes(lines, i.rows), "row-outcomes")
    return ledger.counts(lines, rows)


def read_rules_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagging rules as their editors wrote them, from the raw files of a collector."""
    return read_rules(spark.read.parquet(f"{data_dir.rstrip('/')}/collector_files.parquet"))


def stream_channel_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run, per-channel export counts over manifest lines, files and rows that stream in."""
    session.prepare(spark)
    root = session.scratch_path(spark, "channel-summary")
    stream.land(spark, data_dir, root)
    return stream.summary_from_landed(spark, root)


def stream_runs_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs from streamed lines, files and rows once all has arrived; return the metric table."""
    session.prepare(spark)
    root = session.scratch_path(spark, "stream-runs")
    store = ParquetStore(spark, f"{root}/store")
    stream.land(spark, data_dir, root)
    inputs = ld.Inputs(*(stream.landed(spark, root, name) for name in stream.LANDED),
                       read_input(spark, data_dir, "keyword_rules"))
    stream.apply_runs(store, inputs)
    return store.metrics()
