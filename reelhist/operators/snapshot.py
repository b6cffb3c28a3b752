"""From manifest lines, the file listing and decoded export rows to snapshots.

A collector run writes one manifest line per channel.  Each ``OK`` line
names an export file; the file's modification time dates its snapshot.
``slim_snapshot`` attributes every decoded export row to its run,
channel, file date and video id: the rows are joined to the manifest lines
and listing on ``path``, dealt out by video, and reduced there to the first row per
(run, channel, video).

Texts are by far the longest column, and a video has the same one in most runs.
So they stay out of all this: a row carries a short key of its text, and
``with_texts`` looks up the texts of the rows that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhist.functions.text import strip_whitespace, video_id
from reelhist.session import broadcast_if_small

MARKER = "+++"
OK = "OK"
FAILED = "failed"
NO_PATH = "none"

SLIM_COLUMNS = [
    "run_id", "yt_channel_id", "yt_reel_id", "data_date", "line_no", "sheet_row",
    "url", "views", "likes", "comments", "er", "text_key", "date",
]
SNAPSHOT_COLUMNS = [
    "run_id", "yt_channel_id", "yt_reel_id", "data_date", "line_no", "sheet_row",
    "url", "views", "likes", "comments", "er", "text", "date",
]


def data_lines(manifest: DataFrame) -> DataFrame:
    """Manifest lines other than the run marker lines."""
    return manifest.where(F.col("urls").isNull() | (F.col("urls") != MARKER))


def ok_lines(manifest: DataFrame) -> DataFrame:
    """Data lines whose flag is exactly 'OK'."""
    return data_lines(manifest).where(F.col("flag") == OK)


def channel_id(c: Column | str = "ch_id") -> Column:
    """Channel id of a manifest line, white space stripped; null when empty."""
    s = strip_whitespace(c)
    return F.when(F.length(s) > 0, s)


def dated_files(files: DataFrame) -> DataFrame:
    """The file listing with the snapshot date: the date part of ``modified``."""
    return files.select("path", F.to_date("modified").alias("data_date"))


def loaded_lines(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """OK lines with a channel id whose file is listed, dated by the file."""
    lines = ok_lines(manifest).select(
        "run_id", "line_no", "path", channel_id().alias("yt_channel_id"))
    return (lines.where(F.col("yt_channel_id").isNotNull())
            .join(dated_files(files), "path"))


def row_video_id(rows: DataFrame) -> Column:
    """The video id of an export row: its column ``yt_reel_id`` where the rows carry one, else from the link."""
    return F.col("yt_reel_id") if "yt_reel_id" in rows.columns else video_id("url").alias("yt_reel_id")


def text_key() -> Column:
    """A 64-bit hash that tells the texts of one video apart; null for a null text."""
    return F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key")


def with_texts(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """``keyed``, which has ``yt_reel_id`` and ``text_key``, with the ``text`` of each row.

    Each text of a video is sent once, however many export rows of a file part repeat it.  A video's
    texts stand in one row, so rows that are dealt out by video stay where they are.  Compressed, the
    texts can look small enough to broadcast, which the hint rules out.
    """
    texts = rows.where(F.col("text").isNotNull()).groupBy(row_video_id(rows)).agg(F.collect_set("text").alias("_texts"))
    found = F.get(F.filter("_texts", lambda text: F.xxhash64(text) == F.col("text_key")), F.lit(0))
    joined = keyed.join(texts.hint("merge"), "yt_reel_id", "left")
    return joined.select(*[c for c in keyed.columns if c != "text_key"], found.alias("text"))


def candidate_rows(manifest: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every export row that can enter a snapshot, repeated copies included.

    A row qualifies when its file is named by an OK line with a channel id,
    the file is listed, and the row yields a non-empty video id.  Of its text it has the key.
    """
    r = rows.select(
        "path", "sheet_row", "url", "views", "likes", "comments", "er", text_key(), "date",
        row_video_id(rows))
    r = r.where(F.col("yt_reel_id").isNotNull() & (F.length("yt_reel_id") > 0))
    return r.join(broadcast_if_small(loaded_lines(manifest, files)), "path")


def _first_by(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` values.

    ``row_number() = 1`` lets Spark keep only each key's first row before a
    shuffle, and unused columns are pruned through it.  Rows
    that tie on ``order`` are copies of each other here, so any is the answer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rest = [c for c in cols if c not in order]
    ranked = df.select(*keys, *order, *rest, F.row_number().over(w).alias("_rn"))
    return ranked.where(F.col("_rn") == 1).select(*keys, *order, *rest)


def slim_snapshot(manifest: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per (run, channel, video): its lowest line, then lowest sheet row; of its text the key.

    The rows are dealt out by video alone, so whatever is worked out per video
    afterwards needs no further shuffle.
    """
    cand = candidate_rows(manifest, files, rows).repartition("yt_reel_id")
    out = _first_by(
        cand, ["run_id", "yt_channel_id", "yt_reel_id"], ["line_no", "sheet_row"],
        ["data_date", "url", "views", "likes", "comments", "er", "text_key", "date"])
    return out.select(*SLIM_COLUMNS)


def export_snapshot(manifest: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """The slim snapshot with the raw texts."""
    return with_texts(slim_snapshot(manifest, files, rows), rows).select(*SNAPSHOT_COLUMNS)


def video_observations(snapshot: DataFrame) -> DataFrame:
    """A run's metric observations: one row per (run, video, file date).

    Of the channels a video appears under with the same file date, the row
    with the lowest line, then sheet row, wins.
    """
    return _first_by(
        snapshot, ["run_id", "yt_reel_id", "data_date"], ["line_no", "sheet_row"],
        ["views", "likes", "comments", "er"])


def latest_run_id(manifest: DataFrame) -> Column:
    """Scalar subquery: the greatest run id of the manifest."""
    return manifest.select(F.max("run_id")).scalar()


def run_dates(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Per run: how many OK lines have a listed file, their date range and run date.

    The run date, used to date carried-forward rows, is the file date of the
    OK line with the greatest ``line_no`` whose file is listed.
    """
    lines = data_lines(manifest).select("run_id", "line_no", "flag", "path")
    dated = lines.join(dated_files(files), "path", "left")
    has_file = (F.col("flag") == OK) & F.col("data_date").isNotNull()
    return dated.groupBy("run_id").agg(
        F.count(F.when(has_file, 1)).alias("n_files"),
        F.min(F.when(has_file, F.col("data_date"))).alias("first_date"),
        F.max(F.when(has_file, F.col("data_date"))).alias("last_date"),
        F.max(F.when(has_file, F.struct("line_no", "data_date")))["data_date"].alias("run_date"),
    )


def snapshot_problems(manifest: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """OK lines whose export cannot be loaded, with the first problem found.

    Problems, in order: 'no channel id', 'no path', 'missing file',
    'empty file'.  Lines without a problem are absent.
    """
    lines = ok_lines(manifest).select("run_id", "line_no", "path", channel_id().alias("_ch"))
    listed = files.select("path", F.lit(True).alias("_listed")).dropDuplicates(["path"])
    filled = rows.select("path").distinct().withColumn("_filled", F.lit(True))
    j = lines.join(listed, "path", "left").join(filled, "path", "left")
    problem = (F.when(F.col("_ch").isNull(), "no channel id")
               .when(F.col("path").isNull() | (F.col("path") == NO_PATH), "no path")
               .when(F.col("_listed").isNull(), "missing file")
               .when(F.col("_filled").isNull(), "empty file"))
    return (j.select("run_id", "line_no", "path", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
