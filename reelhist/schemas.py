"""Declared schemas of the raw inputs and of the three stored tables.

Every reader in the package passes one of these to ``spark.read.schema``
so that no job depends on schema inference, and every writer casts to the
stored schema before appending.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs -----------------------------------------------------------------

EXPORT_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("social", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("unused", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("er", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

EXPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
])

MANIFEST_LINES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("urls", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ch_id", T.StringType()),
    T.StructField("trash", T.StringType()),
])

CHANNELS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unused", T.IntegerType()),
    T.StructField("yt_channel_id", T.StringType()),
    T.StructField("flag_closed", T.IntegerType()),
])

CHANNEL_LIST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url_alt", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("category", T.StringType()),
])

KEYWORD_RULES = T.StructType([
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("channel", T.StringType()),
])

COLLECTOR_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

INPUTS = {
    "collector_files": COLLECTOR_FILES,
    "export_rows": EXPORT_ROWS,
    "export_files": EXPORT_FILES,
    "manifest_lines": MANIFEST_LINES,
    "channels": CHANNELS,
    "channel_list": CHANNEL_LIST,
    "keyword_rules": KEYWORD_RULES,
}

# Stored tables ----------------------------------------------------------------

CATALOG = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("reel_name", T.StringType()),
    T.StructField("yt_reel_id", T.StringType()),
    T.StructField("cartoon", T.StringType()),
    T.StructField("cartoon_collection", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
])

MEMBERSHIP = T.StructType([
    T.StructField("yt_reel_id", T.StringType()),
    T.StructField("yt_channel_id", T.StringType()),
    T.StructField("yt_reel_date_add", T.DateType()),
    T.StructField("yt_reel_date_removed", T.DateType()),
])

METRICS = T.StructType([
    T.StructField("yt_reel_id", T.StringType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("er", T.DoubleType()),
    T.StructField("likes_delta", T.LongType()),
    T.StructField("views_delta", T.LongType()),
    T.StructField("delta_days", T.LongType()),
    T.StructField("removed", T.LongType()),
])

METRIC_COLUMNS = [f.name for f in METRICS.fields]
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
MEMBERSHIP_COLUMNS = [f.name for f in MEMBERSHIP.fields]
