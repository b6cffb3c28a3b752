"""The video catalog: one row per video, tagged when first seen.

The catalog is insert-only.  A video's row is built from its first snapshot
row; later text changes are ignored unless the catalog is re-tagged.
Snapshots come without texts; those of the chosen rows are looked up in the export rows.
Tagging folds the ordered keyword rules over the title (see
``functions.text``); the rules travel as one array through a scalar
subquery, so every row is tagged in the JVM without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhist import schemas
from reelhist.functions import text as tx
from reelhist.operators.snapshot import _first_by, with_texts


def catalog_rows(first_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Catalog columns for one snapshot row per video.

    ``date`` is the publish date (exact ``yyyy-MM-dd HH:mm:ss``, else null),
    ``url`` the raw link, ``text`` the cleaned text; the title and both tag
    columns come from the ordered rule walk.
    """
    first_rows = first_rows.withColumn("_rules", tx.rules_array(rules))
    tags = tx.tag_columns(F.col("text"), F.col("_rules"))
    return first_rows.select(
        tx.publish_date("date").alias("date"),
        tags["reel_name"].alias("reel_name"),
        "yt_reel_id",
        tags["cartoon"].alias("cartoon"),
        tags["cartoon_collection"].alias("cartoon_collection"),
        "url",
        tags["text"].alias("text"),
    )


def first_rows(snapshot: DataFrame, order: list[str]) -> DataFrame:
    """One snapshot row per video, the least by ``order``."""
    return _first_by(snapshot, ["yt_reel_id"], order, ["url", "text_key", "date"])


def backfill_catalog(snapshot: DataFrame, rules: DataFrame, rows: DataFrame) -> DataFrame:
    """The catalog after all runs: each video from its earliest snapshot row."""
    return catalog_rows(with_texts(first_rows(snapshot, ["run_id", "line_no", "sheet_row"]), rows), rules)


def new_videos(run_snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Snapshot rows of videos the catalog does not hold yet."""
    return run_snapshot.join(catalog.select("yt_reel_id"), "yt_reel_id", "left_anti")


def run_catalog_rows(run_snapshot: DataFrame, catalog: DataFrame, rules: DataFrame, rows: DataFrame) -> DataFrame:
    """Catalog rows for the videos a run sees for the first time.

    New videos are found before tagging, so only they pay for the rule walk.
    """
    fresh = new_videos(run_snapshot, catalog)
    return catalog_rows(with_texts(first_rows(fresh, ["line_no", "sheet_row"]), rows), rules)


def reconcile(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Label each key as 'left_only', 'right_only' or 'both' (full outer join)."""
    lhs = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rhs = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    j = lhs.join(rhs, keys, "full_outer")
    side = (F.when(F.col("_l") & F.col("_r"), "both")
            .when(F.col("_l"), "left_only").otherwise("right_only"))
    return j.select(*keys, side.alias("side"))


def tag_texts(texts: DataFrame, rules: DataFrame, column: str = "raw_text") -> DataFrame:
    """Cleaned text, title and tags for every row of ``texts``."""
    texts = texts.withColumn("_rules", tx.rules_array(rules))
    tags = tx.tag_columns(F.col(column), F.col("_rules"))
    return texts.select(column, *[tags[c].alias(c) for c in
                                  ("text", "reel_name", "cartoon", "cartoon_collection")])


def tag_titles(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Tags for each distinct export text, the null text included."""
    texts = rows.select(F.col("text").alias("raw_text")).distinct()
    return tag_texts(texts, rules)


def retag_catalog(catalog: DataFrame, snapshot: DataFrame, rules: DataFrame, rows: DataFrame) -> DataFrame:
    """Re-tag each catalog video from its latest text; flag tags that change."""
    latest = snapshot.groupBy("yt_reel_id").agg(
        F.max_by("text_key", F.struct("run_id", -F.col("line_no"), -F.col("sheet_row")))
        .alias("text_key"))
    latest = with_texts(latest, rows).withColumn("_rules", tx.rules_array(rules))
    tags = tx.tag_columns(F.col("text"), F.col("_rules"))
    fresh = latest.select("yt_reel_id", tags["cartoon"].alias("new_cartoon"),
                          tags["cartoon_collection"].alias("new_collection"))
    j = catalog.select("yt_reel_id", "cartoon", "cartoon_collection").join(
        fresh, "yt_reel_id", "left")
    changed = ~(F.col("cartoon").eqNullSafe(F.col("new_cartoon"))
                & F.col("cartoon_collection").eqNullSafe(F.col("new_collection")))
    return j.select("yt_reel_id", F.col("new_cartoon").alias("cartoon"),
                    F.col("new_collection").alias("cartoon_collection"),
                    changed.alias("changed"))


def as_catalog(df: DataFrame) -> DataFrame:
    """Cast to the stored catalog schema."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CATALOG.fields])
