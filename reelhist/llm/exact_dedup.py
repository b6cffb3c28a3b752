"""Exact copies of texts: combined locally, then by salted digest groups, then over the salts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import SPACE, prepare, stage, text_or_empty

# A digest counts as hot above this share of all rows, so there are at most 1,000 hot digests.
HOT_SHARE = 1_000
SALTS = 64


def sha256(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when identical after each run of ASCII white space becomes one
    space; null counts as empty.  The row with the smallest id of its group stays.

    Grouping is by digest *and* full text at each step, so a digest collision never
    joins two texts.  Spark combines each task's rows before the shuffle.  Digests
    that hold over a thousandth of all rows are dealt out over salts, and the salts'
    winners are compared once more.

    Rows with a null id form groups like any other; a group of only such rows has a
    null ``keep_id`` and all its rows are kept.  Rows that repeat an id and a text get
    the same decision.  An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.regexp_replace(text_or_empty(text_col), SPACE, " ").alias("body"))
    rows = rows.withColumn("digest", digest(F.col("body")))
    digests = stage(rows.select("doc_id", "digest"), "text-digests")

    hot_from = max(1, digests.count() // HOT_SHARE)
    hot = (digests.groupBy("digest").count().filter(F.col("count") > hot_from)
           .select("digest", F.lit(True).alias("hot")))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    local = (rows.join(F.broadcast(hot), "digest", "left").withColumn("salt", salt)
             .groupBy("digest", "body", "salt")
             .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n")))
    # Only the salted groups meet again, so only their texts are kept for comparison.
    local = stage(local.withColumn("body", F.when(F.col("salt").isNotNull(), F.col("body"))), "text-groups")
    merged = (local.filter("salt is not null").groupBy("digest", "body")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    groups = (local.filter("salt is null").select("digest", "keep_id", "n")
              .unionByName(merged.select("digest", "keep_id", "n")))
    by_digest = stage(groups.groupBy("digest").agg(
        F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .filter("group_size > 1"), "text-copies")

    copies = by_digest.filter("texts = 1").drop("texts")
    found = digests.join(copies, "digest", "left")
    collided = by_digest.filter("texts > 1").select("digest")
    if not collided.isEmpty():
        found = (found.join(collided, "digest", "left_anti")
                 .unionByName(_by_text(rows.join(collided, "digest", "left_semi"))))
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")


def _by_text(rows: DataFrame) -> DataFrame:
    """Groups of the few rows whose digest stands for several texts, told apart by text."""
    groups = rows.groupBy("digest", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["digest", "body"]).select("digest", "doc_id", "keep_id", "group_size")
