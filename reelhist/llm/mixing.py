"""Mix sources to target weights by apportioning equal blocks of words."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelhist.llm.common import WORD, prepare, stage, text_or_empty

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 16
SHARD_WORDS = 65_536
MAX_SHARDS = 1_024


def capped_targets(sizes: list[int], weights: list[float], total: float, cap: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``cap`` times its size, the excess is shared again."""
    targets = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= cap * sizes[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(cap * sizes[i])
        free -= full
        left = max(0.0, total - sum(targets))
    return targets


def sainte_lague(weights: list[float], seats: int) -> list[int]:
    """Whole seats by highest quotients ``weight / (2 * seats so far + 1)``; ties go to the first.

    Rounding each exact share is already an apportionment by that rule for a nearby
    number of seats, so only the difference is dealt out one seat at a time.
    """
    total = sum(weights)
    if not total or seats <= 0:
        return [0] * len(weights)
    out = [int(w * seats / total + 0.5) for w in weights]
    gap = seats - sum(out)
    if gap > 0:
        queue = [(-w / (2 * s + 1), i) for i, (w, s) in enumerate(zip(weights, out)) if w]
        heapq.heapify(queue)
        for _ in range(gap):
            _, i = heapq.heappop(queue)
            out[i] += 1
            heapq.heappush(queue, (-weights[i] / (2 * out[i] + 1), i))
    elif gap < 0:
        queue = [(w / (2 * s - 1), -i) for i, (w, s) in enumerate(zip(weights, out)) if s]
        heapq.heapify(queue)
        for _ in range(-gap):
            _, i = heapq.heappop(queue)
            out[-i] -= 1
            if out[-i]:
                heapq.heappush(queue, (weights[-i] / (2 * out[-i] - 1), i))
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, source, size, source_size, target, taken``.

    The mix holds ``total_share`` times all words.  ``weights`` repeat over the sources in
    code point order, a null source last.  A source is taken at most ``max_repeats`` times.

    Each source is cut into shards of documents.  Blocks of 16 words go to the shards by
    highest quotients.  A shard's documents stand in a seeded order, as a line that
    starts again at its end, and the shard gives the first blocks of that line.  So a
    document is taken whole, repeated or left out, and one per shard is cut.

    Null texts have size 0 and give nothing.  Rows that repeat an id are documents of
    their own.  What the driver holds is one row per source and shard, 1,024 shards a
    source at most.
    """
    spark = prepare(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stage(docs.select("doc_id", F.col("source").cast("string").alias("source"), key.alias("source_key"),
                              F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")), "doc-sizes")

    found = {r.source_key: r.size for r in sized.groupBy("source_key").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda k: (k == "", k))
    sizes = [found[k] for k in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))],
                             total_share * sum(sizes), max_repeats)
    source_plan = spark.createDataFrame(
        [(k, s, t, min(MAX_SHARDS, s // SHARD_WORDS + 1)) for k, s, t in zip(names, sizes, targets)],
        "source_key string, source_size long, target double, shards int")
    sharded = sized.join(F.broadcast(source_plan), "source_key").withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards")).cast("int"))

    by_source = dict(zip(names, zip(sizes, targets)))
    units = sorted(tuple(r) for r in sharded.groupBy("source_key", "shard").agg(F.sum("size")).collect())
    shares = [by_source[k][1] * z / by_source[k][0] if z else 0.0 for k, _, z in units]
    blocks = sainte_lague(shares, round(sum(shares) / BLOCK_WORDS))
    quota = spark.createDataFrame(
        [(k, j, z, min(b * BLOCK_WORDS, max_repeats * z)) for (k, j, z), b in zip(units, blocks)],
        T.StructType([T.StructField("source_key", T.StringType()), T.StructField("shard", T.IntegerType()),
                      T.StructField("line", T.LongType()), T.StructField("quota", T.LongType())]))

    order = Window.partitionBy("source_key", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.when(F.col("line") > 0, F.floor(F.col("quota") / F.col("line"))).otherwise(0)
    rest = F.col("quota") - whole * F.col("line")
    part = F.greatest(F.lit(0), F.least("end", rest) - (F.col("end") - F.col("size")))
    return (sharded.withColumn("end", end).join(F.broadcast(quota), ["source_key", "shard"])
            .select("doc_id", "source", "size", "source_size", "target",
                    (whole * F.col("size") + part).cast("long").alias("taken")))


def take_words(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, the last time cut after the words taken.

    ``mix`` has ``doc_id, size, taken``.  The columns of ``docs`` stay as they are.  Rows that
    repeat an id share the largest size and number of words taken.
    """
    columns = docs.columns
    plan = mix.filter("taken > 0").groupBy(F.col("doc_id").alias("__id")).agg(F.max("size").alias("__size"), F.max("taken").alias("__taken"))
    whole = F.floor((F.col("__taken") - 1) / F.col("__size"))
    copies = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("__id"))).withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"), whole)))
    left = (F.col("__taken") - F.col("__copy") * F.col("__size")).cast("int")
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, F.lit(1), left), "")
    return copies.withColumn("text", F.when(left >= F.col("__size"), F.col("text")).otherwise(cut)).select(columns)
