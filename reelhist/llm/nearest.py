"""Approximate nearest neighbours by inner product: multiprobe hashing with p-stable projections."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhist.llm.common import prepare, share, stage

TABLES = 3
PROJECTIONS = 3
PROBES = 22
# One more chunk of every bucket per so many vectors, and per so many queries.
INDEX_CHUNK = 200_000
QUERY_CHUNK = 50_000
# Vectors a task compares at a time with the queries whose buckets held too few.
SCAN_CHUNK = 20_000


@dataclass
class StableHash:
    """Per table, ``k`` Gaussian projections cut into cells of one width.

    Vectors get one more component that makes them all equally long, so that the
    largest inner product is the smallest distance, which these cells preserve.
    """

    directions: np.ndarray  # tables x k x (dimensions + 1)
    offsets: np.ndarray  # tables x k, in cells
    width: float
    longest: float

    @classmethod
    def draw(cls, dimensions: int, longest: float, k: int = PROJECTIONS, tables: int = TABLES, seed: int = 0) -> StableHash:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(tables, k, dimensions + 1)), rng.random((tables, k)), 1.5 * longest, longest)

    def places(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Projections in cells: rows x tables x k."""
        x = np.asarray(x, dtype=np.float64)
        if query:
            x = x * (self.longest / np.linalg.norm(x, axis=1, keepdims=True))
            extra = np.zeros(len(x))
        else:
            extra = np.sqrt(np.maximum(0.0, self.longest ** 2 - (x ** 2).sum(axis=1)))
        full = np.column_stack([x, extra])
        return np.einsum("nd,tkd->ntk", full, self.directions, optimize=True) / self.width + self.offsets

    def buckets(self, x: np.ndarray) -> np.ndarray:
        return _cell_key(np.floor(self.places(x, query=False)).astype(np.int64))

    def probes(self, x: np.ndarray, count: int) -> np.ndarray:
        """Each query's ``count`` likeliest buckets per table: rows x tables x count.

        A step to a neighbouring cell costs the squared distance to its border; the
        sets of steps with the lowest sums are the likeliest to hold a near vector.
        """
        at = self.places(x, query=True)
        cell = np.floor(at)
        left = at - cell
        steps = np.array(list(itertools.product((0, -1, 1), repeat=at.shape[2])))
        cost = np.stack([np.zeros_like(left), left ** 2, (1 - left) ** 2], axis=-1)
        total = sum(cost[:, :, i, steps[:, i]] for i in range(at.shape[2]))
        best = np.argsort(total, axis=2, kind="stable")[:, :, :count]
        return _cell_key(cell[:, :, None, :].astype(np.int64) + steps[best])


def _cell_key(cells: np.ndarray) -> np.ndarray:
    key = np.zeros(cells.shape[:-1], dtype=np.int64)
    for i in range(cells.shape[-1]):
        key = key * 1009 + cells[..., i] + 500
    return key


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = PROBES, seed: int = 0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query, itself left out.

    With fewer than ``k`` other rows, all of them come back.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers); queries are rows of
    ``vectors``.  Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id.

    Equal vectors are searched once, and only their ``k + 1`` smallest ids can appear, so
    a vector that many rows share costs no more than another.  Every distinct vector is in
    every table of buckets.  Candidates are compared exactly, in double precision.

    Vectors that are null, zero or hold a null or non-finite number take no part, nor do
    those of another length than the most common one.  A query whose visited buckets hold
    too few rows is compared with every vector instead.
    """
    spark = prepare(vectors.sparkSession)
    clean = stage(_usable(vectors), "vectors")
    sizes = clean.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    clean = clean.filter(F.size("v") == sizes.d)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    distinct = stage(clean.groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("rows")), "distinct-vectors")
    count, total, longest = distinct.agg(F.count("*"), F.sum("rows"), F.max(norm)).first()
    asked = (_usable(queries).join(distinct, "v").select(F.col("vec_id").alias("query_id"), "rep"))
    asked = stage(asked, "queries")
    asked_reps = distinct.join(asked.select("rep").distinct(), "rep")

    hashes = share(spark, StableHash.draw(sizes.d, longest, seed=seed))
    parts, query_parts = 1 + count // INDEX_CHUNK, 1 + asked.count() // QUERY_CHUNK

    def deal(table: DataFrame, buckets_of, own_parts: int, other_parts: int) -> DataFrame:
        """Each vector once per bucket and chunk of the other side; ``buckets_of`` gives rows x tables x buckets."""

        def place(batches):
            for pdf in batches:
                if not len(pdf):
                    continue
                x = np.stack(pdf["v"].to_numpy()).astype(np.float64)
                ids = pdf["rep"].to_numpy()
                own = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % own_parts
                keys = buckets_of(x)
                n = keys.shape[2]
                for t, c in itertools.product(range(keys.shape[1]), range(other_parts)):
                    yield pd.DataFrame({"t": t, "bucket": keys[:, t].ravel(), "own": np.repeat(own, n), "other": c,
                                        "rep": np.repeat(ids, n), "x": np.repeat([r.tobytes() for r in x], n)})

        return table.select("rep", "v").mapInPandas(place, "t int, bucket long, own int, other int, rep long, x binary")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, x = left["rep"].to_numpy(), np.frombuffer(b"".join(left["x"]), np.float64).reshape(len(left), -1)
            order = np.argsort(ids)
            ids, x = ids[order], x[order]
            for at in range(0, len(right), 256):
                part = right.iloc[at:at + 256]
                q = np.frombuffer(b"".join(part["x"]), np.float64).reshape(len(part), -1)
                score = q @ x.T
                best = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
                found.append(pd.DataFrame({"query": np.repeat(part["rep"].to_numpy(), best.shape[1]), "rep": ids[best].ravel(),
                                           "score": np.take_along_axis(score, best, axis=1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "rep": [], "score": []})

    def matches(index: DataFrame, asking: DataFrame) -> DataFrame:
        keys = ["t", "bucket", "own", "other"]
        asking = asking.select("t", "bucket", F.col("other").alias("own"), F.col("own").alias("other"), "rep", "x")
        return (index.groupBy(*keys).cogroup(asking.groupBy(*keys))
                .applyInPandas(compare, "query long, rep long, score double"))

    def best_of(pairs: DataFrame) -> DataFrame:
        first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "rep"))
        return (pairs.groupBy("query", "rep").agg(F.max("score").alias("score"))
                .withColumn("n", first).filter(F.col("n") <= k + 1).drop("n"))

    found = stage(best_of(matches(deal(distinct, lambda x: hashes().buckets(x)[:, :, None], parts, query_parts),
                                  deal(asked_reps, lambda x: hashes().probes(x, probes), query_parts, parts))), "found")
    held = found.join(distinct.select("rep", "rows"), "rep").groupBy("query").agg(F.sum("rows").alias("held"))
    short = stage(asked_reps.join(held, F.col("rep") == F.col("query"), "left")
                  .filter(F.coalesce("held", F.lit(0)) < min(k + 1, total)).select("rep", "v"), "short-queries")
    few = short.count()
    if few:
        blocks, query_blocks = 1 + count // SCAN_CHUNK, 1 + few // QUERY_CHUNK
        everywhere = lambda x: np.zeros((len(x), 1, 1), np.int64)
        found = best_of(found.unionByName(matches(deal(distinct, everywhere, blocks, query_blocks),
                                                  deal(short, everywhere, query_blocks, blocks))))

    member = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    members = (clean.withColumn("n", member).filter(F.col("n") <= k + 1).join(distinct, "v").select("rep", "vec_id"))
    # Per distinct query vector, k + 1 rows are enough for every row that asks with it.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = found.join(members, "rep").withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    answers = answers.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    near = F.slice(F.filter("near", lambda r: r["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(answers, F.col("rep") == F.col("query")).select("query_id", F.posexplode(near))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", "col.score"))


def _usable(vectors: DataFrame) -> DataFrame:
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter("vec_id is not null and embedding is not null").select("vec_id", v.alias("v"))
            .filter(finite & F.exists("v", lambda x: x != 0)))
