"""From raw documents to token ids: drop toxic texts and copies, mix the sources, encode.

``run`` applies the stages in order; each one's result is written to the cluster's shared
folder and read back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhist.llm import bpe, exact_dedup, jobs, mixing, ngram_join, toxicity
from reelhist.llm.common import SPACE, stage, text_or_empty


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the limit, by a model fitted on the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_score(docs, model) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts; of rows that repeat an id and a text, one."""
    found = exact_dedup.exact_copies(docs)
    dropped = found.filter("not kept").select(F.col("doc_id").alias("__id"), F.col("digest").alias("__dropped")).distinct()
    named = docs.withColumn("__digest", exact_dedup.sha256(F.regexp_replace(text_or_empty(), SPACE, " ")))
    same = (named["__digest"] == dropped["__dropped"]) & named["doc_id"].eqNullSafe(dropped["__id"])
    return named.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "__digest"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; rows that share an id are told apart by their text."""
    found = ngram_join.near_groups(docs)
    dropped = found.filter("not kept").select(F.col("doc_id").alias("__id"), F.col("row_key").alias("__dropped")).distinct()
    keyed = docs.withColumn("__key", ngram_join.row_key())
    same = (keyed["__key"] == dropped["__dropped"]) & keyed["doc_id"].eqNullSafe(dropped["__id"])
    return keyed.join(dropped, same, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their weights; documents may repeat, be cut or be left out."""
    return mixing.take_words(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    coded = docs.select("doc_id", "source", "lang", bpe.encode_decode(docs, jobs.tokenizer_file()).alias("coded"))
    return coded.select("doc_id", "source", "lang", "coded.n_tokens", "coded.ids", "coded.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
