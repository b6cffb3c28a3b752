"""The operators applied to the tables of a data folder, one job each, taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhist.llm import (bpe, centroids, exact_dedup, language_id, licenses, long_repeats, mixing, nearest, ngram_join,
                          resampling, shared_passages, token_store, toxicity)
from reelhist.session import scratch_path

WORD_BPE = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the word-level BPE file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_BPE), encoding="utf-8") as f:
        return f.read()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact_dedup.exact_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is known."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(docs, models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as searchable token files, and each document's place as read back from them."""
    path = scratch_path(spark, "token-files")
    token_store.write_tokens(_table(spark, data_dir, "documents"), tokenizer_file(), path, END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents")
    coded = docs.select("doc_id", bpe.encode_decode(docs, tokenizer_file()).alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur elsewhere are cut."""
    cut = long_repeats.cut_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence families its notices name, and the notices themselves."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", licenses.license_notices(docs).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def texts_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 words that an earlier one holds are cut."""
    cut = shared_passages.cut_shared(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with every document's weight."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among 16, after three rounds."""
    return centroids.cluster(_table(spark, data_dir, "embeddings"))
