"""Readers for the raw input tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhist import schemas


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table (``<data_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_rules(files: DataFrame, path: str = "./ref/vocabulary.csv") -> DataFrame:
    """The tagging rules from their text file: ``rule_no, key, project, channel``.

    ``files`` has ``path`` and ``content``.  Order, case and outer spaces are
    kept, since matching depends on them; blank lines and the byte-order mark
    are not rules.  Empty fields are null, and without the file there are no rows.
    """
    text = F.regexp_replace(F.decode("content", "UTF-8"), "^\ufeff", "")
    lines = F.slice(F.split(text, "\r?\n"), 2, 1 << 30)
    rules = files.where(F.col("path") == path).select(
        F.posexplode(F.filter(lines, lambda line: ~line.rlike(r"^\s*$"))).alias("at", "line"))
    fields = F.split("line", ";", -1)
    names = ["key", "project", "channel"]
    return rules.select((F.col("at") + 1).cast("int").alias("rule_no"),
                        *[F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)])
