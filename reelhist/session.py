"""Session settings and the shared folder for materialized tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs rely on.

    The cp1251 manifest needs Java's legacy charset names, and dates are
    compared as plain calendar dates in every job.  A task that writes a table
    partitioned by date keeps the files of its dates open, instead of sorting
    its rows by date first, which would spill.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "200")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; materialized tables need a shared folder")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/reelhist/{purpose}-{uuid.uuid4().hex}"


# Largest row count of a side that jobs broadcast on their own.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after counting that it is small.

    Compressed file sizes can make a large text table look small to the
    planner, which would then broadcast the wrong side.  Counting the small
    side first is cheap and bounds what is shipped to every executor; above
    the bound the planner and adaptive execution choose at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
