"""Places in one order over a whole table, without sending the table through one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhist.session import scratch_path


def with_place(df: DataFrame, order: list[Column], name: str = "rank", ties: bool = False) -> DataFrame:
    """``df`` with each row's place (from 1) when all rows stand in ``order``.

    With ``ties``, rows equal in ``order`` share the lowest of their places; without, each has its own.
    Rows are dealt to ranges of the order and written to the shared folder.  A row's place is
    its place in the range plus the sizes of the ranges before, which is one number per range.
    """
    path = scratch_path(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    dealt = df.sparkSession.read.parquet(path)
    sizes = sorted((r["__range"], r["count"]) for r in dealt.groupBy("__range").count().collect())
    before = accumulate((n for _, n in sizes[:-1]), initial=0)
    offsets = F.create_map(*[F.lit(x) for (part, _), n in zip(sizes, before) for x in (part, n)]) if sizes else F.create_map()
    place = (F.rank if ties else F.row_number)().over(Window.partitionBy("__range").orderBy(*order))
    offset = offsets[F.col("__range")] if sizes else F.lit(0)
    return dealt.withColumn(name, (place + offset).cast("long")).drop("__range")
