"""Places over a whole table against Python's own sort."""

import random

from pyspark.sql import functions as F

from reelhist.operators.ranking import with_place


def test_places_follow_the_order_over_all_ranges(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 5, 5, 5, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    got = with_place(df, [F.desc_nulls_last("v"), F.col("id")], "place").collect()
    assert {r.id: r.place for r in got} == {r[0]: n for n, r in enumerate(order, 1)}
    ranked = with_place(df, [F.desc_nulls_last("v")], ties=True).collect()
    values = [r[1] for r in order]
    assert {(r.v, r["rank"]) for r in ranked} == {(v, values.index(v) + 1) for v in set(values)} and len(ranked) == 500


def test_an_empty_table_has_no_places(spark):
    got = with_place(spark.createDataFrame([], "v int"), [F.col("v")])
    assert got.columns == ["v", "rank"] and got.count() == 0
