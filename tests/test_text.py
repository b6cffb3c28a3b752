"""Golden cases for ids, cleaning, titles and the ordered tagging fold.

All texts, links and rules below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from reelhist.functions import text as tx
from reelhist.operators import catalog as cat

RULES = [
    (1, "red fox", "Red Fox"), (2, "fox", "Fox"), (3, "лисен", "Fox"), (4, "owl", "Owl"),
    (5, "owl club", "Owl Club"), (6, "sea-cat", "Sea Cat"), (7, "Moon", "Moon"),
    (8, " and co", "Company"), (9, "bear", "Bear"), (10, "", "Empty"),
]

CASES = [
    ("[Red Fox returns!] ep. 1", "Red Fox returns", "Red Fox", "none"),
    ("[Red fox and a fox]", "Red fox and a fox", "сборник", "Fox|Red Fox"),
    ("[ЛИСЕНОК meets Fox]", "ЛИСЕНОК meets Fox", "Fox", "none"),
    ("[Owl Club]", "Owl Club", "Owl", "none"),
    ("[Sea-Cat]", "SeaCat", "none", "none"),
    ("[Moon]", "Moon", "none", "none"),
    ("[Bowling]", "Bowling", "Owl", "none"),
    ("[befoxar]", "befoxar", "сборник", "Bear|Fox"),
    ("No brackets: owl", "o brackets: owl", "Owl", "none"),
    ("[Nothing] fox", "Nothing", "none", "none"),
    ("[A [big] bear]", "A [big", "none", "none"),
    ("[Bear and co]", "Bear and co", "сборник", "Bear|Company"),
    ("[]", "", "none", "none"),
    (None, None, "none", "none"),
    ("[Line\nfeed fox]", "Linefeed fox", "Fox", "none"),
]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "rule_no int, key string, project string")


def test_titles_and_tags(spark, rules):
    texts = spark.createDataFrame([(c[0],) for c in CASES], "raw_text string")
    got = {r["raw_text"]: (r["reel_name"], r["cartoon"], r["cartoon_collection"])
           for r in cat.tag_texts(texts, rules).collect()}
    for raw, name, cartoon, collection in CASES:
        assert got[raw] == (name, cartoon, collection), raw


def test_video_ids(spark):
    rows = [("https://www.tube.example/watch?v=abc\t", "abc"),
            ("https://www.tube.example/watch?v=abc&t=5", "abc&t=5"),
            ("https://www.tube.example/shorts/abc", "https://www.tube.example/shorts/abc"),
            ("  https://www.tube.example/watch?v=Abc ", "Abc"),
            ("\t 　", ""), (None, None)]
    df = spark.createDataFrame(rows, "url string, want string")
    out = df.select(tx.video_id("url").alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in out)


def test_publish_dates(spark):
    rows = [("2024-03-01 10:00:00", "2024-03-01"), ("2024-02-30 10:00:00", None),
            ("2024-3-1 10:00:00", None), ("01.03.2024", None), ("", None), (None, None),
            ("2024-03-01 24:00:00", None)]
    df = spark.createDataFrame(rows, "d string, want string")
    out = df.select(tx.publish_date("d").cast("string").alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in out), out


def test_strip_keeps_inner_space(spark):
    df = spark.createDataFrame([("\t a b  ",)], "s string")
    assert df.select(tx.strip_whitespace("s")).first()[0] == "a b"
    assert df.select(tx.rstrip_whitespace("s")).first()[0] == "\t a b"


def test_fired_rules_follow_the_walk(spark, rules):
    df = spark.createDataFrame([("befoxar",)], "name string").withColumn(
        "_rules", tx.rules_array(rules))
    fired = df.select(tx.fired_rules("name", F.col("_rules"))).first()[0]
    assert fired == ["2", "9"]
