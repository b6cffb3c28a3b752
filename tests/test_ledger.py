"""Every line and row gets one outcome, on small rows made up for the test."""

import datetime as dt

from reelhist import jobs, schemas
from reelhist.sources.tables import read_rules

URL = "https://www.tube.example/watch?v="


def test_kept_rows_are_the_snapshot(spark, small_dir):
    got = jobs.load_ledger(spark, small_dir)
    kept = {r.run_id: r.n for r in got.where("outcome = 'kept'").collect()}
    assert kept == {r.run_id: r["count"] for r in jobs.export_snapshot(spark, small_dir).groupBy("run_id").count().collect()}


def test_rules_keep_order_and_spaces(spark):
    text = "\ufeffkey;project;channel\r\n Кот ;Cats;any\r\n\r\n;Empty;\n-x;P ;any\n-x;P ;any"
    files = spark.createDataFrame([("./ref/vocabulary.csv", text.encode()), ("other", b"a")], "path string, content binary")
    assert [tuple(r) for r in read_rules(files).orderBy("rule_no").collect()] == [
        (1, " Кот ", "Cats", "any"), (2, None, "Empty", None), (3, "-x", "P ", "any"), (4, "-x", "P ", "any")]
    assert read_rules(files.where("path = 'other'")).count() == 0
