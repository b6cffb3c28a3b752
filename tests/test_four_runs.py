"""Jobs over four made-up runs, against their expected rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from four_runs import write_inputs
from helpers import norm
from reelhist import jobs, schemas
from reelhist.operators import metrics as met

# id, date in March, views, likes, comments, er, likes gained, views gained, days since the baseline, removed
METRICS = [
    ("v1", 1, 100, 10, 1, 0.11, 10, 100, 0, 0),
    ("v2", 1, 50, 5, 0, 0.10, 5, 50, 0, 0),
    ("v3", 1, 10, 1, 0, 0.10, 1, 10, 0, 0),
    ("v1", 2, 130, 9, 2, 0.08, -1, 30, 1, 0),
    ("v2", 2, 50, 5, 0, 0.10, 0, 0, 1, 1),
    ("v3", 2, 15, 2, 0, 0.13, 1, 5, 1, 0),
    ("v4", 2, 7, 0, 0, 0.0, 0, 7, 0, 0),
    ("v1", 5, 190, 12, 2, 0.07, 3, 60, 3, 0),
    ("v2", 5, 50, 5, 0, 0.10, 0, 0, 3, 1),
    ("v3", 5, 15, 2, 0, 0.13, 0, 0, 3, 1),
    ("v4", 5, 7, 0, 0, 0.0, 0, 0, 3, 1),
    ("v1", 6, 200, 12, 3, 0.07, 0, 10, 1, 0),
    ("v2", 6, 80, 6, 1, 0.09, 1, 30, 1, 1),
    ("v3", 6, 40, 4, 1, 0.12, 2, 25, 1, 1),
    ("v4", 6, 7, 0, 0, 0.0, 0, 0, 1, 1),
    ("v5", 6, 1, 0, 0, 0.0, 0, 1, 0, 0),
]


def march(day):
    return dt.date(2024, 3, day)


def metric_rows(keep=lambda r: True):
    return [(r[0], march(r[1]), *r[2:]) for r in METRICS if keep(r)]


LATEST = metric_rows(lambda r: r[1] == 6)
MEMBERS = [("v1", "A", march(1), None), ("v2", "A", march(1), march(2)), ("v3", "B", march(1), None),
           ("v4", "B", march(2), march(6)), ("v5", "B", march(6), None)]
CATALOG = [("v1", "Red fox", "Fox", "none"), ("v2", "Brown bear", "Bear", "none"),
           ("v3", "Fox and bear", "сборник", "Bear|Fox"), ("v4", "Quiet day", "none", "none"),
           ("v5", "Quiet fox", "Fox", "none")]
CATALOG_COLUMNS = "yt_reel_id reel_name cartoon cartoon_collection"
LINK = "https://www.tube.example/channel/"

# Job, the columns compared (all when empty), and its rows.
EXPECTED = [
    ("replay_runs", "", metric_rows()),
    ("typed_table_round_trip", "", metric_rows()),
    ("stats_history_revive", "", [(*r[:9], 0) if r[0] in ("v2", "v3") and r[1] == march(6) else r for r in metric_rows()]),
    ("run_metric_rows", "", [r for r in LATEST if r[0] != "v4"]),
    ("carry_forward_rows", "", [r for r in LATEST if r[0] == "v4"]),
    ("load_latest_run", "", LATEST),
    ("latest_snapshot", "", LATEST),
    ("latest_date", "", [(march(6),)]),
    ("last_dates", "", [(f"v{i}", march(6)) for i in range(1, 6)]),
    ("negative_deltas", "", [("v1", march(2), 130, 30, 9, -1)]),
    ("backfill_catalog", CATALOG_COLUMNS, CATALOG),
    ("load_run_catalog_rows", CATALOG_COLUMNS, CATALOG[-1:]),
    ("retag_catalog", "", [(r[0], r[2], r[3], False) for r in CATALOG]),
    ("reconcile_snapshot_catalog", "", [("v1", "both"), ("v2", "both"), ("v3", "both"), ("v4", "right_only"), ("v5", "left_only")]),
    ("backfill_memberships", "", MEMBERS),
    ("load_run_memberships", "", MEMBERS),
    ("membership_channel_scope", "", MEMBERS),
    ("membership_reopen", "", [*MEMBERS, ("v2", "A", march(6), None)]),
    ("new_memberships", "", [("B", "v5", march(6))]),
    ("missing_memberships", "", [("B", "v4", march(2), None)]),
    ("channel_membership_churn", "", [("A", march(1), 2, 0), ("A", march(2), 0, 1), ("B", march(1), 1, 0),
                                      ("B", march(2), 1, 0), ("B", march(6), 1, 1)]),
    ("load_summary", "", [("catalog_insert", 1), ("membership_open", 1), ("membership_close", 1), ("metric_new", 1),
                          ("metric_existing", 3), ("metric_removed", 1), ("file_problem", 0)]),
    ("write_retry_list", "line", [(f"Channel C;{LINK}C;{LINK}C;cartoon;",)]),
    ("write_run_manifest", "line", [("+++;+;+;+;",), (f"{LINK}A;OK;./data/20240306-1000_A.xlsx;Channel A;cartoon;A;",),
                                    (f"{LINK}B;OK;./data/20240306-1000_B.xlsx;Channel B;cartoon;B;",),
                                    (f"{LINK}C;failed;none;Channel C;cartoon;C;",)]),
    ("unregistered_manifest_channels", "", [("B", 4, "20240306-1000")]),
    ("keyword_rule_hits", "", [(1, 3), (2, 2)]),
    ("franchise_cooccurrence", "", [("Bear", "Fox", 1)]),
    ("untagged_title_words", "", [("day", 1), ("quiet", 1)]),
    ("channel_franchise_share", "", [("A", "Bear", 1, 1 / 2), ("A", "Fox", 1, 1 / 2), ("B", "Fox", 1, 1 / 3),
                                     ("B", "none", 1, 1 / 3), ("B", "сборник", 1, 1 / 3)]),
    ("publish_to_first_seen", "yt_reel_id lag_days", [("v1", 2), ("v2", 2), ("v3", 2), ("v4", 3), ("v5", 7)]),
    ("approx_distinct_videos_per_channel", "", [("A", 2.0), ("B", 3.0)]),
]


def ordered(rows):
    return sorted((tuple(map(norm, r)) for r in rows), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, tmp_path_factory.mktemp("four") / "in")


@pytest.mark.parametrize("job, columns, rows", EXPECTED, ids=[e[0] for e in EXPECTED])
def test_rows(spark, folder, job, columns, rows):
    got = getattr(jobs, job)(spark, folder)
    assert ordered(got.select(*columns.split() or got.columns).collect()) == ordered(rows)


def test_stale_videos_and_their_last_rows(spark):
    rows = metric_rows(lambda r: r[1] < 6 or r[0] in ("v1", "v5"))
    stats = spark.createDataFrame(rows, schemas.METRICS)
    assert ordered(met.stale_videos(stats).collect()) == ordered((v, march(5)) for v in ("v2", "v3", "v4"))
    assert ordered(met.last_rows_of_stale(stats).collect()) == \
        ordered(metric_rows(lambda r: r[1] == 5 and r[0] != "v1"))


def test_appending_leaves_stored_files_alone(spark, tmp_path):
    stats, path = spark.createDataFrame(metric_rows(), schemas.METRICS), tmp_path / "metrics"
    jobs.append_metrics(stats.where("data_date < '2024-03-06'"), str(path))
    before = {p: (p.stat().st_mtime_ns, p.read_bytes()) for p in path.rglob("*.parquet")}
    jobs.append_metrics(stats.where("data_date = '2024-03-06'"), str(path))
    assert before and all((p.stat().st_mtime_ns, p.read_bytes()) == was for p, was in before.items())
    assert ordered(spark.read.schema(schemas.METRICS).parquet(str(path)).select(stats.columns).collect()) == ordered(metric_rows())


def rows_by_task(spark):
    """Metric rows of three dates in each of four tasks; ``views`` is the task's number."""
    return spark.range(0, 400, 1, 4).select(*[
        {"data_date": F.date_add(F.lit("2024-03-01"), (F.col("id") % 3).cast("int")), "views": F.spark_partition_id()}
        .get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in schemas.METRICS.fields])


def tasks_per_file(table):
    files = table.groupBy(F.input_file_name()).agg(F.countDistinct("views").alias("tasks"), F.count("*").alias("n")).collect()
    assert sum(f["n"] for f in files) == 400
    return {f["tasks"] for f in files}


def test_appending_by_date_moves_no_row_to_another_task(spark, tmp_path):
    jobs.append_metrics(rows_by_task(spark), str(tmp_path / "metrics"))
    assert tasks_per_file(spark.read.schema(schemas.METRICS).parquet(str(tmp_path / "metrics"))) == {1}


def test_a_result_kept_by_date_moves_no_row_to_another_task(spark):
    assert tasks_per_file(jobs._materialize(rows_by_task(spark), "metrics", "data_date")) == {1}


def test_run_over_midnight_and_late_file(spark, tmp_path):
    folder = write_inputs(spark, tmp_path / "in", {("20240302-1000", "B"): dt.datetime(2024, 3, 3, 0, 10),
                                                   ("20240306-1000", "B"): dt.datetime(2024, 3, 9, 8, 0)})
    runs = {r["run_id"] for r in jobs.midnight_runs(spark, folder).collect()}
    assert runs == {"20240302-1000", "20240306-1000"}
    assert [r["path"] for r in jobs.late_export_files(spark, folder).collect()] == ["./data/20240306-1000_B.xlsx"]
    stats = {(r["yt_reel_id"], r["data_date"].day): r for r in jobs.replay_runs(spark, folder).collect()}
    assert stats["v3", 3]["views_delta"] == 5 and stats["v3", 3]["delta_days"] == 2
    loaded = jobs.load_latest_run(spark, folder).collect()
    assert ordered(loaded) == ordered(r for (_, day), r in stats.items() if day >= 6)
