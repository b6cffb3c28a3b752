"""Snapshots carry keys in place of texts, and the texts come back to the right rows."""

from reelhist import schemas
from reelhist.operators import snapshot as snap

LINK = "https://www.tube.example/watch?v="


def test_texts_stay_out_of_the_snapshot_and_return_to_their_rows(spark):
    # Made-up rows: one video changes its text, one has none, and two videos share a text.
    texts = [("f1", "v1", "old"), ("f2", "v1", "new"), ("f1", "v2", None), ("f2", "v2", "new"), ("f2", "v3", "old")]
    rows = spark.createDataFrame(
        [(path, i, LINK + video, "tube", 1, 0, 1, 1, 0.1, text, None) for i, (path, video, text) in enumerate(texts)], schemas.EXPORT_ROWS)
    lines = spark.createDataFrame([(run, 1, "c", "OK", path, "c", "c", "A", None) for run, path in (("r1", "f1"), ("r2", "f2"))],
                                  schemas.MANIFEST_LINES)
    files = spark.sql("SELECT path, TIMESTAMP_NTZ'2024-03-01 10:00:00' AS modified, 1L AS size_bytes FROM VALUES ('f1'), ('f2') AS t(path)")
    slim = snap.slim_snapshot(lines, files, rows)
    assert "text" not in slim.columns
    full = snap.export_snapshot(lines, files, rows)
    assert full.columns == snap.SNAPSHOT_COLUMNS
    assert {(r.run_id, r.yt_reel_id, r.text) for r in full.collect()} == {
        (f"r{path[1]}", video, text) for path, video, text in texts}
    plan = full._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(yt_reel_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(yt_reel_id" in line and "text_key" in line.split("hashpartitioning")[1]]
