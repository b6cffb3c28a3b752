"""Plan checks: no Python outside the history walk, filters reach the scan."""

from reelhist import jobs
from reelhist.operators import history as hist
from reelhist.plans import reports as rep
from reelhist.sources.tables import read_input


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_and_tags_stay_in_the_jvm(spark, small_dir):
    for job in (jobs.export_snapshot, jobs.tag_titles, jobs.backfill_catalog,
                jobs.stats_history_by_run_date, jobs.channel_run_summary):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_manifest_filters_are_pushed_down(spark, small_dir):
    plan = _plan(jobs.export_snapshot(spark, small_dir))
    assert "PushedFilters: [IsNotNull(flag)" in plan or "EqualTo(flag,OK)" in plan


def test_top_videos_limit_per_date_before_shuffle(spark, small_dir):
    plan = _plan(jobs.top_videos_by_views_gain(spark, small_dir))
    assert "WindowGroupLimit" in plan


def _shuffles(plan, *keys):
    return [plan.count(f"Exchange hashpartitioning({key}#") for key in keys]


def test_reports_deal_out_the_rows_once(spark, small_dir):
    for job in (jobs.duplicate_snapshot_keys, jobs.channel_run_summary, jobs.stats_history_by_run_date):
        assert _shuffles(_plan(job(spark, small_dir)), "yt_reel_id") == [1], job.__name__
    checked = rep.quarantine_export_rows(read_input(spark, small_dir, "export_rows"))
    assert _shuffles(_plan(checked), "path") == [1]


def test_run_diff_needs_no_join_of_the_snapshot_with_itself(spark, small_dir):
    assert "SortMergeJoin" not in _plan(jobs.snapshot_run_diff(spark, small_dir))


def test_history_deals_out_the_rows_once(spark, small_dir):
    inputs = [read_input(spark, small_dir, name) for name in ("manifest_lines", "export_files", "export_rows")]
    assert _shuffles(_plan(hist.replay(*inputs, materialize=False)), "yt_reel_id", "run_id") == [1, 0]
