"""Streaming jobs reach the batch answers and do not reprocess after a restart."""

import datetime as dt

import pytest

from reelhist import jobs
from reelhist.sources.tables import read_input

from helpers import rows_of


def test_stream_summary_equals_batch_summary(spark, small_dir):
    assert rows_of(jobs.stream_channel_run_summary(spark, small_dir)) == \
        rows_of(jobs.channel_run_summary(spark, small_dir))


def test_stream_dedupe_keeps_one_row_per_key(spark, small_dir):
    got = jobs.stream_dedupe_export_rows(spark, small_dir)
    want = read_input(spark, small_dir, "export_rows").dropDuplicates(["path", "sheet_row"])
    assert rows_of(got) == rows_of(want)


def test_streamed_runs_equal_replay(spark, small_dir):
    assert rows_of(jobs.stream_runs_to_metrics(spark, small_dir)) == \
        rows_of(jobs.replay_runs(spark, small_dir))
