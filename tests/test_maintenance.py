"""Keeping stored tables small and right: link variants, weekly history and compaction, on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from dataclasses import replace

import pytest

from four_runs import write_inputs
from helpers import rows_of
from reelhist import jobs, schemas
from reelhist.functions.text import own_video_id
from reelhist.operators import metrics as met

TABLES = ("catalog", "membership", "metrics", "latest")
WATCH, SHORTS = "https://www.tube.example/watch?v=", "https://www.tube.example/shorts/"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return jobs._inputs(spark, write_inputs(spark, tmp_path_factory.mktemp("in") / "tables"))


def test_all_links_to_a_video_give_one_id(spark):
    want = {WATCH + "aB1": "aB1", f"\t{WATCH}aB1&t=15s ": "aB1", SHORTS + "aB1?feature=x": "aB1", SHORTS + "aB1/": "aB1",
            WATCH + "aB1#top": "aB1", WATCH + "aB1\nmore\nlines": "aB1", WATCH: "", " " + SHORTS + "x": "x", "other/aB1&t=1": "other/aB1&t=1",
            None: None}
    rows = spark.createDataFrame([(u,) for u in want], "url string").select("url", own_video_id("url").alias("id")).collect()
    assert {r.url: r.id for r in rows} == want


def test_thinned_history_keeps_totals_and_last_rows(spark):
    rng, start, rows = random.Random(5), dt.date(2024, 1, 1), []
    value = lambda: rng.choice([None, rng.randint(-5, 90)])
    for video in "abc":
        for day in sorted(rng.sample(range(90), 50)):
            rows.append((video, start + dt.timedelta(day), value(), value(), value(), 0.5, value(), value(), rng.randint(0, 9), rng.randint(0, 1)))
    rows.append(("gone", start, 1, None, 1, None, None, None, 0, 1))
    latest = max(r[1] for r in rows)
    groups = defaultdict(list)
    for r in rows:
        old = (latest - r[1]).days >= 30
        groups[r[0], old, r[1] - dt.timedelta(r[1].weekday()) if old else r[1]].append(r)
    total = lambda group, i: sum(r[i] for r in group if r[i] is not None) if any(r[i] is not None for r in group) else None
    want = set()
    for group in groups.values():
        kept = max(group, key=lambda r: r[1])
        want.add((*kept[:6], *(total(group, i) for i in (6, 7, 8)), kept[9]))
    thinned = met.thin(spark.createDataFrame(rows, schemas.METRICS))
    assert {tuple(r) for r in thinned.collect()} == want and len(want) < len(rows)
    assert rows_of(met.thin(thinned)) == rows_of(thinned)
    assert met.thin(spark.createDataFrame([], schemas.METRICS)).count() == 0
