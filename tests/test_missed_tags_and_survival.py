"""Suggested tags against a plain search, and survival worked out by hand; all rows are made up."""

import datetime as dt

import pytest

from reelhist import schemas
from reelhist.plans.survival import survival_by_franchise


def one_edit(text, key):
    """Whether a stretch of ``text`` is at most one edit away from ``key``, trying every edit."""
    letters = set(text)
    variants = {key} | {key[:i] + key[i + 1:] for i in range(len(key))}
    variants |= {key[:i] + c + key[i + 1:] for i in range(len(key)) for c in letters}
    variants |= {key[:i] + c + key[i:] for i in range(len(key) + 1) for c in letters}
    return any(v in text for v in variants)


def test_videos_still_online_count_up_to_their_last_sighting(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    members = [("a", "A", day(0), day(5)), ("b", "A", day(0), day(9)), ("b", "B", day(2), day(10)), ("c", "A", day(0), day(3)), ("c", "B", day(1), None),
               ("d", "A", day(4), None), ("e", "A", day(3), day(2))]
    seen = [("a", day(4)), ("b", day(8)), ("c", day(7)), ("c", day(2)), ("d", day(6)), ("e", day(3))]
    tags = [("a", "Fox"), ("b", "Fox"), ("c", "Fox"), ("d", "Fox"), ("e", "none")]
    got = survival_by_franchise(spark.createDataFrame(members, schemas.MEMBERSHIP),
                                spark.createDataFrame(seen, "yt_reel_id string, data_date date"),
                                spark.createDataFrame(tags, "yt_reel_id string, cartoon string")).collect()
    rows = {(r.cartoon, r.days): (r.n_at_risk, r.n_removed, r.share_online) for r in got}
    # d leaves the count after 2 days and c after 7, both online; a goes at 5 and b at 10.
    assert rows == {("Fox", 5): (3, 1, pytest.approx(2 / 3)), ("Fox", 10): (1, 1, 0.0), ("none", 0): (1, 1, 0.0)}
