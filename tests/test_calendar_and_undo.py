"""Daily series, release curves and taking a run back out, on small made-up rows."""

import datetime as dt
from reelhist.plans import reports as rep


def day(n):
    return dt.date(2024, 1, n)


def test_days_between_observations_are_filled(spark):
    seen = [("v", day(1), 10), ("v", day(1), 12), ("v", day(4), 6), ("v", day(5), None), ("w", day(2), 3), ("x", day(2), None)]
    got = rep.daily_views_calendar(spark.createDataFrame(seen, "yt_reel_id string, data_date date, views long"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("v", day(1), 12.0, True), ("v", day(2), 10.0, False), ("v", day(3), 8.0, False), ("v", day(4), 6.0, True),
        ("w", day(2), 3.0, True)]


def test_median_views_by_age(spark):
    calendar = spark.createDataFrame([(v, day(d), x) for v, d, x in [
        ("a", 1, 1.0), ("a", 2, 5.0), ("b", 2, 8.0), ("c", 2, 100.0), ("d", 2, 7.0), ("e", 2, 9.0)]],
        "yt_reel_id string, day date, views_est double")
    catalog = spark.createDataFrame([("a", "Fox", day(2)), ("b", "Fox", day(2)), ("c", "Fox", day(2)), ("d", "Fox", day(1)),
                                     ("e", "Fox", None)], "yt_reel_id string, cartoon string, date date")
    got = {(r.cartoon, r.age_days): (r.n_videos, r.median_views)
           for r in rep.release_curve_by_franchise(calendar, catalog).collect()}
    assert got == {("Fox", 0): (3, 8.0), ("Fox", 1): (1, 7.0)}
    even = rep.release_curve_by_franchise(calendar, catalog.where("yt_reel_id IN ('a', 'b')")).first()
    assert (even.n_videos, even.median_views) == (2, 6.5)
