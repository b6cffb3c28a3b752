"""Each job with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from reelhist import jobs, oracles

from helpers import diff, duck_rows, rows_of

SQL = oracles.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = str(data_root / scale)
    df = getattr(jobs, name)(spark, data_dir)
    got = rows_of(df)
    want = duck_rows(SQL[name], data_dir, df.columns)
    assert got == want, diff(got, want)
