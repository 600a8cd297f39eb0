"""Approximate distinct counts: exact up to 100 values, within 5% above, '' counted as a value."""

import os

import duckdb
import pytest

from civix.plans import quality_jobs, risk_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_and_coverage_error_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()

    def ok(approx, exact):
        return approx == exact if exact <= 100 else abs(approx - exact) <= 0.05 * exact

    for r in quality_jobs.profile_columns(spark, d).collect():
        exact = con.execute(f"SELECT count(DISTINCT \"{r.column_name}\") FROM read_parquet('{d}/{r.table_name}.parquet')").fetchone()[0]
        assert ok(r.approx_distinct, exact), (r.table_name, r.column_name, r.approx_distinct, exact)
    exact = {(s, m): n for s, m, n in con.execute(
        f"SELECT source, date_trunc('month', event_ts)::DATE, count(DISTINCT person_id) "
        f"FROM read_parquet('{d}/history.parquet') GROUP BY ALL").fetchall()}
    for r in risk_jobs.history_coverage_approx(spark, d).collect():
        assert ok(r.approx_persons, exact[(r.source, r.month)])
