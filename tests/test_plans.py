"""Plan checks: the relational jobs stay JVM-side, and the extract scan prunes and filters."""

import contextlib
import io
import os

import pytest

from civix.plans import delivery_jobs, extract_jobs, incremental_jobs, quality_jobs, risk_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [extract_jobs.person_extract, extract_jobs.person_standardised, extract_jobs.reject_rows,
        extract_jobs.control_totals, quality_jobs.source_constraints, quality_jobs.profile_sources,
        quality_jobs.dq_note_hazards, delivery_jobs.render_lines, incremental_jobs.delta_change_feed,
        risk_jobs.risk_features, risk_jobs.risk_person_match]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_extract_scan_prunes_columns_and_pushes_the_mandatory_filter(spark, data_root):
    plan = _plan(extract_jobs.person_extract(spark, os.path.join(data_root, "sf0.001")))
    arrears_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "debt" in line]
    assert arrears_scan and all("pending" not in line for line in arrears_scan)
    assert "IsNotNull(dob)" in plan
