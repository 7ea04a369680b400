"""Physical plans: scalar jobs stay in the JVM (no Python evaluation), windows are always
partitioned (none sorts a whole table in one task), and projections reach the parquet scan."""

from __future__ import annotations

import re

import pytest

from tablelab.queries import preparation, profiling, reports

SCALAR_JOBS = [
    preparation.extract_specs, preparation.cpu_family, preparation.panel_flags, preparation.interaction_features,
    preparation.polynomial_features, preparation.ratio_features, preparation.scale_standard, preparation.date_parts,
    preparation.time_features, preparation.encode_onehot, preparation.group_statistics, profiling.group_mean_ci,
]
WINDOW_JOBS = [reports.residual_qq, reports.compare_models]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SCALAR_JOBS, ids=lambda j: j.__name__)
def test_scalar_jobs_have_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", WINDOW_JOBS, ids=lambda j: j.__name__)
def test_windows_are_partitioned(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        # A window node prints its expressions, then its partition columns, then its order.
        assert not re.search(r"\], \[\], \[", line), line


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(profiling.target_by_category(spark, sf_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "description" not in schema and "typename" in schema and "price" in schema
