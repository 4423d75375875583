"""Every job with a SQL statement gives the same rows as DuckDB running that statement."""

from __future__ import annotations

import os

import pytest

from data_folders import data_root
from lendscope.plans import competition, evaluation, io_jobs, lending_data
from oracle import assert_same

MODULES = [competition, evaluation, lending_data, io_jobs]
CASES = []
for module in MODULES:
    for name in dir(module):
        if name.endswith("_SQL"):
            job = name[: -len("_SQL")].lower()
            if hasattr(module, job):
                CASES.append((module, job, name))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, folder_name, module, job, sql):
    folder = os.path.join(data_root(), folder_name)
    assert_same(getattr(module, job)(spark, folder), folder, getattr(module, sql))
