"""Check that each job with a reference SQL query matches it on the sample tables."""

import importlib
import importlib.util

import pytest

from seaquilt.jobs import get_job_registry
from tests.support import assert_same_rows


def iter_jobs_with_sql():
    for name, job in get_job_registry().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            sql = getattr(importlib.import_module(module_name), name.upper(), None)
            if sql:
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))
def test_job_matches_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.sql(sql), rtol=1e-7, atol=1e-7)
