"""Every job with a stated SQL result returns the same rows as DuckDB."""

import os

import pytest

from gridmetry import jobs
from gridmetry.expected import all_expected_sql
from tests.conftest import data_root
from tests.helpers import assert_same, duck

STATED = sorted(all_expected_sql().items())
FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", STATED, ids=[n for n, _ in STATED])
def test_job_matches_stated_sql(spark, name, sql, folder):
    table_dir = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, table_dir)
    want = duck(table_dir, sql)
    assert_same(got, want)
