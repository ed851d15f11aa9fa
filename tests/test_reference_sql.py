"""Each job whose result SQL can state matches that SQL run by DuckDB over the same tables.

Runs over the regular tables and over the small copy with NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from devpulse import jobs
from devpulse.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    columns, rows = duckdb_rows(data_dir, REFERENCE_SQL[name])
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(result, columns, rows)
