"""The SQL-backed queries give the same rows as DuckDB on the small tables that hold nulls, repeated
rows and repeated keys, where replay removal, null handling and ties matter most."""

from __future__ import annotations

import os

import pytest

from tests.conftest import tables_root
from tests.frames import assert_same, duck
from tests.test_oracle_sql import LOOSE, SQL_FILES
from txnlens import jobs


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(tables_root(), "odd")


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: os.path.splitext(os.path.basename(p))[0])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, path):
    name = os.path.splitext(os.path.basename(path))[0]
    expected = duck(odd_dir, open(path).read())
    got = getattr(jobs, name)(spark, odd_dir)
    assert_same(got, expected, rel=LOOSE.get(name, 1e-6))
