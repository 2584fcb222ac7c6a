"""Each query that has an independent SQL statement beside its code gives the same rows as DuckDB."""

from __future__ import annotations

import glob
import os

import pytest

from tests.frames import assert_same, duck
from txnlens import jobs

PACKAGE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "txnlens")
SQL_FILES = sorted(glob.glob(os.path.join(PACKAGE, "**", "*.sql"), recursive=True))
# Values whose exact digits depend on summation order in the two engines.
LOOSE = {"spearman_pairs": 1e-6, "strong_pairs": 1e-6, "mutual_info": 1e-6}


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: os.path.splitext(os.path.basename(p))[0])
def test_query_matches_sql(spark, sf001, path):
    name = os.path.splitext(os.path.basename(path))[0]
    expected = duck(sf001, open(path).read())
    got = getattr(jobs, name)(spark, sf001)
    assert_same(got, expected, rel=LOOSE.get(name, 1e-6))
