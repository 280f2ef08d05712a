"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from cohortlens.operators import duckdb_sql
from cohortlens.plans import queries
from tests.conftest import duck_over
from tests.helpers import assert_same_rows

NAMES = sorted(
    n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n)) and hasattr(duckdb_sql, n.upper() + "_SQL")
)
SLOW = {"incremental_clean_merge", "ticket_current_state_upsert", "ticket_withdrawal_sync"}


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_smallest(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    df = getattr(queries, name)(spark, folder)
    assert_same_rows(df, duck_over(folder), getattr(duckdb_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_query_matches_sql_odd_rows(spark, data_dir, name):
    """The odd tables hold NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    df = getattr(queries, name)(spark, folder)
    assert_same_rows(df, duck_over(folder), getattr(duckdb_sql, name.upper() + "_SQL"))
