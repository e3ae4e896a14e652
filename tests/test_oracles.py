"""Queries compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from gridlens.plans import area_jobs, areas
from tests.oracle import duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correct_area_clock_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = area_jobs.correct_area_clock(spark, data_dir)
    want = duckdb_frame(data_dir, area_jobs.CORRECT_AREA_CLOCK_SQL)
    # Repeated rows are kept, so compare the multisets of whole rows.
    cols = got.columns
    left = sorted(map(str, got.toPandas()[cols].astype(str).itertuples(index=False, name=None)))
    want["day"] = want["day"].astype("datetime64[ns]").dt.date
    right = sorted(map(str, want[cols].astype(str).itertuples(index=False, name=None)))
    assert len(left) == len(right)
    assert left == right
