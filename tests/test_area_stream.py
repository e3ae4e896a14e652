"""Area and station streams over folders that hold many files."""

from __future__ import annotations

import datetime as dt
import uuid

from gridlens.operators.gaps import absent_runs


def test_runs_of_absent_steps_across_blocks(spark):
    rows = spark.createDataFrame([("a", s) for s in (0, 1, 1, 4, 7, 8, 30)] + [("b", 5)], "k string, slot long")
    got = {tuple(r) for r in absent_runs(rows, ["k"], "slot", block_rows=4).collect()}
    assert got == {("a", 2, 3), ("a", 5, 6), ("a", 9, 29)}
