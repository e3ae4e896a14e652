"""Large tables are shuffled as few times as their jobs need, and only in the columns needed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from gridlens.operators.resample import upsample
from gridlens.plans.point_in_time import lag_known_versions
from tests.helpers import column, series_frame


def plan(df: DataFrame) -> list[str]:
    """Lines of the physical plan, the last step first."""
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def test_upsampling_shuffles_coarse_rows_only(spark):
    df = series_frame(spark, {"A": [0, 4, None, 8, None]}, step_minutes=60)
    out = upsample(df, ["country"], "utc_timestamp", ["load_actual"], ["pos"])
    assert column(out, "load_actual", order="utc_timestamp") == [0, 1, 2, 3, 4, 4.5, 5, 5.5, 6, 6.5, 7, 7.5, 8, 8, 8, 8, 8]
    assert column(out, "pos", order="utc_timestamp") == [p for p in range(4) for _ in range(4)] + [4]
    lines = plan(out)
    made = max(i for i, line in enumerate(lines) if "Generate explode" in line)
    assert made < min(i for i, line in enumerate(lines) if "Exchange" in line)


def test_versions_of_all_offsets_travel_together(spark):
    panel = series_frame(spark, {"A": [1, 2, 3]}).selectExpr("1L as area_id", "utc_timestamp", "slot", "load_actual")
    valid = panel.withColumn("received_at", F.col("utc_timestamp"))
    lines = plan(lag_known_versions(panel, valid, [672, 673, 35712]))
    assert sum("REPARTITION" in line or "Exchange hash" in line for line in lines) <= 4
