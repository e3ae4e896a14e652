"""Small builders for test panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BASE = dt.datetime(2019, 1, 7)  # a Monday


def series_frame(spark: SparkSession, values: dict[str, list], step_minutes: int = 15,
                 start: dt.datetime = BASE) -> DataFrame:
    """Panel ``(country, utc_timestamp, slot, pos, load_actual)`` from value lists per key."""
    rows = []
    base_slot = int((start - dt.datetime(1970, 1, 1)).total_seconds() // 900)
    for key, vals in values.items():
        for i, v in enumerate(vals):
            ts = start + dt.timedelta(minutes=step_minutes * i)
            rows.append((key, ts, base_slot + i * step_minutes // 15, i, None if v is None else float(v)))
    return spark.createDataFrame(
        rows, "country string, utc_timestamp timestamp_ntz, slot long, pos long, load_actual double"
    )


def column(df: DataFrame, col: str, order: str = "pos", key: str | None = None) -> list:
    if key is not None:
        df = df.where(df.country == key)
    return [r[col] for r in df.orderBy(order).select(col).collect()]


def approx_list(a, b, tol=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
        elif abs(x - y) > tol * max(1.0, abs(y)):
            return False
    return True
