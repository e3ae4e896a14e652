"""What a forecast may know: the coming week's forecast, and lags by arrival time."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridlens.plans import coming_week, point_in_time
from gridlens.plans.areas import build_regular_panel, build_current_readings
from gridlens.sources.feeds import read_area_load, read_areas, read_holidays

STEP = dt.timedelta(minutes=15)
START = dt.datetime(2019, 1, 7)


def test_lags_use_only_versions_that_had_arrived(spark):
    draw, rows, offsets = random.Random(1), [], [672, 674, 768, 5000, 5002]
    for i in range(6500):
        if i % 50 == 7:
            continue
        at = START + i * STEP
        for delay in sorted(draw.sample([1, 20, 60, 600, 2000, 9000], draw.choice([1, 1, 1, 2, 3]))):
            rows.append((1, at, draw.choice([None, *range(20)]), at + dt.timedelta(minutes=delay)))
    rows += rows[:50]
    rows = [(a, t, None if v is None else float(v), r) for a, t, v, r in rows]
    valid = spark.createDataFrame(rows, "area_id long, utc_timestamp timestamp_ntz, load_actual double, received_at timestamp_ntz")
    latest = valid.groupBy("area_id", "utc_timestamp").agg(F.max_by("load_actual", "received_at").alias("load_actual"))
    panel = build_regular_panel(latest.withColumn("load_forecast", F.lit(0.0))).select("area_id", "utc_timestamp", "slot", "load_actual")
    versions = defaultdict(dict)
    for _, at, value, received in rows:
        versions[at][received] = value
    count = 0
    for row in point_in_time.lag_known_versions(panel, valid, offsets).collect():
        issued, leaks = row.utc_timestamp - 672 * STEP, 0
        for offset in offsets:
            seen = versions.get(row.utc_timestamp - offset * STEP, {})
            arrived = [received for received in seen if received <= issued]
            known = seen[max(arrived)] if arrived else None
            assert row[f"known_{offset}"] == known
            leaks += known != (seen[max(seen)] if seen else None)
        assert row.leaks == leaks
        count += leaks
    assert count > 100


def test_every_area_gets_a_whole_week(spark):
    rows = [(1, START + i * STEP, 100.0 + i % 96) for i in range(672 * 5)]
    rows += [(2, START + i * STEP, 10.0) for i in range(5)]  # stopped weeks ago
    rows += [(3, START + i * STEP, None) for i in range(5)]  # nothing known
    rows += [(4, START + i * STEP, 7.0) for i in range(672 * 4, 672 * 5, 9)]  # young and full of holes
    readings = spark.createDataFrame(rows, "area_id long, utc_timestamp timestamp_ntz, load_actual double")
    panel = build_regular_panel(readings.withColumn("load_forecast", F.lit(0.0)))
    areas = spark.createDataFrame([(i, "AT") for i in range(1, 5)], "area_id long, country string")
    holidays = spark.createDataFrame([], "country string, day date, holiday_name string")
    found = coming_week.coming_week(panel, areas, holidays).toPandas()
    assert sorted(found.area_id.unique()) == [1, 2, 4]
    assert found.groupby("area_id").horizon_step.agg(["min", "max", "nunique"]).values.tolist() == [[1, 672, 672]] * 3
    assert found.forecast.notna().all() and (found.forecast >= 0).all()
    assert (found.utc_timestamp == START + (672 * 5 - 1) * STEP + found.horizon_step * STEP).all()
    usual = found[found.area_id == 1].sort_values("horizon_step").forecast
    assert usual.to_numpy() == pytest.approx([100.0 + i % 96 for i in range(672)], abs=2)


def test_coming_week_beats_the_week_before(spark, mid_dir):
    loads, areas = read_area_load(spark, mid_dir), read_areas(spark, mid_dir)
    current = build_current_readings(loads, areas).select("area_id", "utc_timestamp", "load_actual").toPandas()
    cutoff = current.utc_timestamp.max() - dt.timedelta(days=7)
    earlier = loads.where(F.col("utc_timestamp") <= F.lit(cutoff.to_pydatetime()).cast("timestamp_ntz"))
    made = coming_week.coming_week(
        build_regular_panel(build_current_readings(earlier, areas)), areas, read_holidays(spark, mid_dir)).toPandas()
    before = current.assign(utc_timestamp=current.utc_timestamp + dt.timedelta(days=7)).rename(columns={"load_actual": "naive"})
    scored = made.merge(current, on=["area_id", "utc_timestamp"]).merge(before, on=["area_id", "utc_timestamp"]).dropna()
    assert len(scored) > 5000
    assert (scored.forecast - scored.load_actual).abs().mean() < 0.9 * (scored.naive - scored.load_actual).abs().mean()
