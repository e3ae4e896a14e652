"""Reports and the forecast monitor against hand cases and plain recomputation."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlens.functions.calendar import add_calendar
from gridlens.operators.profiles import HOUR_COLUMNS
from gridlens.plans import reports
from gridlens.plans.areas import build_current_readings
from gridlens.sources.feeds import read_area_load, read_areas

START = dt.datetime(2019, 1, 7)
HOUR = dt.timedelta(hours=1)


def test_station_quality(spark):
    nan = float("nan")
    rows = [(1, 0, 5.0), (1, 0, 5.0), (1, 1, None), (1, 2, nan), (1, 5, 40.0), (1, 6, 30.0), (1, 7, None), (2, 3, None), (3, 1, -50.0)]
    weather = spark.createDataFrame([(s, START + h * HOUR, t) for s, h, t in rows], "station_id long, utc_timestamp timestamp_ntz, temperature double")
    limits = spark.createDataFrame([(1, None, 30.0)], "month long, temperature_min double, temperature_max double")
    found = {row.station_id: tuple(row)[1:] for row in reports.station_quality(weather, limits).collect()}
    assert found == {1: (7, 1, 2, 3, 4, 1), 2: (1, 0, 0, 1, 1, 0), 3: (1, 0, 0, 0, 0, 0)}


def test_late_clock_is_found(spark):
    shape = [100 + 40 * np.sin(h / 24 * 2 * np.pi) + 9 * (h % 5 == 0) for h in range(24)]
    late = shape[-1:] + shape[:-1]  # the load of each hour is stamped an hour later
    rows = [(i, *shape) for i in range(9)] + [(9, *late), (10, *[5.0] * 24)]
    days = spark.createDataFrame([tuple([r[0], *map(float, r[1:])]) for r in rows], "area_id long, " + ", ".join(f"{c} double" for c in HOUR_COLUMNS))
    areas = spark.createDataFrame([(i, 0) for i in range(11)], "area_id long, clock_offset_minutes int")
    found = {row.area_id: row for row in reports.clock_shifts(days, areas).collect()}
    assert sorted(found) == list(range(10))
    assert found[9].estimated_offset_minutes == 60 and not found[9].agrees
    assert all(found[i].estimated_offset_minutes == 0 and found[i].agrees for i in range(9))


def test_peak_days(spark, small_dir):
    found = reports.area_peak_days(spark, small_dir).toPandas()
    current = build_current_readings(read_area_load(spark, small_dir), read_areas(spark, small_dir)).toPandas()
    current = current.dropna(subset=["load_actual"]).assign(day=lambda d: d.utc_timestamp.dt.date)
    for area, mine in found.groupby("area_id"):
        peaks = current[current.area_id == area].groupby("day").load_actual.max().reset_index()
        peaks = peaks.sort_values(["load_actual", "day"], ascending=[False, True]).head(10)
        mine = mine.sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, len(peaks) + 1))
        assert mine.day.tolist() == peaks.day.tolist() and mine.peak_load.tolist() == peaks.load_actual.tolist()
    assert found.area_id.nunique() == current.area_id.nunique()


def test_holiday_effect_weighs_weekdays_by_their_holidays(spark, mid_dir):
    found = reports.holiday_load_effect(spark, mid_dir).toPandas()
    rows = reports.load_long(spark, mid_dir).toPandas().dropna(subset=["load_actual"])
    rows["weekday"] = pd.to_datetime(rows.utc_timestamp).dt.weekday
    normal = rows[rows.is_holiday == 0].groupby(["country", "weekday", "hour_minute"]).load_actual.mean().rename("normal")
    held = rows[rows.is_holiday == 1].join(normal, on=["country", "weekday", "hour_minute"], how="inner").groupby(["country", "hour_minute"])
    expected = pd.DataFrame({"n": held.size(), "effect": held.load_actual.mean() - held.normal.mean()})
    found = found.set_index(["country", "hour_minute"]).sort_index()
    assert len(found) and found.n.equals(expected.n) and np.allclose(found.effect, expected.effect)


def test_fold_forecasts_use_earlier_loads_only(spark):
    draw = np.random.default_rng(3)
    steps = np.arange(672 * 6)
    load = 300 + 60 * np.sin(2 * np.pi * steps / 96) + draw.normal(0, 3, len(steps))
    load[1500:2400] = np.nan
    times = [START + i * HOUR / 4 for i in range(len(steps))]

    def forecasts(values):
        rows = [("AT", t, None if np.isnan(v) else float(v)) for t, v in zip(times, values)]
        panel = add_calendar(spark.createDataFrame(rows, "country string, utc_timestamp timestamp_ntz, load_actual double"))
        return reports.fold_forecasts(panel).toPandas().set_index(["fold", "horizon_step"]).sort_index()

    made, fold = forecasts(load), 9
    start = len(steps) - 2 * 672
    changed = load.copy()
    changed[start:] += 500
    again = forecasts(changed)
    assert made.forecast.notna().all() and sorted(made.index.unique("fold")) == [6, 7, 8, 9, 10]
    for number in range(6, fold + 1):
        assert np.allclose(made.forecast[number], again.forecast[number])
    assert not np.allclose(made.forecast[10], again.forecast[10])
