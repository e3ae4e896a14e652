"""Forecasts are complete at every history length, and their yardsticks are exact."""

from __future__ import annotations

import json

import pytest

from gridlens.plans import area_jobs, area_models
from gridlens.storage import materialize


def test_backtest_compares_with_the_value_a_week_earlier(spark, mid_dir):
    folds = area_models.backtest_area_forecasts(spark, mid_dir).toPandas()
    panel = area_jobs.area_weather_panel(spark, mid_dir).select("area_id", "utc_timestamp", "slot", "load_actual").toPandas()
    panel = {area: rows.set_index("slot").sort_index() for area, rows in panel.groupby("area_id")}
    for fold in folds.sample(30, random_state=1).itertuples():
        rows = panel[fold.area_id]
        earlier = rows.load_actual.reindex(rows.index - 672).to_numpy()
        inside = (rows.utc_timestamp >= fold.test_start) & (rows.utc_timestamp <= fold.test_end)
        expected = (rows.load_actual - earlier).abs()[inside].mean()
        assert fold.naive_mae == pytest.approx(expected, nan_ok=True)


def test_table_that_fails_its_check_is_written_anew(spark, tmp_path):
    path, written = f"{tmp_path}/table", []

    def build():
        written.append(1)
        return spark.range(3)

    def fail(stored):
        raise ValueError("not as it should be")

    with pytest.raises(ValueError):
        materialize(build, path, spark=spark, on_write=fail)
    for _ in range(2):
        assert materialize(build, path, spark=spark, on_write=lambda stored: None).count() == 3
    assert len(written) == 2
