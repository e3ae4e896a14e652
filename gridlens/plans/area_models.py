"""Area forecasting: final-week forecasts and rolling-origin backtests.

Every area gets its own ridge regression on one- and two-week load lags,
daily and weekly Fourier terms, station temperature, degree flags and the
calendar.  Fits come from running totals of each area's normal equations, so
the job scales with the number of areas and never gathers an area's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import degree_flags, is_weekend, slot_of
from gridlens.operators.forecast import HORIZON, backtest, fold_table, forecast_features
from gridlens.operators.runs import log_runs, run_log_path
from gridlens.plans.area_jobs import with_station_weather
from gridlens.plans.areas import regular_panel
from gridlens.plans.feeds import flag_holidays
from gridlens.plans.impute import filled_area_panel
from gridlens.sources.feeds import read_areas, read_holidays

AREA = ["area_id"]
L2 = 1e-3
N_FOLDS = 10


def area_model_inputs(spark: SparkSession, data_dir: str, filled: bool) -> tuple[DataFrame, list[str], DataFrame]:
    """Panel rows with weather, calendar and forecast features; the features' names; each area's row count.

    ``filled`` picks the gap-filled panel (final forecasts) or the raw
    panel (backtests, where filling could see the test block).
    """
    panel = filled_area_panel(spark, data_dir) if filled else regular_panel(spark, data_dir)
    panel = panel.select("area_id", "utc_timestamp", "slot", "load_actual")
    rows = with_station_weather(spark, data_dir, panel).drop("station_id", "radi_direct", "radi_diffuse")
    countries = read_areas(spark, data_dir).select("area_id", "country")
    hdd, cdd = degree_flags("temperature")

    def derive(found: DataFrame) -> DataFrame:
        found = found.join(F.broadcast(countries), "area_id", "left").withColumns({
            "day": F.to_date("utc_timestamp"), "is_weekend": is_weekend("utc_timestamp"), "hdd": hdd, "cdd": cdd,
            "abs_slot": slot_of("utc_timestamp"),
        })
        return flag_holidays(found, read_holidays(spark, data_dir))

    feats, names = forecast_features(rows, AREA, "slot", "load_actual", "abs_slot", derive=derive)
    return feats, names, panel.groupBy(*AREA).agg(F.count(F.lit(1)).alias("_n"))


def forecast_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final 7 days of 15-minute load of every area with at least two weeks of rows.

    Each area's model is fitted on all rows up to its cutoff (its
    673rd-from-last row).  Parameters and pooled errors are appended to the
    run log.
    """
    feats, names, sizes = area_model_inputs(spark, data_dir, filled=True)
    folds = fold_table(sizes, AREA, 1, min_history=HORIZON)
    pred = backtest(feats, names, folds, AREA, "slot", "load_actual", None, L2)
    out = pred.select(
        "area_id", "utc_timestamp", (F.col("slot") - F.col("test_start") + 1).cast("int").alias("horizon_step"),
        F.col("load_actual").alias("actual"), "forecast", F.col("naive").alias("_naive"),
    ).persist()
    metrics = out.groupBy(F.col("area_id").cast("string").alias("series")).agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("_naive") - F.col("actual"))).alias("naive_mae"),
    )
    log_runs(metrics, "forecast_area_load", {"history": "all", "l2": L2}, run_log_path(spark, data_dir))
    return out.drop("_naive")


def backtest_area_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rolling 7-day origins per area, each fold scored against the seasonal-naive forecast.

    Models and their inputs see only rows before each fold's test block;
    errors are measured against the unfilled load.
    """
    feats, names, sizes = area_model_inputs(spark, data_dir, filled=False)
    folds = fold_table(sizes, AREA, N_FOLDS, min_history=2 * HORIZON)
    pred = backtest(feats, names, folds, AREA, "slot", "load_actual", None, L2)
    scored = pred.where(F.col("load_actual").isNotNull())
    err = F.abs(F.col("forecast") - F.col("load_actual"))
    naive = F.abs(F.col("naive") - F.col("load_actual"))
    bounds = pred.groupBy("area_id", "fold").agg(
        F.min("utc_timestamp").alias("test_start"), F.max("utc_timestamp").alias("test_end")
    )
    res = scored.groupBy("area_id", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"), F.avg(naive).alias("naive_mae")
    )
    out = bounds.join(res, ["area_id", "fold"], "left").select(
        "area_id", F.col("fold").cast("int"), "test_start", "test_end",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae", "naive_mae",
    ).persist()
    log_runs(
        out.select(F.concat_ws("/", F.col("area_id").cast("string"), F.col("fold").cast("string")).alias("series"),
                   "mae", "naive_mae"),
        "backtest_area_forecasts", {"history": "all", "l2": L2, "folds": N_FOLDS}, run_log_path(spark, data_dir),
    )
    return out
