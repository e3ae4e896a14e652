"""Reports on feeds and loads: station quality, meter clocks, peak days, holidays, forecast accuracy over the week."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import QUARTER_HOUR_SECONDS, epoch_seconds, slot_of, weekday_no
from gridlens.functions.numeric import scale_min_max
from gridlens.operators.forecast import backtest, fold_table, forecast_features
from gridlens.operators.history import fit_stretches
from gridlens.operators.impute import harmonic_fill
from gridlens.operators.profiles import HOUR_COLUMNS
from gridlens.operators.sequence import positions
from gridlens.plans.area_jobs import area_day_profile_table, station_weather
from gridlens.plans.areas import current_readings
from gridlens.plans.feeds import aligned_panel, load_long
from gridlens.sources.feeds import read_area_weather, read_areas, read_table
from gridlens.streaming.area_stream import station_daily

COUNTRY = ["country"]
RIDGE = 1e-3
#: Rows that must train a fold's own model; with fewer, the load a week earlier is the forecast.
LEAST_TRAINING = 2688


def station_quality(weather: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per station: repeats, missing and empty hours, longest gap, temperatures out of range.

    A station's span runs from its first to its last hour.  A month without
    limits, or with a null limit, sets none.
    """
    t = F.col("temperature")
    rows = weather.groupBy("station_id", "utc_timestamp").agg(
        F.count("*").alias("_copies"), F.max(F.when(~F.isnan(t), t)).alias("temperature"))
    rows = rows.withColumns({"_hour": slot_of("utc_timestamp", 3600), "month": F.month("utc_timestamp").cast("long")})
    rows = rows.join(F.broadcast(limits.select("month", "temperature_min", "temperature_max")), "month", "left")  # 12 rows
    outside = (t < F.col("temperature_min")) | (t > F.col("temperature_max"))
    hours = rows.groupBy("station_id", "_hour").agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct"), F.count_if(outside).alias("_outside"),
        (F.count(t) > 0).alias("_known"))
    known = F.when(F.col("_known"), F.col("_hour"))
    earlier = Window.partitionBy("station_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    start = F.min("_hour").over(Window.partitionBy("station_id"))
    hours = hours.withColumn("_before", F.coalesce(F.max(known).over(earlier), start - 1))
    gap = F.max(F.when(F.col("_known"), F.col("_hour") - F.col("_before") - 1))
    tail = F.max("_hour") - F.coalesce(F.max(known), F.min("_hour") - 1)
    return hours.groupBy("station_id").agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
        (F.max("_hour") - F.min("_hour") + 1 - F.count("*")).alias("missing_hours"),
        F.count_if(~F.col("_known")).alias("null_hours"),
        F.greatest(gap, tail).alias("longest_gap"),
        F.sum("_outside").alias("out_of_range"),
    )


def station_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dirty each weather station's feed is."""
    return station_quality(read_area_weather(spark, data_dir), read_table(spark, data_dir, "temperature_limits"))


def clock_shifts(days: DataFrame, areas: DataFrame, furthest: int = 3) -> DataFrame:
    """Whole hours by which turning an area's daily shape brings it nearest to the common shape.

    ``days`` has ``area_id`` and 24 hourly loads.  Flat shapes are left out.
    An area that stamps every reading an hour late gets 60 minutes.
    """
    means = days.groupBy("area_id").agg(*[F.avg(c).alias(c) for c in HOUR_COLUMNS]).withColumns(
        {"_lo": F.least(*HOUR_COLUMNS), "_hi": F.greatest(*HOUR_COLUMNS)})
    shapes = means.where("_hi > _lo").select("area_id", *[scale_min_max(c, "_lo", "_hi").alias(c) for c in HOUR_COLUMNS])
    common = shapes.select(F.array(*[F.avg(c) for c in HOUR_COLUMNS])).scalar()

    def turned(shift: int) -> F.Column:
        apart = [(F.col(HOUR_COLUMNS[(h + shift) % 24]) - F.col("_common")[h]) ** 2 for h in range(24)]
        return F.struct(F.sqrt(sum(apart[1:], apart[0])).alias("distance"), F.lit(abs(shift)), F.lit(shift < 0), F.lit(60 * shift).alias("minutes"))

    best = F.array_min(F.array(*map(turned, range(-furthest, furthest + 1))))
    found = shapes.withColumn("_common", common).select("area_id", best.alias("best"))
    return found.join(areas, "area_id").select(
        "area_id", F.col("clock_offset_minutes").alias("registered_offset_minutes"),
        F.col("best.minutes").alias("estimated_offset_minutes"), "best.distance",
        (F.col("clock_offset_minutes") == F.col("best.minutes")).alias("agrees"),
    )


def audit_area_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas' registered clock offsets against those that their daily load shapes suggest."""
    return clock_shifts(area_day_profile_table(spark, data_dir), read_areas(spark, data_dir))


def area_peak_days(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Each area's ``count`` days of highest peak load, with the peak's time and the day's temperatures."""
    rows = current_readings(spark, data_dir).where("load_actual is not null")
    peak = F.min(F.struct((-F.col("load_actual")).alias("low"), "utc_timestamp")).alias("_peak")
    days = rows.groupBy("area_id", F.to_date("utc_timestamp").alias("day")).agg(peak)
    place = F.row_number().over(Window.partitionBy("area_id").orderBy("_peak.low", "day"))
    top = days.withColumn("rank", place).where(F.col("rank") <= count)
    temperatures = station_daily(station_weather(spark, data_dir)).select("station_id", "day", "mean_temp", "max_temp", "min_temp")
    top = top.join(read_areas(spark, data_dir).select("area_id", "station_id", "capacity_mw"), "area_id")
    load = -F.col("_peak.low")
    return top.join(temperatures, ["station_id", "day"], "left").select(
        "area_id", "rank", "day", load.alias("peak_load"), F.col("_peak.utc_timestamp").alias("peak_time"),
        F.when(F.col("capacity_mw") != 0, load / F.col("capacity_mw")).alias("capacity_share"),
        "mean_temp", "max_temp", "min_temp",
    )


def holiday_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on national holidays against the normal load of the same weekdays, per country and quarter hour."""
    rows = load_long(spark, data_dir).where("load_actual is not null").withColumn("_weekday", weekday_no("utc_timestamp"))
    cell = ["country", "_weekday", "hour_minute"]
    normal = rows.where("is_holiday = 0").groupBy(*cell).agg(F.avg("load_actual").alias("_normal"))
    found = rows.where("is_holiday = 1").join(normal, cell).groupBy("country", "hour_minute").agg(
        F.count("*").alias("n"), F.avg("load_actual").alias("holiday_load"), F.avg("_normal").alias("normal_load"))
    effect = F.col("holiday_load") - F.col("normal_load")
    return found.withColumns({"effect": effect, "effect_pct": F.when(F.col("normal_load") != 0, 100 * effect / F.col("normal_load"))})


def fold_forecasts(panel: DataFrame, n_folds: int = 10) -> DataFrame:
    """``country, fold, horizon_step, load_actual, naive, forecast`` of week-long test blocks at the end.

    ``panel`` has loads with their gaps, calendar and weather.  A block's
    forecast uses loads before the block only.  Where a country has no load
    one to four weeks back, the season fitted on the rows before the block
    stands in, or else their mean.
    """
    panel = positions(panel, COUNTRY, epoch_seconds("utc_timestamp"), 4096 * QUARTER_HOUR_SECONDS)
    feats, names = forecast_features(panel.withColumn("slot", slot_of("utc_timestamp")), COUNTRY, "pos", "load_actual", "slot")
    folds = fold_table(panel.groupBy(*COUNTRY).agg(F.count("*").alias("_n")), COUNTRY, n_folds, min_history=1)
    made = backtest(feats, names, folds, COUNTRY, "pos", "load_actual", None, RIDGE, min_rows=LEAST_TRAINING)
    known = panel.select("country", "pos", "load_actual")
    targets = made.select("country", "fold", "pos", F.col("test_start").alias("gap_start"))
    season = harmonic_fill(known, targets, COUNTRY, "pos", "load_actual", gap_id=("fold",)).select("country", "fold", "pos", "harmonic")
    before = folds.select("country", "fold", F.lit(0).cast("long").alias("first"), F.col("test_start").alias("end"), F.lit(0.0).alias("l2"))
    ones = lambda frame: np.ones((len(frame), 1))
    means = fit_stretches(known, before, COUNTRY, "pos", "load_actual", ["pos"], ones, min_rows=1)
    made = made.join(season, ["country", "fold", "pos"]).join(means.select("country", "fold", F.col("coef")[0].alias("_mean")), ["country", "fold"])
    return made.select("country", "fold", (F.col("pos") - F.col("test_start") + 1).cast("int").alias("horizon_step"),
                       "load_actual", "naive", F.coalesce("forecast", "harmonic", "_mean").alias("forecast"))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute forecast error per country and step ahead, 1 to 672, over ten rolling weeks."""
    rows = fold_forecasts(aligned_panel(spark, data_dir))
    error = lambda of: F.avg(F.abs(F.col(of) - F.col("load_actual")))
    return rows.groupBy("country", "horizon_step").agg(
        F.count("load_actual").alias("n"), error("forecast").alias("mae"), error("naive").alias("naive_mae"))
