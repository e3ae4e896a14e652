"""The forecast that users act on: the week after the newest reading, for every area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import is_weekend, slot_of, time_of_slot
from gridlens.operators.forecast import HORIZON, backtest, forecast_features
from gridlens.operators.runs import log_runs, run_log_path
from gridlens.plans.area_models import AREA, L2
from gridlens.plans.areas import regular_panel
from gridlens.plans.feeds import flag_holidays
from gridlens.sources.feeds import read_areas, read_holidays, table_path
from gridlens.storage import materialize, source_version, stage_path

#: Quarter hours that must train an area's own model: a week, after the week its lags need.
LEAST_TRAINING = HORIZON


def with_coming_week(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``panel`` continued to ``horizon`` steps after its newest reading, for areas with any known load.

    ``horizon_step`` counts the steps after the newest reading of all areas;
    it is null on earlier rows.
    """
    issued = slot_of(panel.select(F.max("utc_timestamp")).scalar())
    ends = panel.groupBy(*AREA).agg(
        slot_of(F.max("utc_timestamp")).alias("_last"), F.max("slot").alias("_slot"), F.count("load_actual").alias("_known")
    ).where(F.col("_known") > 0)
    later = ends.withColumn("_issued", issued)
    later = later.withColumn("_at", F.explode(F.sequence(F.col("_last") + 1, F.col("_issued") + horizon)))
    later = later.select(
        "area_id", time_of_slot("_at").alias("utc_timestamp"), (F.col("_slot") + F.col("_at") - F.col("_last")).alias("slot"),
        F.lit(None).cast("double").alias("load_actual"),
        F.when(F.col("_at") > F.col("_issued"), F.col("_at") - F.col("_issued")).cast("int").alias("horizon_step"),
    )
    known = panel.join(ends.select(*AREA), AREA, "left_semi")
    return known.select("area_id", "utc_timestamp", "slot", "load_actual", F.lit(None).cast("int").alias("horizon_step")).union(later)


def pooled_loads(rows: DataFrame) -> DataFrame:
    """``area_id, _week_slot, _pooled``: an area's mean load, shaped like the common week of all areas.

    An area with little history has too few values for a shape of its own.
    """
    week_slot = F.pmod(slot_of("utc_timestamp"), F.lit(HORIZON)).alias("_week_slot")
    levels = rows.groupBy(*AREA).agg(F.avg("load_actual").alias("_level"))
    known = rows.where("load_actual is not null").select(*AREA, "load_actual", week_slot)
    cells = known.groupBy(*AREA, "_week_slot").agg(F.sum("load_actual").alias("_sum"), F.count("*").alias("_n"))
    shape = cells.join(levels, AREA).groupBy("_week_slot").agg((F.sum("_sum") / F.sum(F.col("_n") * F.col("_level"))).alias("_shape"))
    every = rows.sparkSession.range(HORIZON).select(F.col("id").alias("_week_slot"))
    shape = every.join(shape, "_week_slot", "left").select("_week_slot", F.coalesce("_shape", F.lit(1.0)).alias("_shape"))
    week = F.collect_list(F.struct("_week_slot", "_shape"))  # one value per quarter hour of the week
    levels = levels.withColumn("_week", shape.select(week).scalar())
    return levels.select(*AREA, "_level", F.inline("_week")).select(*AREA, "_week_slot", (F.col("_level") * F.col("_shape")).alias("_pooled"))


def coming_week(panel: DataFrame, areas: DataFrame, holidays: DataFrame) -> DataFrame:
    """``area_id, utc_timestamp, horizon_step, forecast`` for 672 quarter hours after the newest reading.

    Each area's model is fitted on all its history, from the calendar and
    earlier loads; weather is left out because the coming week's is not
    known.  An area with less than two weeks of readings, or none in the last
    four weeks, takes its latest week or the pooled shape instead.
    """
    rows = with_coming_week(panel).join(areas.select("area_id", "country"), "area_id", "left").withColumns(
        {"day": F.to_date("utc_timestamp"), "is_weekend": is_weekend("utc_timestamp"), "abs_slot": slot_of("utc_timestamp")})
    feats, names = forecast_features(flag_holidays(rows, holidays), AREA, "slot", "load_actual", "abs_slot")
    week = feats.where("horizon_step is not null").groupBy(*AREA).agg(F.min("slot").alias("test_start"), F.max("slot").alias("test_end"))
    made = backtest(feats, names, week.withColumn("fold", F.lit(1)), AREA, "slot", "load_actual", None, L2, min_rows=LEAST_TRAINING)
    made = made.withColumn("_week_slot", F.pmod("abs_slot", F.lit(HORIZON)))
    made = made.join(pooled_loads(panel), [*AREA, "_week_slot"], "left")
    forecast = F.greatest(F.coalesce("forecast", "_pooled"), F.lit(0.0))
    return made.select("area_id", "utc_timestamp", "horizon_step", forecast.alias("forecast"))


def forecast_coming_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of every area for the 7 days after the newest reading.

    The forecasts are stored with their issue time, and the run log notes
    each new set.
    """
    versions = [source_version(spark, table_path(data_dir, n)) for n in ("area_load", "areas", "holiday_calendar")]

    def build() -> DataFrame:
        panel = regular_panel(spark, data_dir)
        made = coming_week(panel, read_areas(spark, data_dir), read_holidays(spark, data_dir))
        return made.withColumn("issued_at", panel.select(F.max("utc_timestamp")).scalar())

    def log(stored: DataFrame) -> None:
        sums = stored.groupBy(F.lit("all areas").alias("series")).agg(
            F.countDistinct("area_id").alias("areas"), F.avg("forecast").alias("mean_forecast"))
        log_runs(sums, "forecast_coming_week", {"history": "all", "l2": L2}, run_log_path(spark, data_dir))

    stored = materialize(build, stage_path(spark, "coming_week", *versions), spark=spark, on_write=log)
    return stored.select("area_id", "utc_timestamp", "horizon_step", "forecast")
