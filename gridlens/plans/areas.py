"""Metered areas: validation, current readings, the regular panel and its derived tables.

``area_load`` is the large, growing table.  Every job here keys its work by
``area_id`` (and by time block along a series), aggregates before shuffling
and never relies on one area fitting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import slot_of, time_of_slot
from gridlens.operators.gaps import absent_runs
from gridlens.sources.feeds import AREA_LOAD_SCHEMA, read_area_load, read_areas
from gridlens.storage import materialize, source_version, stage_path
from gridlens.sources.feeds import table_path

AREA_LOAD_COLUMNS = [f.name for f in AREA_LOAD_SCHEMA.fields]

# Reasons a reading is quarantined.
REASON_UNKNOWN_AREA = "unknown_area"
REASON_NAN = "nan_load"
REASON_NEGATIVE = "negative_load"
REASON_ABOVE_CAPACITY = "above_capacity"


def with_validity(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``reason``: why a reading is invalid, NULL when it is valid.

    Invalid: unknown area, NaN load, negative load, or load above the area's
    capacity (a NULL capacity sets no limit).  A NULL load is valid (the
    quarter hour was reported missing).
    """
    a = areas.select(F.col("area_id"), F.col("capacity_mw").alias("_cap"), F.lit(True).alias("_known"))
    x = F.col("load_actual")
    reason = (
        F.when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN_AREA))
        .when(F.isnan(x), F.lit(REASON_NAN))
        .when(x < 0, F.lit(REASON_NEGATIVE))
        .when(F.col("_cap").isNotNull() & (x > F.col("_cap")), F.lit(REASON_ABOVE_CAPACITY))
    )
    return readings.join(a, "area_id", "left").withColumn("reason", reason).drop("_cap", "_known")


def latest_versions(valid: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The row with the latest ``received_at`` per (area, quarter hour).

    Rows meet by area and year, in one shuffle.  An area's neighbouring
    quarter hours then lie together, so that later sums per area and day or
    weekday shrink before they are shuffled.  ``within`` names columns that
    follow from area and time to deal the rows out by instead; the result
    keeps them and stays dealt out by them.
    """
    deal = list(within) or ["area_id", "_year"]
    rows = valid if within else valid.withColumn("_year", F.year("utc_timestamp"))
    newest = Window.partitionBy(*dict.fromkeys([*deal, "area_id", "utc_timestamp"])).orderBy(F.col("received_at").desc())
    rows = rows.repartition(*deal).withColumn("_place", F.row_number().over(newest))
    return rows.where("_place = 1").select(*AREA_LOAD_COLUMNS, *within)


def build_current_readings(area_load: DataFrame, areas: DataFrame) -> DataFrame:
    """Latest valid version of every area quarter hour."""
    valid = with_validity(area_load, areas).where(F.col("reason").isNull()).select(*AREA_LOAD_COLUMNS)
    return latest_versions(valid)


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored loads and load forecasts of current readings (built once per input version)."""
    versions = [source_version(spark, table_path(data_dir, n)) for n in ("area_load", "areas")]
    columns = ["area_id", "utc_timestamp", "load_actual", "load_forecast"]
    return materialize(lambda: build_current_readings(read_area_load(spark, data_dir), read_areas(spark, data_dir)).select(*columns),
                       stage_path(spark, "current_readings", *versions), spark=spark)


def build_regular_panel(current: DataFrame) -> DataFrame:
    """Each area's current readings on a complete 15-minute grid.

    One row per quarter hour from the area's first to last current reading;
    ``slot`` counts quarter hours from the first row; ``observed`` marks
    quarter holds with a current reading (even a NULL load).
    """
    ends = current.groupBy("area_id").agg(
        slot_of(F.min("utc_timestamp")).alias("_s0"), slot_of(F.max("utc_timestamp")).alias("_s1"))
    present = current.withColumn("_at", slot_of("utc_timestamp")).where(F.col("utc_timestamp") == time_of_slot("_at"))
    present = present.select("area_id", "_at", "load_actual", "load_forecast", F.lit(True).alias("observed"))
    # Only the quarter hours without a reading are made anew; a step outside either end closes the runs there.
    outside = ends.select("area_id", F.explode(F.array(F.col("_s0") - 1, F.col("_s1") + 1)).alias("_at"))
    runs = absent_runs(present.select("area_id", "_at").union(outside), ["area_id"], "_at")
    absent = runs.select("area_id", F.explode(F.sequence("run_start", "run_end")).alias("_at"), F.lit(False).alias("observed"))
    rows = present.unionByName(absent, allowMissingColumns=True)
    return rows.join(F.broadcast(ends), "area_id").select(  # one short row per area
        "area_id", time_of_slot("_at").alias("utc_timestamp"), (F.col("_at") - F.col("_s0")).alias("slot"),
        "load_actual", "load_forecast", "observed",
    )


def regular_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored regular area panel, partitioned by area (built once per input version)."""
    versions = [source_version(spark, table_path(data_dir, n)) for n in ("area_load", "areas")]
    path = stage_path(spark, "regular_panel", *versions)
    return materialize(lambda: build_regular_panel(current_readings(spark, data_dir)), path,
                       partition_by=["area_id"], spark=spark).select(
        "area_id", "utc_timestamp", "slot", "load_actual", "load_forecast", "observed"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Latest valid version of every area quarter hour.
CURRENT_READINGS_SQL_BODY = """
current_readings AS (
  SELECT area_id, country, utc_timestamp, load_actual, load_forecast, received_at FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.area_id, l.utc_timestamp ORDER BY l.received_at DESC) AS rn
    FROM area_load l JOIN areas a ON a.area_id = l.area_id
    WHERE l.load_actual IS NULL
       OR (NOT isnan(l.load_actual) AND l.load_actual >= 0
           AND (a.capacity_mw IS NULL OR l.load_actual <= a.capacity_mw))
  ) WHERE rn = 1
)"""

CURRENT_READINGS_SQL = f"WITH {CURRENT_READINGS_SQL_BODY}\nSELECT * FROM current_readings"

REGULAR_PANEL_SQL_BODY = f"""{CURRENT_READINGS_SQL_BODY},
area_bounds AS (SELECT area_id, min(utc_timestamp) AS f, max(utc_timestamp) AS l FROM current_readings GROUP BY area_id),
area_grid AS (SELECT area_id, f, unnest(generate_series(f, l, INTERVAL 15 MINUTE)) AS utc_timestamp FROM area_bounds),
regular_panel AS (
  SELECT g.area_id, g.utc_timestamp, CAST((epoch(g.utc_timestamp) - epoch(g.f)) / 900 AS BIGINT) AS slot,
         c.load_actual, c.load_forecast, c.area_id IS NOT NULL AS observed
  FROM area_grid g LEFT JOIN current_readings c ON c.area_id = g.area_id AND c.utc_timestamp = g.utc_timestamp
)"""

REGULAR_PANEL_SQL = f"WITH {REGULAR_PANEL_SQL_BODY}\nSELECT * FROM regular_panel"
