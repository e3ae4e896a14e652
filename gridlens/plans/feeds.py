"""Country feeds: the wide 15-minute load feed and the wide hourly weather feed.

These jobs turn the published wide feeds into long per-country panels, which
every later country job reads.  The long tables are written once to the
shared stage folder and reused, so the wide scan and reshape run once per
input version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import add_calendar, degree_flags, parse_utc_text
from gridlens.functions.numeric import nan_to_null
from gridlens.operators.reshape import trim_to_common_start, unpivot_measures
from gridlens.operators.resample import upsample
from gridlens.sources.feeds import (
    LOAD_ACTUAL_SUFFIX,
    MODEL_COUNTRIES,
    read_holidays,
    read_load_feed,
    read_weather_feed,
    table_path,
)
from gridlens.storage import materialize, source_version, stage_path

LOAD_LONG_COLUMNS = [
    "utc_timestamp", "country", "load_actual", "day", "day_ordinal", "hour", "hour_minute",
    "week_of_year", "month", "year", "is_weekend", "is_holiday",
]
WEATHER_LONG_COLUMNS = [
    "utc_timestamp", "country", "temperature", "radi_direct", "radi_diffuse", "day",
    "mean_temp", "max_temp", "min_temp", "hdd", "cdd",
]
WEATHER_MEASURES = {
    "temperature": "_temperature",
    "radi_direct": "_radiation_direct_horizontal",
    "radi_diffuse": "_radiation_diffuse_horizontal",
}


def distinct_feed_rows(feed: DataFrame) -> DataFrame:
    """One row per feed timestamp; repeated feed rows are exact copies."""
    return feed.dropDuplicates(["utc_timestamp"])


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct (country, day) pairs of the holiday calendar."""
    return holidays.select("country", "day").distinct()


def flag_holidays(df: DataFrame, holidays: DataFrame, key: str = "country") -> DataFrame:
    """``is_holiday`` = 1 when the calendar lists the row's country on its day."""
    days = holiday_days(holidays).withColumnRenamed("country", key).withColumn("_hol", F.lit(1))
    return (
        df.join(days, [key, "day"], "left")
        .withColumn("is_holiday", F.coalesce(F.col("_hol"), F.lit(0)).cast("tinyint"))
        .drop("_hol")
    )


def build_load_long(feed: DataFrame, holidays: DataFrame, countries=MODEL_COUNTRIES) -> DataFrame:
    """Long per-country load with calendar and holiday columns, from the common start."""
    rows = distinct_feed_rows(feed)
    long = unpivot_measures(
        rows.select("utc_timestamp", *[F.col(c + LOAD_ACTUAL_SUFFIX) for c in countries]),
        "utc_timestamp", countries, {"load_actual": LOAD_ACTUAL_SUFFIX},
    ).withColumn("utc_timestamp", parse_utc_text("utc_timestamp"))
    long = trim_to_common_start(long, ["country"], "utc_timestamp", "load_actual")
    long = add_calendar(long)
    long = flag_holidays(long, holidays)
    return long.select(*LOAD_LONG_COLUMNS)


def build_weather_long(feed: DataFrame, countries=MODEL_COUNTRIES) -> DataFrame:
    """Long per-country hourly weather with daily temperature statistics and degree flags."""
    rows = distinct_feed_rows(feed)
    wide_cols = [c + s for c in countries for s in WEATHER_MEASURES.values()]
    long = unpivot_measures(
        rows.select("utc_timestamp", *wide_cols), "utc_timestamp", countries, WEATHER_MEASURES
    ).withColumn("utc_timestamp", parse_utc_text("utc_timestamp"))
    long = long.withColumn("day", F.to_date("utc_timestamp"))
    daily = long.groupBy("country", "day").agg(
        F.avg("temperature").alias("mean_temp"),
        F.max("temperature").alias("max_temp"),
        F.min("temperature").alias("min_temp"),
    )
    hdd, cdd = degree_flags("temperature")
    out = long.join(daily, ["country", "day"], "left").withColumns({"hdd": hdd, "cdd": cdd})
    return out.select(*WEATHER_LONG_COLUMNS)


def inputs_version(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Versions of the named input tables, for stage fingerprints."""
    return [source_version(spark, table_path(data_dir, n)) for n in names]


def load_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored long load table (built on first use)."""
    path = stage_path(spark, "load_long", *inputs_version(spark, data_dir, "load_wide", "holiday_calendar"))
    return materialize(lambda: build_load_long(read_load_feed(spark, data_dir), read_holidays(spark, data_dir)),
                       path, spark=spark)


def weather_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored long weather table, partitioned by country (built on first use)."""
    path = stage_path(spark, "weather_long", *inputs_version(spark, data_dir, "weather_wide"))
    return materialize(lambda: build_weather_long(read_weather_feed(spark, data_dir)), path,
                       partition_by=["country"], spark=spark).select(*WEATHER_LONG_COLUMNS)


def weather_grid(weather: DataFrame) -> DataFrame:
    """Hourly weather on each country's 15-minute grid from its first to last hour.

    Radiation and temperature are linear in time between known hours (last
    value repeated at the end, NULL before the first); daily statistics and
    flags take the latest known value at or before the grid time.
    """
    return upsample(
        weather,
        ["country"],
        "utc_timestamp",
        ["temperature", "radi_direct", "radi_diffuse"],
        ["mean_temp", "max_temp", "min_temp", "hdd", "cdd"],
    ).withColumns({"hdd": F.col("hdd").cast("int"), "cdd": F.col("cdd").cast("int")})


def aligned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows with the upsampled weather of the same country and quarter hour."""
    grid = weather_grid(weather_long(spark, data_dir)).drop("slot")
    return load_long(spark, data_dir).join(grid, ["country", "utc_timestamp"], "left")


# ---------------------------------------------------------------- jobs


def ingest_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide 15-minute load feed to the long per-country table ``load_long``.

    Reads the feed with its declared schema, counts repeated feed rows once,
    turns NaN into NULL, keeps AT, BE, DE, HU, LU and NL from the latest of
    their first valid times, adds calendar and holiday columns and writes
    the table to the stage folder.
    """
    return load_long(spark, data_dir)


def ingest_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide hourly weather feed to the long per-country table ``weather_long``.

    Adds daily mean, maximum and minimum temperature per country and the
    heating / cooling flags (below / above 15.5 degrees), and writes the
    table partitioned by country.
    """
    return weather_long(spark, data_dir)


def align_load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly weather, put on the 15-minute grid, to every load row."""
    cols = LOAD_LONG_COLUMNS + [
        "temperature", "radi_direct", "radi_diffuse", "mean_temp", "max_temp", "min_temp", "hdd", "cdd",
    ]
    return aligned_panel(spark, data_dir).select(*cols)


__all__ = [
    "align_load_weather",
    "aligned_panel",
    "build_load_long",
    "build_weather_long",
    "flag_holidays",
    "ingest_load_feed",
    "ingest_weather_feed",
    "load_long",
    "nan_to_null",
    "weather_grid",
    "weather_long",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _load_values(suffix: str, countries=MODEL_COUNTRIES) -> str:
    return ", ".join(f"('{c}', {c}{suffix})" for c in countries)


# Long load from the wide feed: distinct feed rows, NaN as NULL, from the common start.
LOAD_LONG_SQL_BODY = f"""
feed AS (SELECT DISTINCT ON (utc_timestamp) * FROM load_wide),
load_raw AS (
  SELECT strptime(f.utc_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS utc_timestamp, v.country,
         CASE WHEN isnan(v.x) THEN NULL ELSE v.x END AS load_actual
  FROM feed f, LATERAL (VALUES {_load_values(LOAD_ACTUAL_SUFFIX)}) AS v(country, x)
),
common_start AS (
  SELECT max(first_ts) AS s FROM (
    SELECT country, min(utc_timestamp) FILTER (WHERE load_actual IS NOT NULL) AS first_ts
    FROM load_raw GROUP BY country)
),
holidays AS (SELECT DISTINCT country, day FROM holiday_calendar),
load_long AS (
  SELECT r.utc_timestamp, r.country, r.load_actual,
         CAST(r.utc_timestamp AS DATE) AS day,
         CAST(date_diff('day', DATE '0001-01-01', CAST(r.utc_timestamp AS DATE)) + 1 AS INTEGER) AS day_ordinal,
         CAST(hour(r.utc_timestamp) AS INTEGER) AS hour,
         hour(r.utc_timestamp) + CASE WHEN minute(r.utc_timestamp) IN (15, 30, 45)
                                      THEN minute(r.utc_timestamp) / 60.0 ELSE 0.0 END AS hour_minute,
         CAST(weekofyear(r.utc_timestamp) AS INTEGER) AS week_of_year,
         CAST(month(r.utc_timestamp) AS INTEGER) AS month,
         CAST(year(r.utc_timestamp) AS INTEGER) AS year,
         CAST(CASE WHEN isodow(r.utc_timestamp) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
         CAST(CASE WHEN h.day IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS is_holiday
  FROM load_raw r CROSS JOIN common_start c
  LEFT JOIN holidays h ON h.country = r.country AND h.day = CAST(r.utc_timestamp AS DATE)
  WHERE r.utc_timestamp >= c.s
)"""

LOAD_LONG_SQL = f"WITH {LOAD_LONG_SQL_BODY}\nSELECT * FROM load_long"


def _weather_values(countries=MODEL_COUNTRIES) -> str:
    return ", ".join(
        f"('{c}', {c}_temperature, {c}_radiation_direct_horizontal, {c}_radiation_diffuse_horizontal)"
        for c in countries
    )


# Long weather with daily statistics and degree flags.
WEATHER_LONG_SQL_BODY = f"""
wfeed AS (SELECT DISTINCT ON (utc_timestamp) * FROM weather_wide),
weather_raw AS (
  SELECT strptime(f.utc_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS utc_timestamp, v.country,
         CASE WHEN isnan(v.t) THEN NULL ELSE v.t END AS temperature,
         CASE WHEN isnan(v.d) THEN NULL ELSE v.d END AS radi_direct,
         CASE WHEN isnan(v.f) THEN NULL ELSE v.f END AS radi_diffuse
  FROM wfeed f, LATERAL (VALUES {_weather_values()}) AS v(country, t, d, f)
),
weather_long AS (
  SELECT utc_timestamp, country, temperature, radi_direct, radi_diffuse,
         CAST(utc_timestamp AS DATE) AS day,
         avg(temperature) OVER (PARTITION BY country, CAST(utc_timestamp AS DATE)) AS mean_temp,
         max(temperature) OVER (PARTITION BY country, CAST(utc_timestamp AS DATE)) AS max_temp,
         min(temperature) OVER (PARTITION BY country, CAST(utc_timestamp AS DATE)) AS min_temp,
         CAST(CASE WHEN temperature < 15.5 THEN 1 ELSE 0 END AS INTEGER) AS hdd,
         CAST(CASE WHEN temperature > 15.5 THEN 1 ELSE 0 END AS INTEGER) AS cdd
  FROM weather_raw
)"""

WEATHER_LONG_SQL = f"WITH {WEATHER_LONG_SQL_BODY}\nSELECT * FROM weather_long"
