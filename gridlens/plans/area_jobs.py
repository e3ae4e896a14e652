"""Area jobs on current readings and the regular panel: quality, calendar,
lags, period statistics, profiles, weather alignment and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import (
    add_calendar,
    day_or_night,
    degree_flags,
    hour_minute,
    slot_of,
    week_start,
    weekday_no,
)
from gridlens.functions.numeric import mean_half_even, round_half_even, scale_min_max, sql_mean_half_even
from gridlens.operators.features import lag_features
from gridlens.operators.gaps import label_gap_rows
from gridlens.operators.profiles import HOUR_COLUMNS, complete_days, day_hour_sums, hour_array, weekday_profile
from gridlens.operators.resample import downsample_mean, upsample
from gridlens.plans.areas import (
    AREA_LOAD_COLUMNS,
    CURRENT_READINGS_SQL_BODY,
    REGULAR_PANEL_SQL_BODY,
    current_readings,
    regular_panel,
    with_validity,
)
from gridlens.plans.feeds import flag_holidays
from gridlens.sources.feeds import read_area_load, read_area_weather, read_areas, read_holidays, table_path
from gridlens.storage import materialize, source_version, stage_path
from gridlens.streaming.area_stream import station_hours

AREA = ["area_id"]

# Lag offsets in quarter hours: one week, eight days, two weeks and one year (+0..4 rows each).
LAG_OFFSETS = (
    list(range(672, 677)) + list(range(768, 773)) + list(range(1344, 1349)) + list(range(35712, 35717))
)


def regularize_area_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's current readings on a complete 15-minute grid (written partitioned by area)."""
    return regular_panel(spark, data_dir)


def station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly station weather, one row per station hour, with degree flags."""
    hours = station_hours(read_area_weather(spark, data_dir))
    hdd, cdd = degree_flags("temperature")
    df = hours.select(
        "station_id", "utc_timestamp", "temperature",
        F.col("radiation_direct_horizontal").alias("radi_direct"),
        F.col("radiation_diffuse_horizontal").alias("radi_diffuse"),
        hdd.alias("hdd"), cdd.alias("cdd"),
    )
    path = stage_path(spark, "station_weather", source_version(spark, table_path(data_dir, "area_weather")))
    return materialize(df, path)


def ingest_area_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station weather cleaned to one row per station hour with heating / cooling flags."""
    return station_weather(spark, data_dir)


def correct_area_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of local-time meters moved back to UTC, with calendar columns of the corrected time."""
    areas = read_areas(spark, data_dir).select("area_id", "clock_offset_minutes")
    rows = read_area_load(spark, data_dir).join(areas, "area_id", "left")
    off = F.coalesce(F.col("clock_offset_minutes"), F.lit(0))
    rows = rows.select(
        "area_id",
        F.col("utc_timestamp").alias("stamped_timestamp"),
        F.timestamp_add("MINUTE", -off, F.col("utc_timestamp")).alias("utc_timestamp"),
        "received_at", "load_actual",
    )
    out = add_calendar(rows, ordinal=False)
    return out.select(
        "area_id", "stamped_timestamp", "utc_timestamp", "received_at", "load_actual", "day", "hour",
        "hour_minute", "week_of_year", "month", "year", "is_weekend",
    )


def area_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dirty each area's reading feed is."""
    raw = read_area_load(spark, data_dir)
    areas = read_areas(spark, data_dir)
    checked = with_validity(raw, areas)
    late = F.col("received_at") > F.timestamp_add("MINUTE", F.lit(75), F.col("utc_timestamp"))
    # Copies collapse into groups; rows and late rows are summed back per area.
    groups = checked.groupBy(*AREA_LOAD_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("_c"))
    per_area = groups.groupBy("area_id").agg(
        F.sum("_c").alias("rows"),
        (F.sum("_c") - F.count(F.lit(1))).alias("exact_repeats"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("_c")).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(late, F.col("_c")).otherwise(0)).alias("late_rows"),
    )
    revised = (
        groups.where(F.col("reason").isNull())
        .groupBy("area_id", "utc_timestamp").agg(F.countDistinct("received_at").alias("_v"))
        .where(F.col("_v") >= 2).groupBy("area_id").agg(F.count(F.lit(1)).alias("revised_slots"))
    )
    cur = current_readings(spark, data_dir).groupBy("area_id").agg(
        F.count_if(F.col("load_actual").isNull()).alias("null_load_slots"),
        (slot_of(F.max("utc_timestamp")) - slot_of(F.min("utc_timestamp")) + 1 - F.count(F.lit(1))).alias("missing_slots"),
    )
    panel = regular_panel(spark, data_dir)
    longest = (
        label_gap_rows(panel, AREA, "slot", "load_actual")
        .groupBy("area_id").agg(F.max("gap_length").alias("longest_gap"))
    )
    out = per_area.join(revised, "area_id", "left").join(cur, "area_id", "left").join(longest, "area_id", "left")
    return out.select(
        "area_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "rows", "exact_repeats", "invalid_rows", "revised_slots", "late_rows",
            "null_load_slots", "missing_slots", "longest_gap",
        )],
    )


def area_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings with country, calendar, holiday and day-or-night columns."""
    cur = current_readings(spark, data_dir).select("area_id", "utc_timestamp", "load_actual")
    areas = read_areas(spark, data_dir).select("area_id", "country")
    rows = add_calendar(cur.join(areas, "area_id"))
    rows = rows.withColumns({"week_start": week_start("utc_timestamp"), "day_or_night": day_or_night("hour")})
    return flag_holidays(rows, read_holidays(spark, data_dir))


def area_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, holiday and day-or-night columns for every current area reading."""
    return area_calendar(spark, data_dir).select(
        "area_id", "utc_timestamp", "country", "day", "day_ordinal", "hour", "hour_minute",
        "week_of_year", "week_start", "month", "year", "is_weekend", "is_holiday", "day_or_night",
    )


def lag_columns() -> list[str]:
    return [f"lag_{L}" for L in LAG_OFFSETS] + [f"rollmean_{L}" for L in LAG_OFFSETS]


def build_lag_features(panel: DataFrame) -> DataFrame:
    """Week, eight-day, two-week and year lags and lagged 3-row means of area load."""
    out = lag_features(panel, AREA, "slot", "load_actual", LAG_OFFSETS, LAG_OFFSETS)
    return out.select("area_id", "utc_timestamp", "load_actual", *lag_columns())


def area_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag features of every area quarter hour from the regular panel."""
    return build_lag_features(regular_panel(spark, data_dir))


def _periods(date_col: str) -> F.Column:
    d = F.col(date_col)
    return F.array(
        F.struct(F.lit("day").alias("period"), d.alias("period_start")),
        F.struct(F.lit("week").alias("period"), F.date_sub(d, F.weekday(d)).alias("period_start")),
        F.struct(F.lit("month").alias("period"), F.trunc(d, "month").alias("period_start")),
    )


def area_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly mean and spread of area load and station temperature."""
    cur = current_readings(spark, data_dir).withColumn("_d", F.to_date("utc_timestamp"))
    load = cur.select("area_id", "load_actual", F.inline(_periods("_d"))).groupBy(
        "area_id", "period", "period_start"
    ).agg(
        F.count("load_actual").alias("n_load"),
        F.avg("load_actual").alias("mean_load"),
        F.stddev_samp("load_actual").alias("std_load"),
    )
    temps = station_weather(spark, data_dir).withColumn("_d", F.to_date("utc_timestamp"))
    temp = temps.select("station_id", "temperature", F.inline(_periods("_d"))).groupBy(
        "station_id", "period", "period_start"
    ).agg(F.avg("temperature").alias("mean_temp"), F.stddev_samp("temperature").alias("std_temp"))
    areas = read_areas(spark, data_dir).select("area_id", "station_id")
    out = load.join(areas, "area_id", "left").join(temp, ["station_id", "period", "period_start"], "left")
    return out.select(
        "area_id", "period", "period_start", F.col("n_load").cast("long"), "mean_load", "std_load",
        "mean_temp", "std_temp",
    )


def area_day_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_readings(spark, data_dir).withColumns(
        {"day": F.to_date("utc_timestamp"), "hour": F.hour("utc_timestamp")}
    )
    return complete_days(day_hour_sums(cur, AREA, "load_actual"))


def area_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily 24-hour load profiles per area (array of hourly sums)."""
    return area_day_profile_table(spark, data_dir).select("area_id", "day", hour_array().alias("hourly"))


def area_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load per area, weekday and quarter hour of the day."""
    cur = current_readings(spark, data_dir).withColumns(
        {"weekday_no": weekday_no("utc_timestamp"), "hour_minute": hour_minute("utc_timestamp")}
    )
    prof = weekday_profile(cur, AREA, "load_actual", "weekday_no", "hour_minute")
    return prof.select("area_id", "weekday_no", "hour_minute", "avg_load", F.col("n_values").cast("long"))


def station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station weather on each station's 15-minute grid (linear in time, last value repeated)."""
    w = station_weather(spark, data_dir)
    return upsample(w, ["station_id"], "utc_timestamp", ["temperature", "radi_direct", "radi_diffuse"]).drop("slot")


def with_station_weather(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Rows of areas with their station's weather interpolated to 15 minutes."""
    areas = read_areas(spark, data_dir).select("area_id", "station_id")
    return rows.join(areas, "area_id", "left").join(station_grid(spark, data_dir), ["station_id", "utc_timestamp"], "left")


def area_weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular panel rows with their station's weather interpolated to 15 minutes."""
    return with_station_weather(spark, data_dir, regular_panel(spark, data_dir))


def area_load_weather_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station weather, interpolated to 15 minutes, on every row of the regular area panel."""
    return area_weather_panel(spark, data_dir).select(
        "area_id", "utc_timestamp", "load_actual", "temperature", "radi_direct", "radi_diffuse"
    )


def area_hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean load per area on a complete hourly grid, joined to its station's hourly weather."""
    hourly = downsample_mean(current_readings(spark, data_dir), AREA, "utc_timestamp", "load_actual", 3600)
    areas = read_areas(spark, data_dir).select("area_id", "station_id")
    w = station_weather(spark, data_dir).select("station_id", "utc_timestamp", "temperature", "radi_direct", "radi_diffuse")
    out = hourly.join(areas, "area_id", "left").join(w, ["station_id", "utc_timestamp"], "left")
    return out.select("area_id", "utc_timestamp", "load_actual", "n_values", "temperature", "radi_direct", "radi_diffuse")


def approx_reporting_latency(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile reporting delay per country (seconds).

    ``percentile_approx`` keeps a bounded quantile summary per country and
    returns observed values within a rank error of ``rows / accuracy``.
    """
    rows = read_area_load(spark, data_dir)
    lat = F.timestamp_diff("SECOND", F.timestamp_add("MINUTE", F.lit(15), F.col("utc_timestamp")), F.col("received_at"))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "country", F.col("rows").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_gap_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile gap lengths of area load per country."""
    panel = regular_panel(spark, data_dir)
    gaps = (
        label_gap_rows(panel, AREA, "slot", "load_actual")
        .where(F.col("gap_start").isNotNull())
        .groupBy("area_id", "gap_start").agg(F.first("gap_length").alias("length"))
    )
    areas = read_areas(spark, data_dir).select("area_id", "country")
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return gaps.join(areas, "area_id").groupBy("country").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q")).select(
        "country", F.col("gaps").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def seasonal_naive_errors(spark: SparkSession, data_dir: str, horizon: int = 672) -> DataFrame:
    """Same-time-last-week forecast errors of each area over its final 7 days."""
    panel = regular_panel(spark, data_dir)
    sized = panel.groupBy("area_id").agg(F.max("slot").alias("_last"), F.count(F.lit(1)).alias("_n"))
    feats = lag_features(panel, AREA, "slot", "load_actual", [horizon], lag_name="naive")
    ev = feats.join(sized.where(F.col("_n") >= 2 * horizon), "area_id").where(
        F.col("slot") > F.col("_last") - horizon
    )
    err = F.when(F.col("load_actual").isNotNull() & F.col("naive").isNotNull(), F.col("naive") - F.col("load_actual"))
    return ev.groupBy("area_id").agg(
        F.count(err).cast("long").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(F.when(F.col("load_actual") != 0, F.abs(err) / F.abs("load_actual"))) * 100.0).alias("mape"),
    )


def area_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's mean daily profile (rounded), min-max scaled; flat shapes left out."""
    days = area_day_profile_table(spark, data_dir)
    avg = days.groupBy("area_id").agg(*[mean_half_even(c, 2).alias(c) for c in HOUR_COLUMNS])
    avg = avg.withColumns({"_lo": F.least(*HOUR_COLUMNS), "_hi": F.greatest(*HOUR_COLUMNS)})
    shape = F.array(*[scale_min_max(c, "_lo", "_hi") for c in HOUR_COLUMNS])
    return avg.where(F.col("_hi") > F.col("_lo")).select("area_id", shape.alias("shape"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CORRECT_AREA_CLOCK_SQL = """
SELECT l.area_id, l.utc_timestamp AS stamped_timestamp,
       l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0)) AS utc_timestamp,
       l.received_at, l.load_actual,
       CAST(l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0)) AS DATE) AS day,
       CAST(hour(l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0))) AS INTEGER) AS hour,
       hour(l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0)))
         + CASE WHEN minute(l.utc_timestamp) IN (15, 30, 45) THEN minute(l.utc_timestamp) / 60.0 ELSE 0.0 END
         AS hour_minute,
       CAST(weekofyear(l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0))) AS INTEGER) AS week_of_year,
       CAST(month(l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0))) AS INTEGER) AS month,
       CAST(year(l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0))) AS INTEGER) AS year,
       CAST(CASE WHEN isodow(l.utc_timestamp - to_minutes(coalesce(a.clock_offset_minutes, 0))) >= 6
                 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend
FROM area_load l LEFT JOIN areas a ON a.area_id = l.area_id"""

STATION_WEATHER_SQL = """
SELECT station_id, utc_timestamp, t AS temperature, d AS radi_direct, f AS radi_diffuse,
       CAST(CASE WHEN t < 15.5 THEN 1 ELSE 0 END AS INTEGER) AS hdd,
       CAST(CASE WHEN t > 15.5 THEN 1 ELSE 0 END AS INTEGER) AS cdd
FROM (
  SELECT DISTINCT ON (station_id, utc_timestamp) station_id, utc_timestamp,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
         CASE WHEN isnan(radiation_direct_horizontal) THEN NULL ELSE radiation_direct_horizontal END AS d,
         CASE WHEN isnan(radiation_diffuse_horizontal) THEN NULL ELSE radiation_diffuse_horizontal END AS f
  FROM area_weather
)"""

AREA_WEEKDAY_PROFILES_SQL = f"""WITH {CURRENT_READINGS_SQL_BODY}
SELECT area_id, CAST(isodow(utc_timestamp) AS INTEGER) AS weekday_no,
       hour(utc_timestamp) + CASE WHEN minute(utc_timestamp) IN (15, 30, 45) THEN minute(utc_timestamp) / 60.0
                                  ELSE 0.0 END AS hour_minute,
       {sql_mean_half_even('load_actual', 2)} AS avg_load, count(load_actual) AS n_values
FROM current_readings WHERE load_actual IS NOT NULL GROUP BY ALL"""

_AREA_HOUR_SUMS = ", ".join(f"sum(load_actual) FILTER (WHERE hour(utc_timestamp) = {h})" for h in range(24))

AREA_DAY_PROFILES_SQL = f"""WITH {CURRENT_READINGS_SQL_BODY},
days AS (SELECT area_id, CAST(utc_timestamp AS DATE) AS day, [{_AREA_HOUR_SUMS}] AS hourly
         FROM current_readings GROUP BY ALL)
SELECT area_id, day, hourly FROM days WHERE list_count(hourly) = 24"""

AREA_CALENDAR_FEATURES_SQL = f"""WITH {CURRENT_READINGS_SQL_BODY},
holidays AS (SELECT DISTINCT country, day FROM holiday_calendar)
SELECT c.area_id, c.utc_timestamp, a.country, CAST(c.utc_timestamp AS DATE) AS day,
       CAST(date_diff('day', DATE '0001-01-01', CAST(c.utc_timestamp AS DATE)) + 1 AS INTEGER) AS day_ordinal,
       CAST(hour(c.utc_timestamp) AS INTEGER) AS hour,
       hour(c.utc_timestamp) + CASE WHEN minute(c.utc_timestamp) IN (15, 30, 45) THEN minute(c.utc_timestamp) / 60.0
                                    ELSE 0.0 END AS hour_minute,
       CAST(weekofyear(c.utc_timestamp) AS INTEGER) AS week_of_year,
       CAST(CAST(c.utc_timestamp AS DATE) - (isodow(c.utc_timestamp) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       CAST(month(c.utc_timestamp) AS INTEGER) AS month, CAST(year(c.utc_timestamp) AS INTEGER) AS year,
       CAST(CASE WHEN isodow(c.utc_timestamp) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
       CAST(CASE WHEN h.day IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS is_holiday,
       CAST(CASE WHEN hour(c.utc_timestamp) BETWEEN 7 AND 19 THEN 1 ELSE 0 END AS INTEGER) AS day_or_night
FROM current_readings c JOIN areas a ON a.area_id = c.area_id
LEFT JOIN holidays h ON h.country = a.country AND h.day = CAST(c.utc_timestamp AS DATE)"""

SEASONAL_NAIVE_ERRORS_SQL = f"""WITH {REGULAR_PANEL_SQL_BODY},
sized AS (SELECT area_id, max(slot) AS last_slot, count(*) AS n FROM regular_panel GROUP BY area_id),
ev AS (
  SELECT p.area_id, p.load_actual AS actual, q.load_actual AS naive
  FROM regular_panel p JOIN sized s ON s.area_id = p.area_id
  LEFT JOIN regular_panel q ON q.area_id = p.area_id AND q.slot = p.slot - 672
  WHERE s.n >= 1344 AND p.slot > s.last_slot - 672
),
errs AS (SELECT area_id, actual, CASE WHEN actual IS NOT NULL AND naive IS NOT NULL THEN naive - actual END AS e FROM ev)
SELECT area_id, count(e) AS n, avg(abs(e)) AS mae,
       100.0 * avg(CASE WHEN actual <> 0 THEN abs(e) / abs(actual) END) AS mape
FROM errs GROUP BY area_id"""
