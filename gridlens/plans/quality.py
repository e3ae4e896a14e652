"""Data-quality reports on the country feeds: inventory, coverage, missingness, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import QUARTER_HOUR_SECONDS, epoch_seconds, parse_utc_text, slot_of
from gridlens.functions.numeric import nan_to_null
from gridlens.operators.gaps import find_gaps, gap_windows
from gridlens.operators.reshape import filter_time_range, unpivot_measures
from gridlens.operators.sequence import positions
from gridlens.plans.feeds import (
    LOAD_LONG_SQL_BODY,
    aligned_panel,
    distinct_feed_rows,
    load_long,
    weather_grid,
    weather_long,
)
from gridlens.sources.feeds import (
    LOAD_ACTUAL_SUFFIX,
    LOAD_FEED_COUNTRIES,
    LOAD_FEED_SCHEMA,
    WEATHER_FEED_SCHEMA,
    LOAD_FORECAST_SUFFIX,
    read_load_feed,
    read_table,
    read_weather_feed,
)

TIMESTAMP_COLUMNS = ("utc_timestamp", "cet_cest_timestamp")


def feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with a parsed UTC timestamp ``ts`` and NaN as NULL."""
    rows = distinct_feed_rows(feed)
    measures = [c for c in rows.columns if c not in TIMESTAMP_COLUMNS]
    return rows.select(
        parse_utc_text("utc_timestamp").alias("ts"),
        *[nan_to_null(F.col(f"`{c}`")).alias(c) for c in measures],
    )


def measure_columns(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in TIMESTAMP_COLUMNS]


def load_countries(feed: DataFrame) -> list[str]:
    """Two-letter codes with a ``<CC>_load_actual...`` column, in feed order."""
    return [c[: -len(LOAD_ACTUAL_SUFFIX)] for c in feed.columns
            if c.endswith(LOAD_ACTUAL_SUFFIX) and len(c) == 2 + len(LOAD_ACTUAL_SUFFIX)]


def feed_load_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's load from the feed as ``(country, ts, pos, load_actual)``.

    ``pos`` numbers the distinct feed timestamps 0..N-1 in time order; the
    same position is shared by all countries.
    """
    feed = read_load_feed(spark, data_dir)
    rows = feed_rows(feed)
    countries = load_countries(feed)
    long = unpivot_measures(rows, "ts", countries, {"load_actual": LOAD_ACTUAL_SUFFIX})
    return positions(long, ["country"], epoch_seconds("ts"), 4096 * QUARTER_HOUR_SECONDS)


def feed_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure column of the load feed: prefix, measure, filled count and time range.

    One aggregation pass over the wide rows computes all columns' counts
    and bounds at once; the small result is then unpivoted.
    """
    rows = feed_rows(read_load_feed(spark, data_dir))
    cols = [c for c in rows.columns if c != "ts"]
    aggs = []
    for i, c in enumerate(cols):
        filled = F.when(F.col(f"`{c}`").isNotNull(), F.col("ts"))
        aggs += [F.count(F.col(f"`{c}`")).alias(f"n{i}"), F.min(filled).alias(f"f{i}"), F.max(filled).alias(f"l{i}")]
    wide = rows.agg(*aggs)
    recs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                 F.col(f"f{i}").alias("first_ts"), F.col(f"l{i}").alias("last_ts"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(recs)).select(
        "column_name",
        F.substring("column_name", 1, 2).alias("prefix"),
        F.expr("substring(column_name, 4)").alias("measure"),
        F.col("non_null").cast("long"),
        "first_ts",
        "last_ts",
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable history per country: first / last valid time, valid rows, span, days and years."""
    feed = read_load_feed(spark, data_dir)
    rows = feed_rows(feed)
    long = unpivot_measures(rows, "ts", load_countries(feed), {"load_actual": LOAD_ACTUAL_SUFFIX})
    valid_ts = F.when(F.col("load_actual").isNotNull(), F.col("ts"))
    agg = long.groupBy("country").agg(
        F.min(valid_ts).alias("first_valid_ts"),
        F.max(valid_ts).alias("last_valid_ts"),
        F.count("load_actual").alias("valid_rows"),
    )
    span = slot_of("last_valid_ts") - slot_of("first_valid_ts") + 1
    return agg.select(
        "country", "first_valid_ts", "last_valid_ts", F.col("valid_rows").cast("long"),
        F.coalesce(span, F.lit(0)).cast("long").alias("span_rows"),
        (F.col("valid_rows") / 96.0).alias("days"),
        (F.col("valid_rows") / 96.0 / 365.0).alias("years"),
    )


def missingness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs per feed column and UTC month, for both feeds."""
    out = None
    for feed_name, feed in (("load_wide", read_load_feed(spark, data_dir)),
                            ("weather_wide", read_weather_feed(spark, data_dir))):
        rows = feed_rows(feed).withColumn("month_start", F.trunc(F.to_date("ts"), "month"))
        cols = [c for c in rows.columns if c not in ("ts", "month_start")]
        agg = rows.groupBy("month_start").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"z{i}") for i, c in enumerate(cols)],
        )
        recs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").alias("nulls"))
                         for i, c in enumerate(cols)])
        part = agg.select(F.lit(feed_name).alias("feed"), "month_start", "rows", F.inline(recs))
        out = part if out is None else out.unionByName(part)
    return out.select(
        "feed", "column_name", "month_start", F.col("rows").cast("long"), F.col("nulls").cast("long"),
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing load per country of the feed, with true bounds and edge flags."""
    gaps = find_gaps(feed_load_long(spark, data_dir), ["country"], "pos", "load_actual", "ts")
    return gaps.select(
        "country", "gap_no", "start_ts", "end_ts", F.col("length").cast("long"), "is_leading", "is_trailing"
    )


def gap_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gap lengths in bins of five rows, per country and for all countries."""
    gaps = gap_table(spark, data_dir).where(~F.col("is_leading") & ~F.col("is_trailing"))
    binned = gaps.withColumn("bin_start", (F.lit(1) + 5 * F.floor((F.col("length") - 1) / 5)).cast("long"))
    per = binned.groupBy("country", "bin_start").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("length").alias("missing_rows")
    )
    overall = per.groupBy("bin_start").agg(F.sum("gaps").alias("gaps"), F.sum("missing_rows").alias("missing_rows"))
    return per.unionByName(overall.withColumn("country", F.lit("ALL"))).select(
        "country", "bin_start", F.col("gaps").cast("long"), F.col("missing_rows").cast("long")
    )


def gap_context_rows(spark: SparkSession, data_dir: str, before: int = 96, after: int = 96) -> DataFrame:
    """For every interior gap, the feed rows from ``before`` rows ahead to ``after`` rows past it."""
    rows = feed_load_long(spark, data_dir)
    gaps = find_gaps(rows, ["country"], "pos", "load_actual", "ts").where(
        ~F.col("is_leading") & ~F.col("is_trailing")
    )
    ctx = gap_windows(rows, gaps, ["country"], "pos", before, after)
    return ctx.select("country", "gap_no", F.col("ts").alias("utc_timestamp"), "offset", "in_gap", "load_actual")


def published_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the feed's day-ahead load forecast against actual load, per country."""
    feed = read_load_feed(spark, data_dir)
    countries = [c for c in load_countries(feed) if c + LOAD_FORECAST_SUFFIX in feed.columns]
    rows = feed_rows(feed)
    long = unpivot_measures(
        rows, "ts", countries, {"actual": LOAD_ACTUAL_SUFFIX, "forecast": LOAD_FORECAST_SUFFIX}
    )
    both = F.col("actual").isNotNull() & F.col("forecast").isNotNull()
    err = F.when(both, F.col("forecast") - F.col("actual"))
    return long.groupBy("country").agg(
        F.count(err).cast("long").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))) * 100.0).alias("mape"),
        F.avg(err).alias("bias"),
    )


def series_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing load and weather values per country in the aligned panel, before imputation."""
    panel = aligned_panel(spark, data_dir)
    variables = ["load_actual", "temperature", "radi_direct", "radi_diffuse"]
    agg = panel.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(v).isNull()).alias(v) for v in variables],
    )
    recs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("nulls")) for v in variables])
    return agg.select("country", "rows", F.inline(recs)).select(
        "country", "variable", F.col("rows").cast("long"), F.col("nulls").cast("long"),
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def resample_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts of hourly weather against its 15-minute grid, per country."""
    hourly = weather_long(spark, data_dir)
    grid = weather_grid(hourly)
    h = hourly.groupBy("country").agg(
        F.count(F.lit(1)).alias("hourly_rows"),
        (slot_of(F.max("utc_timestamp"), 3600) - slot_of(F.min("utc_timestamp"), 3600) + 1).alias("span_hours"),
        F.count_if(F.col("temperature").isNull()).alias("temp_nulls_hourly"),
    )
    g = grid.groupBy("country").agg(
        F.count(F.lit(1)).alias("grid_rows"),
        F.count_if(F.col("temperature").isNull()).alias("temp_nulls_grid"),
    )
    lost = (
        hourly.select("country", "utc_timestamp")
        .join(grid.select("country", "utc_timestamp"), ["country", "utc_timestamp"], "left_anti")
        .groupBy("country").agg(F.count(F.lit(1)).alias("lost_hours"))
    )
    out = h.join(g, "country", "left").join(lost, "country", "left")
    return out.select(
        "country",
        F.col("hourly_rows").cast("long"),
        F.col("span_hours").cast("long"),
        (F.col("span_hours") - F.col("hourly_rows")).cast("long").alias("missing_hours"),
        F.coalesce("grid_rows", F.lit(0)).cast("long").alias("grid_rows"),
        (4 * F.col("span_hours") - 3).cast("long").alias("expected_rows"),
        F.coalesce("lost_hours", F.lit(0)).cast("long").alias("lost_hours"),
        F.col("temp_nulls_hourly").cast("long"),
        F.coalesce("temp_nulls_grid", F.lit(0)).cast("long").alias("temp_nulls_grid"),
    )


# Modelling period of the load model, bounds inclusive.
MODEL_PERIOD_START = "2015-01-01 00:00:00"
MODEL_PERIOD_END = "2019-04-30 00:00:00"


def bound_time_range(spark: SparkSession, data_dir: str,
                     start: str = MODEL_PERIOD_START, end: str = MODEL_PERIOD_END) -> DataFrame:
    """Long load rows inside the modelling period, both bounds inclusive."""
    rows = filter_time_range(load_long(spark, data_dir), "utc_timestamp", start, end)
    return rows.select("country", "utc_timestamp", "load_actual", "day")


__all__ = [
    "bound_time_range",
    "feed_column_inventory",
    "gap_context_rows",
    "gap_length_histogram",
    "gap_table",
    "missingness_by_month",
    "published_forecast_errors",
    "read_table",
    "resample_reconciliation",
    "series_coverage",
    "series_null_counts",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FEED_LOAD_VALUES = ", ".join(f"('{c}', {c}{LOAD_ACTUAL_SUFFIX})" for c in LOAD_FEED_COUNTRIES)

# Every country's load per distinct feed timestamp, with its row position.
FEED_LOAD_SQL_BODY = f"""
feed AS (SELECT DISTINCT ON (utc_timestamp) * FROM load_wide),
feed_load AS (
  SELECT strptime(f.utc_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS ts, v.country,
         CASE WHEN isnan(v.x) THEN NULL ELSE v.x END AS load_actual
  FROM feed f, LATERAL (VALUES {_FEED_LOAD_VALUES}) AS v(country, x)
),
feed_pos AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY ts) - 1 AS pos,
         count(*) OVER (PARTITION BY country) AS n_rows
  FROM feed_load
)"""

SERIES_COVERAGE_SQL = f"""WITH {FEED_LOAD_SQL_BODY}
SELECT country,
       min(ts) FILTER (WHERE load_actual IS NOT NULL) AS first_valid_ts,
       max(ts) FILTER (WHERE load_actual IS NOT NULL) AS last_valid_ts,
       count(load_actual) AS valid_rows,
       coalesce(CAST((epoch(max(ts) FILTER (WHERE load_actual IS NOT NULL))
                      - epoch(min(ts) FILTER (WHERE load_actual IS NOT NULL))) / 900 AS BIGINT) + 1, 0) AS span_rows,
       count(load_actual) / 96.0 AS days,
       count(load_actual) / 96.0 / 365.0 AS years
FROM feed_load GROUP BY country"""

GAP_TABLE_SQL_BODY = f"""{FEED_LOAD_SQL_BODY},
gap_rows AS (
  SELECT *, pos - row_number() OVER (PARTITION BY country ORDER BY ts) AS grp
  FROM feed_pos WHERE load_actual IS NULL
),
gap_runs AS (
  SELECT country, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS length,
         min(pos) AS first_pos, max(pos) AS last_pos, max(n_rows) AS n_rows
  FROM gap_rows GROUP BY country, grp
),
gap_table AS (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY start_ts) AS INTEGER) AS gap_no,
         start_ts, end_ts, CAST(length AS BIGINT) AS length,
         first_pos = 0 AS is_leading, last_pos = n_rows - 1 AS is_trailing
  FROM gap_runs
)"""

GAP_TABLE_SQL = f"WITH {GAP_TABLE_SQL_BODY}\nSELECT * FROM gap_table"

GAP_LENGTH_HISTOGRAM_SQL = f"""WITH {GAP_TABLE_SQL_BODY},
binned AS (
  SELECT country, CAST(1 + 5 * floor((length - 1) / 5) AS BIGINT) AS bin_start, length
  FROM gap_table WHERE NOT is_leading AND NOT is_trailing
)
SELECT country, bin_start, count(*) AS gaps, CAST(sum(length) AS BIGINT) AS missing_rows
FROM binned GROUP BY country, bin_start
UNION ALL
SELECT 'ALL', bin_start, count(*), CAST(sum(length) AS BIGINT) FROM binned GROUP BY bin_start"""

_FEED_PAIR_VALUES = ", ".join(
    f"('{c}', {c}{LOAD_ACTUAL_SUFFIX}, {c}{LOAD_FORECAST_SUFFIX})" for c in LOAD_FEED_COUNTRIES
)

PUBLISHED_FORECAST_ERRORS_SQL = f"""WITH
feed AS (SELECT DISTINCT ON (utc_timestamp) * FROM load_wide),
pairs AS (
  SELECT v.country,
         CASE WHEN isnan(v.a) THEN NULL ELSE v.a END AS actual,
         CASE WHEN isnan(v.f) THEN NULL ELSE v.f END AS forecast
  FROM feed, LATERAL (VALUES {_FEED_PAIR_VALUES}) AS v(country, a, f)
),
errs AS (SELECT country, actual, CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL THEN forecast - actual END AS e FROM pairs)
SELECT country, count(e) AS n, avg(abs(e)) AS mae,
       100.0 * avg(CASE WHEN actual <> 0 THEN abs(e) / abs(actual) END) AS mape, avg(e) AS bias
FROM errs GROUP BY country"""

_LOAD_MEASURES = [f.name for f in LOAD_FEED_SCHEMA.fields if f.name not in TIMESTAMP_COLUMNS]
_WEATHER_MEASURES = [f.name for f in WEATHER_FEED_SCHEMA.fields if f.name not in TIMESTAMP_COLUMNS]

FEED_COLUMN_INVENTORY_SQL = f"""WITH
feed AS (SELECT DISTINCT ON (utc_timestamp) * FROM load_wide),
cells AS (
  SELECT strptime(utc_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS ts, column_name,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM feed UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_LOAD_MEASURES)}))
)
SELECT column_name, substring(column_name, 1, 2) AS prefix, substring(column_name, 4) AS measure,
       count(v) AS non_null, min(ts) FILTER (WHERE v IS NOT NULL) AS first_ts,
       max(ts) FILTER (WHERE v IS NOT NULL) AS last_ts
FROM cells GROUP BY column_name"""

MISSINGNESS_BY_MONTH_SQL = f"""WITH
lfeed AS (SELECT DISTINCT ON (utc_timestamp) * FROM load_wide),
wfeed AS (SELECT DISTINCT ON (utc_timestamp) * FROM weather_wide),
cells AS (
  SELECT 'load_wide' AS feed, utc_timestamp, column_name, v
  FROM lfeed UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_LOAD_MEASURES)}))
  UNION ALL
  SELECT 'weather_wide', utc_timestamp, column_name, v
  FROM wfeed UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_WEATHER_MEASURES)}))
)
SELECT feed, column_name,
       CAST(date_trunc('month', strptime(utc_timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS DATE) AS month_start,
       count(*) AS rows, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS nulls,
       (count(*) FILTER (WHERE v IS NULL OR isnan(v))) / count(*) AS null_share
FROM cells GROUP BY ALL"""

BOUND_TIME_RANGE_SQL = (
    "WITH " + LOAD_LONG_SQL_BODY
    + f"""
SELECT country, utc_timestamp, load_actual, day FROM load_long
WHERE utc_timestamp BETWEEN TIMESTAMP '{MODEL_PERIOD_START}' AND TIMESTAMP '{MODEL_PERIOD_END}'"""
)
