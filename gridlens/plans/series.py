"""Country load series: profiles, resampling, fills, smoothing, splits and decompositions.

All jobs start from the stored long load table of ``plans.feeds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import (
    QUARTER_HOUR_SECONDS,
    add_calendar,
    epoch_seconds,
    slot_of,
    weekday_name,
    weekday_no,
)
from gridlens.functions.numeric import sql_mean_half_even
from gridlens.operators.decompose import classical_decompose, multi_seasonal_decompose, smooth_decompose
from gridlens.operators.features import difference, ewm_means
from gridlens.operators.profiles import HOUR_COLUMNS, complete_days, day_hour_sums, mean_shape, weekday_profile
from gridlens.operators.resample import downsample_mean, interpolate_linear
from gridlens.operators.sequence import neighbours, positions
from gridlens.operators.wavelet import dwt_level, wavedec
from gridlens.plans.feeds import LOAD_LONG_SQL_BODY, aligned_panel, flag_holidays, load_long, weather_long
from gridlens.sources.feeds import read_holidays

KEYS = ["country"]
WEEK_ROWS = 672


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long load with ``pos``: 0-based row number per country in time order."""
    return positions(load_long(spark, data_dir), KEYS, epoch_seconds("utc_timestamp"), 4096 * QUARTER_HOUR_SECONDS)


def load_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long load with ``slot``: quarter hours since the epoch."""
    return load_long(spark, data_dir).withColumn("slot", slot_of("utc_timestamp"))


# ---------------------------------------------------------------- profiles


def day_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and UTC day with 24 hourly load sums, complete days only."""
    days = day_hour_sums(load_long(spark, data_dir), KEYS, "load_actual")
    return complete_days(days).select("country", "day", *HOUR_COLUMNS)


def load_shape_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's mean daily shape, min-max scaled over its 24 hours."""
    return mean_shape(day_hour_matrix(spark, data_dir), KEYS).select("country", "hour", "avg_load", "shape")


def heating_cooling_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily shapes per country for days spent wholly in one temperature regime."""
    panel = aligned_panel(spark, data_dir).withColumn(
        "regime",
        F.when(F.col("hdd") == 1, "heating").when(F.col("cdd") == 1, "cooling").otherwise("neutral"),
    )
    days = complete_days(day_hour_sums(panel, ["country", "regime"], "load_actual"))
    return mean_shape(days, ["country", "regime"], with_count=True).select(
        "country", "regime", "hour", F.col("days").cast("long"), "avg_load", "shape"
    )


def weekday_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load per country, weekday and quarter hour of the day."""
    rows = load_long(spark, data_dir).withColumn("weekday_no", weekday_no("utc_timestamp"))
    prof = weekday_profile(rows, KEYS, "load_actual", "weekday_no", "hour_minute")
    return prof.select(
        "country",
        F.element_at(F.array(*[F.lit(n) for n in ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]]),
                     F.col("weekday_no")).alias("weekday"),
        "weekday_no", "hour_minute", "avg_load", F.col("n_values").cast("long"),
    )


# ---------------------------------------------------------------- resampling


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean load per country on a complete hourly grid, calendar recomputed."""
    hourly = downsample_mean(load_long(spark, data_dir), KEYS, "utc_timestamp", "load_actual", 3600)
    hourly = add_calendar(hourly, ordinal=False).withColumn("hour_minute", F.col("hour").cast("double"))
    hourly = flag_holidays(hourly, read_holidays(spark, data_dir))
    return hourly.select(
        "country", "utc_timestamp", "load_actual", "n_values", "day", "hour", "hour_minute",
        "week_of_year", "month", "year", "is_weekend", "is_holiday",
    )


def downsample_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute load to hourly means on a complete grid (calendar never averaged)."""
    return hourly_load(spark, data_dir)


def align_hourly_load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load joined to hourly weather of the same country and hour."""
    w = weather_long(spark, data_dir).select(
        "country", "utc_timestamp", "temperature", "radi_direct", "radi_diffuse", "hdd", "cdd"
    )
    return hourly_load(spark, data_dir).join(w, ["country", "utc_timestamp"], "left")


# ---------------------------------------------------------------- fills


def interpolate_gaps_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing load filled linearly in time between known neighbours; trailing gaps repeat the last value."""
    rows = load_slots(spark, data_dir).withColumn("_orig", F.col("load_actual"))
    out = interpolate_linear(rows, KEYS, "slot", ["load_actual"], trailing="last")
    return out.select(
        "country", "utc_timestamp", "load_actual",
        (F.col("_orig").isNull() & F.col("load_actual").isNotNull()).alias("filled"),
    )


def fill_gaps_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing load filled with the nearest known value in time (ties to the earlier one)."""
    rows = neighbours(load_slots(spark, data_dir), KEYS, "slot", "load_actual")
    ps, pv = F.col("load_actual__prev_slot"), F.col("load_actual__prev_value")
    ns, nv = F.col("load_actual__next_slot"), F.col("load_actual__next_value")
    inner = ps.isNotNull() & ns.isNotNull()
    pick = F.when((F.col("slot") - ps) <= (ns - F.col("slot")), pv).otherwise(nv)
    filled = F.col("load_actual").isNull() & inner
    return rows.select(
        "country", "utc_timestamp",
        F.when(filled, pick).otherwise(F.col("load_actual")).alias("load_actual"),
        filled.alias("filled"),
    )


def fill_gaps_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing load filled with the country's mean for the same weekday and time of day."""
    rows = load_long(spark, data_dir).withColumn("weekday_no", weekday_no("utc_timestamp"))
    prof = weekday_profile(rows, KEYS, "load_actual", "weekday_no", "hour_minute")
    out = rows.join(prof.select("country", "weekday_no", "hour_minute", "avg_load"),
                    ["country", "weekday_no", "hour_minute"], "left")
    filled = F.col("load_actual").isNull() & F.col("avg_load").isNotNull()
    return out.select(
        "country", "utc_timestamp",
        F.coalesce("load_actual", "avg_load").alias("load_actual"),
        filled.alias("filled"),
    )


# ---------------------------------------------------------------- smoothing and splits


def load_first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in load from the previous quarter hour, per country."""
    out = difference(load_positions(spark, data_dir), KEYS, "pos", "load_actual", "diff")
    return out.select("country", "utc_timestamp", "load_actual", "diff")


def ewm_smoothed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted means of load for smoothing factors 0.25, 0.5 and 1."""
    out = ewm_means(load_positions(spark, data_dir), KEYS, "pos", "load_actual",
                    {"ewm_025": 0.25, "ewm_050": 0.5, "ewm_100": 1.0})
    return out.select("country", "utc_timestamp", "load_actual", "ewm_025", "ewm_050", "ewm_100")


def trailing_holdout(df: DataFrame, days: int = 7, day: str = "day") -> DataFrame:
    """``split`` = 'train' before (latest day - ``days``), else 'test'.

    The latest day is a scalar subquery: a global max computed with a
    map-side partial aggregate, then compared row by row.
    """
    latest = df.select(F.max(day)).scalar()
    return df.withColumn("split", F.when(F.col(day) < F.date_sub(latest, days), "train").otherwise("test"))


def trailing_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / test label per load row, the final 8 dates being the test period."""
    return trailing_holdout(load_long(spark, data_dir)).select("country", "utc_timestamp", "day", "split")


def time_folds(stamps: DataFrame, ts: str, n_folds: int = 10, test_rows: int = WEEK_ROWS) -> DataFrame:
    """Expanding-window folds over the distinct timestamps ``stamps``.

    Fold f tests positions ``m - (n+1-f) * test_rows .. m - (n-f) * test_rows - 1``
    and trains on every earlier position.  Folds whose test block starts
    before position 1 are left out.
    """
    pos = positions(stamps.select(ts).distinct(), [], epoch_seconds(ts), 4096 * QUARTER_HOUR_SECONDS)
    m = pos.select(F.count(F.lit(1))).scalar()
    folds = (
        stamps.sparkSession.range(1, n_folds + 1).select(F.col("id").cast("int").alias("fold"))
        .withColumn("_m", m)
        .withColumns({
            "_ts0": F.col("_m") - (n_folds + 1 - F.col("fold")) * test_rows,
            "_ts1": F.col("_m") - (n_folds - F.col("fold")) * test_rows - 1,
        })
        .where(F.col("_ts0") >= 1)
    )
    lookup = pos.select(F.col("pos"), F.col(ts).alias("_t"))
    wanted = folds.select("fold", F.inline(F.array(
        F.struct(F.lit("train_start").alias("_what"), F.lit(0).cast("long").alias("pos")),
        F.struct(F.lit("train_end").alias("_what"), (F.col("_ts0") - 1).alias("pos")),
        F.struct(F.lit("test_start").alias("_what"), F.col("_ts0").alias("pos")),
        F.struct(F.lit("test_end").alias("_what"), F.col("_ts1").alias("pos")),
    )))
    stamps_at = wanted.join(lookup, "pos").groupBy("fold").pivot(
        "_what", ["train_start", "train_end", "test_start", "test_end"]
    ).agg(F.first("_t"))
    return stamps_at.join(folds.select("fold", "_ts0", "_ts1"), "fold").select(
        "fold", "train_start", "train_end", "test_start", "test_end",
        F.col("_ts0").cast("long").alias("train_rows"),
        (F.col("_ts1") - F.col("_ts0") + 1).cast("long").alias("test_rows"),
    )


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten expanding-window folds with 7-day test blocks at the end of the load history."""
    return time_folds(load_long(spark, data_dir), "utc_timestamp")


# ---------------------------------------------------------------- decompositions


def seasonal_decomposition(spark: SparkSession, data_dir: str, period: int = WEEK_ROWS) -> DataFrame:
    """Centred moving-average trend, weekly phase-mean season and residual per country."""
    out = classical_decompose(load_positions(spark, data_dir), KEYS, "pos", "load_actual", period)
    return out.select("country", "utc_timestamp", "load_actual", "trend", "seasonal", "resid")


def stl_decomposition(spark: SparkSession, data_dir: str, period: int = WEEK_ROWS) -> DataFrame:
    """Trend, weekly season and remainder by locally weighted regression."""
    out = smooth_decompose(load_positions(spark, data_dir), KEYS, "pos", "load_actual", period)
    return out.select("country", "utc_timestamp", "load_actual", "trend", "season", "remainder")


def multi_seasonal_decomposition(spark: SparkSession, data_dir: str,
                                 periods=(96, 672, 34968)) -> DataFrame:
    """Trend, daily, weekly and yearly seasons and remainder per country.

    A season needs two full cycles of history; with less (the yearly one on
    short tables) it is null.
    """
    out = multi_seasonal_decompose(load_positions(spark, data_dir), KEYS, "pos", "load_actual", periods)
    return out.select(
        "country", "utc_timestamp", "load_actual", "trend",
        *[F.col(f"season_{p}") for p in sorted(periods)], "remainder",
    )


def wavelet_single_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """One level of Daubechies-4 approximation and detail coefficients per country."""
    lv = dwt_level(load_positions(spark, data_dir), KEYS, "pos", "load_actual")
    recs = F.array(
        F.struct(F.lit("approx").alias("band"), F.col("approx").alias("coeff")),
        F.struct(F.lit("detail").alias("band"), F.col("detail").alias("coeff")),
    )
    return lv.select("country", F.col("k").alias("idx"), F.inline(recs)).select("country", "band", "idx", "coeff")


def wavelet_multilevel(spark: SparkSession, data_dir: str, levels: int = 10) -> DataFrame:
    """Ten levels of Daubechies-4 coefficients per country (descriptive table)."""
    out = wavedec(load_positions(spark, data_dir), KEYS, "pos", "load_actual", levels)
    return out.select("country", F.col("level").cast("int"), "band", F.col("idx").cast("long"), "coeff")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "Window")]


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LL = LOAD_LONG_SQL_BODY

_HOUR_SUMS = ",\n       ".join(f"sum(load_actual) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(24))
_ALL_HOURS = " AND ".join(f"h{h:02d} IS NOT NULL" for h in range(24))

DAY_HOUR_MATRIX_SQL_BODY = f"""{_LL},
day_hours AS (
  SELECT country, day,
       {_HOUR_SUMS}
  FROM load_long GROUP BY country, day
),
day_hour_matrix AS (SELECT * FROM day_hours WHERE {_ALL_HOURS})"""

DAY_HOUR_MATRIX_SQL = f"WITH {DAY_HOUR_MATRIX_SQL_BODY}\nSELECT * FROM day_hour_matrix"

_HOUR_AVGS = ", ".join(f"{sql_mean_half_even(f'h{h:02d}', 2)} AS h{h:02d}" for h in range(24))
_HOUR_ROWS = ", ".join(f"({h}, h{h:02d})" for h in range(24))
_HOUR_LIST = ", ".join(f"h{h:02d}" for h in range(24))

LOAD_SHAPE_BY_COUNTRY_SQL = f"""WITH {DAY_HOUR_MATRIX_SQL_BODY},
means AS (SELECT country, {_HOUR_AVGS} FROM day_hour_matrix GROUP BY country),
bounds AS (SELECT *, least({_HOUR_LIST}) AS lo, greatest({_HOUR_LIST}) AS hi FROM means)
SELECT country, v.hour, v.avg_load,
       CASE WHEN hi > lo THEN (v.avg_load - lo) / (hi - lo) END AS shape
FROM bounds, LATERAL (VALUES {_HOUR_ROWS}) AS v(hour, avg_load)"""

WEEKDAY_TIME_PROFILE_SQL = f"""WITH {_LL}
SELECT country, strftime(utc_timestamp, '%a') AS weekday, CAST(isodow(utc_timestamp) AS INTEGER) AS weekday_no,
       hour_minute, {sql_mean_half_even('load_actual', 2)} AS avg_load, count(load_actual) AS n_values
FROM load_long WHERE load_actual IS NOT NULL GROUP BY ALL"""

LOAD_FIRST_DIFFERENCE_SQL = f"""WITH {_LL}
SELECT country, utc_timestamp, load_actual,
       load_actual - lag(load_actual) OVER (PARTITION BY country ORDER BY utc_timestamp) AS diff
FROM load_long"""

TRAILING_HOLDOUT_SPLIT_SQL = f"""WITH {_LL}
SELECT country, utc_timestamp, day,
       CASE WHEN day < (SELECT max(day) FROM load_long) - INTERVAL 7 DAY THEN 'train' ELSE 'test' END AS split
FROM load_long"""

_NEIGHBOURS = f"""{_LL},
nb AS (
  SELECT country, utc_timestamp, load_actual, epoch(utc_timestamp) AS s,
         last_value(CASE WHEN load_actual IS NOT NULL THEN epoch(utc_timestamp) END IGNORE NULLS) OVER w_up AS ps,
         last_value(load_actual IGNORE NULLS) OVER w_up AS pv,
         first_value(CASE WHEN load_actual IS NOT NULL THEN epoch(utc_timestamp) END IGNORE NULLS) OVER w_dn AS ns,
         first_value(load_actual IGNORE NULLS) OVER w_dn AS nv
  FROM load_long
  WINDOW w_up AS (PARTITION BY country ORDER BY utc_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         w_dn AS (PARTITION BY country ORDER BY utc_timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)"""

INTERPOLATE_GAPS_LINEAR_SQL = f"""WITH {_NEIGHBOURS}
SELECT country, utc_timestamp,
       CASE WHEN load_actual IS NOT NULL THEN load_actual
            WHEN ps IS NOT NULL AND ns IS NOT NULL THEN pv + (nv - pv) * (s - ps) / (ns - ps)
            ELSE pv END AS load_actual,
       load_actual IS NULL AND pv IS NOT NULL AS filled
FROM nb"""

FILL_GAPS_NEAREST_SQL = f"""WITH {_NEIGHBOURS}
SELECT country, utc_timestamp,
       CASE WHEN load_actual IS NOT NULL THEN load_actual
            WHEN ps IS NOT NULL AND ns IS NOT NULL THEN CASE WHEN s - ps <= ns - s THEN pv ELSE nv END
       END AS load_actual,
       load_actual IS NULL AND ps IS NOT NULL AND ns IS NOT NULL AS filled
FROM nb"""

FILL_GAPS_WEEKDAY_PROFILE_SQL = f"""WITH {_LL},
profile AS (
  SELECT country, isodow(utc_timestamp) AS wd, hour_minute, {sql_mean_half_even('load_actual', 2)} AS avg_load
  FROM load_long WHERE load_actual IS NOT NULL GROUP BY ALL
)
SELECT l.country, l.utc_timestamp, coalesce(l.load_actual, p.avg_load) AS load_actual,
       l.load_actual IS NULL AND p.avg_load IS NOT NULL AS filled
FROM load_long l LEFT JOIN profile p
  ON p.country = l.country AND p.wd = isodow(l.utc_timestamp) AND p.hour_minute = l.hour_minute"""

DOWNSAMPLE_LOAD_HOURLY_SQL = f"""WITH {_LL},
bounds AS (SELECT country, date_trunc('hour', min(utc_timestamp)) AS f, date_trunc('hour', max(utc_timestamp)) AS l
           FROM load_long GROUP BY country),
grid AS (SELECT country, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS utc_timestamp FROM bounds),
agg AS (SELECT country, date_trunc('hour', utc_timestamp) AS utc_timestamp, avg(load_actual) AS load_actual,
               CAST(count(load_actual) AS INTEGER) AS n_values
        FROM load_long GROUP BY ALL)
SELECT g.country, g.utc_timestamp, a.load_actual, CAST(coalesce(a.n_values, 0) AS INTEGER) AS n_values,
       CAST(g.utc_timestamp AS DATE) AS day, CAST(hour(g.utc_timestamp) AS INTEGER) AS hour,
       CAST(hour(g.utc_timestamp) AS DOUBLE) AS hour_minute,
       CAST(weekofyear(g.utc_timestamp) AS INTEGER) AS week_of_year, CAST(month(g.utc_timestamp) AS INTEGER) AS month,
       CAST(year(g.utc_timestamp) AS INTEGER) AS year,
       CAST(CASE WHEN isodow(g.utc_timestamp) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
       CAST(CASE WHEN h.day IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS is_holiday
FROM grid g LEFT JOIN agg a ON a.country = g.country AND a.utc_timestamp = g.utc_timestamp
LEFT JOIN holidays h ON h.country = g.country AND h.day = CAST(g.utc_timestamp AS DATE)"""

ROLLING_ORIGIN_FOLDS_SQL = f"""WITH {_LL},
stamps AS (SELECT utc_timestamp AS t, row_number() OVER (ORDER BY utc_timestamp) - 1 AS p
           FROM (SELECT DISTINCT utc_timestamp FROM load_long)),
m AS (SELECT count(*) AS m FROM stamps),
folds AS (SELECT CAST(f AS INTEGER) AS fold, m - (11 - f) * 672 AS s0, m - (10 - f) * 672 - 1 AS s1
          FROM m, range(1, 11) AS r(f))
SELECT fold,
       (SELECT t FROM stamps WHERE p = 0) AS train_start,
       (SELECT t FROM stamps WHERE p = s0 - 1) AS train_end,
       (SELECT t FROM stamps WHERE p = s0) AS test_start,
       (SELECT t FROM stamps WHERE p = s1) AS test_end,
       CAST(s0 AS BIGINT) AS train_rows, CAST(s1 - s0 + 1 AS BIGINT) AS test_rows
FROM folds WHERE s0 >= 1"""
