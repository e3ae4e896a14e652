"""Daily load profiles: day x hour matrices, mean shapes and weekday profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numeric import mean_half_even, round_half_even

HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def day_hour_sums(df: DataFrame, keys: Sequence[str], value: str, day: str = "day", hour: str = "hour") -> DataFrame:
    """One row per (keys, day) with ``h00``..``h23``: sums of non-null values per hour.

    A single conditional aggregation (no pivot job, partial aggregation
    applies).  An hour with no non-null value is NULL.
    """
    aggs = [F.sum(F.when(F.col(hour) == h, F.col(value))).alias(HOUR_COLUMNS[h]) for h in range(24)]
    return df.groupBy(*keys, day).agg(*aggs)


def complete_days(df: DataFrame) -> DataFrame:
    """Keep day rows whose 24 hour values are all present."""
    return df.dropna(subset=HOUR_COLUMNS)


def hour_array(prefix: str = "") -> Column:
    return F.array(*[F.col(prefix + c) for c in HOUR_COLUMNS])


def mean_shape(days: DataFrame, group: Sequence[str], digits: int = 2, with_count: bool = False) -> DataFrame:
    """Mean profile per group (rounded), min-max scaled over its 24 hours.

    Returns ``group, hour, avg_load, shape`` (and ``days``).  ``shape`` is
    NULL when the 24 averages are all equal.
    """
    group = list(group)
    aggs = [mean_half_even(c, digits).alias(c) for c in HOUR_COLUMNS]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("days"))
    avg = days.groupBy(*group).agg(*aggs)
    avg = avg.withColumns({"_lo": F.least(*[F.col(c) for c in HOUR_COLUMNS]),
                           "_hi": F.greatest(*[F.col(c) for c in HOUR_COLUMNS])})
    lo, hi = F.col("_lo"), F.col("_hi")
    recs = F.array(*[
        F.struct(F.lit(h).alias("hour"), F.col(c).alias("avg_load"),
                 F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).alias("shape"))
        for h, c in enumerate(HOUR_COLUMNS)
    ])
    extra = ["days"] if with_count else []
    return avg.select(*group, *extra, F.inline(recs))


def weekday_profile(df: DataFrame, keys: Sequence[str], value: str, weekday: str, hour_minute: str,
                    digits: int = 2) -> DataFrame:
    """Mean and count of non-null values per (keys, weekday, time of day), rounded."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, weekday, hour_minute)
        .agg(mean_half_even(value, digits).alias("avg_load"), F.count(value).alias("n_values"))
    )
