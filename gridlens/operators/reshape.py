"""Wide-to-long reshaping, projections and filters on panels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numeric import nan_to_null


def unpivot_measures(
    df: DataFrame,
    ts: str,
    series: Sequence[str],
    measures: Mapping[str, str],
    series_col: str = "country",
) -> DataFrame:
    """Turn ``<series><suffix>`` columns into rows ``(ts, series_col, measures...)``.

    ``measures`` maps an output column to the suffix of its wide column, e.g.
    ``{"load_actual": "_load_actual_entsoe_transparency"}``.  Missing values
    are kept as rows (NaN becomes NULL); a series whose column is absent
    from the frame gets NULLs.
    """
    present = set(df.columns)
    structs = []
    for s in series:
        fields = [F.lit(s).alias(series_col)]
        for out, suffix in measures.items():
            name = s + suffix
            src = nan_to_null(F.col(f"`{name}`")) if name in present else F.lit(None).cast("double")
            fields.append(src.alias(out))
        structs.append(F.struct(*fields))
    return df.select(F.col(ts), F.inline(F.array(*structs)))


def filter_time_range(df: DataFrame, ts: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Inclusive time range; either bound may be omitted."""
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col(ts) <= F.lit(end).cast("timestamp_ntz"))
    return df


def first_valid_time(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Earliest timestamp with a non-null ``value`` per series."""
    return df.groupBy(*keys).agg(F.min(F.when(F.col(value).isNotNull(), F.col(ts))).alias("first_valid_ts"))


def trim_to_common_start(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Drop rows before the latest of the per-series first valid times.

    The common start is a scalar subquery over the per-series first
    valid times, so the filter runs in the scan stage with no join.
    """
    start = first_valid_time(df, keys, ts, value).select(F.max("first_valid_ts")).scalar()
    return df.where(F.col(ts) >= start)
