"""Numeric expressions: missing-value normalisation, rounding and scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a missing value: turn it into SQL NULL (Spark orders NaN above numbers)."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def round_half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places.

    Computed as ``rint(x * 10^d) / 10^d`` on doubles, the same formula NumPy
    uses, so results do not depend on how an engine turns a double into a
    decimal first.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def scale_min_max(c, lo, hi) -> Column:
    """(c - lo) / (hi - lo); NULL when the range is empty."""
    return F.when(_col(hi) > _col(lo), (_col(c) - _col(lo)) / (_col(hi) - _col(lo)))


def mean_half_even(c, digits: int) -> Column:
    """Aggregate: mean of non-null values rounded half-even at ``digits`` places, exactly.

    Values are summed as decimals (exact for inputs with up to 6 decimal
    places), divided at 12 decimal places and rounded as decimals, so the
    result does not depend on the order in which an engine adds doubles.
    NULL when there are no values.
    """
    x = _col(c)
    total = F.sum(x.cast("decimal(38,6)")).cast("decimal(38,12)")
    return F.bround(total / F.count(x), digits).cast("double")


def sql_mean_half_even(col: str, digits: int) -> str:
    """SQL (DuckDB) for ``mean_half_even``: exact integer arithmetic on micro-units."""
    scale = 10 ** digits
    num = f"(abs(CAST(sum(CAST({col} AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * {scale})"
    den = f"(CAST(count({col}) AS HUGEINT) * 1000000)"
    q = f"({num} // {den})"
    r = f"({num} % {den})"
    up = f"(CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    sgn = f"sign(sum(CAST({col} AS DECIMAL(38,6))))"
    return f"(CASE WHEN count({col}) = 0 THEN NULL ELSE CAST({sgn} AS DOUBLE) * CAST({q} + {up} AS DOUBLE) / {scale}.0 END)"
