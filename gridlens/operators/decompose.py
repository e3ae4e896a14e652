"""Additive decompositions of series into trend, seasonal and residual parts.

* ``classical_decompose``: centred moving-average trend (half weights at the
  ends for an even period) and a zero-centred mean per phase.
* ``smooth_decompose``: an iterated variant where local regression smooths
  each phase across neighbouring cycles, and the deseasonalised series.
* ``multi_seasonal_decompose``: several periods removed one after another.

Trends are computed from running sums inside halo blocks, so each row
costs O(1) however long the period.  Phase means are grouped aggregations.
The last two use every known value near a row, so gaps leave no further gaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.sequence import DEFAULT_BLOCK_ROWS, halo_apply


def centred_trend(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    period: int,
    out: str = "trend",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Centred moving average over one period.

    For an even period ``p`` the mean covers ``t - p/2 .. t + p/2`` with
    half weight on the two end rows; for an odd one ``t - (p-1)/2 ..
    t + (p-1)/2`` with equal weights.  NULL when any of those rows is
    outside the series or NULL.  ``pos`` must be a dense position.
    """
    half = period // 2
    even = period % 2 == 0
    width = 2 * half + 1

    def build(d, w):
        run = w.rowsBetween(Window.unboundedPreceding, 0)
        d = d.withColumns({
            "_cs": F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(run),
            "_cn": F.count(value).over(run),
        })
        s = F.lead("_cs", half).over(w) - F.coalesce(F.lag("_cs", half + 1).over(w), F.lit(0.0))
        n = F.lead("_cn", half).over(w) - F.coalesce(F.lag("_cn", half + 1).over(w), F.lit(0))
        first_ok = F.lag(pos, half).over(w).isNotNull()
        if even:
            ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
            est = (s - 0.5 * ends) / float(period)
        else:
            est = s / float(period)
        return d.withColumn(out, F.when(first_ok & (n == width), est)).drop("_cs", "_cn")

    return halo_apply(df, keys, pos, half + 1, half, build, block_rows)


def phase_means(df: DataFrame, keys: Sequence[str], pos: str, detrended: str, period: int,
                out: str = "seasonal") -> DataFrame:
    """Zero-centred mean of ``detrended`` per phase ``pos mod period``, per series.

    Returns ``keys, _phase, out``; a phase without values is absent.
    """
    keys = list(keys)
    s = (
        df.where(F.col(detrended).isNotNull())
        .groupBy(*keys, (F.col(pos) % period).alias("_phase"))
        .agg(F.avg(detrended).alias("_s"))
    )
    centre = s.groupBy(*keys).agg(F.avg("_s").alias("_sbar"))
    return s.join(centre, keys).select(*keys, "_phase", (F.col("_s") - F.col("_sbar")).alias(out))


def classical_decompose(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    period: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``resid`` (additive model)."""
    keys = list(keys)
    t = centred_trend(df, keys, pos, value, period, "trend", block_rows)
    t = t.withColumn("_detr", F.col(value) - F.col("trend"))
    season = phase_means(t, keys, pos, "_detr", period)
    out = t.withColumn("_phase", F.col(pos) % period).join(season, keys + ["_phase"], "left")
    return out.withColumn("resid", F.col(value) - F.col("trend") - F.col("seasonal")).drop("_phase", "_detr")


def period_level(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    period: int,
    out: str,
    extend: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Centred mean of the known values over one period.

    Weighted like ``centred_trend``.  NULL when the window leaves the series
    or less than half of it is known; with ``extend`` such rows take the
    nearest earlier level, else the nearest later one within two periods,
    else the mean of the values near them.
    """
    half = period // 2
    back = half if period % 2 == 0 else half + 1
    block_rows = max(block_rows, period)  # a long period copies each row into three blocks at most

    def build(d: DataFrame, w: Window) -> DataFrame:
        run = w.rowsBetween(Window.unboundedPreceding, 0)
        known = F.col(value).isNotNull().cast("double")
        number = F.coalesce(F.col(value), F.lit(0.0))
        # For an even period, twice the running sum less the row itself gives the end rows half weight.
        own = (lambda x: 2 * F.sum(x).over(run) - x) if period % 2 == 0 else (lambda x: 2 * F.sum(x).over(run))
        d = d.withColumns({"_ls": own(number), "_ln": own(known)})
        inside = F.lag(pos, half).over(w).isNotNull() & F.lead(pos, half).over(w).isNotNull()
        across = lambda c: F.lead(c, half).over(w) - F.coalesce(F.lag(c, back).over(w), F.lit(0.0))
        d = d.withColumns({"_lt": across("_ls"), "_lc": across("_ln")})
        d = d.withColumn(out, F.when(inside & (F.col("_lc") >= period), F.col("_lt") / F.col("_lc")))
        if extend:
            ahead = Window.partitionBy(*keys, "_hb").orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)
            d = d.withColumn(out, F.coalesce(
                F.last(out, ignorenulls=True).over(run), F.last(out, ignorenulls=True).over(ahead),
                F.avg(value).over(Window.partitionBy(*keys, "_hb")),
            ))
        return d.drop("_ls", "_ln", "_lt", "_lc")

    reach = 2 * half + 1 if extend else half + 1
    return halo_apply(df, keys, pos, reach, reach, build, block_rows)


def fitted_line(s0: Column, s1: Column, s2: Column, t0: Column, t1: Column) -> Column:
    """Value at distance 0 of a weighted straight line.

    ``s`` sums weights and ``t`` weighted values, each times the distance to
    the power of its number.  Where the known points lie too close together
    for a slope, the weighted mean.
    """
    spread = s0 * s2 - s1 * s1
    line = (s2 * t0 - s1 * t1) / spread
    return F.when(s0 > 1e-6, F.when(spread > 1e-3 * s0 * s0, line).otherwise(t0 / s0))


def local_regression(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    reach: int,
    out: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Local linear regression of ``value`` on position over ``reach`` rows to each side.

    A known row at distance ``d`` (as a share of ``reach``) weighs ``1 - d^2``.
    The weighted sums of every row come from running sums of powers of the
    position.  NULL only where no value within reach is known.
    """
    block_rows = max(block_rows, reach)

    def build(d: DataFrame, w: Window) -> DataFrame:
        run = w.rowsBetween(Window.unboundedPreceding, 0)
        whole = Window.partitionBy(*keys, "_hb")
        place = (F.col(pos) - F.col("_hb") * block_rows) / F.lit(float(reach))
        known = F.when(F.col(value).isNotNull(), 1.0).otherwise(0.0)
        terms = {f"_n{m}": known * F.pow(place, F.lit(m)) for m in range(5)}
        terms |= {f"_y{m}": F.coalesce(F.col(value), F.lit(0.0)) * F.pow(place, F.lit(m)) for m in range(4)}
        d = d.withColumns(terms)
        d = d.withColumns({f"{c}r": F.sum(c).over(run) for c in terms} | {f"{c}a": F.sum(c).over(whole) for c in terms})
        d = d.withColumns({
            c: F.coalesce(F.lead(f"{c}r", reach).over(w), F.col(f"{c}a"))
            - F.coalesce(F.lag(f"{c}r", reach + 1).over(w), F.lit(0.0))
            for c in terms
        })

        def about_row(kind: str, power: int) -> Column:
            parts = [comb(power, m) * F.pow(-place, F.lit(power - m)) * F.col(f"_{kind}{m}") for m in range(power + 1)]
            return sum(parts[1:], parts[0])

        d = d.withColumns({f"_s{m}": about_row("n", m) - about_row("n", m + 2) for m in range(3)}
                          | {f"_t{m}": about_row("y", m) - about_row("y", m + 2) for m in range(2)})
        d = d.withColumn(out, fitted_line(*map(F.col, ("_s0", "_s1", "_s2", "_t0", "_t1"))))
        return d.drop(*terms, *[c + end for c in terms for end in "ra"], "_s0", "_s1", "_s2", "_t0", "_t1")

    return halo_apply(df, keys, pos, reach + 1, reach, build, block_rows)


def cycle_smooth(df: DataFrame, keys: Sequence[str], pos: str, value: str, period: int, cycles: int,
                 out: str) -> DataFrame:
    """Local linear regression of each phase across ``cycles`` neighbouring cycles on each side.

    Weights fall with the distance by the tricube rule.  The window is
    partitioned by (series, phase) and ordered by position, so a long series
    spreads over ``period`` partitions.
    """
    w = Window.partitionBy(*keys, F.col(pos) % period).orderBy(pos)
    sums = [F.lit(0.0)] * 5
    for k in range(-cycles, cycles + 1):
        weight = (1 - (abs(k) / (cycles + 1)) ** 3) ** 3
        near = F.lead(value, k).over(w)
        known = F.when(near.isNotNull(), weight).otherwise(0.0)
        number = weight * F.coalesce(near, F.lit(0.0))
        sums = [a + b for a, b in zip(sums, (known, known * k, known * k * k, number, number * k))]
    names = ["_c0", "_c1", "_c2", "_c3", "_c4"]
    return df.withColumns(dict(zip(names, sums))).withColumn(out, fitted_line(*map(F.col, names))).drop(*names)


def smooth_decompose(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    period: int,
    cycles: int = 3,
    iterations: int = 2,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Trend, season and remainder by locally weighted regression, in turns.

    Each pass: detrend, smooth every phase across ``cycles`` neighbouring
    cycles, take that season's own level out, then smooth the deseasonalised
    series over a period to each side.  Gaps and the ends of a series keep
    trend and season as long as values near them are known; the remainder is
    NULL where the value is.
    """
    keys = list(keys)
    cur = df.withColumn("trend", F.lit(0.0))
    for _ in range(iterations):
        cur = cur.withColumn("_detr", F.col(value) - F.col("trend")).drop("trend")
        cur = cycle_smooth(cur, keys, pos, "_detr", period, cycles, "_cyc")
        cur = period_level(cur, keys, pos, "_cyc", period, "_low", extend=True, block_rows=block_rows)
        cur = cur.withColumn("season", F.col("_cyc") - F.col("_low"))
        cur = cur.withColumn("_deseason", F.col(value) - F.col("season"))
        cur = local_regression(cur, keys, pos, "_deseason", period, "trend", block_rows)
        cur = cur.drop("_detr", "_cyc", "_low", "_deseason")
    return cur.withColumn("remainder", F.col(value) - F.col("trend") - F.col("season"))


def multi_seasonal_decompose(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    periods: Sequence[int],
    min_cycles: int = 2,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Remove seasons of increasing period one after another, then a trend.

    For each period in ascending order, the season is the zero-centred
    phase mean of what remains after the level of one period round each row.
    A period with fewer than ``min_cycles`` full cycles in a series has a NULL
    season there (too little history to estimate it), and the trend holds its
    part.  Columns ``season_<p>``, ``trend`` and ``remainder`` are added.
    """
    keys = list(keys)
    length = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_len"))
    cur = df.join(length, keys).withColumn("_rest", F.col(value))
    for p in sorted(periods):
        t = period_level(cur, keys, pos, "_rest", p, "_tp", block_rows=block_rows)
        t = t.withColumn("_detr", F.col("_rest") - F.col("_tp"))
        season = phase_means(t, keys, pos, "_detr", p, "_sp")
        cur = (
            t.withColumn("_phase", F.col(pos) % p)
            .join(season, keys + ["_phase"], "left")
            .withColumn(f"season_{p}", F.when(F.col("_len") >= min_cycles * p, F.col("_sp")))
            .withColumn("_rest", F.col("_rest") - F.coalesce(F.col(f"season_{p}"), F.lit(0.0)))
            .drop("_phase", "_detr", "_sp", "_tp")
        )
    cur = local_regression(cur, keys, pos, "_rest", min(max(periods), 672), "trend", block_rows)
    return cur.withColumn("remainder", F.col("_rest") - F.col("trend")).drop("_rest", "_len")
