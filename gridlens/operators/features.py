"""Along-series features: differences, lags, lagged rolling means, exponential smoothing.

All of them look a bounded number of rows back, so they run as halo windows
per (series, block) and never put a whole series in one task.  Row offsets
equal time offsets only on a complete grid; regularise first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.sequence import DEFAULT_BLOCK_ROWS, halo_apply

# Weights below this are dropped from exponentially weighted means.
EWM_MIN_WEIGHT = 1e-16


def difference(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str = "diff",
               periods: int = 1, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``value`` minus its value ``periods`` rows earlier (NULL at the start or on NULLs)."""
    return halo_apply(
        df, keys, order, periods, 0,
        lambda d, w: d.withColumn(out, F.col(value) - F.lag(value, periods).over(w)),
        block_rows,
    )


def lag_features(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    lags: Sequence[int],
    roll_lags: Sequence[int] = (),
    width: int = 3,
    lag_name: str = "lag_{L}",
    roll_name: str = "rollmean_{L}",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    deal: Sequence[str] = (),
    block: str | None = None,
) -> DataFrame:
    """Row lags and lagged rolling means of ``value``.

    ``lag_L`` is the value ``L`` rows earlier.  ``rollmean_L`` is the mean
    of rows ``t-L-width .. t-L-1``, NULL unless all are present and
    non-null.  The rolling mean is computed once per row (``width``-row
    frame) and then lagged by ``L + 1``, instead of ``width`` lags per
    output column.

    Every block of ``block_rows`` steps gets copies of the earlier rows that
    it looks at: those shortly before it, and for far offsets (say
    35,712..35,716 rows, a year back) those around the same place a year
    earlier.  So the rows are shuffled once, before the new columns exist.

    ``block`` names a column for each row's block.  With ``deal``, columns
    that follow from ``keys``, the result is dealt out by these and the block.
    """
    keys, block_col = list(keys), block or "_blk"
    lags, roll_lags = sorted(set(lags)), sorted(set(roll_lags))
    clusters: list[list[int]] = []
    for L in sorted({*lags, *roll_lags}):
        if clusters and L - clusters[-1][-1] <= block_rows:
            clusters[-1].append(L)
        else:
            clusters.append([L])
    bases = [cl[0] if cl[0] > block_rows else 0 for cl in clusters]
    reach = max([cl[-1] - base + width for cl, base in zip(clusters, bases)] + [0])

    at = F.col(order)
    blocks = lambda near, far: F.sequence(*[F.floor((at + F.lit(d)) / F.lit(block_rows)).cast("long") for d in (near, far)])
    near = blocks(0, reach)
    targets = near
    for cl, base in zip(clusters, bases):
        if base:
            targets = F.array_union(targets, blocks(base, cl[-1] + width))
    home = F.col(block_col) == F.floor(at / F.lit(block_rows)).cast("long")
    rest = [c for c in df.columns if c not in {*keys, *deal, order, value}]
    rows = df.withColumns({"_near": F.element_at(near, -1), block_col: F.explode(targets)})
    rows = rows.withColumns({"_home": home} | {c: F.when(home, F.col(c)) for c in rest})  # copies only lend their value
    if deal:
        rows = rows.repartition(*deal, block_col)
    w = Window.partitionBy(*deal, block_col, *[k for k in keys if k not in deal]).orderBy(order)
    earlier = {base: f"_at_{base}" for base in bases if base}
    rows = rows.withColumns({name: F.max(value).over(w.rangeBetween(-base, -base)) for base, name in earlier.items()})
    rows = rows.where(F.col(block_col) <= F.col("_near"))
    earlier[0] = value
    if roll_lags:
        frame = w.rowsBetween(-(width - 1), 0)
        rows = rows.withColumns({f"_mean_{base}": F.when(F.count(earlier[base]).over(frame) == width, F.avg(earlier[base]).over(frame))
                                 for base in set(bases)})
    made = {}
    for cl, base in zip(clusters, bases):
        made |= {lag_name.format(L=L): F.lag(earlier[base], L - base).over(w) for L in cl if L in lags}
        made |= {roll_name.format(L=L): F.lag(f"_mean_{base}", L - base + 1).over(w) for L in cl if L in roll_lags}
    rows = rows.withColumns(made).where("_home")
    return rows.select(*df.columns, *made, *([block] if block else []))


def ewm_horizon(alpha: float, min_weight: float = EWM_MIN_WEIGHT) -> int:
    """Largest row distance whose weight ``(1 - alpha)^i`` is at least ``min_weight``."""
    if alpha >= 1.0:
        return 0
    return int(math.floor(math.log(min_weight) / math.log(1.0 - alpha)))


def ewm_block_rows(alphas) -> int:
    """Block length that keeps the in-block weights ``(1 - a)^-k`` and their sums finite."""
    limit = 280.0
    rows = 4096
    for a in alphas:
        if a < 1.0:
            per_row = math.log10(1.0 / (1.0 - a))
            rows = min(rows, int(limit / per_row))
    return max(rows, 16)


def ewm_means(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    alphas: dict[str, float],
    block_rows: int | None = None,
) -> DataFrame:
    """Exponentially weighted means ``sum w_i x(t-i) / sum w_i`` over non-null terms.

    ``w_i = (1 - alpha)^i`` with ``i`` counting rows back.  Inside each
    halo block the weights are rewritten as ``(1 - alpha)^(t - k)`` for the
    row's place ``k`` in its block, negative in the halo; the common factor cancels in the ratio, so
    numerator and denominator are plain running sums of ``x_k (1 -
    alpha)^-k`` -- one pass, no arrays.  Blocks are short enough to keep
    those factors finite and the halo covers every weight of at least
    1e-16; older terms inside the block add less than that.  ``order`` holds
    consecutive whole numbers.  ``alphas`` maps an output column to its
    smoothing factor.
    """
    horizon = max(ewm_horizon(a) for a in alphas.values())
    block = block_rows or ewm_block_rows(alphas.values())

    def build(d, w):
        run = w.rowsBetween(Window.unboundedPreceding, 0)
        d = d.withColumn("_ewm_k", (F.col(order) - F.col("_hb") * block).cast("double"))
        x = F.col(value)
        cols = {}
        for name, a in alphas.items():
            if a >= 1.0:
                cols[name] = x
                continue
            grow = F.pow(F.lit(1.0 / (1.0 - a)), F.col("_ewm_k"))
            num = F.sum(F.when(x.isNotNull(), x * grow)).over(run)
            den = F.sum(F.when(x.isNotNull(), grow)).over(run)
            cols[name] = F.when(den > 0, num / den)
        return d.withColumns(cols).drop("_ewm_k")

    return halo_apply(df, keys, order, horizon, 0, build, block)
