"""Discrete wavelet transform (Daubechies-4) with symmetric edge extension.

One level maps a series ``x_0..x_(n-1)`` to ``K = floor((n + 7) / 2)``
approximation and detail coefficients::

    approx_k = sum_j h_j x_(2k+1-j),   detail_k = sum_j g_j x_(2k+1-j)

with positions outside the series reflected (``x_(-1-i) = x_i``,
``x_(n+i) = x_(n-1-i)``).  Instead of a sliding window, every value is sent
to the (at most four) coefficients that use it, and coefficients are summed
with a grouped aggregation: no ordering, no per-series task, and exact
NULL propagation (a coefficient with any NULL input is NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Daubechies-4 (8-tap) decomposition low-pass filter, h_0 .. h_7.
DB4_LOW = [
    -0.010597401785069032,
    0.0328830116668852,
    0.030841381835560764,
    -0.18703481171909309,
    -0.027983769416859854,
    0.6308807679298589,
    0.7148465705529157,
    0.2303778133088965,
]
# Matching high-pass filter: g_j = (-1)^(j+1) h_(7-j).
DB4_HIGH = [((-1) ** (j + 1)) * DB4_LOW[7 - j] for j in range(8)]
TAPS = len(DB4_LOW)


def dwt_level(df: DataFrame, keys: Sequence[str], idx: str, value: str, length: str | None = None) -> DataFrame:
    """One DWT level of every series.

    ``df`` holds ``keys, idx (0..n-1 dense), value`` and, when ``length`` is
    given, each series' ``n`` in that column (otherwise it is counted).
    Returns ``keys, k, approx, detail, n`` with ``k`` in ``0..K-1`` and ``n``
    the output length ``K``, so the next level needs no count.
    """
    keys = list(keys)
    if length is None:
        n = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        d = df.join(n, keys)
    else:
        d = df.withColumnRenamed(length, "_n")
    i = F.col(idx)
    # Each value appears at its own position and at up to two reflected positions.
    ext = F.array_compact(F.array(
        i,
        F.when(i <= TAPS - 2, -1 - i),
        F.when(i >= F.col("_n") - TAPS + 1, 2 * F.col("_n") - 1 - i),
    ))
    d = d.withColumn("_e", F.explode(ext))
    # Position e feeds coefficient k through tap j = 2k + 1 - e, for j in 0..7.
    h = F.array(*[F.lit(v) for v in DB4_LOW])
    g = F.array(*[F.lit(v) for v in DB4_HIGH])
    taps = F.filter(F.sequence(F.lit(0), F.lit(TAPS - 1)), lambda j: ((F.col("_e") + j - 1) % 2) == 0)
    d = d.withColumn("_j", F.explode(taps)).withColumn("_k", ((F.col("_e") + F.col("_j") - 1) / 2).cast("long"))
    kmax = F.floor((F.col("_n") + TAPS - 1) / 2) - 1
    d = d.where((F.col("_k") >= 0) & (F.col("_k") <= kmax))
    hj = F.element_at(h, F.col("_j") + 1)
    gj = F.element_at(g, F.col("_j") + 1)
    return d.groupBy(*keys, F.col("_k").alias("k")).agg(
        F.when(F.count(value) == TAPS, F.sum(hj * F.col(value))).alias("approx"),
        F.when(F.count(value) == TAPS, F.sum(gj * F.col(value))).alias("detail"),
        F.floor((F.max("_n") + TAPS - 1) / 2).alias("n"),
    )


def wavedec(df: DataFrame, keys: Sequence[str], idx: str, value: str, levels: int,
            checkpoint_every: int = 4) -> DataFrame:
    """Multi-level decomposition: ``keys, level, band, idx, coeff``.

    Level 1 is the finest.  Detail rows for every level, approximation rows
    only for the last.  Each level's approximation is checkpointed every
    ``checkpoint_every`` levels to keep the plan short.
    """
    keys = list(keys)
    cur = df.select(*keys, F.col(idx).alias("_i"), F.col(value).alias("_v"))
    parts = []
    length = None
    for level in range(1, levels + 1):
        lv = dwt_level(cur, keys, "_i", "_v", length)
        if checkpoint_every and level % checkpoint_every == 0 and level < levels:
            lv = lv.checkpoint()
        parts.append(lv.select(*keys, F.lit(level).alias("level"), F.lit("detail").alias("band"),
                               F.col("k").alias("idx"), F.col("detail").alias("coeff")))
        if level == levels:
            parts.append(lv.select(*keys, F.lit(level).alias("level"), F.lit("approx").alias("band"),
                                   F.col("k").alias("idx"), F.col("approx").alias("coeff")))
        cur = lv.select(*keys, F.col("k").alias("_i"), F.col("approx").alias("_v"), F.col("n").alias("_len"))
        length = "_len"
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
