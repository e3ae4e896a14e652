"""Per-group linear models fitted from normal equations summed by Spark.

Fitting one small regression per series (or per gap, or per fold) does not
need the rows of a group in one place.  The cross products ``X'X`` and
``X'y`` are sums, so Spark computes them with a grouped aggregation that
combines partial sums map-side; a hot group costs no more than any other.
Only the tiny per-group systems (p x p) reach Python, one row per group,
where NumPy solves them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fit_ridge(
    df: DataFrame,
    group: Sequence[str],
    features: Sequence[str],
    label: str,
    l2: float | str = 1e-6,
    min_rows: int | None = None,
) -> DataFrame:
    """Least squares with an intercept and a small ridge penalty, per group.

    ``l2`` is a constant, or the name of a column holding each group's
    penalty (constant within a group).

    Rows with any NULL feature or label are ignored.  Returns ``group``,
    ``coef`` (intercept first, then ``features`` in order) and ``n_fit``.
    Groups with fewer than ``min_rows`` rows (default: parameters + 1) get
    no row.  Each coefficient's penalty is ``l2`` times its own diagonal
    entry of ``X'X``, which makes the fit invariant to feature scales; the
    intercept is not penalised.
    """
    group = list(group)
    feats = list(features)
    p = len(feats) + 1
    ok = F.col(label).isNotNull()
    for f in feats:
        ok = ok & F.col(f).isNotNull()
    x = [F.lit(1.0)] + [F.col(f).cast("double") for f in feats]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n_fit")]
    if isinstance(l2, str):
        aggs.append(F.first(F.col(l2).cast("double")).alias("_l2"))
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(x[i] * x[j]).alias(f"_a{i}_{j}"))
        aggs.append(F.sum(x[i] * y).alias(f"_b{i}"))
    sums = df.where(ok).groupBy(*group).agg(*aggs)
    sums = sums.where(F.col("n_fit") >= (min_rows if min_rows is not None else p + 1))
    packed = sums.select(
        *group, "n_fit",
        (F.col("_l2") if isinstance(l2, str) else F.lit(float(l2))).alias("_l2"),
        F.array(*[F.col(f"_a{i}_{j}") for i in range(p) for j in range(i, p)]).alias("_xtx"),
        F.array(*[F.col(f"_b{i}") for i in range(p)]).alias("_xty"),
    )
    out_schema = T.StructType(
        [packed.schema[g] for g in group]
        + [T.StructField("n_fit", T.LongType()), T.StructField("coef", T.ArrayType(T.DoubleType()))]
    )

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        coefs = []
        iu = np.triu_indices(p)
        for xtx_flat, xty, lam in zip(frame["_xtx"], frame["_xty"], frame["_l2"]):
            a = np.zeros((p, p))
            a[iu] = np.asarray(xtx_flat, dtype=float)
            a = a + np.triu(a, 1).T
            diag = np.diag(a).copy()
            diag[~np.isfinite(diag) | (diag <= 0)] = 1.0
            pen = np.diag(float(lam) * diag)
            pen[0, 0] = 0.0
            try:
                c = np.linalg.solve(a + pen, np.asarray(xty, dtype=float))
            except np.linalg.LinAlgError:
                c = np.linalg.lstsq(a + pen, np.asarray(xty, dtype=float), rcond=None)[0]
            coefs.append(c.tolist())
        out = frame[list(group) + ["n_fit"]].copy()
        out["coef"] = coefs
        return out

    return packed.mapInPandas(lambda it: (solve(b) for b in it), out_schema)


def predict_linear(rows: DataFrame, coefs: DataFrame, group: Sequence[str], features: Sequence[str],
                   out: str = "prediction") -> DataFrame:
    """Join per-group coefficients and add ``intercept + sum coef_i * feature_i``."""
    group = list(group)
    joined = rows.join(coefs.select(*group, "coef"), group, "left")
    pred = F.col("coef")[0]
    for i, f in enumerate(features, start=1):
        pred = pred + F.col("coef")[i] * F.col(f)
    return joined.withColumn(out, pred).drop("coef")


def harmonic_terms(step: Column, seasons: Sequence[tuple[int, int]], prefix: str = "h") -> dict[str, Column]:
    """Fourier terms ``sin/cos(2 pi k step / period)`` for ``(period, order)`` pairs."""
    cols = {}
    for period, order in seasons:
        for k in range(1, order + 1):
            ang = F.lit(2.0 * math.pi * k / period) * step
            cols[f"{prefix}_s{period}_{k}"] = F.sin(ang)
            cols[f"{prefix}_c{period}_{k}"] = F.cos(ang)
    return cols
