"""Along-series primitives that stay parallel inside one series.

A window partitioned only by the series key puts each whole series into one
task.  With few, long series (six countries) or one hot series (an area
holding a third of all rows) that task dominates the job.  The primitives
here split every series into blocks of ``block_rows`` grid steps:

* bounded look-back / look-ahead (lags, short rolling frames, centred
  moving averages, exponentially weighted means) copy the few neighbouring
  rows a block needs into it (a *halo*) and run the window per
  (series, block);
* unbounded look-back (last known value, next known value, running counts)
  is done in two passes: a per-block pass, then a carry of one summary row
  per block along the series, joined back.

The summary tables have one row per block, so they are ``block_rows`` times
smaller than the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 4096


def _block(order: Column, width: int) -> Column:
    return F.floor(order / F.lit(width)).cast("long")


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    slot: str,
    values: str | Sequence[str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Attach the nearest known (non-null) value before and after every row.

    For each column ``v`` in ``values`` adds ``v__prev_slot``,
    ``v__prev_value`` (nearest earlier row with non-null ``v``, strictly
    before) and ``v__next_slot``, ``v__next_value`` (strictly after), NULL
    when there is none.  ``slot`` is a numeric order column (grid step or
    position); rows need not be complete.  All values share one sort per
    direction.
    """
    keys = list(keys)
    values = [values] if isinstance(values, str) else list(values)
    blk = "_nb_blk"

    def known(v: str) -> Column:
        return F.when(F.col(v).isNotNull(), F.struct(F.col(slot).alias("s"), F.col(v).alias("v")))

    base = df.withColumn(blk, _block(F.col(slot), block_rows))
    up = Window.partitionBy(*keys, blk).orderBy(F.col(slot)).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys, blk).orderBy(F.col(slot).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.withColumns({f"_nbp_{i}": F.last(known(v), ignorenulls=True).over(up) for i, v in enumerate(values)})
    inner = inner.withColumns({f"_nbn_{i}": F.last(known(v), ignorenulls=True).over(down) for i, v in enumerate(values)})

    aggs = []
    for i, v in enumerate(values):
        aggs += [F.max(known(v)).alias(f"_nbl_{i}"), F.min(known(v)).alias(f"_nbf_{i}")]
    summary = base.groupBy(*keys, blk).agg(*aggs)
    s_up = Window.partitionBy(*keys).orderBy(F.col(blk)).rowsBetween(Window.unboundedPreceding, -1)
    s_down = Window.partitionBy(*keys).orderBy(F.col(blk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, _ in enumerate(values):
        carry_cols += [
            F.last(f"_nbl_{i}", ignorenulls=True).over(s_up).alias(f"_nbcp_{i}"),
            F.last(f"_nbf_{i}", ignorenulls=True).over(s_down).alias(f"_nbcn_{i}"),
        ]
    carry = summary.select(*keys, blk, *carry_cols)
    out = inner.join(carry, keys + [blk], "left")
    new_cols = {}
    drop = [blk]
    for i, v in enumerate(values):
        p = F.coalesce(F.col(f"_nbp_{i}"), F.col(f"_nbcp_{i}"))
        n = F.coalesce(F.col(f"_nbn_{i}"), F.col(f"_nbcn_{i}"))
        new_cols.update(
            {
                f"{v}__prev_slot": p["s"],
                f"{v}__prev_value": p["v"],
                f"{v}__next_slot": n["s"],
                f"{v}__next_value": n["v"],
            }
        )
        drop += [f"_nbp_{i}", f"_nbn_{i}", f"_nbcp_{i}", f"_nbcn_{i}"]
    return out.withColumns(new_cols).drop(*drop)


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    block_width: int,
    out: str = "pos",
) -> DataFrame:
    """Dense 0-based row number per series in ``order`` (unique per series).

    Row numbers are computed per (series, block of ``block_width`` order
    units) and shifted by the row counts of the earlier blocks.
    """
    keys = list(keys)
    blk = "_ps_blk"
    base = df.withColumn("_ps_o", order).withColumn(blk, _block(F.col("_ps_o"), block_width))
    w = Window.partitionBy(*keys, blk).orderBy("_ps_o")
    inner = base.withColumn("_ps_rn", F.row_number().over(w) - 1)
    counts = base.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_ps_c"))
    s_up = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select(*keys, blk, F.coalesce(F.sum("_ps_c").over(s_up), F.lit(0)).alias("_ps_off"))
    return (
        inner.join(offs, keys + [blk], "left")
        .withColumn(out, (F.col("_ps_rn") + F.col("_ps_off")).cast("long"))
        .drop(blk, "_ps_o", "_ps_rn", "_ps_off")
    )


def with_halo(
    df: DataFrame,
    slot: str,
    before: int,
    after: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Copy each row into every block whose windows reach it.

    Adds ``_hb`` (target block) and ``_home`` (true on the copy that lives in
    its own block).  A window partitioned by ``keys + ["_hb"]`` and ordered by
    ``slot`` then sees, for every home row, all rows within ``before`` steps
    back and ``after`` steps ahead.  Keep ``_home`` rows afterwards.
    Replication is ``1 + (before + after) / block_rows``.
    """
    s = F.col(slot)
    home = _block(s, block_rows)
    first_t = _block(s - F.lit(after), block_rows)
    last_t = _block(s + F.lit(before), block_rows)
    return (
        df.withColumn("_hb", F.explode(F.sequence(first_t, last_t)))
        .withColumn("_home", F.col("_hb") == home)
    )


def halo_apply(
    df: DataFrame,
    keys: Sequence[str],
    slot: str,
    before: int,
    after: int,
    build: Callable[[DataFrame, Window], DataFrame],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Run window expressions that look at most ``before``/``after`` rows away.

    ``build(frame, w)`` receives the halo-expanded frame and the window spec
    ``partitionBy(keys, block).orderBy(slot)`` and returns the frame with new
    columns.  Rows are the series' grid rows, so row offsets equal step
    offsets only on a complete grid (see ``resample.complete_grid``).
    """
    keys = list(keys)
    expanded = with_halo(df, slot, before, after, block_rows)
    w = Window.partitionBy(*keys, "_hb").orderBy(F.col(slot))
    built = build(expanded, w)
    return built.where(F.col("_home")).drop("_hb", "_home")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    slot: str,
    value: Column,
    out: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Inclusive running sum of ``value`` per series in ``slot`` order."""
    keys = list(keys)
    blk = "_rt_blk"
    base = df.withColumn("_rt_v", value).withColumn(blk, _block(F.col(slot), block_rows))
    w = Window.partitionBy(*keys, blk).orderBy(slot).rowsBetween(Window.unboundedPreceding, 0)
    inner = base.withColumn("_rt_in", F.sum("_rt_v").over(w))
    sums = base.groupBy(*keys, blk).agg(F.sum("_rt_v").alias("_rt_s"))
    s_up = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offs = sums.select(*keys, blk, F.coalesce(F.sum("_rt_s").over(s_up), F.lit(0)).alias("_rt_off"))
    return (
        inner.join(offs, keys + [blk], "left")
        .withColumn(out, F.coalesce(F.col("_rt_in"), F.lit(0)) + F.col("_rt_off"))
        .drop(blk, "_rt_v", "_rt_in", "_rt_off")
    )
