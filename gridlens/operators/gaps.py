"""Runs of missing values (gaps and islands) and the rows around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.sequence import DEFAULT_BLOCK_ROWS, neighbours


def label_gap_rows(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Mark every missing row with the bounds of the gap holding it.

    ``pos`` is a dense position (0..N-1 per series, or a complete grid
    slot).  Adds ``gap_start`` and ``gap_end`` (positions), ``gap_length``,
    ``is_leading`` / ``is_trailing`` (the gap touches the series' first /
    last row) and the known neighbours ``prev_value`` / ``next_value`` with
    their positions.  All these are NULL on rows with a value.
    """
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(F.min(pos).alias("_first_pos"), F.max(pos).alias("_last_pos"))
    nb = neighbours(df, keys, pos, value, block_rows).join(bounds, keys, "left")
    missing = F.col(value).isNull()
    ps, ns = F.col(f"{value}__prev_slot"), F.col(f"{value}__next_slot")
    start = F.coalesce(ps + 1, F.col("_first_pos"))
    end = F.coalesce(ns - 1, F.col("_last_pos"))
    out = nb.withColumns(
        {
            "gap_start": F.when(missing, start),
            "gap_end": F.when(missing, end),
            "gap_length": F.when(missing, end - start + 1),
            "is_leading": F.when(missing, ps.isNull()),
            "is_trailing": F.when(missing, ns.isNull()),
            "prev_pos": ps,
            "prev_value": F.col(f"{value}__prev_value"),
            "next_pos": ns,
            "next_value": F.col(f"{value}__next_value"),
        }
    )
    return out.drop(
        "_first_pos", "_last_pos", f"{value}__prev_slot", f"{value}__prev_value",
        f"{value}__next_slot", f"{value}__next_value",
    )


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    ts: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One row per maximal run of missing ``value`` per series.

    Returns ``keys, gap_no, gap_start, gap_end, start_ts, end_ts, length,
    is_leading, is_trailing``; ``gap_no`` numbers gaps 1, 2, ... by start
    within a series.  An all-missing series is one gap, leading and
    trailing.  The gap table is small next to the data, so numbering it
    with a window per series is cheap.
    """
    keys = list(keys)
    rows = label_gap_rows(df, keys, pos, value, block_rows).where(F.col("gap_start").isNotNull())
    gaps = rows.groupBy(*keys, "gap_start").agg(
        F.first("gap_end").alias("gap_end"),
        F.min(ts).alias("start_ts"),
        F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("length"),
        F.first("is_leading").alias("is_leading"),
        F.first("is_trailing").alias("is_trailing"),
    )
    w = Window.partitionBy(*keys).orderBy("gap_start")
    return gaps.withColumn("gap_no", F.row_number().over(w).cast("int"))


def absent_runs(rows: DataFrame, keys: Sequence[str], slot: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Runs of steps that have no row, between a series' first and last row: ``keys, run_start, run_end``.

    Each row looks at the next one of its block of steps; a summary row per
    block looks at the next block.
    """
    keys, here = list(keys), F.col(slot)
    base = rows.select(*keys, slot, F.floor(here / block_rows).cast("long").alias("_blk"))
    later = F.lead(slot).over(Window.partitionBy(*keys, "_blk").orderBy(slot))
    inside = base.withColumn("_next", later).select(*keys, here.alias("_last"), "_next")
    ends = base.groupBy(*keys, "_blk").agg(F.min(slot).alias("_first"), F.max(slot).alias("_last"))
    later = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_blk"))
    between = ends.withColumn("_next", later).select(*keys, "_last", "_next")
    return inside.union(between).where(F.col("_next") > F.col("_last") + 1).select(
        *keys, (F.col("_last") + 1).alias("run_start"), (F.col("_next") - 1).alias("run_end"))


def range_join(
    rows: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    pos: str,
    lo: str,
    hi: str,
    bucket: int = 4096,
) -> DataFrame:
    """Rows whose ``pos`` lies in ``[lo, hi]`` of a range of the same series.

    Spark has no range-join operator, so each range is exploded over the
    ``bucket``-wide position buckets it covers and joined to the rows on
    (keys, bucket) -- an equi-join that partitions by bucket, so even a
    single hot series spreads over many tasks -- then filtered exactly.

    Series and bucket are one key.  With a key for the series alone, Spark
    would read fewer series for this join, and shuffle the rows again for it
    when something else uses them all.
    """
    keys = list(keys)
    g = ranges.withColumn(
        "_bk",
        F.explode(F.sequence(F.floor(F.col(lo) / bucket).cast("long"), F.floor(F.col(hi) / bucket).cast("long"))),
    )
    r = rows.withColumn("_bk", F.floor(F.col(pos) / bucket).cast("long"))
    r, g = (d.withColumn("_at", F.struct(*keys, "_bk")).drop("_bk") for d in (r, g))
    found = r.join(g.drop(*keys), "_at").where(F.col(pos).between(F.col(lo), F.col(hi)))
    found = found.where(" and ".join(f"`{k}` is not null" for k in keys))
    return found.select(*keys, *[c for c in found.columns if c not in {*keys, "_at"}])


def gap_windows(
    rows: DataFrame,
    gaps: DataFrame,
    keys: Sequence[str],
    pos: str,
    before: int,
    after: int,
    bucket: int = 4096,
) -> DataFrame:
    """Rows from ``before`` rows ahead of each gap to ``after`` rows past it.

    Adds ``offset`` (position minus gap start) and ``in_gap``.  Neighbouring
    gaps each get their own copy of shared rows.
    """
    keys = list(keys)
    g = gaps.select(*keys, "gap_no", "gap_start", "gap_end").withColumns(
        {"_w0": F.col("gap_start") - before, "_w1": F.col("gap_end") + after}
    )
    joined = range_join(rows, g, keys, pos, "_w0", "_w1", bucket)
    return joined.withColumns(
        {
            "offset": (F.col(pos) - F.col("gap_start")).cast("long"),
            "in_gap": F.col(pos).between(F.col("gap_start"), F.col("gap_end")),
        }
    ).drop("_w0", "_w1")
