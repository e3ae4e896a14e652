"""Regular grids, up- and down-sampling, linear interpolation and fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import QUARTER_HOUR_SECONDS, slot_of, time_of_slot
from gridlens.operators.sequence import DEFAULT_BLOCK_ROWS, neighbours

DAY_SECONDS = 86400


def grid_spine(
    bounds: DataFrame,
    keys: Sequence[str],
    first_ts: str,
    last_ts: str,
    step_seconds: int = QUARTER_HOUR_SECONDS,
    chunk_steps: int = 96,
    ts_out: str = "utc_timestamp",
) -> DataFrame:
    """Every grid time from ``first_ts`` to ``last_ts`` inclusive, per series.

    ``bounds`` holds one row per series.  The grid is generated in two
    explosions (chunks of ``chunk_steps`` steps, then steps within a
    chunk) so a long series is spread over many tasks instead of being
    produced by the single task that holds its bounds row.  Also returns
    the grid ``slot`` (steps since the epoch).
    """
    keys = list(keys)
    lo = slot_of(first_ts, step_seconds)
    hi = slot_of(last_ts, step_seconds)
    chunks = bounds.select(*keys, lo.alias("_lo"), hi.alias("_hi")).withColumn(
        "_chunk",
        F.explode(F.sequence(F.floor(F.col("_lo") / chunk_steps).cast("long"),
                             F.floor(F.col("_hi") / chunk_steps).cast("long"))),
    )
    chunks = chunks.repartition(*keys, "_chunk")
    c0 = F.greatest(F.col("_lo"), F.col("_chunk") * chunk_steps)
    c1 = F.least(F.col("_hi"), F.col("_chunk") * chunk_steps + (chunk_steps - 1))
    return (
        chunks.withColumn("slot", F.explode(F.sequence(c0, c1)))
        .select(*keys, "slot", time_of_slot("slot", step_seconds).alias(ts_out))
    )


def complete_grid(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "utc_timestamp",
    step_seconds: int = QUARTER_HOUR_SECONDS,
) -> DataFrame:
    """Left-join ``df`` onto the complete grid between each series' first and last time.

    Adds ``slot``; inserted rows carry NULL measures.  ``(keys, ts)`` must be
    unique in ``df``.
    """
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    spine = grid_spine(bounds, keys, "_first", "_last", step_seconds, ts_out=ts)
    return spine.join(df, keys + [ts], "left")


def interpolate_linear(
    df: DataFrame,
    keys: Sequence[str],
    slot: str,
    cols: Sequence[str],
    trailing: str = "last",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep_neighbours: bool = False,
) -> DataFrame:
    """Straight line in ``slot`` between the nearest known neighbours.

    Leading missing values stay NULL.  Trailing ones repeat the last known
    value (``trailing="last"``) or stay NULL (``trailing="null"``).  Known
    values are never changed.
    """
    out = neighbours(df, keys, slot, cols, block_rows)
    new = {}
    for c in cols:
        ps, pv = F.col(f"{c}__prev_slot"), F.col(f"{c}__prev_value")
        ns, nv = F.col(f"{c}__next_slot"), F.col(f"{c}__next_value")
        line = pv + (nv - pv) * (F.col(slot) - ps) / (ns - ps)
        tail = pv if trailing == "last" else F.lit(None).cast("double")
        new[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(ps.isNotNull() & ns.isNotNull(), line).otherwise(
            F.when(ps.isNotNull(), tail)
        )
    out = out.withColumns(new)
    if not keep_neighbours:
        out = out.drop(*[f"{c}__{p}" for c in cols for p in ("prev_slot", "prev_value", "next_slot", "next_value")])
    return out


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    slot: str,
    cols: Sequence[str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Latest non-null value at or before each row."""
    out = neighbours(df, keys, slot, cols, block_rows)
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}__prev_value")) for c in cols})
    return out.drop(*[f"{c}__{p}" for c in cols for p in ("prev_slot", "prev_value", "next_slot", "next_value")])


def upsample(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    linear_cols: Sequence[str],
    ffill_cols: Sequence[str] = (),
    step_seconds: int = QUARTER_HOUR_SECONDS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Put a coarser series on the ``step_seconds`` grid from its first to last time.

    Linear columns are interpolated in time (leading gaps NULL, trailing gaps
    repeat the last value); fill columns take the latest non-null value at
    or before the grid time.  ``n`` hourly rows spanning ``h`` hours give
    ``4h - 3`` quarter-hour rows.
    """
    keys, vals = list(keys), [*linear_cols, *ffill_cols]
    on_grid = F.col(ts) == time_of_slot("slot", step_seconds)
    rows = df.where(F.col(ts).isNotNull()).withColumn("slot", slot_of(ts, step_seconds)).select(
        *keys, "slot", on_grid.alias("_on"), *[F.when(on_grid, F.col(c)).alias(c) for c in vals])
    # A time off the grid has no values there, but its step belongs to the series.
    place = F.row_number().over(Window.partitionBy(*keys, "slot").orderBy(F.col("_on").desc()))
    rows = rows.withColumn("_place", place).where("_on or _place = 1").withColumn("_row", F.lit(True))
    near = neighbours(rows, keys, "slot", [*vals, "_row"], block_rows)
    # Each row also makes the steps up to the next one, after the coarse rows have been shuffled.
    last = F.greatest("slot", F.col("_row__next_slot") - 1)
    steps = near.withColumn("_step", F.explode(F.sequence("slot", last)))
    here, new = F.col("_step") == F.col("slot"), {}
    for c in vals:
        known = F.col(c).isNotNull()
        ps, pv = F.when(known, F.col("slot")).otherwise(F.col(f"{c}__prev_slot")), F.coalesce(c, f"{c}__prev_value")
        ns, nv = F.col(f"{c}__next_slot"), F.col(f"{c}__next_value")
        line = pv + (nv - pv) * (F.col("_step") - ps) / (ns - ps)
        between = ~(here & known) & ps.isNotNull() & ns.isNotNull()
        new[c] = F.when(between, line).otherwise(pv) if c in linear_cols else pv
    return steps.select(*keys, time_of_slot("_step", step_seconds).alias(ts), F.col("_step").alias("slot"),
                        *[new[c].alias(c) for c in vals])


def downsample_mean(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    step_seconds: int = 3600,
) -> DataFrame:
    """Mean and count of non-null ``value`` per left-closed bucket on a complete bucket grid.

    Buckets run from the bucket of each series' first row to that of its
    last row; empty buckets are kept with NULL mean and count 0.
    """
    keys = list(keys)
    bucketed = df.withColumn("_bslot", slot_of(ts, step_seconds))
    agg = bucketed.groupBy(*keys, "_bslot").agg(
        F.avg(value).alias(value), F.count(value).cast("int").alias("n_values")
    )
    bounds = df.groupBy(*keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    spine = grid_spine(bounds, keys, "_first", "_last", step_seconds, chunk_steps=24, ts_out=ts)
    return (
        spine.join(agg.withColumnRenamed("_bslot", "slot"), keys + ["slot"], "left")
        .withColumn("n_values", F.coalesce(F.col("n_values"), F.lit(0)).cast("int"))
    )
