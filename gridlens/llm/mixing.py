"""Mixing the sources of a corpus to target weights, by whole documents.

Every source gets a budget of words.  As many whole passes over the source as
fit are taken first.  For what is left, documents are counted by exact length,
and a subset-sum over these counts finds how many of each length fill the
budget.  Which documents of a length are taken follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import saved

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)

#: Times that a document can be taken.
MAX_COPIES = 3

#: Words of a budget that are left to the exact subset-sum.
EXACT_WORDS = 1 << 16

#: Parts into which the documents of one source and length are dealt, so that none lands whole in a task.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``key, source_size, target`` from the ``key, source_size`` table, one row per source.

    Sources share the sum of all sizes by weight, dealt out in order of
    ``key``.  One whose share exceeds ``max_copies`` times its size is held
    there, and the others share the excess by weight, until none exceeds its
    limit.  Only the words per unit of weight go through the driver.
    """
    place = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sizes = saved(sizes.withColumn("weight", weight).withColumn("limit", max_copies * F.col("source_size")))
    total, share, before = sizes.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1.0
    while share > before:
        held = F.col("limit") < share * F.col("weight")
        limits, free = sizes.agg(F.sum(F.when(held, F.col("limit"))), F.sum(F.when(~held, F.col("weight")))).first()
        before, share = share, max(share, (total - (limits or 0)) / free) if free else share
    target = F.least(share * F.col("weight"), F.col("limit").cast("double"))
    return sizes.select("key", "source_size", target.alias("target"))


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    ``lengths`` are distinct and positive, and ``budget`` is no more than all
    words.  The same share of every length goes in first, then the longest
    documents that fit, down to about ``exact_words``.  Bounded-knapsack
    dynamic programming over the stock left fills the rest exactly wherever
    that can be done.
    """
    taken = np.array([count * budget // int(lengths @ counts) for count in counts.tolist()], np.int64)
    left = budget - int(lengths @ taken)
    order = np.argsort(-lengths).tolist()
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - exact_words) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    stock = [(i, int(lengths[i]), int(counts[i] - taken[i])) for i in order if taken[i] < counts[i]]
    if not left or not stock:
        return taken
    bound = 2 * left  # beyond it, taking nothing more comes nearer
    reachable, steps = 1, []  # bit w is set when w words can be made up
    for i, length, count in stock:
        count, copies = min(count, bound // length), 1
        while count and not reachable >> left & 1:
            copies = min(copies, count)
            steps.append((i, copies, copies * length, reachable))
            reachable |= reachable << copies * length & (1 << bound + 1) - 1
            count, copies = count - copies, 2 * copies
    under = (reachable & (1 << left + 1) - 1).bit_length() - 1
    over = reachable >> left
    over = left + (over & -over).bit_length() - 1 if over else bound + 1
    words = under if left - under <= over - left else over
    for i, copies, length, before in reversed(steps):
        if not before >> words & 1:
            taken[i] += copies
            words -= length
    return taken


def _fill_source(group: pd.DataFrame) -> pd.DataFrame:
    """Whole passes over one source, and how many documents of each length to take once more."""
    passes, budget = 0, 0
    if group["source_size"].iloc[0]:
        passes, budget = divmod(round(group["target"].iloc[0]), int(group["source_size"].iloc[0]))
    extra, filled = np.zeros(len(group), np.int64), group["size"].to_numpy() > 0
    if budget:
        extra[filled] = fill_budget(group["size"].to_numpy()[filled], group["n"].to_numpy()[filled], budget)
    return group.drop(columns="n").assign(passes=passes, extra=extra)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 13,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id, source, size, source_size, target, copies`` of every document.

    ``size`` counts words, and ``copies`` says how often the mix takes the
    document.  A null text has no words.  A null source is a source of its
    own, the last in order.  Repeated rows are documents of their own, and an
    empty table gives no rows.  The same documents give the same mix, however
    they are stored.
    """
    text, source = F.col(f"`{text_col}`"), F.col(f"`{source_col}`")
    rows = saved(docs.select(
        F.col(f"`{id_col}`").alias("id"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("key"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text).alias("draw"),
    ).withColumn("part", F.pmod("draw", F.lit(PARTS))))
    parts = saved(rows.groupBy("key", "size", "part").agg(F.count("*").alias("n")))
    lengths = parts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    quotas = lengths.join(source_targets(sizes, weights, max_copies), "key").groupBy("key").applyInPandas(
        _fill_source, "key string, size long, source_size long, target double, passes long, extra long"
    )
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(quotas, ["key", "size"])
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "id"))
    again = F.col("before") + F.col("place") <= F.col("extra")
    return rows.withColumn("place", place).join(parts, ["key", "size", "part"]).select(
        "id", "source", "size", "source_size", "target", (F.col("passes") + again.cast("long")).alias("copies")
    )
