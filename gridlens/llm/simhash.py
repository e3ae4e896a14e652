"""Near duplicates by SimHash: an inverted index over byte positions with count filtering.

Two 64-bit fingerprints that differ in at most ``MAX_BITS`` = 3 bits differ in
at most 3 of their 8 bytes, so they share at least 5 bytes at the same
positions.  Posting lists of single bytes would hold a 256th of all
fingerprints each.  The index therefore lists every fingerprint under each
choice of 5 positions with the bytes found there: 56 lists, in which exactly
the pairs that reach the guaranteed count of 5 meet, without tallying pairs.
Within a list, three free bytes are left, which bounds its length by 2^24 and
lets its links be verified in bounded memory.  Only a spanning set of the
links leaves a list, never all pairs, so a large group of near copies costs
no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.tables import saved
from gridlens.llm.words import folded_words, texts

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS

#: Every choice of byte positions that a pair may share, as a mask over the fingerprint.
POSITION_MASKS = [
    sum(0xFF << 8 * position for position in chosen) for chosen in combinations(range(8), SHARED_BYTES)
]

#: Members of one list that can lie within ``MAX_BITS`` bits of another: 24 bits are free.
NEIGHBOURS = sum(comb(24, bits) for bits in range(1, MAX_BITS + 1))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; zero when it has no words.

    A bit is set when more than half of the shingles' hashes have it.
    """
    words = folded_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 100_000 + 1):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` per row of ``docs``, the fingerprint as a signed long."""
    docs = docs.select(id_col, text_col)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    return docs.mapInArrow(hash_texts, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, fingerprint long")


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one long column ``fingerprint`` without repeats.  The
    result holds enough links to join every group, not all pairs.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the index guarantees {SHARED_BYTES} shared bytes for {MAX_BITS} bits at most")
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in POSITION_MASKS]
    masks = F.explode(F.array(*map(F.lit, signed))).alias("mask")
    listed = distinct.select("fingerprint", masks).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("list"), "fingerprint"
    )

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lists, members in whole_lists(frames):
            yield pd.DataFrame(dict(zip("ab", spanning_links(lists, members, max_bits), strict=True)))

    return listed.repartition("list").sortWithinPartitions("list").mapInPandas(link, "a long, b long")


def whole_lists(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no list is cut between two of them."""
    lists = members = np.empty(0, np.int64)
    for frame in frames:
        lists = np.concatenate((lists, frame["list"].to_numpy(np.int64)))
        members = np.concatenate((members, frame["fingerprint"].to_numpy(np.int64)))
        cut = np.searchsorted(lists, lists[-1]) if len(lists) else 0
        if cut:
            yield lists[:cut], members[:cut]
            lists, members = lists[cut:], members[cut:]
    if len(lists):
        yield lists, members


def spanning_links(lists: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each list, all members within ``max_bits`` bits.

    Compares each member with the one 1, 2, 3 and more places further on in
    its list, for all lists at once.  A list that is longer than a member has
    possible neighbours looks those up instead.  Every member is then linked
    to the first of its group.
    """
    first = np.flatnonzero(np.concatenate(([True], lists[1:] != lists[:-1])))
    length = np.diff(np.concatenate((first, [len(lists)])))
    left = np.repeat(first + length, length) - np.arange(len(lists))  # members from here to the list's end
    label = np.arange(len(lists))
    long = length > NEIGHBOURS
    for start, size in zip(first[long].tolist(), length[long].tolist(), strict=True):
        _join_neighbours(label, members, start, start + size, max_bits)
    at = np.flatnonzero((left > 1) & ~np.repeat(long, length))
    step = 1
    while len(at):
        differ = np.bitwise_count((members[at] ^ members[at + step]).view(np.uint64))
        near = at[differ <= max_bits]
        _join(label, near, near + step)
        step += 1
        at = at[left[at] > step]
    moved = np.flatnonzero(label != np.arange(len(lists)))
    return members[moved], members[label[moved]]


def _join_neighbours(label: np.ndarray, members: np.ndarray, start: int, stop: int, max_bits: int) -> None:
    """Merge labels in one long list by looking up each member with few bits flipped."""
    order = start + np.argsort(members[start:stop])
    ordered = members[order]
    varying = int(np.bitwise_or.reduce(ordered ^ ordered[0]).view(np.uint64))
    bits = np.array([1 << bit for bit in range(64) if varying >> bit & 1], np.uint64).view(np.int64)
    for count in range(1, max_bits + 1):
        for chosen in combinations(bits, count):
            flipped = ordered ^ np.bitwise_or.reduce(chosen)
            place = np.minimum(np.searchsorted(ordered, flipped), len(ordered) - 1)
            found = ordered[place] == flipped
            _join(label, order[found], order[place[found]])


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the labels of linked places; a label is the smallest place of its group."""
    while True:
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        if not apart.any():
            return
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest id that links reach.  Texts
    without words, null ones included, share fingerprint zero.  Rows that
    repeat an id keep their own fingerprint; a null id never names a component
    unless all its members' ids are null.
    """
    hashed = saved(fingerprints(docs, shingle_words, id_col, text_col))
    smallest = hashed.groupBy("fingerprint").agg(F.min(id_col).alias("smallest"))
    links = linked_fingerprints(smallest.select("fingerprint"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = smallest.join(groups, "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    named = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    ids = members.join(named, "component").select("fingerprint", "component_id")
    return hashed.join(ids, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Rows that share an id stay or go together, and rows without an id stay.
    Only the ids that go are joined with the texts.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col)
    stays = F.bool_or(F.col(id_col) == F.col("component_id")).alias("stays")
    gone = groups.groupBy(id_col).agg(stays).where("not stays").select(F.col(id_col).alias("__gone"))
    return docs.join(gone, F.col(f"`{id_col}`") == F.col("__gone"), "left_anti")
