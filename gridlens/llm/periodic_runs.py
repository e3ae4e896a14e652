"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of words with period ``p`` (words ``p`` apart are equal)
that no neighbouring word extends.  Every run holds a Lyndon word of length
``p``, its root, under the order of the words or under the reverse order.
Baier's grouping, the first phase of his suffix sorter, gives the longest
Lyndon word at every position without sorting the suffixes, so each order
takes time in proportion to the text.  How far the words beside a root repeat
it (the longest common extension) then gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words that a run must have.
MIN_LENGTH = 6

#: Times that a run must repeat its period.
MIN_COPIES = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def longest_lyndon_words(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; ``letters`` are 0, 1, 2, ...

    Positions are grouped by the Lyndon word known to start there, at first
    their letter, and the groups are taken from the highest down.  Each
    position of a group extends the word of the nearest position before it
    that is in a lower group.  What was extended moves to a new group right
    above its old one, higher for more copies.
    """
    n, current = len(letters), max(letters, default=-1)
    group, length = list(letters), [1] * (current + 1)
    members: list[list[int]] = [[] for _ in length]
    for position, letter in enumerate(letters):
        members[letter].append(position)
    below, above = list(range(-1, current)), list(range(1, current + 2))
    before, after = list(range(-1, n)), list(range(1, n + 1))  # positions of groups not yet taken
    result = [0] * n
    while current >= 0:
        copies: dict[int, int] = {}
        for position in members[current]:
            if group[position] == current:
                result[position] = length[current]
                left, right = before[position], after[position]
                before[right] = left
                if left >= 0:
                    after[left] = right
                    copies[left] = copies.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for position, count in copies.items():
            moved.setdefault((count, group[position]), []).append(position)
        for count, low in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[count, low])
            length.append(length[low] + count * length[current])
            below.append(low)
            above.append(above[low])
            below[above[low]] = above[low] = new
            for position in members[new]:
                group[position] = new
        members[current] = []
        current = below[current]
    return result


class CommonExtensions:
    """How far the letters from two positions agree, for many pairs at once.

    Equal stretches of 1, 2, 4, ... letters share a rank, so every answer is
    exact and takes one comparison per doubling.
    """

    def __init__(self, letters: np.ndarray):
        self.n, self.ranks = len(letters), [letters.astype(np.int64)]
        while (size := 1 << len(self.ranks)) <= self.n:
            half = self.ranks[-1]
            pairs = half[: self.n - size + 1] * (half.max() + 1) + half[size // 2 :]
            self.ranks.append(np.unique(pairs, return_inverse=True)[1])

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that agree from ``a`` and ``b`` on, where ``a < b``."""
        reach = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank, last = self.ranks[level], len(self.ranks[level]) - 1
            inside = b + reach <= last
            equal = inside & (rank[np.minimum(a + reach, last)] == rank[np.minimum(b + reach, last)])
            reach += equal.astype(np.int64) << level
        return reach

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that agree before ``a`` and ``b``, where ``a < b``."""
        reach = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank, size = self.ranks[level], 1 << level
            inside = a - reach >= size
            equal = inside & (rank[np.maximum(a - reach - size, 0)] == rank[np.maximum(b - reach - size, 0)])
            reach += equal.astype(np.int64) << level
        return reach


def repetitive_positions(words: np.ndarray, min_length: int, min_copies: int) -> np.ndarray:
    """Positions that a run can cover.

    Each word of a run stands in it at least ``min_copies`` times, so rarer
    words part the text into stretches, and within these the same holds
    again.  Ends when little more would go.
    """
    positions, size = np.arange(len(words)), 2 * len(words)
    while 10 * len(positions) < 9 * size:
        size = len(positions)
        stretch = np.cumsum(np.diff(positions, prepend=-2) != 1)
        _, key, count = np.unique(stretch * len(words) + words[positions], return_inverse=True, return_counts=True)
        positions = positions[(count[key] >= min_copies) & (np.bincount(stretch)[stretch] >= min_length)]
    return positions


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_copies: int = MIN_COPIES) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period.

    ``words`` holds a number below ``len(words)`` for each word, the same for
    equal words.  ``min_copies`` is 2 or more.
    """
    positions = repetitive_positions(words, min_length, min_copies)
    if not len(positions):
        return np.zeros((0, 3), np.int64)
    first = np.flatnonzero(np.diff(positions, prepend=-2) != 1)  # a 0 before each stretch parts it from the last
    letters = np.insert(np.unique(words[positions], return_inverse=True)[1] + 1, first, 0)
    origin = np.insert(positions, first, -1)
    borders = np.append(np.flatnonzero(letters == 0), len(letters))
    extensions, found = CommonExtensions(letters), []
    for order in (letters, np.where(letters > 0, letters.max() + 1 - letters, 0)):
        period = np.array(longest_lyndon_words(order.tolist()), np.int64)
        root = np.flatnonzero(letters > 0)
        root = root[root + period[root] < len(letters)]
        root = root[letters[root] == letters[root + period[root]]]
        period = period[root]
        border = np.searchsorted(borders, root)
        start = root - np.minimum(extensions.backward(root, root + period), root - borders[border - 1] - 1)
        end = np.minimum(root + period + extensions.forward(root, root + period), borders[border])
        long_enough = end - start >= np.maximum(min_length, min_copies * period)
        found.append(np.stack([origin[start], end - start, period], 1)[long_enough])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Mask of the words to keep: of every run, only the first period stays."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] == 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                  min_copies: int = MIN_COPIES) -> DataFrame:
    """One row per document: its id, ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` lists all runs by start and period, in words from 0.
    ``strongest`` is the run with most copies of its period (then the first,
    then the shortest period), or null.  ``collapsed`` is the text with words
    joined by one space, each run cut down to its first period.  A null or
    empty text has no runs and an empty ``collapsed``.  Null ids stay null,
    repeated rows are treated alike, and an empty table stays empty.
    """
    docs = docs.select(id_col, text_col)
    run = "struct<start: long, length: long, period: long>"
    schema = f"`{id_col}` {docs.schema[0].dataType.simpleString()}, runs array<{run}>, strongest {run}, collapsed string"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, strongest, collapsed = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                first: dict[bytes, int] = {}
                numbers = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
                runs = find_runs(numbers, min_length, min_copies)
                rows = [dict(zip(("start", "length", "period"), row)) for row in runs.tolist()]
                if rows:
                    words = [words[i] for i in np.flatnonzero(collapse_runs(len(words), runs))]
                found.append(rows)
                strongest.append(max(rows, key=lambda r: Fraction(r["length"], r["period"]), default=None))
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(RUN)), pa.array(strongest, RUN),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[id_col, "runs", "strongest", "collapsed"],
            )

    return docs.mapInArrow(search, schema)
