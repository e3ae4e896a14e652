"""Quality rules as a short-circuit cascade, ordered by rejections per second.

A text is kept when no rule rejects it, whatever the order of the rules, so
the order only decides how much work a rejected text costs.  Each task tries
every rule on its first texts, measures the time a rule takes and the share
it rejects, and then runs the rules by falling rejections per second; the
first rule that rejects ends the work on a text.  Measuring inside the task
needs no second pass over the corpus and suits each part of it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.llm.words import texts

#: Texts per task on which every rule is measured before the order is set.
MEASURED_TEXTS = 200

#: Characters that mark tables, markup and token noise when they are frequent.
SYMBOLS = b"#*$%&|<>"


class TextMeasures:
    """Measures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str):
        self.text = text
        self.raw = text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        blanks = len(self.raw) - len(self.raw.translate(None, b" \t\n\v\f\r"))
        return len(self.text) - blanks

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_upper_words(self) -> int:
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any 8-word window that occurs twice or more."""
        return repeated_window_words(self.words)


def repeated_window_words(words: list[bytes]) -> int:
    """Words covered by 8-word windows found at least twice.

    Window numbers are built exactly, without hashing: equal pairs of words
    get one number, then equal pairs of pairs, then equal pairs of those.
    """
    n = len(words)
    if n < 9:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    if len(number) == n:
        return 0
    window = np.fromiter(map(number.__getitem__, words), np.int64, n)
    for step in (1, 2, 4):
        pairs = window[:-step] * np.int64(n) + window[step:]
        distinct, window, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
    starts = np.flatnonzero(counts[window] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + 8, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Rule:
    """A named test that says whether to reject a text."""

    name: str
    rejects: Callable[[TextMeasures], bool]


def too_few_words(m: TextMeasures) -> bool:
    return m.n_words < 20


def repeats_itself(m: TextMeasures) -> bool:
    return 100 * m.n_repeat_words > 30 * m.n_words


def full_of_symbols(m: TextMeasures) -> bool:
    return 10 * m.n_symbols > m.n_words


def repeats_lines(m: TextMeasures) -> bool:
    return 2 * m.n_dup_lines > len(m.lines)


def shouts(m: TextMeasures) -> bool:
    return 2 * m.n_upper_words > m.n_words


def odd_word_length(m: TextMeasures) -> bool:
    return not 2 * m.n_words <= m.word_chars <= 15 * m.n_words


RULES = (
    Rule("too_few_words", too_few_words),
    Rule("repeats_itself", repeats_itself),
    Rule("full_of_symbols", full_of_symbols),
    Rule("repeats_lines", repeats_lines),
    Rule("shouts", shouts),
    Rule("odd_word_length", odd_word_length),
)


class Cascade:
    """Runs rules on one text after another, cheapest rejection first."""

    def __init__(self, rules: tuple[Rule, ...], measured_texts: int = MEASURED_TEXTS):
        self.order = list(rules)
        self.left = measured_texts
        self.seconds = dict.fromkeys(rules, 1e-9)
        self.rejected = dict.fromkeys(rules, 0)

    def first_rejection(self, measures: TextMeasures) -> str | None:
        """Name of the first rule that rejects the text, or None."""
        if self.left > 0:
            return self._measure(measures.text)
        return next((rule.name for rule in self.order if rule.rejects(measures)), None)

    def _measure(self, text: str) -> str | None:
        found = None
        for rule in self.order:
            measures = TextMeasures(text)  # anew, so that each rule pays for all it needs
            start = time.perf_counter()
            rejects = rule.rejects(measures)
            self.seconds[rule] += time.perf_counter() - start
            self.rejected[rule] += rejects
            if rejects and found is None:
                found = rule.name
        self.left -= 1
        if self.left == 0:
            self.order.sort(key=lambda r: -self.rejected[r] / self.seconds[r])
        return found


def keep_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that no rule rejects, with all their columns.

    A null text counts as empty.  Repeated rows are judged alike, and an
    empty table stays empty.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            kept = [cascade.first_rejection(TextMeasures(t)) is None for t in texts(batch.column(text_col))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


#: Measures that ``judge_documents`` can return beside its verdict.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``MEASURES``, ``kept`` and ``rejected_by``.

    ``rejected_by`` names the rule that ended the cascade.  When several rules
    reject a text, which one comes first depends on the measured order, but
    ``kept`` does not.  A null text has no words; a null id stays null.
    """
    docs = docs.select(id_col, text_col)
    fields = ", ".join(f"{name} long" for name in MEASURES)
    schema = f"`{id_col}` {docs.schema[0].dataType.simpleString()}, {fields}, kept boolean, rejected_by string"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            found, rows = [], []
            for text in texts(batch.column(1)):
                measures = TextMeasures(text)
                found.append(cascade.first_rejection(measures))
                rows.append([getattr(measures, name) for name in MEASURES])
            columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns),
                 pa.array([name is None for name in found], pa.bool_()), pa.array(found, pa.string())],
                names=[id_col, *MEASURES, "kept", "rejected_by"],
            )

    return docs.mapInArrow(judge, schema)
