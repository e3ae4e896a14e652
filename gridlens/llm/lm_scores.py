"""Log-likelihood of documents under a recurrent language model trained on the corpus.

Words are counted over all training documents.  The most frequent ones are
the model's own vocabulary, which grows with the corpus; every other word is the model's
"rare word" times its smoothed share among rare words, so the probabilities
of all texts sum to one.  Training is data-parallel: in each round every task
learns from its part of the training documents, and the parameters are
averaged by the number of words behind them.  After all rounds each training
document has been read once, whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm import gru
from gridlens.llm.tables import saved
from gridlens.llm.words import folded_words, texts

ROUNDS = 3

#: Frequent words whose counts every task holds; the counts of all others are joined.
HELD_COUNTS = 200_000

#: Stands after the last word of each text; no word holds white space.
END = b"\n"


class Vocabulary(NamedTuple):
    """Counts of the training words: totals, and those of the most frequent words in order.

    The first ``rare`` words are the model's own; ``END`` is its word 0, and
    its last word, ``rare``, stands for all others.
    """

    words: list[bytes]
    counts: list[int]
    total: int
    distinct: int

    @property
    def rare(self) -> int:
        return gru.vocabulary_size(self.total) - 1

    @property
    def rare_total(self) -> int:
        return self.total - sum(self.counts[: self.rare])

    @property
    def rare_distinct(self) -> int:
        return self.distinct - sum(count > 0 for count in self.counts[: self.rare])


def is_held_out(id_col: Column) -> Column:
    """True for one document in five, by the checksum of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over all texts, ``END`` included; tasks add up each batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter({END: batch.num_rows})
            for text in texts(batch.column(0)):
                found.update(folded_words(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """Totals and most frequent words of ``counts``.

    The table is sorted across tasks first, so that only the words held reach
    the driver, not as many from every task.
    """
    total, distinct, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))
    ).first()
    top = saved(counts.where(F.col("word") != END).orderBy(F.desc("n"), "word")).limit(HELD_COUNTS).collect()
    words = [END, *(bytes(row.word) for row in top)]
    return Vocabulary(words, [ends, *(row.n for row in top)], total, distinct)


class Reader:
    """Turns texts into the model's words inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.number = {word: i for i, word in enumerate(vocabulary.words)}
        self.unheld = len(self.number)

    def read(self, text: str) -> tuple[np.ndarray, list[bytes]]:
        """Ranks of a text's words and its end, and the words without a rank, all of one number."""
        words = [*folded_words(text), END]
        ranks = np.array([self.number.get(word, self.unheld) for word in words], np.int64)
        return ranks, [words[i] for i in np.flatnonzero(ranks == self.unheld)]


def train(docs: DataFrame, text_col: str, vocabulary: Vocabulary) -> gru.Parameters:
    """Parameters after all rounds; each round learns from another part of ``docs``."""
    start = np.zeros(vocabulary.rare + 1)
    own = vocabulary.counts[: vocabulary.rare]
    start[: len(own)] = own
    start[-1] = vocabulary.rare_total
    parameters = gru.first_parameters(start)
    for part in range(ROUNDS):
        texts_of_part = docs.where(F.pmod(F.xxhash64(text_col), F.lit(ROUNDS)) == part).select(text_col)
        parameters = average(texts_of_part, vocabulary, parameters)
    return parameters


def average(docs: DataFrame, vocabulary: Vocabulary, parameters: gru.Parameters) -> gru.Parameters:
    """Parameters learnt by each task from its part of ``docs``, averaged by words."""
    own = vocabulary._replace(words=vocabulary.words[: vocabulary.rare], counts=vocabulary.counts[: vocabulary.rare])
    shared = docs.sparkSession.sparkContext.broadcast((own, parameters))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parameters = shared.value
        reader, learner, words = Reader(vocabulary), gru.Learner(parameters), 0
        for batch in batches:
            read = [np.minimum(reader.read(text)[0], vocabulary.rare) for text in texts(batch.column(0))]
            words += sum(map(len, read))
            for group in gru.groups(read):
                gru.run(learner.p, [read[i] for i in group], learner)
        if words:
            flat = np.concatenate([value.ravel() for value in learner.p.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * words), pa.array(np.full(len(flat), words))],
                names=["place", "value", "words"])

    learnt = docs.mapInArrow(learn, "place long, value double, words long").groupBy("place")
    learnt = learnt.agg((F.sum("value") / F.sum("words")).alias("value")).toPandas().sort_values("place")
    if learnt.empty:
        return parameters
    cuts = np.cumsum([value.size for value in parameters.values()])[:-1]
    parts = np.split(learnt["value"].to_numpy(np.float32), cuts)
    return {name: part.reshape(parameters[name].shape) for name, part in zip(parameters, parts, strict=True)}


def read_documents(docs: DataFrame, vocabulary: Vocabulary, parameters: gru.Parameters) -> DataFrame:
    """Scores per document but for the words whose counts no task holds, and the hashes of those words.

    ``docs`` has ``doc, text``.  ``n_rare`` words are none of the model's own,
    ``logs`` sums log10(count + 0.5) over the words whose counts are held, and
    ``rare_logs`` the part of it that belongs to rare words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, parameters))
    names = ["doc", "n_tokens", "n_known", "n_rare", "logs", "rare_logs", "score", "unheld"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parameters = shared.value
        reader = Reader(vocabulary)
        counts = np.array([*vocabulary.counts, 0])
        log_counts = np.log10(counts + 0.5)
        log_counts[-1] = 0.0
        for batch in batches:
            read, sums, unheld = [], [], []
            for text in texts(batch.column(1)):
                ranks, words = reader.read(text)
                logs, rare = log_counts[ranks], ranks >= vocabulary.rare
                read.append(np.minimum(ranks, vocabulary.rare))
                sums.append((len(ranks), (counts[ranks] > 0).sum(), rare.sum(), logs.sum(), logs[rare].sum()))
                unheld.append(np.array([xxhash.xxh64_intdigest(word, 42) for word in words], np.uint64).view(np.int64))
            scores = np.zeros(len(read))
            for group in gru.groups(read):
                scores[group] = gru.run(parameters, [read[i] for i in group])
            *whole, logs, rare_logs = np.array(sums, np.float64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column.astype(np.int64)) for column in whole), pa.array(logs),
                 pa.array(rare_logs), pa.array(scores / log(10)), pa.array(unheld, pa.list_(pa.int64()))], names=names)

    return docs.mapInArrow(score, f"doc {docs.schema['doc'].dataType.simpleString()}, n_tokens long, n_known long, "
                                  "n_rare long, logs double, rare_logs double, score double, unheld array<bigint>")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words of a text with A-Z in lower case, and its end.
    ``base_score`` is the log10 probability by smoothed word counts alone,
    ``score`` that of the recurrent model.  Held-out documents are scored but
    neither counted nor learnt from.  A null text has only its end; rows that
    repeat an id are scored each for itself, and an empty table gives an empty one.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    training = docs.where(~is_held_out(F.col("doc")))
    counts = saved(count_words(training, "text"))
    vocabulary = vocabulary_of(counts)
    parameters = train(training, "text", vocabulary)

    read = saved(read_documents(docs, vocabulary, parameters).withColumn("row", F.monotonically_increasing_id()))
    unheld = read.select("row", F.explode("unheld").alias("hash"))
    known = counts.select(F.xxhash64("word").alias("hash"), "n")
    joined = unheld.join(known, "hash", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")
    )
    base = log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))
    among_rare = log10(vocabulary.rare_total + 0.5 * (vocabulary.rare_distinct + 1))
    return read.drop("unheld").join(joined, "row", "left").fillna(0, ["more_known", "more_logs"]).select(
        F.col("doc").alias(id_col),
        is_held_out(F.col("doc")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("score") + F.col("rare_logs") + F.col("more_logs") - F.col("n_rare") * among_rare).alias("score"),
    )
