"""Line deduplication by a fixed-depth tree of log templates, in Spark SQL.

A line falls down a tree of fixed depth: first by its number of tokens, then
by its leading tokens, with every token that holds a digit read as ``<*>``.
In a leaf, lines are aligned, so the rest of each line is cut into the same
fields.  A field value that many documents share belongs to the template; a
field that differs from line to line is one of the template's variables.  A
line repeats a template when most of its fields do.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import saved

#: Tokens at the head of a line that lead to its leaf.
LEADING_TOKENS = 3

#: Fields into which a leaf's lines are cut; a short line has one field per token.
FIELDS = 8

#: Lines with fewer tokens have no fields; they repeat as a whole or not at all.
MIN_TOKENS = 5

#: Share of all documents, and least number of them, that must hold a short line before it is dropped.
SHORT_LINE_SHARE, SHORT_LINE_DOCUMENTS = 0.002, 20

#: Documents that must share a field value before it belongs to a template.
MIN_DOCUMENTS = 3

#: A line of this many tokens repeats no other by chance: it goes from the second document on.
LONG_LINE = 40

#: Share of a line's fields that must repeat a template.
MIN_SHARED_FIELDS = 0.6

#: A document that would lose a larger share of its text is a copy, not a carrier of templates.
COPY_SHARE = 0.8


def line_tokens(line: Column) -> Column:
    """Tokens of a line, each one that holds a digit as ``<*>``."""
    masked = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "<*>")
    return F.split(F.trim(masked), r"\s++")


def template_fields(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document and distinct line: ``doc, line, n, leaf, fields``; ``n`` counts its tokens.

    Lines with fewer than ``MIN_TOKENS`` have no leaf and no fields; those of one token are left out.
    """
    lines = F.explode(F.array_distinct(F.split(text_col, "\n"))).alias("line")
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), lines)
    rows = rows.select("doc", F.xxhash64("line").alias("line"), line_tokens(F.col("line")).alias("tokens"))
    rows = rows.withColumn("n", F.size("tokens")).where(F.col("n") > 1)
    leading = [F.get("tokens", F.lit(i)) for i in range(LEADING_TOKENS)]
    rest = F.greatest(F.col("n") - LEADING_TOKENS, F.lit(1))
    rows = rows.withColumn("n_fields", F.least(F.lit(FIELDS), rest))
    cuts = [LEADING_TOKENS + 1 + F.floor(rest * i / F.col("n_fields")).cast("int") for i in range(FIELDS + 1)]
    fields = [F.xxhash64(F.slice("tokens", a, b - a)) for a, b in zip(cuts, cuts[1:])]
    fields = F.slice(F.array(*fields), F.lit(1), F.col("n_fields"))
    leaf, deep = F.xxhash64("n", *leading), F.col("n") >= MIN_TOKENS
    return rows.select("doc", "line", "n", F.when(deep, leaf).alias("leaf"), F.when(deep, fields).alias("fields"))


def repeated_short_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """``(doc, line)`` where a short line stands in at least ``min_documents``, but for the first of them."""
    short = lines.where(F.col("n") < MIN_TOKENS).select("doc", "line")
    common = short.groupBy("line").agg(F.count_distinct("doc").alias("n"), F.min("doc").alias("first"))
    common = common.where(F.col("n") >= min_documents).select("line", "first")
    return short.join(common, "line").where("first < doc").select("doc", "line")


def line_fields(lines: DataFrame) -> DataFrame:
    """One row per field: ``doc, line, n_fields, field``."""
    fields = lines.select("doc", "line", "leaf", F.size("fields").alias("n_fields"), F.posexplode("fields"))
    return fields.select("doc", "line", "n_fields", F.xxhash64("leaf", "pos", "col").alias("field"))


def repeats_within_documents(lines: DataFrame) -> DataFrame:
    """``(field, extra)``: how often fields return in a document that already has them.

    Only documents with several lines in one leaf can have such fields, so few rows are looked at.
    """
    several = lines.groupBy("doc", "leaf").agg(F.count("*").alias("in_leaf")).where("in_leaf > 1")
    fields = line_fields(lines.join(several.drop("in_leaf"), ["doc", "leaf"], "left_semi"))
    return fields.groupBy("doc", "field").agg((F.count("*") - 1).alias("extra")).where("extra > 0").groupBy(
        "field").agg(F.sum("extra").alias("extra"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc, lines)``: hashes of the lines in which a document repeats a template.

    The first document of a template, by id, does not repeat it.  A long
    line that only two documents share, word for word, repeats in the second.
    A short line of several words repeats when a set share of all documents has it.
    """
    lines = saved(template_fields(docs, id_col, text_col))
    short = repeated_short_lines(lines, max(SHORT_LINE_DOCUMENTS, ceil(SHORT_LINE_SHARE * docs.count())))
    pairs = lines.where(F.col("n") >= LONG_LINE).groupBy("line").agg(
        F.count("*").alias("n"), F.min("doc").alias("first"), F.max("doc").alias("doc"))
    pairs = pairs.where((F.col("n") == 2) & (F.col("first") < F.col("doc"))).select("doc", "line")
    shared_leaves = lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    lines = lines.join(shared_leaves.select("leaf"), "leaf", "left_semi")
    fields = line_fields(lines)
    constant = fields.groupBy("field").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
    constant = constant.where(F.col("n") >= min_documents).join(repeats_within_documents(lines), "field", "left")
    constant = constant.where(F.col("n") - F.coalesce("extra", F.lit(0)) >= min_documents).select("field", "first")
    again = fields.join(constant, "field").where(F.col("first") < F.col("doc"))
    again = again.groupBy("doc", "line", "n_fields").agg(F.count("*").alias("n"))
    again = again.where(F.col("n") >= MIN_SHARED_FIELDS * F.col("n_fields"))
    return again.select("doc", "line").union(pairs).union(short).groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the lines taken out of ``text_col`` that repeat another document's template.

    The first document that has a template keeps its line.  A document that
    would lose more than ``COPY_SHARE`` of its text stays whole, for document
    deduplication to judge.  Rows with a null id or text stay as they are,
    and rows that share an id count as one document.  All columns are kept.
    An empty table gives an empty one.
    """
    found = repeated_lines(docs, id_col, text_col, min_documents)
    found = found.select(F.col("doc").alias("__doc"), F.col("lines").alias("__lines"))
    joined = docs.join(found, F.col(f"`{id_col}`") == F.col("__doc"), "left")
    kept = F.array_join(
        F.filter(F.split(text_col, "\n"), lambda line: ~F.array_contains("__lines", F.xxhash64(line))), "\n"
    )
    text = F.col(f"`{text_col}`")
    is_copy = F.length(kept) < (1 - COPY_SHARE) * F.length(text)
    cleaned = F.when(F.col("__lines").isNull() | is_copy, text).otherwise(kept)
    return joined.withColumn(text_col, cleaned).select(*[F.col(f"`{name}`") for name in docs.columns])
