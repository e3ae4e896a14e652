"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes what the one before kept, whole, and returns the columns of
``documents``; the last adds token ids.  ``run`` writes every stage to the
shared folder and reads it back, so a failure repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import byte_bpe, decontaminate, line_templates, rule_cascade, simhash
from gridlens.llm.tables import read_table
from gridlens.storage import shared_root


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return rule_cascade.keep_documents(docs)


def drop_template_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat another document's template; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with packed ``token_ids``, their number, and whether they decode to the text."""
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encode, decode = byte_bpe.encoder(spark, ranks), byte_bpe.decoder(spark, ranks)
    encoded = docs.withColumn("token_ids", encode("text"))
    decoded = encoded.withColumn("decodes_back", decode("token_ids") == F.coalesce("text", F.lit("")).cast("binary"))
    return decoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("line deduplication", drop_template_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
