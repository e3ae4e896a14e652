"""The named corpus jobs: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    byte_bpe,
    centroids,
    decontaminate,
    html_text,
    line_templates,
    lm_scores,
    mixing,
    ngram_quality,
    rule_cascade,
    secrets,
    simhash,
    url_filter,
)
from gridlens.llm.tables import read_table, saved


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    judged = rule_cascade.judge_documents(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", *rule_cascade.MEASURES, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encode, decode = byte_bpe.encoder(spark, ranks), byte_bpe.decoder(spark, ranks)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    decoded = encoded.withColumn("decoded", decode("ids"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat another document's template."""
    return line_templates.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, and those items."""
    found = decontaminate.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


#: Hosts and paths to allow or block.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), rules, url_filter.alias_links(pages))
    url = F.col("url")
    return judged.select("page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"),
                         "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    spans = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language keeps it."""
    return ngram_quality.judge_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by word counts and by the recurrent language model."""
    return lm_scores.score_documents(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance, and how tight each cluster and the whole are."""
    assigned, centres = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = saved(assigned)
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))  # one row a cluster
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres]
    of_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]
    return assigned.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centres))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)
