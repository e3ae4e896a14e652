"""Clustering of daily load shapes: country-day profiles and area shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.numeric import mean_half_even, round_half_even
from gridlens.operators.cluster import lloyd_labels, ward_labels
from gridlens.operators.profiles import HOUR_COLUMNS, complete_days, day_hour_sums, hour_array
from gridlens.plans.area_jobs import area_shapes
from gridlens.plans.feeds import load_long
from gridlens.sources.feeds import table_path
from gridlens.storage import checkpointed, materialize, source_version, stage_path

KS = list(range(2, 7))
HOLDOUT_DAYS = 7
VARIANTS = {"all": None, "without_lu": "LU"}


def day_profiles(spark: SparkSession, data_dir: str, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Complete country-day profiles, the last ``holdout_days`` distinct days of the table held out."""
    rows = load_long(spark, data_dir)
    last_days = rows.select("day").distinct().orderBy(F.col("day").desc()).limit(holdout_days)
    days = complete_days(day_hour_sums(rows, ["country"], "load_actual"))
    return days.join(F.broadcast(last_days), "day", "left_anti")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = day_profiles(spark, data_dir).select("country", "day", hour_array().alias("profile")).persist()
    parts = []
    for variant, drop in VARIANTS.items():
        sub = prof if drop is None else prof.where(F.col("country") != drop)
        lab = ward_labels(sub, ["country", "day"], "profile", KS)
        parts.append(lab.withColumn("variant", F.lit(variant)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("variant", F.col("k").cast("int"), "country", "day", F.col("cluster").cast("int"))


def day_profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = [source_version(spark, table_path(data_dir, n)) for n in ("load_wide", "holiday_calendar")]
    return materialize(lambda: _labels(spark, data_dir), stage_path(spark, "day_profile_labels", *versions),
                       spark=spark)


def cluster_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward clusters (k = 2..6) of country-day profiles, with and without LU, after a 7-day holdout."""
    return day_profile_labels(spark, data_dir)


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised mean hourly shape and share of days of every day-profile cluster."""
    labels = day_profile_labels(spark, data_dir)
    prof = day_profiles(spark, data_dir)
    joined = labels.join(prof, ["country", "day"])
    per = joined.groupBy("variant", "k", "cluster").agg(
        F.count(F.lit(1)).alias("_days"), *[mean_half_even(c, 2).alias(c) for c in HOUR_COLUMNS]
    )
    totals = labels.groupBy("variant", "k").agg(F.count(F.lit(1)).alias("_total"))
    per = per.join(totals, ["variant", "k"]).withColumns(
        {"_lo": F.least(*HOUR_COLUMNS), "_hi": F.greatest(*HOUR_COLUMNS)}
    )
    recs = F.array(*[
        F.struct(F.lit(h).alias("hour"), F.col(c).alias("avg_load"),
                 F.when(F.col("_hi") > F.col("_lo"), (F.col(c) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).alias("shape"))
        for h, c in enumerate(HOUR_COLUMNS)
    ])
    return per.select(
        "variant", "k", "cluster", F.inline(recs),
        round_half_even(F.col("_days") * 100.0 / F.col("_total"), 2).alias("share_pct"),
    ).select("variant", "k", "cluster", "hour", "avg_load", "shape", "share_pct")


def cluster_area_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters (k = 2..6) of areas' normalised daily load shapes, with distance to the cluster mean."""
    # One row per area: stored in as few parts as its size asks for, since every step of every search is a job over them.
    shapes = checkpointed(area_shapes(spark, data_dir))
    parts = [lloyd_labels(shapes, "area_id", "shape", k).withColumn("k", F.lit(k)) for k in KS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("k").cast("int"), "area_id", F.col("cluster").cast("int"), "dist")
