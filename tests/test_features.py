"""Lagged features never see what happened after the row they belong to."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gridlens.operators.features import ewm_means


def test_weighted_means_of_large_constant_loads_stay_finite(spark):
    frame = spark.range(3000).select(F.lit("AT").alias("country"), F.col("id").alias("pos"), F.lit(1e6).alias("load"))
    out = ewm_means(frame, ["country"], "pos", "load", {"slow": 0.25, "fast": 0.5, "faster": 0.999})
    low, high = out.agg(F.min(F.least("slow", "fast", "faster")), F.max(F.greatest("slow", "fast", "faster"))).first()
    assert abs(low - 1e6) < 1e-3 and abs(high - 1e6) < 1e-3
