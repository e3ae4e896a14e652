"""Run log: an append-only Parquet table of model runs, parameters and errors."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.storage import fingerprint, path_exists, shared_root

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("params", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def run_log_path(spark: SparkSession, data_dir: str, name: str = "forecast_runs") -> str:
    """Folder of the run log for one data folder; runs on other data never compete with it."""
    return f"{shared_root(spark)}/gridlens/runs/{name}-{fingerprint(data_dir.rstrip('/'))}"


def log_runs(metrics: DataFrame, experiment: str, params: dict, path: str) -> str:
    """Append one row per series and metric.

    ``metrics`` holds ``series`` (string) and one column per metric.  All
    rows share a new ``run_id``.  Parameters are stored as JSON text:
    ``params``, or each series' own from a ``params`` column of ``metrics``.
    """
    run_id = uuid.uuid4().hex
    metric_cols = [c for c in metrics.columns if c not in ("series", "params")]
    own = F.col("params") if "params" in metrics.columns else F.lit(json.dumps(params, sort_keys=True))
    recs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_cols])
    rows = metrics.select(
        F.lit(run_id).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        F.col("series").cast("string").alias("series"),
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("logged_at"),
        own.alias("params"),
        F.inline(recs),
    )
    rows.write.mode("append").parquet(path)
    return run_id


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(path)


def compare_runs(runs: DataFrame, metric: str = "mae") -> DataFrame:
    """Per experiment and series: number of runs, best and mean error, and the best run."""
    m = runs.where(F.col("metric") == metric)
    return m.groupBy("experiment", "series").agg(
        F.countDistinct("run_id").alias("runs"),
        F.min("value").alias("best_value"),
        F.avg("value").alias("mean_value"),
        F.min_by("run_id", "value").alias("best_run_id"),
        F.min_by("params", "value").alias("best_params"),
        F.max("logged_at").alias("last_logged_at"),
    ).withColumn("metric", F.lit(metric))
