"""Day-ahead forecasts watched as readings arrive, one score per area and day.

A late row or a revision changes the score of its own day, and of the day a
week later that compares with it.  Both are computed anew from the current
readings, so neither the order of arrival nor a restart changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.numeric import nan_to_null
from gridlens.plans.areas import with_validity
from gridlens.sources.feeds import AREA_LOAD_SCHEMA, read_areas, table_path
from gridlens.storage import source_version
from gridlens.streaming.area_stream import (
    CURRENT_SCHEMA,
    _bucket,
    _quarter,
    file_stream,
    merge_readings,
    stream_root,
    stream_source,
)
from gridlens.streaming.versioned import VersionedTable

SCORE_COLUMNS = ["area_id", "day", "n", "mae", "bias", "naive_mae", "worse_than_naive"]
SCORE_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("n", T.LongType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("naive_mae", T.DoubleType()),
    T.StructField("worse_than_naive", T.BooleanType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("quarter", T.DateType()),
])


def a_week_later(ts: str) -> F.Column:
    return F.timestamp_add("DAY", F.lit(7), F.col(ts))


def daily_scores(current: DataFrame) -> DataFrame:
    """Forecast error per area and day, next to that of the load a week earlier.

    Counts the quarter hours that have a load, a forecast and a load a week
    before.
    """
    earlier = current.select("area_id", a_week_later("utc_timestamp").alias("utc_timestamp"), F.col("load_actual").alias("_earlier"))
    rows = current.withColumn("load_forecast", nan_to_null("load_forecast")).join(earlier, ["area_id", "utc_timestamp"])
    rows = rows.dropna(subset=["load_actual", "load_forecast", "_earlier"])
    error = F.col("load_forecast") - F.col("load_actual")
    scores = rows.groupBy("area_id", F.to_date("utc_timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("_earlier") - F.col("load_actual"))).alias("naive_mae"))
    return scores.withColumn("worse_than_naive", F.col("mae") > F.col("naive_mae"))


class ForecastMonitor:
    """Current readings and daily scores, kept up to date batch by batch."""

    def __init__(self, spark: SparkSession, root: str, areas: DataFrame):
        self.areas = areas
        self.current = VersionedTable(spark, f"{root}/current", CURRENT_SCHEMA, ["part", "quarter"])
        self.scores = VersionedTable(spark, f"{root}/scores", SCORE_SCHEMA, ["part", "quarter"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        checked = with_validity(batch, self.areas)
        _, touched = merge_readings(self.current, checked, batch_id)
        times = checked.where("reason is null").select("area_id", F.explode(F.array("utc_timestamp", a_week_later("utc_timestamp"))).alias("at"))
        changed = times.select(_bucket("area_id").alias("part"), _quarter("at").alias("quarter")).distinct().persist()
        quarters = F.explode(F.array("quarter", F.add_months("quarter", -3))).alias("quarter")
        needed = changed.select("part", quarters).distinct()
        scores = daily_scores(self.current.read().join(needed, ["part", "quarter"], "left_semi"))
        scores = scores.withColumns({"part": _bucket("area_id"), "quarter": F.trunc("day", "quarter")})
        self.scores.replace(scores.join(changed, ["part", "quarter"], "left_semi"), changed, batch_id)
        for table in (touched, changed):
            table.unpersist()


def monitor_area_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error of every area's day-ahead forecasts; flags days on which last week's load was nearer.

    Reads the files that arrived since the last call and returns all scores.
    """
    path = table_path(data_dir, "area_load")
    root = stream_root(spark, "forecast_monitor", stream_source(spark, path), source_version(spark, table_path(data_dir, "areas")))
    monitor = ForecastMonitor(spark, root, read_areas(spark, data_dir))
    query = (
        file_stream(spark, AREA_LOAD_SCHEMA, path).writeStream.foreachBatch(monitor.process)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return monitor.scores.read().select(*SCORE_COLUMNS)
