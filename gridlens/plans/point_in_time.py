"""Training features as they could be known when each forecast was issued.

Readings arrive late and are revised.  A training table built from the latest
versions shows a model values that nobody had at the time.  Here every lag
takes the version that had arrived at the issue time, a week before the
quarter hour it helps to forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.features import lag_features
from gridlens.operators.forecast import HORIZON
from gridlens.plans.area_jobs import LAG_OFFSETS
from gridlens.plans.areas import regular_panel, with_validity
from gridlens.sources.feeds import read_area_load, read_areas

STEP_MINUTES = 15


def lag_known_versions(panel: DataFrame, valid: DataFrame, offsets: list[int] = LAG_OFFSETS, horizon: int = HORIZON) -> DataFrame:
    """``panel`` with ``known_L`` for every offset, and ``leaks``.

    ``known_L`` is the load ``L`` rows earlier as known ``horizon`` steps
    before the row: null where no version had arrived, or the version was
    null.  ``leaks`` counts the offsets at which the latest version differs.
    Every quarter hour's versions travel together, in one column for all offsets.
    """
    versions = valid.groupBy("area_id", "utc_timestamp").agg(F.collect_set(F.struct("received_at", "load_actual")).alias("_versions"))
    rows = panel.join(versions, ["area_id", "utc_timestamp"], "left")
    rows = lag_features(rows, ["area_id"], "slot", "_versions", offsets, lag_name="_versions_{L}")
    issued = F.timestamp_add("MINUTE", F.lit(-horizon * STEP_MINUTES), F.col("utc_timestamp"))
    rows = rows.withColumn("_issued", issued)
    latest = lambda found: F.array_max(found)["load_actual"]  # the one that arrived last
    known = {L: latest(F.filter(f"_versions_{L}", lambda v: v["received_at"] <= F.col("_issued"))) for L in offsets}
    rows = rows.withColumns({f"known_{L}": of for L, of in known.items()})
    leaks = sum((~F.col(f"known_{L}").eqNullSafe(latest(F.col(f"_versions_{L}")))).cast("int") for L in offsets)
    return rows.select(*panel.columns, *[f"known_{L}" for L in offsets], leaks.alias("leaks"))


def point_in_time_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags of every area quarter hour from the readings that had arrived a week before it."""
    valid = with_validity(read_area_load(spark, data_dir), read_areas(spark, data_dir)).where("reason is null")
    panel = regular_panel(spark, data_dir).select("area_id", "utc_timestamp", "slot", "load_actual")
    return lag_known_versions(panel, valid).drop("slot")
