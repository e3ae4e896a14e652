"""Explicit schemas and readers for the input tables.

The two published feeds are *wide*: one row per timestamp and one column per
``<CC>_<measure>``.  Their schemas are declared here rather than inferred, so
a renamed or retyped column fails loudly instead of silently changing a
result.  Readers take the folder holding the tables; nothing here names a
particular data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Countries published in the 15-minute load feed, in feed order.
LOAD_FEED_COUNTRIES = ["AT", "BE", "CZ", "DE", "DK", "HU", "LU", "NL", "PL"]
# Countries published in the hourly weather feed, in feed order.
WEATHER_FEED_COUNTRIES = ["AT", "BE", "CH", "CZ", "DE", "DK", "FR", "HU", "LU", "NL", "PL"]
# The six countries the load model covers.
MODEL_COUNTRIES = ["AT", "BE", "DE", "HU", "LU", "NL"]

LOAD_ACTUAL_SUFFIX = "_load_actual_entsoe_transparency"
LOAD_FORECAST_SUFFIX = "_load_forecast_entsoe_transparency"
WEATHER_MEASURES = ["temperature", "radiation_direct_horizontal", "radiation_diffuse_horizontal"]


def _load_feed_fields() -> list[T.StructField]:
    fields = [
        T.StructField("utc_timestamp", T.StringType(), False),
        T.StructField("cet_cest_timestamp", T.StringType(), False),
    ]
    for cc in LOAD_FEED_COUNTRIES:
        fields.append(T.StructField(cc + LOAD_ACTUAL_SUFFIX, T.DoubleType()))
        fields.append(T.StructField(cc + LOAD_FORECAST_SUFFIX, T.DoubleType()))
        if cc in ("DE", "NL"):
            fields.append(T.StructField(cc + "_solar_generation_actual", T.DoubleType()))
            fields.append(T.StructField(cc + "_wind_onshore_generation_actual", T.DoubleType()))
    fields.append(T.StructField("DE_LU_price_day_ahead", T.DoubleType()))
    return fields


LOAD_FEED_SCHEMA = T.StructType(_load_feed_fields())

WEATHER_FEED_SCHEMA = T.StructType(
    [T.StructField("utc_timestamp", T.StringType(), False)]
    + [
        T.StructField(f"{cc}_{m}", T.DoubleType())
        for cc in WEATHER_FEED_COUNTRIES
        for m in WEATHER_MEASURES
    ]
)

HOLIDAY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), False),
        T.StructField("day", T.DateType(), False),
        T.StructField("holiday_name", T.StringType(), False),
    ]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType(), False),
        T.StructField("area_code", T.StringType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField("area_name", T.StringType(), False),
        T.StructField("station_id", T.LongType(), False),
        T.StructField("clock_offset_minutes", T.IntegerType(), False),
        T.StructField("capacity_mw", T.DoubleType()),
        T.StructField("online_from", T.DateType(), False),
        T.StructField("remarks", T.StringType()),
    ]
)

AREA_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField("utc_timestamp", T.TimestampNTZType(), False),
        T.StructField("load_actual", T.DoubleType()),
        T.StructField("load_forecast", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

AREA_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType(), False),
        T.StructField("utc_timestamp", T.TimestampNTZType(), False),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("radiation_direct_horizontal", T.DoubleType()),
        T.StructField("radiation_diffuse_horizontal", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_wide", LOAD_FEED_SCHEMA)


def read_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_wide", WEATHER_FEED_SCHEMA)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar", HOLIDAY_SCHEMA)


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas", AREAS_SCHEMA)


def read_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_load", AREA_LOAD_SCHEMA)


def read_area_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_weather", AREA_WEATHER_SCHEMA)
