"""Readers for the published feeds and the area tables, with explicit schemas."""

from gridlens.sources.feeds import (
    AREA_LOAD_SCHEMA,
    AREA_WEATHER_SCHEMA,
    AREAS_SCHEMA,
    HOLIDAY_SCHEMA,
    LOAD_FEED_SCHEMA,
    WEATHER_FEED_SCHEMA,
    read_area_load,
    read_area_weather,
    read_areas,
    read_holidays,
    read_load_feed,
    read_table,
    read_weather_feed,
    table_path,
)

__all__ = [
    "AREA_LOAD_SCHEMA",
    "AREA_WEATHER_SCHEMA",
    "AREAS_SCHEMA",
    "HOLIDAY_SCHEMA",
    "LOAD_FEED_SCHEMA",
    "WEATHER_FEED_SCHEMA",
    "read_area_load",
    "read_area_weather",
    "read_areas",
    "read_holidays",
    "read_load_feed",
    "read_table",
    "read_weather_feed",
    "table_path",
]
