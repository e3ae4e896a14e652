"""gridlens: panel time-series preparation, imputation and forecasting on Spark.

The library works on *panels*: many keyed series (countries, metered areas,
weather stations) sampled on a regular grid.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, windows,
joins and aggregations, so Catalyst plans it and the work spreads over the
cluster.  Python runs inside tasks only for model fits (grouped pandas).

Sub-packages
------------
``sources``    explicit-schema readers for the published feeds and stage tables
``functions``  column expressions: calendar fields, rounding, parsing
``operators``  reusable panel operators (reshape, sequence, resample, gaps,
               imputation, features, profiles, decomposition, clustering,
               forecasting)
``plans``      the named jobs that chain operators over the input tables
``streaming``  Structured Streaming jobs over the area reading feed
"""

__version__ = "0.1.0"
