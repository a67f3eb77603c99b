"""barlytics: market price-bar analytics and forecasting on Spark DataFrames.

The package lands raw bar text into typed, de-duplicated bar tables, rolls
bars up into hours and trading sessions, derives session statistics, pivot
levels and option payoffs, and fits additive and autoregressive forecasts for
many series at once.  Every operator is a DataFrame-in, DataFrame-out
function keyed by series, so the work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
