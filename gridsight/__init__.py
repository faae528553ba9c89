"""gridsight: smart-meter analytics on Spark.

From 15-minute meter readings it builds hourly transformer-load and daily
meter features, bands transformers by overload risk, scores meters for theft,
and produces loss-ranked inspection lists, zone rollups and desk operations, as
DataFrame functions that run in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
