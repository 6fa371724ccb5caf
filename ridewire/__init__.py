"""Spark-native analytics for indoor-cycling telemetry.

Activity files are decoded into per-second samples; samples become local-time series,
daily training and heart-rate zone marts, period and day reports, and data checks.
Every operator is a DataFrame function, per rider by default.
"""

__version__ = "0.1.0"
