"""Analytics for free-to-play game telemetry on PySpark."""

__version__ = "0.1.0"
