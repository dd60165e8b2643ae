"""Models trained on telemetry data using Spark MLlib and aggregations.

Models that can score new players are saved to the job's output directory, along with their evaluation
metrics on a holdout set.
"""
