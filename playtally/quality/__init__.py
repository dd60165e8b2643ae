"""Data quality checks and profiling for raw telemetry. Checks return violations, so an empty result means valid.

The topic modules contain DataFrame transformations; `queries` runs them against a stored dataset.
"""
