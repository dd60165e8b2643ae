"""Structured Streaming jobs that incrementally update tables as telemetry files arrive.

Telemetry can arrive weeks late and metrics must stay exact, so no job uses a watermark or drops late data.
Every job resumes from its checkpoint in the output directory, and its writes are idempotent.
"""
