"""Structured Streaming versions of the running reports, with state kept by Spark."""
