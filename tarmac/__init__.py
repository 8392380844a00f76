"""Batch, streaming and machine-learning jobs for airline on-time data on Apache Spark."""
