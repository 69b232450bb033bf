"""Structured Streaming jobs: ingest, alerting, live aggregates and fan-out.

Streams read landed files (or Kafka, where the connector is installed),
keep their progress and state in a checkpoint, and write with sinks that
make a replayed micro-batch harmless.
"""
