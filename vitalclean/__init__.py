"""Cleaning of hourly wearable-sensor readings on Spark, for tables and streams.

The package turns JSON messages from a readings topic into typed, validated
rows, clips outliers by interquartile or three-sigma fences, fills gaps with
group means, modes or a seeded draw, prepares historical exports as hourly
messages, and writes the results to document, wide-column, topic or file sinks.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the same code runs in batch and in
Structured Streaming micro-batches.
"""

from vitalclean.spec import HEALTH, ReadingSpec

__all__ = ["HEALTH", "ReadingSpec"]
