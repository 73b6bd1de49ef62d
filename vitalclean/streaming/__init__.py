"""Structured Streaming jobs: the topic to a store, raw or cleaned."""

from vitalclean.streaming.alerts import stream_range_alerts
from vitalclean.streaming.runner import (
    HourPartitionedStore,
    HourVersions,
    resume_stream,
    run_stream,
    stream_clean_by_hour,
    stream_clean_per_batch,
    stream_raw_to_store,
)

__all__ = [
    "HourPartitionedStore",
    "HourVersions",
    "resume_stream",
    "run_stream",
    "stream_clean_by_hour",
    "stream_clean_per_batch",
    "stream_range_alerts",
    "stream_raw_to_store",
]
