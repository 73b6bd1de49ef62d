"""Column expressions shared by the operators; all are built-in Spark SQL."""

from vitalclean.functions.columns import (
    clip,
    event_time,
    finite_double,
    key_eq,
    present_count,
    strict_date,
    truncated_int,
    without_tokens,
)

__all__ = [
    "clip",
    "event_time",
    "finite_double",
    "key_eq",
    "present_count",
    "strict_date",
    "truncated_int",
    "without_tokens",
]
