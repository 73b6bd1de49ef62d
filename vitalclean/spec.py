"""The reading schema and cleaning rules, kept in one frozen value.

Operators take a ``ReadingSpec`` instead of hard-coding column names, so the
same code cleans any flat sensor record. ``HEALTH`` is the preset for hourly
wearable readings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReadingSpec:
    """Field names, types and cleaning parameters of one kind of reading."""

    # Fields of a reading in wire order.
    fields: tuple[str, ...]
    # Fields a row must have to be kept.
    keys: tuple[str, ...]
    double_fields: tuple[str, ...]
    int_fields: tuple[str, ...]
    date_fields: tuple[str, ...]
    label_fields: tuple[str, ...]
    # Text values that mean "no value" in a parsed message.
    missing_tokens: tuple[str, ...]
    # A row needs at least this many of ``fields`` present.
    min_present: int
    # Columns clipped to interquartile fences and the fence factor.
    iqr_cols: tuple[str, ...]
    iqr_k: float
    # Columns clipped to mean +- k sample deviations.
    sigma_cols: tuple[str, ...]
    sigma_k: float
    # Columns whose gaps take the group mean, and the mean of an empty group.
    mean_cols: tuple[str, ...]
    mean_default: float
    # Label columns whose gaps take the group mode, with the fallback label.
    mode_defaults: tuple[tuple[str, str], ...]
    # Label columns whose gaps take one seeded draw from the group's labels.
    draw_cols: tuple[str, ...]
    date_col: str = "date"
    hour_col: str = "hour"
    time_col: str = "time"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def modes(self) -> dict[str, str]:
        return dict(self.mode_defaults)

    def ddl_type(self, name: str) -> str:
        if name in self.double_fields:
            return "double"
        if name in self.int_fields:
            return "int"
        if name in self.date_fields:
            return "date"
        return "string"

    def wire_schema(self) -> str:
        """DDL of a message body: an array of records, every field as text."""
        inner = ",".join(f"`{f}`:string" for f in self.fields)
        return f"array<struct<{inner}>>"


# Hourly readings of wearable health devices: field order of a message, the
# three missing-value spellings (empty text, NaN, and NaN with its quotes, as
# the JSON reader renders a bare NaN token in a text field), the 5-of-11
# presence rule, clip factors of 3 and the fallback labels MALE and <30.
HEALTH = ReadingSpec(
    fields=("id", "temperature", "date", "hour", "calories", "distance", "bpm", "steps", "age", "gender", "bmi"),
    keys=("id", "date", "hour"),
    double_fields=("temperature", "hour", "calories", "distance", "bpm"),
    int_fields=("steps",),
    date_fields=("date",),
    label_fields=("id", "age", "gender", "bmi"),
    missing_tokens=("", "NaN", '"NaN"'),
    min_present=5,
    iqr_cols=("calories", "distance", "steps"),
    iqr_k=3.0,
    sigma_cols=("bpm",),
    sigma_k=3.0,
    mean_cols=("temperature", "calories", "distance", "bpm", "steps"),
    mean_default=0.0,
    mode_defaults=(("gender", "MALE"), ("age", "<30")),
    draw_cols=("bmi",),
)
