"""From topic messages to typed, validated readings.

The steps run in order and each is a plain projection, filter or generator,
so they are valid on both batch and streaming DataFrames:

1. ``decode_payload``: message bytes to UTF-8 text.
2. ``parse_messages``: the text as a JSON array of records, every field as
   text; a lone object counts as a one-element array, and a message with a
   non-object element yields nothing.
3. ``explode_readings``: one row per element with its 0-based position.
4. ``normalize_missing``: gap spellings (empty text, the text ``NaN`` and a
   bare NaN) become null; a text that holds NaN in quotes of its own stays.
5. ``cast_readings``: numbers to finite doubles, ``steps`` to an integer
   truncated toward zero, ``date`` from ``yyyy-MM-dd`` only.
6. ``drop_sparse_rows`` and ``require_keys``: validation.
7. ``add_event_time``: the hour timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalclean.functions import (
    event_time,
    finite_double,
    present_count,
    strict_date,
    truncated_int,
    without_tokens,
)
from vitalclean.spec import HEALTH, ReadingSpec

READINGS = "_readings"
PARSED = "_parsed"
# The JSON reader renders a bare NaN in a text field as NaN in quotes. A text
# that really ends so carries this noncharacter, which no text exchanges,
# while it is parsed.
QUOTE_MARK = "\ufdd0"
STRICT = {"allowSingleQuotes": "false"}


def decode_payload(df: DataFrame, value: str = "value", out: str = "payload") -> DataFrame:
    """Add ``out``: ``value`` bytes as UTF-8 text, bad sequences as U+FFFD."""
    return df.withColumn(out, F.make_valid_utf8(F.col(value).cast("string")))


def is_json(text: Column) -> Column:
    """Whether a text is one whole JSON value; a bare ``NaN`` counts as a number.

    ``from_json`` stops after the first value and takes single quotes, so the
    text is set into an array before its own hash: text that goes on after
    its value, or that closes the array itself, doesn't leave those two elements.
    """
    mark = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 2) & (parts[1] == mark), F.lit(False))


def mark_quoted_nan(text: Column) -> Column:
    """JSON text whose strings that end in a quoted NaN end in ``QUOTE_MARK``."""
    marked = F.regexp_replace(text, r'NaN(\\(?:"|u0022))"', f'NaN$1{QUOTE_MARK}"')
    return F.when(text.contains("NaN\\"), marked).otherwise(text)


def unmark_quoted_nan(value: Column) -> Column:
    """A parsed text as it was before ``mark_quoted_nan``."""
    return F.replace(value, F.lit(f'NaN"{QUOTE_MARK}'), F.lit('NaN"'))


def parse_messages(df: DataFrame, spec: ReadingSpec = HEALTH, text: str = "payload") -> DataFrame:
    """Add the parsed readings array of each message body; none for text that isn't JSON.

    The body is parsed once, within an array whose second element holds the
    body's hash (see ``is_json``), and a lone object within brackets of its
    own.  The checks refer to the parsed column, so the optimizer keeps a
    single JSON parse per message instead of inlining it into every use.
    Texts in it still carry the marks of ``mark_quoted_nan``.
    """
    lone = ~F.col(text).rlike(r"^\s*\[")
    mark = F.xxhash64(text).cast("string")
    body = mark_quoted_nan(F.col(text))
    inner = F.when(lone, F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    framed = F.concat(F.lit("["), inner, F.lit(f',[{{"{spec.fields[0]}":"'), mark, F.lit('"}]]'))
    parsed = df.withColumn(PARSED, F.from_json(framed, f"array<{spec.wire_schema()}>", STRICT))
    arr = F.col(PARSED)[0]
    whole = (F.size(PARSED) == 2) & (F.col(PARSED)[1][0][spec.fields[0]] == mark) & (~lone | (F.size(arr) == 1))
    usable = whole & ~F.exists(arr, lambda r: r.isNull())
    return parsed.withColumn(READINGS, F.when(usable, arr)).drop(PARSED)


def explode_readings(df: DataFrame, spec: ReadingSpec = HEALTH, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """One row per array element: ``keep`` columns, ``pos`` and the fields.

    The outer form plus a filter on the position gives the same rows as a
    plain explode, but keeps Spark from inferring a size filter on the array
    and pushing it (with the JSON parse inlined) below the parse.
    """
    exploded = df.select(*keep, F.posexplode_outer(READINGS).alias("pos", "_r")).where(F.col("pos").isNotNull())
    return exploded.select(*keep, "pos", *[F.col("_r")[f].alias(f) for f in spec.fields])


def normalize_missing(df: DataFrame, cols: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """Turn the missing-value spellings of ``cols`` into null."""
    return df.withColumns({c: without_tokens(c, tokens) for c in cols})


def typed_field(name: str, spec: ReadingSpec = HEALTH) -> Column:
    t = spec.ddl_type(name)
    if t == "double":
        return finite_double(name)
    if t == "int":
        return truncated_int(name)
    if t == "date":
        return strict_date(name)
    return F.col(name).cast("string")


def cast_readings(df: DataFrame, spec: ReadingSpec = HEALTH) -> DataFrame:
    """Give each field its type; text that is not a valid value becomes null."""
    return df.withColumns({f: typed_field(f, spec) for f in spec.fields})


def drop_sparse_rows(df: DataFrame, cols: Sequence[str], min_present: int) -> DataFrame:
    """Keep rows with at least ``min_present`` of ``cols`` non-null."""
    return df.where(present_count(cols) >= min_present)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def add_event_time(df: DataFrame, spec: ReadingSpec = HEALTH) -> DataFrame:
    """Add the zone-free hour timestamp; hours outside [0, 24) give null."""
    return df.withColumn(spec.time_col, event_time(spec.date_col, spec.hour_col))


def parse_readings(messages: DataFrame, spec: ReadingSpec = HEALTH, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Text rows of every reading, with gap spellings as null; nothing dropped."""
    df = parse_messages(decode_payload(messages), spec)
    df = explode_readings(df, spec, keep)
    df = normalize_missing(df, spec.fields, spec.missing_tokens)
    return df.withColumns({f: unmark_quoted_nan(F.col(f)) for f in spec.fields})


def typed_readings(parsed: DataFrame, spec: ReadingSpec = HEALTH) -> DataFrame:
    """Typed rows plus ``present``, the number of fields that hold a value."""
    typed = cast_readings(parsed, spec)
    return typed.withColumn("present", present_count(spec.fields))


def is_valid(spec: ReadingSpec = HEALTH) -> Column:
    """Validation rule on typed rows: enough fields present and every key."""
    cond = F.col("present") >= spec.min_present
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _typed_element(r: Column, i: Column, spec: ReadingSpec) -> Column:
    """One parsed record typed: its position in the array and every field."""
    vals = []
    for f in spec.fields:
        raw = without_tokens(r[f], spec.missing_tokens)
        t = spec.ddl_type(f)
        if t == "double":
            v = finite_double(raw)
        elif t == "int":
            v = truncated_int(raw)
        elif t == "date":
            v = strict_date(raw)
        else:
            v = unmark_quoted_nan(raw)
        vals.append(v.alias(f))
    return F.struct(i.alias("pos"), *vals)


def _element_valid(r: Column, spec: ReadingSpec) -> Column:
    cond = present_count([r[f] for f in spec.fields]) >= spec.min_present
    for k in spec.keys:
        cond = cond & r[k].isNotNull()
    return cond


def ingest_readings(messages: DataFrame, spec: ReadingSpec = HEALTH, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Typed, validated readings with their event time, one row per reading.

    Typing and validation run on the parsed array before it is exploded
    (``transform`` then ``filter``), so each field is converted once and
    the validation filter cannot be pushed below the conversions; the result
    equals exploding first and then applying ``cast_readings``,
    ``drop_sparse_rows`` and ``require_keys``.
    """
    df = parse_messages(decode_payload(messages), spec)
    typed = F.transform(F.col(READINGS), lambda r, i: _typed_element(r, i, spec))
    kept = F.filter(typed, lambda r: _element_valid(r, spec))
    rows = df.select(*keep, F.inline_outer(kept)).where(F.col("pos").isNotNull())
    return add_event_time(rows, spec)


def reject_reason(spec: ReadingSpec = HEALTH) -> Column:
    """Why validation drops a typed row, or null when it is kept."""
    missing_key = F.lit(False)
    for k in spec.keys:
        missing_key = missing_key | F.col(k).isNull()
    return (
        F.when(F.col("present") < spec.min_present, F.lit("sparse"))
        .when(missing_key, F.lit("missing_key"))
    )


def problem_of_messages(df: DataFrame, spec: ReadingSpec = HEALTH, text: str = "payload") -> DataFrame:
    """Add ``reason``: why a message body yields no readings, or null when it yields some.

    ``null_value``: no body; ``malformed``: not JSON; ``not_array``: a JSON
    scalar; ``empty_array``: ``[]``; ``bad_element``: an array holding a
    non-object element, null included.  A bare ``NaN`` is valid JSON.  Each
    body is parsed once; the further parses that tell these apart sit in
    branches reached only by unusable bodies.
    """
    body = F.col(text)
    as_texts = F.from_json(body, "array<string>")
    reason = (
        F.when(body.isNull(), F.lit("null_value"))
        .when(F.size(READINGS) > 0, F.lit(None).cast("string"))
        .when(~is_json(body), F.lit("malformed"))
        .when(F.size(as_texts) == 0, F.lit("empty_array"))
        .when(as_texts.isNotNull(), F.lit("bad_element"))
        .otherwise(F.lit("not_array"))
    )
    return parse_messages(df, spec, text).withColumn("reason", reason).drop(READINGS)
