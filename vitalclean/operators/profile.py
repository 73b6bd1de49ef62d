"""The schema that messages really have, whatever schema they are read with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalclean.operators.ingest import READINGS, decode_payload, parse_messages

# The JSON reader gives every value as text.  Strings get this noncharacter in
# front before they are read, so that "1" and 1 stay different.
STRING_MARK = "\ufdd1"
JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def value_kind(value: Column) -> Column:
    """The kind of a marked JSON value: string, number, nan, null, boolean, array or object."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value.startswith(STRING_MARK), F.lit("string"))
        .when(value.isin("true", "false"), F.lit("boolean"))
        .when(value.isin('"NaN"', "NaN"), F.lit("nan"))
        .when(value.startswith("{"), F.lit("object"))
        .when(value.startswith("["), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def field_kinds(messages: DataFrame) -> DataFrame:
    """Every field name and kind of value found in the readings of ``messages``.

    A reading is an object that ``explode_readings`` gives a row for.  Returns
    ``field``, ``kind``, ``readings`` that hold the field in that kind,
    ``messages`` with such a reading, and when the first and last of these was
    published.  Names are exact text.  Of a name that a reading repeats one
    value counts.
    """
    usable = parse_messages(decode_payload(messages)).where(F.size(READINGS) > 0)
    marked = F.regexp_replace("payload", JSON_STRING, f'"{STRING_MARK}$1"')
    # A map type doesn't take a lone object for an array of one.
    listed = F.when(marked.rlike(r"^\s*\["), marked).otherwise(F.concat(F.lit("["), marked, F.lit("]")))
    objects = F.from_json(listed, "array<map<string,string>>")
    readings = usable.select("msg_offset", "published_at", F.explode(objects).alias("_r"))
    fields = F.transform(
        F.array_distinct(F.map_keys("_r")),
        lambda k: F.struct(F.substring(k, 2, 2**31 - 1).alias("field"), value_kind(F.col("_r")[k]).alias("kind")),
    )
    held = readings.select("msg_offset", "published_at", F.inline(fields))
    per_message = held.groupBy("msg_offset", "published_at", "field", "kind").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("field", "kind").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("messages"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
