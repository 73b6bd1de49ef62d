"""Jobs over the readings topic: ingestion, audits, statistics reports and cleaning.

Every function takes a Spark session and the folder holding the tables and
returns a DataFrame.  Single-pass jobs stay one lazy plan; jobs that read the
readings several times (the cleaners) parse the topic once into a staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.functions import present_count
from vitalclean.operators import audit
from vitalclean.operators.clean import (
    clean_readings,
    clip_iqr,
    clip_sigma,
    clipped_readings,
    impute_draw,
    impute_mean,
    impute_mode,
)
from vitalclean.operators.ingest import parse_readings, typed_field
from vitalclean.operators.profile import field_kinds
from vitalclean.operators.stats import (
    column_means,
    column_modes,
    iqr_fences,
    moments,
    quartiles,
    value_domain,
)
from vitalclean.plans.tables import messages, readings, staged_readings
from vitalclean.sources.sinks import ParquetCollection, replace_by_key, write_console
from vitalclean.sources.topic import topic_payloads
from vitalclean.spec import HEALTH
from vitalclean.workspace import fresh_path, materialize, work_path

READING_COLUMNS = ["msg_offset", "pos", *HEALTH.fields, HEALTH.time_col]
DAY = ["date"]
HOUR = ["time"]


def _cleaned_columns(df: DataFrame) -> DataFrame:
    return df.select(*READING_COLUMNS)


# --- reading and validation -------------------------------------------------


def read_topic_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every message with its offset, partition, publish time and body as text."""
    return topic_payloads(messages(spark, tables))


def parse_message_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One text row per reading, gap spellings as null, nothing cast or dropped."""
    return parse_readings(messages(spark, tables))


def ingest_topic_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, validated hourly readings with their event time."""
    return readings(spark, tables)


def quarantine_bad_messages(spark: SparkSession, tables: str, side_table: str | None = None) -> DataFrame:
    """Messages that yield no readings, with the reason.

    The quarantined messages, raw bytes included, are written to
    ``side_table`` (a new folder in the work area by default); the returned
    rows are read back from it.
    """
    side_table = side_table or fresh_path(spark, "quarantine")
    bad = audit.quarantined_messages(messages(spark, tables))
    bad.select("msg_offset", "msg_partition", "published_at", "reason", "value").write.mode("errorifexists").parquet(
        side_table
    )
    return spark.read.parquet(side_table).select("msg_offset", "published_at", "reason")


def rejected_readings(spark: SparkSession, tables: str, side_table: str | None = None) -> DataFrame:
    """Parsed readings that validation drops, with the reason.

    ``present`` counts fields that hold a valid value after casting.  The
    rejected rows, with all their text fields, are written to ``side_table``.
    """
    parsed = parse_readings(messages(spark, tables))
    typed = {f: typed_field(f, HEALTH) for f in HEALTH.fields}
    key_missing = F.lit(False)
    for k in HEALTH.keys:
        key_missing = key_missing | typed[k].isNull()
    present = present_count(typed.values())
    flagged = parsed.withColumn("present", present.cast("int")).withColumn(
        "reason",
        F.when(F.col("present") < HEALTH.min_present, F.lit("sparse")).when(key_missing, F.lit("missing_key")),
    )
    side_table = side_table or fresh_path(spark, "rejected")
    flagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(side_table)
    return spark.read.parquet(side_table).select("msg_offset", "pos", "id", "present", "reason")


# --- audits -------------------------------------------------------------------


def missing_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps per day and field after validation."""
    fields = ["temperature", "calories", "distance", "bpm", "steps", "age", "gender", "bmi", "time"]
    return audit.missing_counts(readings(spark, tables), fields, DAY)


def repeated_reading_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Wearer-hours (id, date, hour) that arrive more than once."""
    values = [f for f in HEALTH.fields if f != "id"]
    return audit.repeated_keys(readings(spark, tables), ["id", "date", "hour"], values)


def repeated_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Message bodies delivered at more than one offset."""
    return audit.repeated_bodies(messages(spark, tables))


def reading_counts_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, messages and wearers per event hour; null hours form one row."""
    return readings(spark, tables).groupBy("time").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("msg_offset").alias("messages"),
        F.count_distinct("id").alias("wearers"),
    )


def reading_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, messages, wearers and covered hours per day."""
    return readings(spark, tables).groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("msg_offset").alias("messages"),
        F.count_distinct("id").alias("wearers"),
        F.count_distinct("time").alias("hours"),
    )


def topic_schema_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Every field name and JSON kind that readings really have, known to the schema or not."""
    return field_kinds(messages(spark, tables))


def late_arriving_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that arrive after a message carrying a later event hour."""
    rows = readings(spark, tables, keep=("msg_offset", "msg_partition"))
    hours = rows.where(F.col("time").isNotNull()).groupBy("msg_partition", "msg_offset").agg(
        F.max("time").alias("message_hour")
    )
    return audit.late_messages(materialize(hours, "message-hours"))


# --- statistics reports ------------------------------------------------------------


def _iqr_report(spark: SparkSession, tables: str, by, rel_error: float = 0.0) -> DataFrame:
    q = quartiles(readings(spark, tables), HEALTH.iqr_cols, by, rel_error)
    return iqr_fences(q, HEALTH.iqr_k).select(*by, "measure", "n", "q1", "q3", "lower", "upper")


def iqr_bounds_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day exact quartiles and fences of calories, distance and steps."""
    return _iqr_report(spark, tables, DAY)


def iqr_bounds_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per-hour exact quartiles and fences of calories, distance and steps."""
    return _iqr_report(spark, tables, HOUR)


def approx_iqr_bounds_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day quartiles and fences from a quantile sketch of rank error 0.01."""
    return _iqr_report(spark, tables, DAY, rel_error=0.01)


def bpm_sigma_bounds_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day heart-rate mean, sample deviation and three-sigma bounds."""
    return moments(readings(spark, tables), "bpm", DAY, HEALTH.sigma_k)


def bpm_sigma_bounds_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per-hour heart-rate mean, sample deviation and three-sigma bounds."""
    return moments(readings(spark, tables), "bpm", HOUR, HEALTH.sigma_k)


def _fill_means(spark: SparkSession, tables: str, by) -> DataFrame:
    clipped = clipped_readings(staged_readings(spark, tables), HEALTH, by)
    return column_means(clipped, HEALTH.mean_cols, by, HEALTH.mean_default)


def fill_means_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day means of the clipped measures, the values that fill gaps."""
    return _fill_means(spark, tables, DAY)


def fill_means_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per-hour means of the clipped measures, the values that fill gaps."""
    return _fill_means(spark, tables, HOUR)


def _category_modes(spark: SparkSession, tables: str, by) -> DataFrame:
    modes = column_modes(readings(spark, tables), ["gender", "age"], by, count_missing=True)
    defaults = HEALTH.modes
    out = modes.groupBy(*by).agg(
        *[F.max(F.when(F.col("field") == f, F.col("mode"))).alias(f"_{f}") for f in ("gender", "age")],
        *[F.max(F.when(F.col("field") == f, F.col("missing"))).alias(f"missing_{f}") for f in ("gender", "age")],
    )
    return out.select(
        *by,
        F.coalesce(F.col("_gender"), F.lit(defaults["gender"])).alias("gender_mode"),
        F.coalesce(F.col("_age"), F.lit(defaults["age"])).alias("age_mode"),
        "missing_gender",
        "missing_age",
    )


def category_modes_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day gender and age fill values, missing counted as a competitor."""
    return _category_modes(spark, tables, DAY)


def category_modes_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per-hour gender and age fill values, missing counted as a competitor."""
    return _category_modes(spark, tables, HOUR)


# Fallback label of the body-mass mode when missing values win.
BMI_MODE_DEFAULT = "<30"


def bmi_mode_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent body-mass label per day (a report; nothing is filled with it)."""
    modes = column_modes(readings(spark, tables), ["bmi"], DAY, count_missing=True)
    return modes.select(
        "date",
        F.coalesce(F.col("mode"), F.lit(BMI_MODE_DEFAULT)).alias("bmi_mode"),
        F.col("missing").alias("missing_bmi"),
    )


def bmi_domain_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct body-mass labels present each day, the pool gaps are drawn from."""
    return value_domain(readings(spark, tables), "bmi", DAY)


# --- single cleaning steps ----------------------------------------------------------


def clip_iqr_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Calories, distance and steps clipped to per-day interquartile fences."""
    return clip_iqr(readings(spark, tables), HEALTH.iqr_cols, DAY, HEALTH.iqr_k)


def clip_iqr_approx_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """As ``clip_iqr_by_day`` with quartiles of rank error 0.01."""
    return clip_iqr(readings(spark, tables), HEALTH.iqr_cols, DAY, HEALTH.iqr_k, rel_error=0.01)


def clip_sigma_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Heart rate clipped to three sample deviations around the per-day mean."""
    return clip_sigma(readings(spark, tables), HEALTH.sigma_cols, DAY, HEALTH.sigma_k)


def impute_mean_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps in the five measures filled with per-day means, without clipping."""
    return impute_mean(readings(spark, tables), HEALTH.mean_cols, DAY, HEALTH.mean_default)


def impute_mode_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Gender and age gaps filled with the per-day mode, missing competing."""
    return impute_mode(readings(spark, tables), HEALTH.modes, DAY, count_missing=True)


def impute_mode_ignore_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Gender and age gaps filled with the most frequent present value per day."""
    return impute_mode(readings(spark, tables), HEALTH.modes, DAY, count_missing=False)


def impute_bmi_draw_by_day(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Body-mass gaps filled with one seeded draw per day from the day's labels."""
    return impute_draw(readings(spark, tables), HEALTH.draw_cols, DAY, seed)


def clip_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and measure: present values and how many fall below or above the fences."""
    from vitalclean.operators.clean import clip_bounds

    rows = staged_readings(spark, tables)
    measures = list(HEALTH.iqr_cols) + list(HEALTH.sigma_cols)
    joined = clip_bounds(rows, HEALTH, DAY)
    per_day = joined.groupBy("date").agg(
        *[
            agg
            for m in measures
            for agg in (
                F.count(m).alias(f"{m}__present"),
                F.sum((F.col(m) < F.col(f"{m}_lo")).cast("bigint")).alias(f"{m}__low"),
                F.sum((F.col(m) > F.col(f"{m}_hi")).cast("bigint")).alias(f"{m}__high"),
            )
        ]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"{m}__present").cast("bigint").alias("present"),
                    F.coalesce(F.col(f"{m}__low"), F.lit(0)).cast("bigint").alias("clipped_low"),
                    F.coalesce(F.col(f"{m}__high"), F.lit(0)).cast("bigint").alias("clipped_high"),
                )
                for m in measures
            ]
        )
    )
    return per_day.select("date", stacked.alias("_m")).select("date", "_m.*")


# --- whole cleaner -------------------------------------------------------------------


def clean_topic_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """All topic readings cleaned with statistics per calendar day."""
    return clean_readings(staged_readings(spark, tables), HEALTH, DAY)


def clean_topic_whole_input(spark: SparkSession, tables: str) -> DataFrame:
    """All topic readings cleaned with one set of statistics over the whole input."""
    return clean_readings(staged_readings(spark, tables), HEALTH, ())


def clean_topic_by_day_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day cleaning with quartiles of rank error 0.01."""
    return clean_readings(staged_readings(spark, tables), HEALTH, DAY, rel_error=0.01)


def clean_topic_by_wearer(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaning with statistics per wearer, across all of a wearer's hours."""
    return clean_readings(staged_readings(spark, tables), HEALTH, ["id"])


def clean_topic_by_hour(spark: SparkSession, tables: str, keep=("msg_offset",)) -> DataFrame:
    """Cleaning with statistics per event hour; null hours form one group."""
    rows = materialize(readings(spark, tables, keep=keep), "readings")
    return clean_readings(rows, HEALTH, HOUR)


# --- cleaned readings to sinks -------------------------------------------------------------


def default_collection(spark: SparkSession, database: str = "healthcare", collection: str = "streaming") -> ParquetCollection:
    """The file stand-in for a document collection, under the work folder."""
    return ParquetCollection(work_path(spark, "collections", database, collection))


def append_clean_to_store(spark: SparkSession, tables: str, store=None) -> DataFrame:
    """Clean by day and append the rows, one document each, to the collection.

    ``store`` is any object with ``append(df)`` returning the path written,
    such as ``ParquetCollection``; by default the ``healthcare.streaming``
    stand-in collection.  For MongoDB pass a ``MongoCollection``.  Running
    twice appends twice.
    """
    store = store or default_collection(spark)
    cleaned = clean_topic_by_day(spark, tables)
    written = store.append(cleaned)
    return spark.read.parquet(written).select(*READING_COLUMNS) if written else cleaned


def append_clean_to_wide_table(spark: SparkSession, tables: str, table) -> DataFrame:
    """Clean by event hour, append to an existing wide-column table and return the rows appended.

    ``table`` is a ``CassandraTable`` (keyspace, table, login and bundle come
    from the caller) or, on shared storage, a ``ParquetTable``.
    """
    cleaned = materialize(_cleaned_columns(clean_topic_by_hour(spark, tables)), "appended")
    table.append(cleaned)
    return cleaned


def _new_doc_id() -> F.Column:
    key = F.concat_ws(":", F.lit("topic"), F.col("msg_offset").cast("string"), F.col("pos").cast("string"))
    return F.substring(F.sha2(key, 256), 1, 24)


STORED_COLUMNS = ["doc_id", *HEALTH.fields, "time"]


def upsert_clean_readings(spark: SparkSession, tables: str, store=None) -> DataFrame:
    """Merge hour-cleaned topic readings into the stored collection by (id, time).

    For each key the reading from the latest-published message wins (then
    the highest offset, then position); it replaces every stored document
    with that key.  Other stored documents are kept as they are.
    ``store`` is an object with ``replace(df, keys)``, such as
    ``MongoCollection``, and receives the replacing and new documents alone;
    by default the merged collection is written to a new folder.  The merged
    collection is returned.
    """
    from vitalclean.plans.tables import stored

    cleaned = clean_topic_by_hour(spark, tables, keep=("msg_offset", "published_at"))
    source = cleaned.where(F.col("time").isNotNull())
    order = F.struct("published_at", "msg_offset", "pos")
    payload = F.struct(*[c for c in source.columns if c not in ("id", "time")])
    latest = source.groupBy("id", "time").agg(F.max_by(payload, order).alias("_r")).select("id", "time", "_r.*")
    latest = latest.select(
        _new_doc_id().alias("doc_id"),
        *[F.col(f) for f in HEALTH.fields],
        "time",
        F.lit("topic").alias("origin"),
    )
    updates = materialize(latest, "updates")
    current = stored(spark, tables).select(*STORED_COLUMNS).withColumn("origin", F.lit("stored"))
    merged = replace_by_key(current, updates, ["id", "time"]).select(*STORED_COLUMNS, "origin")
    if store is not None:
        store.replace(updates.select(*STORED_COLUMNS), ["id", "time"])
        return merged
    return spark.read.parquet(ParquetCollection(fresh_path(spark, "upserted")).append(merged))


def print_readings_console(spark: SparkSession, tables: str, rows: int = 20) -> DataFrame:
    """Print cleaned readings to the console and return them."""
    cleaned = materialize(clean_topic_by_day(spark, tables), "console")
    write_console(cleaned, rows=rows)
    return cleaned
