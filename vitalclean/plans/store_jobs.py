"""Jobs over the stored readings collection: audits and dashboard summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.functions import present_count
from vitalclean.operators.audit import repeated_keys
from vitalclean.operators.clean import impute_labels
from vitalclean.plans.tables import readings, stored
from vitalclean.sources.sinks import ParquetCollection
from vitalclean.spec import HEALTH
from vitalclean.workspace import fresh_path, materialize

CONTENT = ["id", "temperature", "date", "hour", "calories", "distance", "bpm", "steps", "age", "gender", "bmi", "time"]
# Label values that show a gap marker leaked into the store: the text NaN
# with its quotes, the text NaN, and empty text.
MARKERS = ('"NaN"', "NaN", "")
LABELS = ("age", "gender", "bmi")


def unique_documents(docs: DataFrame) -> DataFrame:
    """Documents that agree in every column but ``doc_id`` counted once."""
    return docs.select(*CONTENT).distinct()


def stored_marker_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents whose labels hold a leaked gap marker."""
    docs = stored(spark, tables)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("marker")) for f in LABELS]))
    long = docs.select("doc_id", stacked.alias("_m")).select("doc_id", "_m.field", "_m.marker")
    return long.where(F.col("marker").isin(*MARKERS))


def repeated_stored_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Wearer-hours held by more than one document, and whether the copies agree."""
    docs = stored(spark, tables).where(F.col("time").isNotNull())
    values = [c for c in CONTENT if c not in ("id", "time")]
    out = repeated_keys(docs, ["id", "time"], values, source=None)
    return out.select("id", "time", F.col("readings").alias("docs"), "identical")


def hourly_vitals_from_store(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored hour: readings, wearers, mean heart rate and calories, total steps and distance."""
    docs = unique_documents(stored(spark, tables)).where(F.col("time").isNotNull())
    return docs.groupBy("time").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("id").alias("wearers"),
        F.avg("bpm").alias("mean_bpm"),
        F.avg("calories").alias("mean_calories"),
        F.sum("steps").alias("total_steps"),
        F.sum("distance").alias("total_distance"),
    )


def daily_wearer_activity_from_store(spark: SparkSession, tables: str) -> DataFrame:
    """Per wearer and day: hours covered, total steps, distance and calories, mean heart rate."""
    docs = unique_documents(stored(spark, tables))
    return docs.groupBy("id", "date").agg(
        F.count_distinct("time").alias("hours"),
        F.sum("steps").alias("total_steps"),
        F.sum("distance").alias("total_distance"),
        F.sum("calories").alias("total_calories"),
        F.avg("bpm").alias("mean_bpm"),
    )


FACETS = ("gender", "age", "bmi")


def daily_vitals_by_facet(spark: SparkSession, tables: str) -> DataFrame:
    """Daily vitals for every choice of gender, age and body-mass labels, subtotals included.

    ``facets`` names the labels that split a row, so a subtotal is told from
    documents without a label.  Readings are summed per wearer first; each
    choice then adds up those sums, and counting wearers is counting rows.
    """
    measures = ["bpm", "calories", "steps", "distance"]
    docs = unique_documents(stored(spark, tables)).select(
        "id",
        "date",
        *[F.when(~F.col(f).isin(*MARKERS), F.col(f)).alias(f) for f in FACETS],
        *[F.nanvl(m, F.lit(None)).alias(m) for m in measures],
    )
    sums = [F.sum(m).alias(m) for m in measures]
    per_wearer = docs.groupBy("date", *FACETS, "id").agg(
        F.count(F.lit(1)).alias("n"), *sums, *[F.count(m).alias(f"n_{m}") for m in ("bpm", "calories")]
    )
    choices = [[f for i, f in enumerate(FACETS) if bits >> i & 1] for bits in range(1 << len(FACETS))]
    split = F.explode(
        F.array(
            *[
                F.struct(F.lit(",".join(chosen)).alias("facets"), *[(F.col(f) if f in chosen else F.lit(None).cast("string")).alias(f) for f in FACETS])
                for chosen in choices
            ]
        )
    )
    counts = ["n", "n_bpm", "n_calories"]
    per_choice = per_wearer.select("date", "id", *measures, *counts, split.alias("_f")).select("_f.*", "date", "id", *measures, *counts)
    totals = [*sums, *[F.sum(n).alias(n) for n in counts]]
    wearers = per_choice.groupBy("facets", "date", *FACETS, "id").agg(*totals)
    return wearers.groupBy("facets", "date", *FACETS).agg(*totals, F.count("id").alias("wearers")).select(
        "facets",
        "date",
        *FACETS,
        F.col("n").alias("readings"),
        "wearers",
        F.when(F.col("n_bpm") > 0, F.col("bpm") / F.col("n_bpm")).alias("mean_bpm"),
        F.when(F.col("n_calories") > 0, F.col("calories") / F.col("n_calories")).alias("mean_calories"),
        F.col("steps").alias("total_steps"),
        F.col("distance").alias("total_distance"),
    )


def reconcile_topic_with_store(spark: SparkSession, tables: str) -> DataFrame:
    """Wearer-hours that the topic and the store hold in different numbers.

    Both sides are counted in one aggregation, where null keys meet, instead
    of a full outer join.
    """
    keys = ["id", "date", "hour"]
    topic = readings(spark, tables).select(*keys, F.lit(1).alias("t"), F.lit(0).alias("s"))
    docs = stored(spark, tables).select(*keys, F.lit(0).alias("t"), F.lit(1).alias("s"))
    both = topic.unionByName(docs).groupBy(*keys).agg(F.sum("t").alias("topic_readings"), F.sum("s").alias("stored_docs"))
    state = (
        F.when(F.col("stored_docs") == 0, F.lit("topic_only"))
        .when(F.col("topic_readings") == 0, F.lit("stored_only"))
        .when(F.col("stored_docs") < F.col("topic_readings"), F.lit("too_few"))
        .otherwise(F.lit("too_many"))
    )
    return both.where("topic_readings <> stored_docs").withColumn("state", state)


def repair_stored_readings(spark: SparkSession, tables: str, store=None) -> DataFrame:
    """The stored collection without copies and gap markers.

    Of documents that agree in all but ``doc_id`` the one with the smallest
    stays.  Labels that are null or hold a marker are filled from the day's
    documents as the cleaner fills them; ``gaps`` counts them.  The repaired
    documents are appended to ``store``, an object with ``append(df)``
    returning the path written, by default a new collection.
    """
    kept = stored(spark, tables).groupBy(*CONTENT).agg(F.min("doc_id").alias("doc_id"))
    labels = {f: F.when(~F.col(f).isin(*MARKERS), F.col(f)) for f in LABELS}
    docs = kept.withColumns(labels).withColumn("gaps", len(LABELS) - present_count(LABELS))
    docs = materialize(docs.select("doc_id", *CONTENT, "gaps"), "documents")
    filled = impute_labels(docs, HEALTH, ["date"])
    store = store or ParquetCollection(fresh_path(spark, "repaired"))
    written = store.append(filled)
    return spark.read.schema(filled.schema).parquet(written) if written else filled


# DuckDB statements over the ``stored_readings`` table that state what the
# jobs above return; the tests run both and compare.
_UNIQUE_DOCS_SQL = (
    "SELECT DISTINCT id, temperature, date, hour, calories, distance, bpm, steps, age, gender, bmi, time "
    "FROM stored_readings"
)

MARKER_DOCUMENTS_SQL = """
SELECT doc_id, field, marker FROM (
  SELECT doc_id, 'age' AS field, age AS marker FROM stored_readings
  UNION ALL SELECT doc_id, 'gender', gender FROM stored_readings
  UNION ALL SELECT doc_id, 'bmi', bmi FROM stored_readings
) WHERE marker IN ('"NaN"', 'NaN', '')
"""

REPEATED_STORED_KEYS_SQL = """
SELECT id, time, count(*) AS docs,
       count(DISTINCT row(temperature, date, hour, calories, distance, bpm, steps, age, gender, bmi)) = 1 AS identical
FROM stored_readings WHERE time IS NOT NULL
GROUP BY id, time HAVING count(*) > 1
"""

HOURLY_VITALS_SQL = f"""
SELECT time, count(*) AS readings, count(DISTINCT id) AS wearers, avg(bpm) AS mean_bpm,
       avg(calories) AS mean_calories, sum(steps) AS total_steps, sum(distance) AS total_distance
FROM ({_UNIQUE_DOCS_SQL}) WHERE time IS NOT NULL GROUP BY time
"""

DAILY_WEARER_ACTIVITY_SQL = f"""
SELECT id, date, count(DISTINCT time) AS hours, sum(steps) AS total_steps, sum(distance) AS total_distance,
       sum(calories) AS total_calories, avg(bpm) AS mean_bpm
FROM ({_UNIQUE_DOCS_SQL}) GROUP BY id, date
"""

DAILY_VITALS_BY_FACET_SQL = f"""
WITH docs AS (
  SELECT id, date, bpm, calories, steps, distance,
         CASE WHEN gender NOT IN ('"NaN"', 'NaN', '') THEN gender END AS gender,
         CASE WHEN age NOT IN ('"NaN"', 'NaN', '') THEN age END AS age,
         CASE WHEN bmi NOT IN ('"NaN"', 'NaN', '') THEN bmi END AS bmi
  FROM ({_UNIQUE_DOCS_SQL})
)
SELECT concat_ws(',', CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(age) = 0 THEN 'age' END,
                 CASE WHEN grouping(bmi) = 0 THEN 'bmi' END) AS facets,
       date, gender, age, bmi, count(*) AS readings, count(DISTINCT id) AS wearers,
       avg(CASE WHEN NOT isnan(bpm) THEN bpm END) AS mean_bpm,
       avg(CASE WHEN NOT isnan(calories) THEN calories END) AS mean_calories,
       sum(CASE WHEN NOT isnan(steps) THEN steps END) AS total_steps,
       sum(CASE WHEN NOT isnan(distance) THEN distance END) AS total_distance
FROM docs
GROUP BY GROUPING SETS ((date), (date, gender), (date, age), (date, bmi), (date, gender, age), (date, gender, bmi),
                        (date, age, bmi), (date, gender, age, bmi))
"""
