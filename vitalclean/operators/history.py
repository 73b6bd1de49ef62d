"""Preparing a historical export for replay as hourly topic messages.

The export holds every field as text.  The steps are: type it with a fixed
schema, measure how full each column is, prune sparse columns, derive the
hour timestamp, cut the opening hours before ``calories`` data starts, and
pack each hour's readings into one JSON array message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalclean.functions import event_time, finite_double, strict_date, without_tokens
from vitalclean.operators.numbering import numbered_rows
from vitalclean.spec import HEALTH, ReadingSpec
from vitalclean.workspace import attach, materialize

# Text values that mean "missing" in the export, the spellings a pandas CSV
# reader treats as missing by default.
HISTORY_MISSING = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Export columns read as numbers; every other text column keeps its text.
HISTORY_NUMERIC = ("hour", "temperature", "calories", "distance", "bpm", "steps", "spo2")
HISTORY_DATES = ("date",)
HISTORY_COLUMNS = (
    "row_index", "id", "date", "hour", "temperature", "calories", "distance", "bpm", "steps",
    "age", "gender", "bmi", "activity", "spo2", "sleep_stage", "device_note",
)
HISTORY_ORDER = ("date", "hour")
# Share of rows a column must fill to be kept.
MIN_FILL = 0.3


def read_history_csv(spark, path: str) -> DataFrame:
    """Read a CSV export, every field as text, from one file or many.

    Each file starts with a header line; fields are found by its names, so
    files may order them differently, and a field that a file lacks is null.
    A field without a name is the saved row index.  Texts stay exact: quotes
    are doubled inside quoted text, which may hold line breaks, and white
    space and backslashes mean nothing.  A file with line breaks inside
    quotes can't be split, so each file is read by one task; the records are
    written out once, because the header lines are found among them.
    """
    plain = {"header": "false", "multiLine": "true", "escape": '"'}
    width = len(spark.read.options(**plain).csv(path).columns)
    cells = [f"_c{i}" for i in range(width)]
    records = spark.read.schema(", ".join(f"{c} string" for c in cells)).options(**plain).csv(path)
    staged = materialize(
        records.select(*cells, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_record")),
        "export",
    )
    unnamed = lambda name: F.when(F.coalesce(name, F.lit("")).isin("", "\ufeff"), F.lit("row_index")).otherwise(F.ltrim(name, F.lit("\ufeff")))
    heads = staged.groupBy("_file").agg(
        F.min("_record").alias("_head"), F.min_by(F.array(*cells), "_record").alias("_names")
    )
    heads = heads.withColumn("_names", F.transform("_names", unnamed))
    names = heads.select(F.posexplode("_names").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at"))
    fields = [r["name"] for r in names.orderBy("at", "name").collect()]
    rows = attach(staged, heads, ["_file"]).where(F.col("_record") > F.col("_head"))
    return rows.select(*[F.get(F.array(*cells), F.array_position("_names", f).cast("int") - 1).alias(f) for f in fields])


def read_history(spark, path: str, schema: str | None = None, fmt: str = "csv") -> DataFrame:
    """Read a history export: headed CSV files (every field as text) or a table of another format."""
    if fmt == "csv":
        return read_history_csv(spark, path)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.format(fmt).load(path)


def import_history(spark, path: str, table: str, fmt: str = "csv") -> DataFrame:
    """Write the export at ``path`` as a typed table to the new folder ``table`` and read that.

    The table is in order of time, so jobs that want some days skip the files of others.
    """
    typed = typed_history(read_history(spark, path, fmt=fmt))
    sort_history(typed, HISTORY_ORDER).write.mode("errorifexists").parquet(table)
    return spark.read.schema(typed.schema).parquet(table)


def typed_history_column(c: str, missing: Sequence[str] = HISTORY_MISSING) -> Column:
    """One export column typed: numbers, dates, or text with missing spellings as null."""
    if c == "row_index":
        return F.col(c).try_cast("bigint")
    text = without_tokens(c, missing)
    if c in HISTORY_NUMERIC:
        return finite_double(text)
    if c in HISTORY_DATES:
        return strict_date(text)
    return text


def typed_history(raw: DataFrame, missing: Sequence[str] = HISTORY_MISSING) -> DataFrame:
    """Missing spellings to null, numeric text to doubles, ``yyyy-MM-dd`` to dates."""
    cols = [c for c in HISTORY_COLUMNS if c in raw.columns] + [c for c in raw.columns if c not in HISTORY_COLUMNS]
    return raw.select(*[typed_history_column(c, missing).alias(c) for c in cols])


def column_fill(raw: DataFrame, missing: Sequence[str] = HISTORY_MISSING, min_fill: float = MIN_FILL) -> DataFrame:
    """Per column: values present, total rows, and whether it passes the fill rule.

    Any text that is not a missing spelling counts as present, even if it
    is not a valid number.  ``row_index`` is always kept.
    """
    cols = raw.columns
    counts = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(without_tokens(c, missing)).alias(c) for c in cols],
    )
    long = counts.unpivot(["_total"], cols, "column_name", "present")
    return long.select(
        "column_name",
        F.col("present").cast("bigint").alias("present"),
        F.col("_total").cast("bigint").alias("total"),
        ((F.col("column_name") == "row_index") | (F.col("present") >= F.lit(min_fill) * F.col("_total"))).alias("kept"),
    )


def drop_sparse_columns(typed: DataFrame, fill: DataFrame, required: Sequence[str] = HEALTH.fields) -> DataFrame:
    """Remove columns that fail the fill rule; fail if a required one would go.

    The decision needs one small row per column on the driver, because the
    output schema depends on the data.
    """
    dropped = [r["column_name"] for r in fill.where(~F.col("kept")).select("column_name").collect()]
    lost = [c for c in required if c in dropped]
    if lost:
        raise ValueError(f"required field(s) removed by the {MIN_FILL:.0%} fill rule: {', '.join(lost)}")
    return typed.drop(*dropped)


def project_history(typed: DataFrame, spec: ReadingSpec = HEALTH) -> DataFrame:
    """The 11 fields with ``hour`` as its integer part and the hour ``time``.

    Rows without date or hour, or with an integer hour outside 0..23, are
    dropped.
    """
    h = F.col(spec.hour_col).try_cast("int")
    rows = typed.where(F.col(spec.date_col).isNotNull() & F.col(spec.hour_col).isNotNull())
    rows = rows.withColumn(spec.hour_col, h).where((F.col(spec.hour_col) >= 0) & (F.col(spec.hour_col) <= 23))
    cols = ["row_index", *spec.fields] if "row_index" in typed.columns else list(spec.fields)
    return rows.select(*cols, event_time(spec.date_col, spec.hour_col).alias(spec.time_col))


def _present_text(c: str, missing: Sequence[str]) -> Column:
    return without_tokens(c, missing).isNotNull()


def replay_input(raw: DataFrame, spec: ReadingSpec = HEALTH, missing: Sequence[str] = HISTORY_MISSING) -> DataFrame:
    """``row_index`` and the typed fields, plus ``_has_{field}``: the raw text is present.

    The flags keep what the fill rule needs from the raw text, so the
    export can be typed once (and staged) and every later step reads only
    typed columns.
    """
    cols = [c for c in ("row_index", *spec.fields) if c in raw.columns]
    return raw.select(
        *[typed_history_column(c, missing).alias(c) for c in cols],
        *[_present_text(c, missing).alias(f"_has_{c}") for c in spec.fields],
    )


def replay_profile(
    typed: DataFrame,
    spec: ReadingSpec = HEALTH,
    min_fill: float = MIN_FILL,
    trim_col: str = "calories",
) -> DataFrame:
    """One row: required fields that fail the fill rule, and the trim cutoff hour.

    ``typed`` comes from ``replay_input``.  ``lost`` lists the fields
    (comma-separated, empty when none); ``cutoff`` is the earliest valid hour
    of a row where ``trim_col`` has a value.
    """
    total = F.count(F.lit(1))
    checks = [
        F.when(F.sum(F.col(f"_has_{c}").cast("bigint")) < F.lit(min_fill) * total, F.lit(c)) for c in spec.fields
    ]
    hour = F.col(spec.hour_col).try_cast("int")
    in_range = F.col(spec.date_col).isNotNull() & (hour >= 0) & (hour <= 23)
    valid_time = event_time(spec.date_col, hour)
    return typed.agg(
        F.concat_ws(", ", *checks).alias("lost"),
        F.min(F.when(in_range & F.col(trim_col).isNotNull(), valid_time)).alias("cutoff"),
    )


def replay_rows(
    typed: DataFrame,
    spec: ReadingSpec = HEALTH,
    min_fill: float = MIN_FILL,
    trim_col: str | None = "calories",
) -> DataFrame:
    """Export rows ready for replay, from ``replay_input`` (ideally staged).

    Equivalent to pruning sparse columns (failing if a required field would
    go), ``project_history`` and ``trim_leading``.  One aggregate
    (``replay_profile``) yields the fill check and the cutoff hour; its
    single row is read on the driver, the check raises naming any lost
    field, and the cutoff becomes a literal filter on the rows.
    """
    profile = replay_profile(typed, spec, min_fill, trim_col or "calories").first()
    if profile["lost"]:
        raise ValueError(f"required field(s) removed by the {min_fill:.0%} fill rule: {profile['lost']}")
    rows = project_history(typed.drop(*[f"_has_{c}" for c in spec.fields]), spec)
    if not trim_col:
        return rows
    if profile["cutoff"] is None:
        return rows.where(F.lit(False))
    cutoff = F.lit(profile["cutoff"].isoformat(sep=" ")).cast("timestamp_ntz")
    return rows.where(F.col(spec.time_col) >= cutoff)


def sort_history(rows: DataFrame, order: Sequence[str] = ("time",), tiebreak: str = "row_index") -> DataFrame:
    """Rows in chronological order, ties broken by ``tiebreak``.

    A distributed range-partitioned sort; positions in this order are
    computed where needed as counts of earlier rows (see
    ``trim_positional``), never with a global window over the rows.
    """
    return rows.orderBy(*order, tiebreak)


def first_valid(rows: DataFrame, col: str, key: str = "time") -> Column:
    """Scalar subquery: the earliest ``key`` of a row where ``col`` is present."""
    return rows.where(F.col(col).isNotNull()).agg(F.min(key)).scalar()


def trim_leading(rows: DataFrame, col: str = "calories", key: str = "time") -> DataFrame:
    """Drop rows before the first ``key`` at which ``col`` has a value.

    The cutoff hour itself is kept; with no value anywhere, no row is kept.
    """
    return rows.where(F.col(key) >= first_valid(rows, col, key))


def trim_positional(rows: DataFrame, col: str = "calories", key: str = "time", tiebreak: str = "row_index") -> DataFrame:
    """The cut as a positional replay does it.

    Rows are sorted by (``key``, ``tiebreak``); ``p`` is the position of the
    first row with ``col`` present; the cutoff is the ``p``-th distinct
    ``key`` (0-based) in ascending order.  When ``p`` is past the last
    distinct hour there is no cutoff and no row is kept.
    """
    order = F.struct(F.col(key), F.col(tiebreak))
    first = rows.where(F.col(col).isNotNull()).agg(F.min(order)).scalar()
    position = rows.where(order < first).agg(F.count(F.lit(1))).scalar()
    hours = rows.select(key).distinct()
    ranked = hours.withColumn("_n", F.row_number().over(Window.orderBy(key)) - 1)
    cutoff = ranked.where(F.col("_n") == position).agg(F.min(key)).scalar()
    return rows.where(F.col(key) >= cutoff)


def distinct_hours(rows: DataFrame, key: str = "time") -> DataFrame:
    """Distinct hours in order: ``hour_number`` (from 1) and rows in each.

    The window runs over the per-hour counts, one row per hour, never over
    the readings themselves.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("readings"))
    return counts.select(key, F.row_number().over(Window.orderBy(key)).cast("bigint").alias("hour_number"), "readings")


def pack_messages(
    rows: DataFrame,
    spec: ReadingSpec = HEALTH,
    key: str = "time",
    max_readings: int | None = None,
) -> DataFrame:
    """One JSON array message per ``key`` value, holding all of its rows.

    Fields keep wire order; a missing value is written as JSON null, and
    ``date`` as ``yyyy-MM-dd``.  ``readings`` is the number of elements.

    An hour's message is built by one task.  With ``max_readings`` an hour
    of n rows gives ``ceil(n / max_readings)`` messages of at most that many
    readings, numbered ``part`` of ``parts`` from 1, for brokers with a
    message size limit and hours too large for one task.
    """
    fields = []
    for f in spec.fields:
        c = F.col(f)
        if f in spec.date_fields:
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(f))
    group = [key]
    if max_readings:
        most = F.lit(int(max_readings))
        rows = numbered_rows(rows, [key]).withColumns(
            {
                "part": (F.floor(F.col("number") / most) + 1).cast("int"),
                "parts": F.ceil(F.col("total") / most).cast("int"),
            }
        )
        group += ["part", "parts"]
    grouped = rows.groupBy(*group).agg(F.collect_list(F.struct(*fields)).alias("_r"))
    return grouped.select(
        *group,
        F.to_json("_r", {"ignoreNullFields": "false"}).alias("value"),
        F.size("_r").cast("bigint").alias("readings"),
    )


def valid_history_rows(rows: DataFrame, spec: ReadingSpec = HEALTH) -> DataFrame:
    """History rows that the stream validation would keep: an id and 5 of 11 fields."""
    from vitalclean.functions import present_count

    return rows.where(F.col("id").isNotNull() & (present_count(spec.fields) >= spec.min_present))


def prepare_history(raw: DataFrame, spec: ReadingSpec = HEALTH, max_readings: int | None = None) -> DataFrame:
    """The whole replay preparation: export text to hourly JSON array messages.

    Types the export, applies the fill rule (failing on a lost required
    field), keeps rows with a valid hour from the first calories hour on,
    and packs each hour into one message (or parts of at most about
    ``max_readings``).
    """
    typed = materialize(replay_input(raw, spec), "history")
    return pack_messages(replay_rows(typed, spec), spec, max_readings=max_readings)
