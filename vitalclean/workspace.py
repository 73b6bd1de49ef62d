"""Where jobs keep intermediate tables, and how small statistics are joined back.

Intermediate tables go under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage, so a
written table survives the loss of the executors that wrote it. Each run
writes into a fresh sub-folder and never deletes anything it did not create.
"""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitalclean.functions import key_eq

# Statistics tables within both limits are broadcast to the join; larger ones
# (for example one row per wearer, or long label texts) go through a shuffle
# join, where adaptive execution splits skewed keys.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20

# From this size on, no task may be given all distinct values of a group.
LARGE_INPUT_BYTES = 256 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a local master with no folder configured, a private temporary folder
    is set as the checkpoint folder; on a cluster the setting is required,
    because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="vitalclean-ckpt-")
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running vitalclean jobs")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder; the caller adds a unique leaf."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "vitalclean", *parts])


def fresh_path(spark: SparkSession, label: str) -> str:
    return work_path(spark, "tmp", f"{label}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


_SCOPE: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("vitalclean_scratch", default=None)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete, on exit, the tables that ``materialize`` writes inside the block.

    For repeated work such as micro-batches, whose staged tables are not
    needed once the batch's output is written.  Only folders created inside
    the block are removed.
    """
    created: list[str] = []
    token = _SCOPE.set(created)
    try:
        yield created
    finally:
        _SCOPE.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in created:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a new Parquet table in the work folder and read it back.

    Used where a plan reads the same rows several times (statistics rounds
    of the cleaner): the source is parsed once, later passes read only the
    columns they need, and lineage is cut at a table that outlives executors.
    """
    return materialize_counted(df, label)[0]


def materialize_counted(df: DataFrame, label: str = "stage") -> tuple[DataFrame, int]:
    """``materialize`` that also returns the row count, observed during the write."""
    return materialize_measured(df, label)[:2]


def materialize_measured(df: DataFrame, label: str = "stage") -> tuple[DataFrame, int, int]:
    """``materialize`` with the row count and the bytes of the rows: their texts, and 8 for each column."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    scope = _SCOPE.get()
    if scope is not None:
        scope.append(path)
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    width = F.lit(8 * len(df.columns)).cast("bigint")
    for name, kind in df.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    measures = [F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes")]
    df.observe(obs, *measures).write.mode("errorifexists").parquet(path)
    found = obs.get
    return spark.read.schema(df.schema).parquet(path), int(found.get("rows") or 0), int(found.get("bytes") or 0)


def is_large(df: DataFrame) -> bool:
    """Whether Spark expects ``df`` to reach ``LARGE_INPUT_BYTES``; an unknown size counts as large.

    For choosing between plans with equal results.  Nothing is run.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) >= LARGE_INPUT_BYTES


def attach(
    rows: DataFrame,
    stats: DataFrame | Sequence[DataFrame],
    by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join per-group statistics onto rows with null-safe key equality.

    With no group keys the statistics are one row, attached as a scalar
    subquery that Spark evaluates once, so no join is planned at all.
    Otherwise the statistics are written out, their rows and bytes are
    observed during that write, and they are broadcast only when within
    ``max_broadcast_rows`` and ``MAX_BROADCAST_BYTES``; the big side then
    streams through a hash join without being shuffled.
    """
    return attach_measured(rows, stats, by, max_broadcast_rows)[0]


def attach_measured(
    rows: DataFrame,
    stats: DataFrame | Sequence[DataFrame],
    by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    known_small: bool | None = None,
) -> tuple[DataFrame, bool]:
    """``attach`` that also returns whether the statistics are within the limits.

    ``known_small`` states that outcome where it is proven (for example for
    a narrower table with one row per group of statistics already measured);
    the table is then joined lazily, without being written out first.
    """
    by = list(by)
    frames = [stats] if isinstance(stats, DataFrame) else list(stats)
    if not by:
        out = rows
        for i, frame in enumerate(frames):
            name = f"_s{i}"
            packed = frame.select(F.struct(*frame.columns).alias(name)).scalar()
            out = out.withColumn(name, packed)
            out = out.select(*[c for c in out.columns if c != name], *[F.col(name)[c].alias(c) for c in frame.columns])
        return out, True
    if len(frames) != 1:
        raise ValueError("grouped statistics must be joined into one table first")
    table, small = frames[0], known_small
    if small is None:
        table, n, size = materialize_measured(table, "stats")
        small = n <= max_broadcast_rows and size <= MAX_BROADCAST_BYTES
    value_cols = [c for c in table.columns if c not in by]
    keys = [f"_k{i}" for i in range(len(by))]
    right = table.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], *value_cols)
    if small:
        right = F.broadcast(right)
    joined = rows.join(right, key_eq(rows, right, by, keys), "left")
    return joined.select(*rows.columns, *value_cols), small
