"""Sinks for cleaned readings: document store, wide-column table, files, console.

The MongoDB and Cassandra writers only configure Spark's connectors; the
connector packages must be on the classpath and the connection settings come
from the caller, never from this code.  ``ParquetCollection`` stands in for a
document collection on shared storage with the same append and replace
semantics, so jobs can run where no database is reachable.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalclean.workspace import path_exists

MONGO_FORMAT = "mongodb"
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def with_instants(df: DataFrame) -> DataFrame:
    """``df`` with times without a zone taken as UTC, for databases that only store instants."""
    parts = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
    instants = {
        c: F.make_timestamp(*[F.date_part(F.lit(p), F.col(c)) for p in parts], F.lit("UTC"))
        for c, kind in df.dtypes
        if kind == "timestamp_ntz"
    }
    return df.withColumns(instants) if instants else df


def mongo_options(database: str, collection: str, uri: str | None = None, **extra: str) -> dict[str, str]:
    opts = {"database": database, "collection": collection}
    if uri:
        opts["connection.uri"] = uri
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def write_mongo(df: DataFrame, database: str, collection: str, uri: str | None = None, **extra: str) -> None:
    """Append a batch, one document per row."""
    options = mongo_options(database, collection, uri, **extra)
    with_instants(df).write.format(MONGO_FORMAT).mode("append").options(**options).save()


def replace_mongo(df: DataFrame, keys: Sequence[str], database: str, collection: str, uri: str | None = None) -> None:
    """Replace documents whose ``keys`` match a row, inserting new keys.

    The connector replaces one document for each row; where a collection
    holds several with the same key, the others stay.
    """
    opts = mongo_options(
        database, collection, uri, operationType="replace", idFieldList=",".join(keys), upsertDocument="true"
    )
    with_instants(df).write.format(MONGO_FORMAT).mode("append").options(**opts).save()


def stream_to_mongo(df: DataFrame, database: str, collection: str, checkpoint: str, uri: str | None = None):
    """Append a stream straight to a collection, resuming from ``checkpoint``."""
    return (
        with_instants(df)
        .writeStream.format(MONGO_FORMAT)
        .options(**mongo_options(database, collection, uri))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def cassandra_options(
    keyspace: str,
    table: str,
    bundle: str | None = None,
    username: str | None = None,
    password: str | None = None,
    **extra: str,
) -> dict[str, str]:
    opts = {"keyspace": keyspace, "table": table}
    if bundle:
        opts["spark.cassandra.connection.config.cloud.path"] = bundle
    if username:
        opts["spark.cassandra.auth.username"] = username
    if password:
        opts["spark.cassandra.auth.password"] = password
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def write_cassandra(df: DataFrame, keyspace: str, table: str, **options: str) -> None:
    """Append to an existing table; the table is neither created nor altered."""
    options = cassandra_options(keyspace, table, **options)
    with_instants(df).write.format(CASSANDRA_FORMAT).mode("append").options(**options).save()


def write_console(df: DataFrame, rows: int = 20, truncate: bool = False):
    """Print a batch, or start a console stream (returned) for a streaming DataFrame."""
    if df.isStreaming:
        return (
            df.writeStream.format("console")
            .option("numRows", rows)
            .option("truncate", str(truncate).lower())
            .outputMode("append")
            .start()
        )
    df.write.format("console").option("numRows", rows).option("truncate", str(truncate).lower()).mode("append").save()
    return None


class ParquetCollection:
    """A document collection kept as Parquet files on shared storage.

    ``append`` adds a batch; with ``batch_id`` it overwrites that batch's own
    folder, so a micro-batch replayed after a failure replaces its earlier
    attempt instead of adding rows twice.
    """

    def __init__(self, path: str, options: Mapping[str, str] | None = None):
        self.path = path.rstrip("/")
        self.options = dict(options or {})

    def _batches(self) -> str:
        return f"{self.path}/batches"

    def append(self, df: DataFrame, batch_id: int | str | None = None) -> str:
        """Write ``df`` as a new batch folder and return its path.

        Streams that share the collection need ids that differ between them.
        """
        if batch_id is None:
            path = f"{self._batches()}/run={uuid.uuid4().hex}"
            df.write.mode("errorifexists").parquet(path)
        else:
            path = f"{self._batches()}/batch={batch_id}"
            df.write.mode("overwrite").parquet(path)
        return path

    def read(self, spark, schema: str | None = None) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", "true")
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self._batches())

    def exists(self, spark) -> bool:
        return path_exists(spark, self._batches())


class ParquetTable:
    """An existing wide-column table kept as Parquet files in the folder ``root/keyspace/table``.

    As in a database, rows are only appended to a table that is there and has
    their columns; it is neither created nor altered.
    """

    def __init__(self, root: str, keyspace: str, table: str):
        self.name = f"{keyspace}.{table}"
        self.path = f"{root.rstrip('/')}/{keyspace}/{table}"

    def append(self, df: DataFrame, batch_id: int | str | None = None) -> None:
        if not path_exists(df.sparkSession, self.path):
            raise LookupError(f"there is no table {self.name}")
        columns = self.read(df.sparkSession).dtypes
        if set(columns) != set(df.dtypes):
            raise ValueError(f"table {self.name} has the columns {columns}, the rows have {df.dtypes}")
        df.write.mode("append").parquet(self.path)

    def read(self, spark) -> DataFrame:
        return spark.read.parquet(self.path)


class MongoCollection:
    """A MongoDB collection as a sink for the jobs.

    With ``keys`` every write replaces documents with the same key values
    and inserts new ones, so a replayed micro-batch does not add documents
    twice.  Without keys rows are appended, which only a batch job may do: a
    micro-batch, known by its ``batch_id``, is refused.
    """

    def __init__(self, database: str, collection: str, uri: str | None = None, keys: Sequence[str] = ()):
        self.database, self.collection, self.uri, self.keys = database, collection, uri, tuple(keys)

    def append(self, df: DataFrame, batch_id: int | str | None = None) -> None:
        if self.keys:
            replace_mongo(df, self.keys, self.database, self.collection, self.uri)
        elif batch_id is not None:
            raise ValueError("a stream needs a collection with keys, or a replayed batch would add its rows twice")
        else:
            write_mongo(df, self.database, self.collection, self.uri)

    def replace(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Write only the rows of ``df``, each in place of the document with its ``keys``."""
        replace_mongo(df, keys, self.database, self.collection, self.uri)


class CassandraTable:
    """An existing Cassandra table as a sink; writes upsert by its primary key."""

    def __init__(self, keyspace: str, table: str, **options: str):
        self.keyspace, self.table, self.options = keyspace, table, options

    def append(self, df: DataFrame, batch_id: int | str | None = None) -> None:
        write_cassandra(df, self.keyspace, self.table, **self.options)


def replace_by_key(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose key is not in ``updates``, plus all ``updates``.

    Keys compare with plain equality, so stored rows with a null key part
    never match and are kept as they are.
    """
    kept = stored.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


__all__ = [
    "CASSANDRA_FORMAT",
    "CassandraTable",
    "MongoCollection",
    "MONGO_FORMAT",
    "ParquetCollection",
    "ParquetTable",
    "cassandra_options",
    "mongo_options",
    "replace_by_key",
    "replace_mongo",
    "stream_to_mongo",
    "write_cassandra",
    "write_console",
    "write_mongo",
]
