"""Snapshot tables that are replaced without a window of missing data.

Each write lands in a new version folder; only after Spark has committed it
does a one-row entry in the store's commit log make it current.  Readers follow
the log, so the previous copy stays readable until the new one is complete,
and a job that dies half-way leaves the current version untouched.  Old
versions are left in place; retiring them is an operator's choice.

Appends (ledgers, insert-if-new tables) add files to a table's ``append`` folder;
an append that is retried after a failure is made harmless by the anti join
that chose its rows (see :mod:`tradelane.operators.merges`).

Tables too large to rewrite are kept in parts (:meth:`TableStore.replace_parts`):
a write replaces the parts it holds rows of, and the files of all others stay.
:func:`merge_batch` keeps a keyed table in hash buckets that way, so a load
reads and writes only the buckets its keys fall into.

A store opened on a folder that the same run has just named (``fresh=True``)
has no other writer, so it keeps its own commits in memory: it never probes
for a commit log that cannot exist yet, and it knows a table's current version
without reading the log back.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("fmt", T.StringType(), False),
    ]
)

# One row per part that a write replaced.
PART_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("part", T.LongType(), False),
    ]
)

BUCKET = "bucket"


def _only_missing(error: AnalysisException) -> None:
    """Raise unless the path does not exist: a failed read must not pass for an empty table."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class TableStore:
    """A folder of versioned tables with a commit log.

    ``buckets`` is how many parts a keyed table has; it must stay the same for as
    long as the store is used.  A bucket should hold about a gigabyte.
    """

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = fresh
        self.buckets = buckets
        # Commits and appends made through this object (authoritative when fresh).
        self._committed: dict[str, tuple[str, str]] = {}
        self._appended: set[str] = set()
        self._replaced: dict[str, dict[int, str]] = {}

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _new_version(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def _commit(self, table: str, version: str, path: str, fmt: str) -> None:
        entry = self.spark.createDataFrame([(table, version, path, fmt)], COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log)
        self._committed[table] = (path, fmt)

    def current(self, table: str) -> tuple[str, str] | None:
        """Path and format of the table's current version, or None if never written."""
        if self.fresh:
            return self._committed.get(table)
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log)
            row = (
                log.where(F.col("table") == table)
                .orderBy(F.col("version").desc())
                .select("path", "fmt")
                .first()
            )
        except AnalysisException as error:
            _only_missing(error)
            return None
        return (row["path"], row["fmt"]) if row else None

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> str:
        """Write ``df`` as the table's next version and make it current; returns its path.

        A partitioned write is first rebalanced on the partition columns: each
        task then writes into few folders rather than every task into every
        folder, and adaptive execution splits a value holding a large share of
        the rows into several files of the advisory size instead of one huge one.
        """
        version = self._new_version()
        path = f"{self.root}/{table}/v={version}"
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._commit(table, version, path, fmt)
        return path

    def replace_audited(self, table: str, df: DataFrame, schema: T.StructType | None = None, **kwargs) -> dict:
        """Replace a table and report its row counts before and after the load.

        The new state is counted while it is written (``DataFrame.observe``), so
        the audit costs no second pass over the data; the previous version is
        counted from its files.
        """
        previous = self.read(table, schema)
        before = previous.count() if previous is not None else 0
        observation = Observation(f"{table}_rows")
        self.replace(table, df.observe(observation, F.count(F.lit(1)).alias("rows")), **kwargs)
        after = observation.get["rows"]
        return {"table": table, "rows_before": before, "rows_after": after, "rows_added": after - before}

    def read(
        self,
        table: str,
        schema: T.StructType | None = None,
        options: dict[str, str] | None = None,
    ) -> DataFrame | None:
        """The current version of a table; an empty frame of ``schema`` (or None) if absent."""
        found = self.current(table)
        if found is None:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        path, fmt = found
        reader = self.spark.read.format(fmt).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def append_path(self, table: str) -> str:
        return f"{self.root}/{table}/append"

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to an append-only table (a ledger)."""
        df.write.mode("append").parquet(self.append_path(table))
        self._appended.add(table)

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows appended so far; empty if none."""
        if self.fresh and table not in self._appended:
            return self.spark.createDataFrame([], schema)
        try:
            return self.spark.read.schema(schema).parquet(self.append_path(table))
        except AnalysisException as error:
            _only_missing(error)
            return self.spark.createDataFrame([], schema)

    def parts(self, table: str) -> dict[int, str]:
        """The parts of a table kept in parts, each with the folder of its newest version."""
        if self.fresh:
            return self._replaced.get(table, {})
        try:
            log = self.spark.read.schema(PART_SCHEMA).parquet(f"{self.root}/_parts")
            return dict(log.where(F.col("table") == table).groupBy("part").agg(F.max_by("path", "version")).collect())
        except AnalysisException as error:
            _only_missing(error)
            return {}

    def replace_parts(self, table: str, df: DataFrame, by: str) -> None:
        """Write ``df`` in place of the parts it has rows of; ``by`` is a whole-number column without nulls.

        All parts of one write become current at once, with one file of the log.
        """
        version = self._new_version()
        path = f"{self.root}/{table}/v={version}"
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
        # The names of the written folders tell the parts, without reading any file.
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        brought = sorted({int(file.rsplit(f"/{by}=", 1)[1].split("/")[0]) for file in files if f"/{by}=" in file})
        entries = [(table, version, f"{path}/{by}={part}", part) for part in brought]
        self.spark.createDataFrame(entries, PART_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_parts")
        self._replaced.setdefault(table, {}).update({part: folder for _, _, folder, part in entries})

    def read_parts(self, table: str, schema: T.StructType, parts: Sequence[int] | None = None) -> DataFrame:
        """A table kept in parts, or only some ``parts`` of it; empty if there are none."""
        folders = [folder for part, folder in sorted(self.parts(table).items()) if parts is None or part in parts]
        versions = {folder.rpartition("/")[0] for folder in folders}
        if parts is None and len(versions) == 1:
            # All from one write, so its folder is listed once.
            folders = list(versions)
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders)
        return rows.select(*schema.names)


def merge_batch(
    store: TableStore, table: str, batch: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame, DataFrame], DataFrame],
    by: str | None = None,
) -> DataFrame:
    """Merge a batch into a kept table and return the table.

    ``merge(stored, batch)`` gives the new state of the keys in both.  It is called
    with the stored rows of the buckets that the batch has keys in; the other
    buckets are neither read nor written.  The batch has one row per key.  With
    ``by``, a whole-number key column without nulls, its values are the parts of
    the table instead of hash buckets.
    """
    schema = batch.schema
    placed = lambda rows: rows if by else rows.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(store.buckets)).cast("int"))
    part = by or BUCKET
    if not store.parts(table):
        store.replace_parts(table, placed(batch), part)
        return store.read_parts(table, schema)
    batch = batch.persist()
    try:
        touched = [value for (value,) in placed(batch).select(part).distinct().collect()]
        store.replace_parts(table, placed(merge(store.read_parts(table, schema, touched), batch)), part)
    finally:
        batch.unpersist()
    return store.read_parts(table, schema)
