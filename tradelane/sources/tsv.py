"""Bulk replace through headerless tab-separated text.

An empty field means null, so an empty string comes back as null; tabs,
newlines and quotes inside text are quoted and survive.  Timestamps keep their
microseconds.  The new copy is written to a new version folder and becomes
current only once complete (see :class:`~tradelane.sources.store.TableStore`).

Quoted newlines mean a file cannot be split when read back (``multiLine``), so
each file is one read task.  Spark writes one file per write task, and those
tasks hold a scan split or an adaptively sized shuffle partition, so files stay
near the advisory partition size and reading back keeps the write's parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelane.sources.store import TableStore

# Writer and reader settings that make the text round trip exact.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_tsv_table(store: TableStore, table: str, df: DataFrame) -> str:
    """Write ``df`` as the table's next TSV version; returns its path."""
    return store.replace(table, df, fmt="csv", options=TSV_OPTIONS)


def read_tsv_table(store: TableStore, table: str, schema: T.StructType) -> DataFrame:
    """Read the table's current TSV version with a declared schema."""
    return store.read(table, schema, options=TSV_OPTIONS)
