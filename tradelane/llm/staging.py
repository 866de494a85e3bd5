"""Intermediate tables in the cluster's shared folder.

Costly steps (fingerprints, token ids, anchors) are written once and read by
several later steps.  A written table survives the loss of an executor, which
would otherwise repeat the whole lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradelane.session import run_folder

# Where the folders written now are noted down, if anywhere.
_notes: list[list[str]] = []


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and return it read back."""
    path = run_folder(df.sparkSession, label)
    for folders in _notes:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noting(folders: list[str]) -> Iterator[None]:
    """Add the folders that are staged inside the block to ``folders``."""
    _notes.append(folders)
    try:
        yield
    finally:
        _notes.remove(folders)


def remove_staged(spark: SparkSession, folders: list[str], still_read: DataFrame) -> None:
    """Delete noted folders, and strike them off the list, except those that ``still_read`` reads from."""
    used = still_read.inputFiles()
    for path in list(folders):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        if not any(f"/{folder.getName()}/" in file for file in used):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            folders.remove(path)
