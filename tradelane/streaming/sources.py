"""Landed feeds read as streams.

A poller lands each poll as new Parquet files under a feed's path; Spark's file
source picks up files it has not processed yet, and the query's checkpoint
remembers which, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# How many micro-batches a catch-up run over everything landed takes at most.
SLICES = 16


def stream_pattern(path: str) -> str:
    """A path pattern matching exactly ``path``, whether it is a folder of files or one file.

    The file source needs a folder or a pattern; wrapping the last part of the
    path in braces makes a pattern with a single alternative.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}"


def feed_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files landed under ``path``.

    Files are taken oldest first; ``files_per_trigger`` bounds each micro-batch
    so a backlog is worked through in slices of steady size.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(stream_pattern(path))


def backlog_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over all that has landed under ``path``, with the schema of its files.

    Each micro-batch looks up its keys in the table that it adds to.  With a fixed
    number of files each, a backlog that doubles would take twice as many
    micro-batches against a table twice as large.  So unless ``files_per_trigger``
    is given, the files are dealt to ``SLICES`` micro-batches at most.
    """
    landed = spark.read.parquet(path)
    return feed_stream(spark, path, landed.schema, files_per_trigger or -(-len(landed.inputFiles()) // SLICES))


def adaptive(batch: DataFrame) -> DataFrame:
    """A micro-batch, with adaptive execution for whatever is done with it.

    Spark turns that off for streams.  Each micro-batch would then be written in as
    many files as there are shuffle partitions, and every later one would open them all.
    """
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return batch
