"""Fetching API responses on the executors, with a fetch function the caller supplies.

Three shapes of request cover the API:

* a paged collection (market orders of a region, public contracts): every page
  of every scope is read by :class:`PagedSource`, a Python data source whose
  input partitions are page ranges, so pages are fetched in parallel tasks;
* a collection that keeps growing is read as a stream (:func:`stream_pages`).  The
  query's checkpoint remembers the last page of every scope, so a query that was
  stopped goes on with the first page it has not loaded;
* one request per key (item types, locations, history per region and item):
  :func:`keyed_lookup` spreads the keys over a fixed number of partitions and
  calls the fetch function on Arrow batches of keys with ``mapInPandas``.

The fetch function owns transport, authentication and retries; the engine
only asks for each request once per task attempt.  A lazy plan would fetch
again on every action and task retry, so :func:`land` writes the responses
once and later steps read the landed copy.  The number of partitions bounds
how many requests run at the same time.

Filters on scope and page decide which pages are fetched at all.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from tradelane.sources.responses import request_urls

PAGE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("scope", T.StringType(), False),
        T.StructField("page", T.IntegerType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
    ]
)

# Added to the key columns by keyed_lookup: the reply of each key.
REPLY_FIELDS = [
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
]


def load_function(path: str) -> Callable:
    """The function named by ``'package.module:function'``."""
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class PageRange(InputPartition):
    """Pages ``first``..``last`` of one scope."""

    def __init__(self, scope: str, first: int, last: int):
        self.scope = scope
        self.first = first
        self.last = last


def page_ranges(first: dict[str, int], last: dict[str, int], size: int) -> list[PageRange]:
    """Each scope's pages from after ``first`` to ``last``, cut into ranges; a scope with no pages yields nothing."""
    out = []
    for scope, n in sorted(last.items()):
        for start in range(first.get(scope, 0) + 1, n + 1, size):
            out.append(PageRange(scope, start, min(n, start + size - 1)))
    return out


def fetched(fetch_path: str, partition: PageRange) -> Iterator[tuple]:
    """The replies to one range of pages."""
    fetch = load_function(fetch_path)
    for page in range(partition.first, partition.last + 1):
        status, body = fetch(partition.scope, page)
        yield (partition.scope, page, status, body, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))


class PagedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.fetch_path = options["fetch"]
        self.pages = {str(k): int(v) for k, v in json.loads(options["pages"]).items()}
        self.first = 1
        self.per_partition = int(options.get("pagesPerPartition", "10"))

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow scopes and pages by the filters; gives back those that Spark still has to apply."""
        for f in filters:
            column, value = getattr(f, "attribute", None), getattr(f, "value", None)
            if column == ("scope",) and isinstance(f, (EqualTo, In)):
                wanted = {value} if isinstance(f, EqualTo) else set(value)
                self.pages = {scope: n for scope, n in self.pages.items() if scope in wanted}
            elif column == ("page",) and isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual)):
                if not isinstance(f, (LessThan, LessThanOrEqual)):
                    self.first = max(self.first, value + isinstance(f, GreaterThan))
                if not isinstance(f, (GreaterThan, GreaterThanOrEqual)):
                    last = value - isinstance(f, LessThan)
                    self.pages = {scope: min(n, last) for scope, n in self.pages.items()}
            else:
                yield f

    def partitions(self) -> list[PageRange]:
        return page_ranges(dict.fromkeys(self.pages, self.first - 1), self.pages, self.per_partition)

    def read(self, partition: PageRange | None) -> Iterator[tuple]:
        # Without any partition, Spark still reads once.
        return fetched(self.fetch_path, partition) if partition else iter(())


class PagedStreamReader(DataSourceStreamReader):
    """Offsets are the number of pages of every scope, as the ``counts`` function tells them."""

    def __init__(self, options: dict[str, str]):
        self.fetch_path = options["fetch"]
        self.counts_path = options["counts"]
        self.per_partition = int(options.get("pagesPerPartition", "10"))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {str(scope): int(n) for scope, n in load_function(self.counts_path)().items()}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        return page_ranges(start, end, self.per_partition)

    def read(self, partition: PageRange) -> Iterator[tuple]:
        return fetched(self.fetch_path, partition)


class PagedSource(DataSource):
    """Every page of a paged collection, one row per page response.

    Options: ``fetch`` names a function ``(scope, page) -> (status, body)`` as
    ``'package.module:function'``; ``pages`` is a JSON object of each scope's page
    count; ``pagesPerPartition`` (default 10) sizes the tasks.  As a stream,
    ``counts`` names a function ``() -> {scope: pages}`` instead.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> T.StructType:
        return PAGE_RESPONSE_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return PagedReader(self.options)

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return PagedStreamReader(self.options)


def read_pages(spark, fetch: str, pages: dict[str, int], pages_per_partition: int = 10) -> DataFrame:
    """Read every page of every scope; ``pages`` maps each scope to its page count.

    Lets Spark pass filters to Python data sources, which it does not do by itself.
    """
    spark.dataSource.register(PagedSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return (
        spark.read.format(PagedSource.name())
        .option("fetch", fetch)
        .option("pages", json.dumps({str(k): int(v) for k, v in pages.items()}))
        .option("pagesPerPartition", str(pages_per_partition))
        .load()
    )


def stream_pages(spark, fetch: str, counts: str, pages_per_partition: int = 10) -> DataFrame:
    """A streaming DataFrame of the pages that every scope gains; each page is fetched once."""
    spark.dataSource.register(PagedSource)
    reader = spark.readStream.format(PagedSource.name()).option("fetch", fetch).option("counts", counts)
    return reader.option("pagesPerPartition", str(pages_per_partition)).load()


def as_replies(pages: DataFrame, resource: str, url_template: str) -> DataFrame:
    """Fetched pages with the tags that the market tables are loaded by (:mod:`tradelane.plans.replies`).

    All pages fetched within one hour count as one poll.  ``url_template`` takes the scope and the page.
    """
    return pages.select(
        F.xxhash64(F.lit(resource), "scope", "page", "fetched_at").alias("response_id"), F.lit(resource).alias("resource"),
        F.col("scope").cast("long").alias("scope_id"), "page", request_urls(url_template, "scope", "page").alias("request_url"), "status", "body",
        F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("polled_at"), "fetched_at",
    )


def keyed_lookup(
    keys: DataFrame,
    fetch: Callable[[pd.DataFrame], pd.DataFrame],
    partitions: int,
) -> DataFrame:
    """One reply per key row: the key columns plus ``status``, ``body`` and ``fetched_at``.

    ``fetch`` takes a pandas batch of key rows and returns, in the same order,
    a frame with ``status`` and ``body``.  ``partitions`` bounds the requests in
    flight; keys are dealt out round robin, so every task gets an even share
    whatever the key values.
    """
    out_schema = T.StructType([*keys.schema.fields, *REPLY_FIELDS])
    key_names = keys.columns

    def replies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answered = fetch(batch[key_names])
            now = pd.Timestamp.now(tz="UTC").tz_localize(None)
            yield batch[key_names].assign(
                status=answered["status"].astype("Int32").to_numpy(),
                body=answered["body"].to_numpy(),
                fetched_at=now,
            )

    return keys.repartition(partitions).mapInPandas(replies, out_schema)


def land(responses: DataFrame, store, table: str) -> DataFrame:
    """Write fetched responses once as a new table version and return the landed copy."""
    store.replace(table, responses)
    return store.read(table)
