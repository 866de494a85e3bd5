"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns what
it keeps, in the columns of ``documents``; the last one returns the pieces of
the training sequences.  ``run`` writes every stage to the shared folder.

A stage keeps intermediate tables until its result is written.  The next stage,
which reads that result, removes them first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.llm import decontamination, packing, quality, repeats, simhash
from tradelane.llm.queries import WORD_BPE, tokenizer_file
from tradelane.llm.staging import noting, remove_staged, staged
from tradelane.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_intermediates: list[str] = []


def tidy(stage: Stage) -> Stage:
    """``stage``, which first removes the intermediate tables of earlier stages, unless ``docs`` still reads them.

    Columns that ``documents`` does not have go by other names meanwhile, so they cannot clash with those of an operator.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_staged(spark, _intermediates, docs)
        names = {name if name in COLUMNS else f"extra_{i}": name for i, name in enumerate(docs.columns)}
        with noting(_intermediates):
            result = stage(spark, docs.toDF(*names), sf_dir)
        return result.toDF(*(names.get(name, name) for name in result.columns))

    return run_stage


@tidy
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule of the current policy."""
    ledger = staged(quality.with_ledger(docs), "quality-ledger")
    return ledger.where(quality.passes(quality.POLICIES["v1"])).select(docs.columns)


@tidy
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id; null comes last, and of rows with equal ids one stays."""
    # Written, so that every later read sees the same row numbers.
    rows = staged(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    keyed = rows.withColumn("key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = simhash.near_duplicates(keyed, shingle=4, distance=4, id="key")
    kept = groups.where("key.row = component_id.row").select("key.row")
    return rows.join(kept, "row", "left_semi").select(docs.columns)


@tidy
def without_later_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of over 50 words that occurred earlier; a document left empty goes."""
    left = repeats.without_repeated_words(docs, 51)
    n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return left.withColumn("n_chars", n_chars).where("n_removed = 0 OR trim(text) <> ''").select(docs.columns)


@tidy
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    # Told apart by text, since ids may be null or repeated.
    keyed = docs.withColumn("body", F.xxhash64("text"))
    found = decontamination.contaminated(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), id="body")
    return keyed.join(found.select("body").distinct(), "body", "left_anti").select(docs.columns)


@tidy
def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed in sequences of 4,096 tokens."""
    return packing.packed(docs, tokenizer_file(WORD_BPE), end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_later_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read back for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
