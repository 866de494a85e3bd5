"""Each operator applied to its whole table, with production settings.

Every function takes ``(spark, root)``, where ``root`` holds the landed tables,
and returns one row per document, page or piece.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.llm import (
    clusters,
    decontamination,
    id_files,
    licenses,
    packing,
    quality,
    repeats,
    resampling,
    shards,
    simhash,
    token_counts,
    top_k,
    url_rules,
)
from tradelane.session import run_folder
from tradelane.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of every document under the first full policy."""
    ledger = quality.with_ledger(documents(spark, root))
    return ledger.select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines", "ledger.n_repeat_words",
        (~quality.passes(quality.BASE_POLICY)).alias("base_failed"), quality.passes(quality.POLICIES["v1"]).alias("kept"),
        "ledger.failed_bits",
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by site rules, then by rules mined from the pages that the site rules judge."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.mine_rules(url_rules.judged_by_site(pages)))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(documents(spark, root))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    text = F.col("text")
    counted = documents(spark, root).select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(text, tokenizer_file(WORD_BPE)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids and describe what the files hold."""
    path = run_folder(spark, "token-ids")
    id_files.write_ids(documents(spark, root), path, tokenizer_file(BYTE_BPE))
    return id_files.read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    pieces = packing.packed(documents(spark, root), tokenizer_file(WORD_BPE), end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in random order over 24 shards whose row counts differ by one at most."""
    body = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = shards.sharded(documents(spark, root), 24)
    return rows.select(
        "doc_id", (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, root), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return decontamination.contaminated(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur more than once."""
    left = repeats.without_repeats(documents(spark, root), 400, keep_first=False)
    return left.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        # A passage may end inside a character.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner products to every 20th vector."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return top_k.highest_products(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the tenth drawn by it."""
    target = spark.read.parquet(table_path(root, "benchmark"))
    return resampling.resampled(documents(spark, root), target, percent=10, seed=2024)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector among 40, with the spread and a checksum of its cluster."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    found, centroids = clusters.clustered(vectors, clusters=40, rounds=5, seed=2)
    spread = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20)"))).collect())
    total = sum(spread.values())
    rows = [
        (number, int(inertia), int(total), sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
        for number, inertia in spread.items()
    ]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])
