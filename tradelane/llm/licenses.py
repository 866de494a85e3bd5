"""License scans by diagonal voting.

License phrases and notices are templates of words.  Every rolling k-gram of a
document is joined to the template places that hold the same k-gram.  Grams of
one occurrence share a diagonal (place in the document minus place in the
template), so votes are counted per diagonal.  A changed word count shifts the
rest of an occurrence to a neighbouring diagonal; neighbours are merged, and a
span counts if it holds enough of the template's grams in about its length.

Only DataFrame operations are used.  The templates are a constant of this
module or an argument of the caller, so their index is small and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3


class Template(NamedTuple):
    """Words to look for and the label they stand for; a phrase must match as a whole."""

    label: str
    text: str
    phrase: bool


PHRASES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)

# Openings and notices of widely used public licenses.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", False),
    Template("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied", False),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", False),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", False),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", False),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", False),
    Template("cc-by-nc", "licensed under cc by nc 4 0", False),
    Template("cc-by-sa", "licensed under cc by sa 4 0", False),
)


def words_of(text: Column) -> Column:
    """Lower-case words: ASCII letters and digits, and every character beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _grams(hashes: str, size: int) -> str:
    parts = ", ".join(f"{hashes}[i + {k}]" for k in range(size))
    return (
        f"CASE WHEN size({hashes}) < {size} THEN CAST(array() AS array<bigint>) "
        f"ELSE transform(sequence(0, size({hashes}) - {size}), i -> xxhash64({parts})) END"
    )


def _places(df: DataFrame, keys: Sequence[str], sizes: Sequence[int], place: str) -> DataFrame:
    """One row per k-gram of each word list: its keys, hash and place."""
    hashed = df.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    grams = F.concat(*[F.expr(f"transform({_grams('hashes', n)}, (h, i) -> struct(h AS gram, i AS {place}))") for n in sizes])
    # Exploding the expression itself matters: for a named column Spark would infer a
    # filter on its size and evaluate the whole expression again below the hashes.
    return hashed.select(*keys, F.explode(grams).alias("g")).select(*keys, "g.gram", f"g.{place}")


def template_index(spark, templates: Sequence[Template]) -> DataFrame:
    """The k-grams of all templates: template, label, phrase, n (words), size (of a gram), gram, t."""
    rows = [(i, t.label, t.phrase, t.text, min(GRAM, len(t.text.split()))) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, text string, size int")
    table = table.withColumn("words", words_of(F.col("text"))).withColumn("n", F.size("words"))
    keys = ["template", "label", "phrase", "n", "size"]
    parts = [_places(table.where(F.col("size") == n), keys, [n], "t") for n in sorted({r[4] for r in rows})]
    index = parts[0]
    for part in parts[1:]:
        index = index.union(part)
    return index


def license_spans(
    docs: DataFrame, id: str = "doc_id", text: str = "text",
    templates: Sequence[Template] = (*PHRASES, *NOTICES), min_share: float = 0.8,
) -> DataFrame:
    """Occurrences of templates: id, fingerprint of the text, template, label, phrase, first, last, score.

    ``first`` and ``last`` are the span's first and last word, counted from 0.
    ``score`` is the share of the template's grams found there.  Repeated rows
    give each span once; rows that share an id but not their text stay apart.
    """
    index = template_index(docs.sparkSession, templates)
    sizes = sorted({min(GRAM, len(t.text.split())) for t in templates})
    words = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("body"), words_of(F.col(text)).alias("words"))
    hits = _places(words, ["id", "body"], sizes, "d").join(F.broadcast(index), "gram")
    kind = ["id", "body", "template", "label", "phrase", "n", "size"]
    diagonals = hits.groupBy(*kind, (F.col("d") - F.col("t")).alias("diagonal")).agg(
        F.collect_set("t").alias("seen"), F.min("d").alias("first"), F.max(F.col("d") + F.col("size") - 1).alias("last")
    )
    # A word added or left out moves the rest by one diagonal; one change in eight words is allowed.
    slack = F.when(F.col("phrase"), 0).otherwise(F.floor(F.col("n") / 8))
    order = Window.partitionBy("id", "body", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > slack
    merged = (
        diagonals.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("starts").over(order))
        .groupBy(*kind, "span")
        .agg(F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("score", F.size("seen") / (F.col("n") - F.col("size") + 1))
    )
    length = F.col("last") - F.col("first") + 1
    whole = F.when(F.col("phrase"), (F.col("score") == 1) & (length == F.col("n"))).otherwise(
        (F.col("score") >= min_share) & (length <= F.col("n") + F.ceil(F.col("n") / 8))
    )
    return merged.where(whole).select("id", "body", "template", "label", "phrase", "first", "last", "score")


def license_report(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: words, places of license phrases, labels and the best score.

    A document without findings has no places, empty label lists and score 0.
    """
    spans = license_spans(docs, id, text, **options)
    labels = lambda column: F.array_join(F.sort_array(F.collect_set(column)), ",")
    base = F.when(F.col("phrase"), F.col("first"))
    found = spans.groupBy("id", "body").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"),
        F.max("score").alias("score"),
    )
    rows = docs.select(
        F.col(id).alias("doc"), F.xxhash64(text).alias("doc_body"), F.size(words_of(F.col(text))).cast("long").alias("n_words")
    )
    return rows.join(found, F.col("doc").eqNullSafe(F.col("id")) & (F.col("doc_body") == F.col("body")), "left").select(
        F.col("doc").alias(id), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
