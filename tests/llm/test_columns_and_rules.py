"""Columns whose names clash with those of the operators, learnt URL rules, and intermediate tables.

All rows are made up for the tests.
"""

import os
import re

import numpy as np

import corpus_pipeline
from tradelane.llm import shards, staging, url_rules

rng = np.random.default_rng(3)


def test_shards_keep_clashing_columns_and_shuffle(spark):
    names = ["base", "rank", "row", "n", "at", "draw"]
    rows = [(i, f"text {i % 50}", *[i * 10 + k for k in range(len(names))]) for i in range(500)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    found = shards.sharded(docs, 7)
    assert found.columns == [*docs.columns, "shard", "slot"]
    placed = sorted(found.collect(), key=lambda r: (r["shard"], r["slot"]))
    assert sorted(tuple(r)[:-2] for r in placed) == rows
    order = np.array([r["doc_id"] for r in placed])
    assert abs(np.corrcoef(order, np.arange(500))[0, 1]) < 0.2
    assert [tuple(r) for r in placed] == [tuple(r) for r in sorted(shards.sharded(docs, 7).collect(), key=lambda r: (r["shard"], r["slot"]))]


def tokens(url):
    return {w for w in re.split("[^a-z0-9]+", (url or "").lower()) if re.search("[a-z]", w)}


def test_rules_learnt_from_site_verdicts_match_like_plain_ones(spark):
    hosts = ["a.com", "blog.b.com", "c.org", "spam.example.net", "d.net", "example.org"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['de', 'fr', 'en', 'es'])}/{i}" for i in range(900)]
    urls += [None, "", "spam", "HTTP://X.NET/DE/com", urls[0], urls[0]]
    names = ["site", "mined", "row", "blocked_url", "token", "have"]
    pages = spark.createDataFrame([(i, u, *range(len(names))) for i, u in enumerate(urls)], ["page_id", "url", *names])
    rules = url_rules.mine_rules(url_rules.judged_by_site(pages))
    mined = [set(r["tokens"]) for r in rules.collect()]
    assert {"com", "de"} in mined
    found = url_rules.judge_urls(pages, rules)
    assert found.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    rows = found.orderBy("page_id").collect()
    assert [r["url"] for r in rows] == urls
    for r in rows:
        assert [r[n] for n in names] == list(range(len(names)))
        if r["rule"] is None:
            assert r["verdict"] == ("block" if any(m <= tokens(r["url"]) for m in mined) else "allow")
    assert any(r["rule"] is None and r["verdict"] == "block" for r in rows)


def test_pipeline_stages_keep_clashing_columns(spark):
    text = "A plain sentence about nothing in particular, with enough different words in it to be kept by every rule. " + " ".join(f"word{i}" for i in range(60))
    names = ["row", "ledger", "body", "key", "extra_5"]
    docs = spark.createDataFrame([(1, text, "en", "web", len(text), *names)], ["doc_id", "text", "lang", "source", "n_chars", *names])
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.one_of_each_group, corpus_pipeline.without_later_copies):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert [tuple(r) for r in found.collect()] == [tuple(r) for r in docs.collect()]


def test_only_unused_intermediates_are_removed(spark):
    folders = []
    with staging.noting(folders):
        first, second = (staging.staged(spark.range(n), "numbers") for n in (3, 4))
    other = staging.staged(spark.range(5), "numbers")
    paths = list(folders)
    staging.remove_staged(spark, folders, second)
    assert [os.path.exists(p.removeprefix("file:")) for p in paths] == [False, True]
    assert folders == paths[1:] and second.count() == 4 and other.count() == 5
