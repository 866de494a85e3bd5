"""URL filters learnt as association rules.

Labelled pages become sets of URL tokens.  Spark's FP-growth finds the token
combinations that go with a bad label; those with enough support and
confidence are kept, and any superset of a kept combination is dropped.  Each
rule is indexed under its rarest token, so a page only meets rules that share
a token with it.  Site rules given by hand come first.

Everything is a DataFrame operation or Spark's own FP-growth.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "label:bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class SiteRule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    SiteRule("org", "/", "allow"),
    SiteRule("example.org", "/es/", "block"),
    SiteRule("example.org", "/en/1", "block"),
    SiteRule("com", "/fr/", "allow"),
    SiteRule("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path; both empty for a null or a URL without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ranked
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def judged_by_site(pages: DataFrame, site_rules: Sequence[SiteRule] = SITE_RULES) -> DataFrame:
    """``url`` and ``bad`` of the pages that a site rule fits: labels from which rules for other sites can be learnt."""
    verdict = site_rule(*host_and_path(F.col("url")), site_rules)["verdict"]
    return pages.select("url", (verdict == "block").alias("bad")).where("bad IS NOT NULL")


def url_tokens(url: Column) -> Column:
    """Distinct lower-case words of a URL; numbers say nothing about a site and are left out."""
    words = F.split(F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER), "[^a-z0-9]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike("[a-z]")))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.005, min_count: int = 20, min_confidence: float = 0.8
) -> DataFrame:
    """Token combinations that predict a bad page: ``tokens``, ``confidence``, ``support``.

    ``labelled`` has ``url`` and boolean ``bad``; rows with a null in either are
    ignored.  A combination must cover ``min_support`` of the labelled pages and
    at least ``min_count`` bad ones.  Without enough labelled pages there are no
    rules.
    """
    rows = labelled.where("url IS NOT NULL AND bad IS NOT NULL")
    baskets = rows.select(
        F.when(F.col("bad"), F.array_append(url_tokens(F.col("url")), BAD)).otherwise(url_tokens(F.col("url"))).alias("items")
    )
    total = baskets.count()
    if total < min_count:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, support double")
    support = max(min_support, min_count / total)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == BAD).select(
        F.sort_array("antecedent").alias("tokens"), "confidence", "support"
    )
    return _minimal(found)


def _minimal(rules: DataFrame) -> DataFrame:
    """Drop rules that contain another rule; they could never block anything more."""
    shorter = rules.select(F.col("tokens").alias("part"), F.explode("tokens").alias("token")).where("token = part[0]")
    longer = rules.select(F.col("tokens").alias("whole"), F.explode("tokens").alias("token"))
    contained = (
        longer.join(shorter, "token")
        .where((F.size("part") < F.size("whole")) & (F.size(F.array_except("part", "whole")) == 0))
        .select(F.col("whole").alias("tokens"))
        .distinct()
    )
    return rules.join(contained, "tokens", "left_anti")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` values that hold every token of some rule.

    The index lists each rule once, under the token that the fewest rules use.
    """
    tokens = rules.select("tokens", F.explode("tokens").alias("token"))
    usage = tokens.groupBy("token").agg(F.count("*").alias("uses"))
    index = tokens.join(usage, "token").groupBy("tokens").agg(F.min_by("token", F.struct("uses", "token")).alias("token"))
    pages = urls.select("url").where("url IS NOT NULL").distinct().withColumn("have", url_tokens(F.col("url")))
    return (
        pages.select("url", "have", F.explode("have").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("tokens", "have")) == 0)
        .select("url")
        .distinct()
    )


def judge_urls(pages: DataFrame, rules: DataFrame, site_rules: Sequence[SiteRule] = SITE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A site rule decides where one fits; elsewhere a mined rule blocks, and all
    other pages are allowed.  Columns of these names in ``pages`` are replaced.
    """
    own = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.struct(*own).alias("row"), host.alias("host"), path.alias("path"), site_rule(host, path, site_rules).alias("site"))
    blocked = matched_urls(pages, rules).select(F.col("url").alias("blocked_url"))
    verdict = F.coalesce("site.verdict", F.when(F.col("blocked_url").isNotNull(), "block").otherwise("allow"))
    joined = judged.join(blocked, F.col("row.url") == F.col("blocked_url"), "left")
    return joined.select("row.*", "host", "path", F.col("site.rule").alias("rule"), verdict.alias("verdict"))
