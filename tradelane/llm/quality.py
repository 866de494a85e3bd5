"""Quality rules as a bitmask ledger.

Each document is measured once.  Every rule sets one bit of ``failed_bits``, so
the ledger holds the outcome of all rules and the measurements behind them.  A
policy is a versioned set of rules: applying one, or asking what it would keep
without one of its rules, is bit arithmetic on the ledger and never reads the
texts again.

Everything here is a Spark column expression.  Words are runs of characters
other than the six ASCII white-space characters.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements that is true for a bad document."""

    name: str
    fails: str


# The order fixes each rule's bit; append new rules at the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("capitals", "10 * n_upper > 3 * word_chars"),
    Rule("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

BASE_POLICY = ("few_words", "repeated_phrases")

POLICIES: Mapping[str, Sequence[str]] = {
    "base": BASE_POLICY,
    "v1": (*BASE_POLICY, "symbols", "capitals"),
    "v2": (*BASE_POLICY, "symbols", "capitals", "repeated_lines", "word_length"),
}


def mask(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules; an unknown rule name is an error."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(policy))


def with_ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with one more column, ``ledger``: the measurements and ``failed_bits``.

    Write the result before filtering by it: Spark would push the filter below the
    measurements and take them twice.  A column of that name is replaced.  Rows are judged one by one,
    so repeated rows and null ids need no special care.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "ledger"]
    step = docs.select(F.struct(*columns).alias("doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    step = step.select("doc", "body", F.array_remove(F.split("body", SPACE), "").alias("words"))
    step = step.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("body", r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    step = step.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_upper",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows("hashes").alias("windows"),
    )
    step = step.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)
    ).otherwise(_repeated_words("windows")).cast("long"))
    failed = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return step.select("doc.*", F.struct(*MEASURES, failed.alias("failed_bits")).alias("ledger"))


def _windows(hashes: str) -> Column:
    """One hash per window of five consecutive words."""
    parts = ", ".join(f"{hashes}[i + {k}]" for k in range(WINDOW))
    return F.expr(
        f"CASE WHEN size({hashes}) < {WINDOW} THEN CAST(array() AS array<bigint>) "
        f"ELSE transform(sequence(0, size({hashes}) - {WINDOW}), i -> xxhash64({parts})) END"
    )


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur at least twice.

    Sorting (hash, place) pairs puts equal windows side by side.  The repeated
    places, sorted again, each cover the words up to the next repeated place or
    the end of their own window, so the work is n log n for the longest text.
    """
    ordered = f"sort_array(transform({windows}, (h, i) -> struct(h AS h, i AS i)))"
    return F.expr(
        f"""aggregate(array({ordered}), 0, (total, s) -> total + aggregate(
              array(sort_array(transform(
                filter(s, (x, j) -> coalesce(x.h = get(s, j - 1).h, false) OR coalesce(x.h = get(s, j + 1).h, false)),
                x -> x.i))),
              0, (sum, p) -> sum + aggregate(
                transform(p, (x, j) -> least({WINDOW}, coalesce(get(p, j + 1) - x, {WINDOW}))), 0, (a, b) -> a + b)))"""
    )


def passes(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """True where no rule of the policy failed."""
    return F.col("ledger.failed_bits").bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ablations(
    ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Per policy and rule: documents kept, and kept if that rule were left out.

    Documents are first counted per distinct ``failed_bits``, so the policies are
    compared on at most two to the number of rules rows, however many documents
    there are.
    """
    patterns = ledger.groupBy(F.col("ledger.failed_bits").alias("bits")).agg(F.count("*").alias("n"))
    trials = [
        (version, name, mask(policy, rules), mask([r for r in policy if r != name], rules))
        for version, policy in policies.items()
        for name in policy
    ]
    cases = ledger.sparkSession.createDataFrame(trials, "policy string, rule string, full_mask long, reduced_mask long")
    kept = lambda column: F.sum(F.when(F.col("bits").bitwiseAND(F.col(column)) == 0, F.col("n")).otherwise(0))
    spread = patterns.select("bits", "n", F.explode(F.array(*[F.lit(i) for i in range(len(trials))])).alias("k"))
    cases = cases.join(
        ledger.sparkSession.createDataFrame([(i, t[0], t[1]) for i, t in enumerate(trials)], "k int, policy string, rule string"),
        ["policy", "rule"],
    )
    return (
        spread.join(F.broadcast(cases), "k")
        .groupBy("policy", "rule")
        .agg(kept("full_mask").alias("kept"), kept("reduced_mask").alias("kept_without_rule"))
    )
