"""Quality rules as a ledger: each rule is evaluated once, policies are bit masks over the result.

``rule_ledger`` measures every text and stores which rules it fails as bits of one number. Policies, also
new ones, then need neither the texts nor the measurements: a document passes if it fails no rule of the
policy's mask. ``ablation`` tells what each rule does within a policy in one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8

#: Rules by name; the place in this list is the bit. A stored ledger stays valid if new rules go last.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Versions of the policy; each lists its rules.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "web-1": ["few_words", "repeated_words", "short_words", "long_words", "many_symbols", "repeated_lines"],
}

_SPACE = " \t\n\x0b\f\r"


def mask(policy: str) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the measurements and ``failed``, with bit k set if rule k fails.

    Words end at ASCII white space. A null or empty text has no words and fails ``few_words``.
    """
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    hashed = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = hashed.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("hashes") >= WINDOW_WORDS, F.transform(F.sequence(F.lit(1), F.size("hashes") - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW_WORDS)))).alias("windows"),
    )
    # Only texts with a repeated window sort their windows; equal ones are then neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("windows", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.get("windows", k)["h"].eqNullSafe(x["h"])
    twice = F.filter("windows", lambda x, k: same(x, k + 1) | ((k > 0) & same(x, k - 1)))
    places = ordered.withColumn("windows", F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.transform("windows", lambda x, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("windows", k + 1) - x, F.lit(WINDOW_WORDS))))
    measured = places.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))).drop("windows")
    failed = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", failed.cast("long"))


def fails(policy: str, failed: str = "failed") -> Column:
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would be kept without it."""
    bits = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).alias("bit")) for bit, rule in enumerate(RULES) if rule in POLICIES[policy])))
    each = counts.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
    )
