"""Quality rules kept as a ledger of failure bits, so that policies can change later.

Each rule is evaluated once per document. The ledger stores the measurements and one
failure bit per rule. A policy is a versioned choice of rules: applying one, or asking
what each of its rules removes alone, reads only the bits and never the texts again.

A NULL or empty text has no words: all its measurements are 0 and it fails ``few_words``.
Repeated rows are judged one by one, and an empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text_columns import SHINGLE_WORDS, shingle_hashes, split_words, table, text_of

#: Rule name to failure condition. A rule's bit is its position here: append, never reorder.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Policy versions. ``base`` is the part that every later version includes.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(version: str) -> int:
    return sum(rule_bit(rule) for rule in POLICIES[version])


def passes(version: str) -> Column:
    """True where none of the policy's rules failed."""
    return F.col("failed_rules").bitwiseAND(policy_mask(version)) == 0


def _repeated_positions(placed: str) -> Column:
    """Start positions of the runs that occur twice or more, from runs sorted by hash."""

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x["run"] == other["run"], F.lit(False))

    again = F.filter(placed, lambda x, i: same(x, F.get(placed, i - 1)) | same(x, F.get(placed, i + 1)))
    return F.sort_array(F.transform(again, lambda x: x["at"]))


def _covered_words(starts: str) -> Column:
    """Number of words under the runs that begin at these sorted positions."""
    steps = F.transform(
        starts,
        lambda at, i: F.least(F.lit(SHINGLE_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(SHINGLE_WORDS))),
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per document: the measurements and ``failed_rules``, one bit per rule of ``RULES``."""
    text = text_of("text")
    # Each select computes arrays that the next one reads by name, so none is built twice.
    split = docs.select(
        "doc_id",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        shingle_hashes("words").alias("runs"),
    )
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Only a text that repeats a run at all pays for finding where.
    placed = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    measured = (
        counted.select(*counts, F.when(repeats, placed).alias("placed"))
        .select(*counts, _repeated_positions("placed").alias("starts"))
        .select(*counts, F.coalesce(_covered_words("starts"), F.lit(0)).alias("n_repeat_words"))
    )
    bits = [F.when(F.expr(condition), F.lit(rule_bit(rule))).otherwise(0) for rule, condition in RULES.items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy removes: ``failed`` documents, and ``failed_only`` by it.

    The ledger is first counted by its distinct bit sets, of which there are few.
    """
    mask = policy_mask(version)
    sets = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bit(r)).alias("bit")) for r in POLICIES[version]])
    )
    each = sets.select("*", rules.alias("r")).select("bits", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_only"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, and whether the current policy keeps it."""
    return rule_ledger(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("v2").alias("kept"),
        "failed_rules",
    )
