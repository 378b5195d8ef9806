"""Allow or block page URLs by host rules, and by boosted trees where no rule fits.

The URLs that a rule decides are the labelled ones. Gradient-boosted trees learn from them
how allowed and blocked URLs look: length, depth, share of digits, entropy, number of
parameters, and the share of all pages whose host has the same suffix. The suffix is what
follows the host's first dot. Shares under ``COMMON`` count as none, so few suffixes have one.

Where all decided URLs of a top-level name have one verdict, the name alone would tell the
label, and the trees would learn nothing else. Such URLs are not learned from. They and a
quarter of the others, chosen by a hash of the URL, test the trees instead: a URL is blocked
only if it scores above ``SPARED`` of the allowed URLs among them. Every decided URL is either
learned from or tested with.

A NULL URL, or one without ``://``, has an empty host and path. Without blocked and allowed
examples to learn from, or allowed ones to test with, what no rule decides is allowed.
Repeated rows are judged one by one, and an empty table gives an empty result. Other columns
stay as they are, but for those named like a result, which are replaced.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text_columns import table

#: Host, path prefix and verdict. A rule also holds for subdomains; the longest wins.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SPARED = 0.99  # share of the allowed test URLs
COMMON = 0.001  # share of all pages
SEED = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "digit_share", "entropy", "parameters", "host_parts", "suffix_share"]
RESULTS = ["host", "path", "rule", "verdict"]


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host``, with A-Z in lower case, and ``path``."""
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def with_rule(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add the rule that fits best and its verdict, both NULL where none fits."""

    def fits(host: str, path: str) -> Column:
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        return own & F.col("path").startswith(path)

    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return pages.withColumns(
        {
            "rule": F.coalesce(*[F.when(fits(h, p), F.lit(h + p)) for h, p, _ in ordered]),
            "rule_verdict": F.coalesce(*[F.when(fits(h, p), F.lit(v)) for h, p, v in ordered]),
        }
    )


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)

    def bits(char: Column) -> Column:
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return -share * F.log2(share)

    chars = F.array_distinct(F.array_remove(F.split(text, ""), ""))
    return F.aggregate(chars, F.lit(0.0), lambda total, char: total + bits(char))


def with_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features, and ``name_mixed``: the top-level name has blocked and allowed URLs."""
    url = F.coalesce("url", F.lit(""))
    name, suffix = F.substring_index("host", ".", -1), F.regexp_replace("host", r"^[^.]*\.", "")
    lexical = pages.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": (F.size(F.split("path", "/")) - 1).cast("double"),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]+", "")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": F.coalesce(_entropy(url), F.lit(0.0)),
            "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
            "host_parts": F.size(F.split("host", r"\.")).cast("double"),
            "name": name,
            "suffix": suffix,
        }
    )
    # Both tables are small whatever the input: at most 1 / COMMON suffixes reach that share,
    # and only top-level names that rules tell apart can be mixed.
    n_pages = pages.count()
    common = pages.groupBy(suffix.alias("suffix")).agg((F.count("*") / F.lit(max(n_pages, 1))).alias("suffix_share"))
    verdicts = pages.filter("rule IS NOT NULL").groupBy(name.alias("name")).agg(F.count_distinct("rule_verdict").alias("verdicts"))
    mixed = verdicts.filter("verdicts > 1").select("name", F.lit(True).alias("name_mixed"))
    known = lexical.join(F.broadcast(common.filter(F.col("suffix_share") >= COMMON)), "suffix", "left")
    known = known.join(F.broadcast(mixed), "name", "left")
    return known.fillna(0.0, ["suffix_share"]).fillna(False, ["name_mixed"])


def judge(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages."""
    others = [F.col(f"`{c}`") for c in pages.columns if c not in RESULTS]
    ruled = with_rule(with_parts(pages.select(F.struct(*others).alias("page"), "url")))
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(ruled))
    labelled = described.filter("rule IS NOT NULL").select(
        "features",
        F.when(F.col("rule_verdict") == "block", 1.0).otherwise(0.0).alias("label"),
        (F.col("name_mixed") & (F.pmod(F.xxhash64("url"), F.lit(4)) != 0)).alias("learned"),
    )
    by_rule_only = ruled.withColumn("verdict", F.coalesce("rule_verdict", F.lit("allow"))).select("page.*", *RESULTS)
    examples = labelled.filter("learned").select("features", "label").persist()
    try:
        if examples.select("label").distinct().count() < 2:
            return by_rule_only
        model = GBTClassifier(maxIter=12, maxDepth=3, seed=SEED).fit(examples)
    finally:
        examples.unpersist()
    score = vector_to_array("probability")[1]
    allowed = labelled.filter("NOT learned AND label = 0")
    usual = model.transform(allowed).agg(F.percentile_approx(score, SPARED)).first()[0]
    if usual is None:
        return by_rule_only
    learned = F.when((F.col("prediction") == 1) & (score > usual), "block").otherwise("allow")
    return model.transform(described).withColumn("verdict", F.coalesce("rule_verdict", learned)).select("page.*", *RESULTS)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")
