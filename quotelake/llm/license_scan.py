"""Find licence notices in texts by MinHash bands over overlapping windows.

Texts and templates are read as lower-case words of letters and digits, in shingles of
five words. Each template is signed with ``BANDS`` one-row MinHash bands. A text window
as long as the template meets it in some band with probability ``1 - (1 - s) ** BANDS``
for a Jaccard similarity ``s``: windows start often enough that a notice with 75% of its
shingles intact has ``s`` of about 0.5 or more in its best window, so 16 bands miss it less
than once in 60,000. Retrieved templates are verified by exact shingle containment.
A template of fewer than five words is one shingle of its own length: it is found where the
text has the same words in a row.

Licences whose names differ by one word or number are told apart by exact names: where the
text has words such as "under" or "terms of", or a heading, the name that follows is read. A template that
other licences share counts only where none of them is found.

A band can only meet where the text holds the template's minimal shingle itself. Texts
without any of these shingles therefore skip the windows, with no change in the result.

One row per document. A NULL or empty text has no licences. Repeated rows are
scanned one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.license_templates import BEFORE_NAME, NAMES, TEMPLATES, UNLESS
from quotelake.llm.text_columns import shingle_hashes, split_words, table, text_of

BANDS = 16
CONTAINMENT = 75  # per cent of a template's shingles
NOT_IN_WORDS = r"[^\p{L}\p{N}]+"
NAME_WORDS = 24  # read after words that come before a name


def _shingles(df: DataFrame, text: Column, *kept: str) -> DataFrame:
    words = df.select(*kept, split_words(F.lower(text), NOT_IN_WORDS).alias("_words"))
    line = F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))
    return words.select(*kept, shingle_hashes("_words").alias("shingles"), line.alias("line"))


def _signature(shingles: Column) -> Column:
    """One minimum per band, each under its own order of the shingles."""
    return F.array(*[F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(b)))) for b in range(BANDS)])


def signed_templates(spark: SparkSession, templates: list[tuple[str, str]]) -> list:
    """The templates' words, shingles, band signatures and each band's minimal shingle.

    Templates of fewer than five words have their words only.
    """
    rows = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(templates)], "id int, license string, text string")
    shingled = _shingles(rows, F.col("text"), "id", "license").filter(F.trim("line") != "")
    least = [
        F.array_min(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(b)).alias("h"), s.alias("s"))))["s"]
        for b in range(BANDS)
    ]
    return shingled.select(
        "id",
        "license",
        "line",
        F.array_distinct("shingles").alias("shingles"),
        _signature(F.col("shingles")).alias("bands"),
        F.array_compact(F.array_distinct(F.array(*least))).alias("minimal"),
    ).collect()


def _longs(values) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _retrieved(template) -> Column:
    """True if some window as long as the template shares a band with it."""
    length = len(template["shingles"])
    stride = max(1, length // 4)
    last = F.greatest(F.size("shingles") - 1, F.lit(0))
    starts = F.sequence(F.lit(0), last, F.lit(stride))

    def meets(start: Column) -> Column:
        window = F.slice("shingles", start + 1, length)
        bands = [
            F.array_min(F.transform(window, lambda s: F.xxhash64(s, F.lit(b)))) == F.lit(value)
            for b, value in enumerate(template["bands"])
        ]
        return reduce(lambda a, b: a | b, bands)

    possible = F.arrays_overlap("shingles", _longs(template["minimal"]))
    return F.when(possible, F.exists(starts, meets)).otherwise(False)


def _notice(license: str, unless: list[str]) -> Column:
    others = F.array(*[F.lit(other) for other in unless]).cast("array<string>")
    return F.struct(F.lit(license).alias("license"), others.alias("unless"))


def _named(names: dict[str, str]) -> Column:
    """The notices that name a licence, from the words in ``after``."""
    start = r"(?:\|| or| and)(?: either)?(?: of)?(?: the| an?)? "
    patterns = {license: F.lit(f"{start}(?:{name})(?= )") for license, name in names.items()}
    return F.array(*[F.when(F.rlike("after", pattern), _notice(license, [])) for license, pattern in patterns.items()])


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, names: dict[str, str] = NAMES
) -> DataFrame:
    """Per document: the sorted licences of the notices found in its whole text."""
    signed = signed_templates(docs.sparkSession, templates)
    after = F.regexp_extract_all("line", F.lit(f"(?:{BEFORE_NAME})(?=((?: [^ ]+){{1,{NAME_WORDS}}}))"), F.lit(1))
    shingled = _shingles(docs, text_of("text"), "doc_id")
    shingled = shingled.withColumn("after", F.concat(F.lit("|"), F.array_join(after, " |"), F.lit(" ")))
    minimal = sorted({s for t in signed for s in t["minimal"]})

    def notice(template) -> Column:
        return _notice(template["license"], UNLESS.get(templates[template["id"]][1], []))

    def found(template) -> Column:
        wanted = _longs(template["shingles"])
        held = 100 * F.size(F.array_intersect(wanted, F.col("shingles"))) >= CONTAINMENT * len(template["shingles"])
        return F.when(_retrieved(template) & held, notice(template))

    long = [found(t) for t in signed if t["shingles"]]
    short = [F.when(F.contains("line", F.lit(t["line"])), notice(t)) for t in signed if not t["shingles"]]
    none = F.array().cast("array<struct<license:string,unless:array<string>>>")
    parts = [F.array(*short)] if short else [none]
    if long:
        parts.append(F.when(F.arrays_overlap("shingles", _longs(minimal)), F.array(*long)).otherwise(none))
    if names:
        parts.append(F.when(F.length("after") > 2, _named(names)).otherwise(none))
    notices = shingled.select("doc_id", F.array_compact(F.concat(*parts)).alias("notices"))
    counted = F.filter("notices", lambda n: ~F.arrays_overlap(n["unless"], F.col("notices.license")))
    licenses = F.array_distinct(F.transform(counted, lambda n: n["license"]))
    return notices.select("doc_id", F.array_sort(licenses).alias("licenses"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    return found.withColumn("has_license", F.size("licenses") > 0)
