"""Score the quality of texts by attention over all their passages.

A text is cut into passages of ``PASSAGE_WORDS`` words. Each is described by its share of
character classes and by how its words vary and repeat. A gated attention, learned from
document labels alone, decides how much each passage counts for the text's score.

The model is fitted on the labelled documents that ``held_out`` leaves for training, at
most ``FIT_DOCS`` per label in an order set by a hash of the id, weighted back to the
labels' true shares. An id with several labels counts by its lowest. A NULL or empty text
is scored as one passage without words. Without labels every score is 0.5.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.attention_model import AttentionModel
from quotelake.llm.text_columns import first_of_each, held_out, map_texts, table, text_of

FIT_DOCS = 2000  # per label
PASSAGE_WORDS = 128
GOOD = 0.7


def byte_classes() -> np.ndarray:
    """Letters by case, digits, bytes beyond ASCII and the rest; each punctuation mark alone."""
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    classes = np.zeros(256, dtype=np.int64)
    classes[128:] = 1
    for b in range(128):
        char = chr(b)
        classes[b] = 2 if char.islower() else 3 if char.isupper() else 4 if char.isdigit() else classes[b]
    for i, b in enumerate(marks):
        classes[b] = 5 + i
    return classes


CLASSES = byte_classes()
N_FEATURES = int(CLASSES.max()) + 1 + 4


def describe(words: list[bytes]) -> np.ndarray:
    """Features of one passage."""
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if words:
        joined = np.frombuffer(b"".join(words), dtype=np.uint8)
        out[:-4] = np.sqrt(np.bincount(CLASSES[joined], minlength=N_FEATURES - 4) / len(joined))
        out[-4] = len(set(words)) / len(words)
        out[-3] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        out[-2] = np.log(len(joined) / len(words))
        out[-1] = np.log(len(words)) / np.log(PASSAGE_WORDS)
    return out


def passages_of(text: str) -> np.ndarray:
    """Features of all passages; a text without words has one."""
    words = text.encode("utf-8").split()
    return np.stack([describe(words[i : i + PASSAGE_WORDS]) for i in range(0, max(1, len(words)), PASSAGE_WORDS)])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Texts and labels of the documents used for fitting, and how many each label has."""
    known = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    chosen = first_of_each(known, "quality", [F.xxhash64("doc_id"), "doc_id"], FIT_DOCS)
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    # At most FIT_DOCS ids per label: small enough to send to every executor.
    texts = docs.select("doc_id", text_of("text").alias("text"))
    return texts.join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id"), totals


def fit(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Fit on the driver from the passage features of a bounded number of documents."""
    sample, totals = labelled_sample(docs, labels)
    features = [T.StructField("passages", T.BinaryType())]
    described = map_texts(
        sample, lambda: lambda texts: {"passages": [passages_of(t).astype("<f4").tobytes() for t in texts]}, features
    )
    rows = sorted(described.collect(), key=lambda r: (r["doc_id"], r["passages"]))
    if len(totals) < 2 or len({r["quality"] for r in rows}) < 2:
        return None
    texts = [np.frombuffer(r["passages"], "<f4").reshape(-1, N_FEATURES).astype(float) for r in rows]
    found = np.array([r["quality"] for r in rows], dtype=float)
    share = {label: n / (found == label).sum() for label, n in totals.items()}
    return AttentionModel(N_FEATURES).fit(texts, found, np.array([share[int(label)] for label in found]))


def score(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Replace ``text`` with ``score``, the chance that its quality label is 1."""

    def step(texts: list[str]) -> dict[str, object]:
        if model is None:
            return {"score": [0.5] * len(texts)}
        return {"score": [float(model.scores(p, np.array([len(p)]))[0]) for p in map(passages_of, texts)]}

    texts = docs.withColumn("text", text_of("text"))
    return map_texts(texts, lambda: step, [T.StructField("score", T.DoubleType())])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = table(spark, tables_dir, "documents")
    model = fit(docs, table(spark, tables_dir, "labels"))
    scored = score(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))
