"""Tell the language of texts by character models learned from labelled documents.

Each language gets an interpolated Kneser-Ney model of the characters in its words. A text
is given the language whose model needs the fewest nats per character over all its words.
The models are fitted on the labelled documents that ``held_out`` leaves for training, at
most ``FIT_DOCS`` per language in an order set by a hash of the id. One in five of these
documents is kept back to calibrate the rejection: a text is rejected when it costs its
language more than halfway from that language's own words to the words of the others,
with an allowance for short texts.

A text that is NULL or has no letters is ``und`` with score 0 and counts as rejected; so
is every text if no labelled document exists. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.character_models import CharacterModels
from quotelake.llm.text_columns import WORDS_REMEMBERED, WordIds, first_of_each, held_out, map_texts, table

FIT_DOCS = 1000  # per language
LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
FIELDS = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rejected", T.BooleanType()),
]
SHORT_TEXT_ERRORS = 6  # standard errors of the mean loss that a short text may be off


class LanguageModel:
    """Character models with a calibrated bound for rejection."""

    def __init__(self, counts: dict[str, dict[str, int]], kept_back: dict[str, dict[str, int]]):
        self.models = CharacterModels(
            {lang: (list(words), np.array(list(words.values()))) for lang, words in counts.items()}
        )
        own, other, spread = [], [], []
        for i, lang in enumerate(self.models.languages):
            losses = {}
            for name in self.models.languages:
                words = kept_back.get(name) or counts[name]
                loss, length = self.models.losses(list(words))
                weight = np.array(list(words.values()), dtype=float)
                losses[name] = loss[:, i], length, weight
            loss, length, weight = losses.pop(lang)
            mean = (loss * weight).sum() / (length * weight).sum()
            own.append(mean)
            spread.append(np.sqrt(((loss - mean * length) ** 2 * weight).sum() / weight.sum()))
            foreign = [(x * w).sum() / (n * w).sum() for x, n, w in losses.values()]
            other.append(min(foreign) if foreign else 2 * mean)
        self.bound = (np.array(own) + np.maximum(own, other)) / 2
        self.spread = np.array(spread)


def labelled_words(docs: DataFrame) -> DataFrame:
    """Word counts of the documents used for fitting: ``lang, kept_back, word, n``."""
    order = ["spread", "doc_id"]
    labelled = docs.filter(~held_out() & F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text", F.xxhash64("doc_id").alias("spread")
    )
    # Ids alone tell where the sample of a language ends, so that no other texts are shuffled.
    # There is one end per language, and the driver's model holds every language anyway.
    ids = first_of_each(labelled.drop("text"), "lang", order, FIT_DOCS)
    ends = ids.groupBy("lang").agg(F.max("spread").alias("end"))
    near = labelled.join(F.broadcast(ends), "lang").filter("spread <= end").drop("end")
    chosen = first_of_each(near, "lang", order, FIT_DOCS)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    return (
        chosen.select("lang", (F.col("place") % 5 == 0).alias("kept_back"), words.alias("word"))
        .groupBy("lang", "kept_back", "word")
        .agg(F.count("*").alias("n"))
    )


def fit(docs: DataFrame) -> LanguageModel | None:
    """Fit on the driver from the word counts of a bounded number of documents."""
    counts: dict[bool, dict] = {False: defaultdict(dict), True: defaultdict(dict)}
    for row in labelled_words(docs).toLocalIterator():
        counts[row["kept_back"]][row["lang"]][row["word"]] = row["n"]
    for lang in set(counts[True]) - set(counts[False]):
        counts[False][lang] = counts[True][lang]
    return LanguageModel(counts[False], counts[True]) if counts[False] else None


def _new_judge(model: LanguageModel | None):
    known = WordIds()
    losses = np.zeros((0, len(model.models.languages) if model else 0))
    lengths = np.zeros(0, dtype=np.int64)

    def judge(ids: np.ndarray) -> tuple[str, float, bool]:
        if not len(ids) or not model:
            return UNKNOWN, 0.0, True
        length = lengths[ids].sum()
        loss = losses[ids].sum(axis=0) / length
        best = int(loss.argmin())
        allowed = model.bound[best] + SHORT_TEXT_ERRORS * model.spread[best] * np.sqrt(len(ids)) / length
        share = np.exp((loss[best] - loss) * min(length, 50))
        return model.models.languages[best], float(1 / share.sum()), bool(loss[best] > allowed)

    def step(texts: list[str]) -> dict[str, object]:
        nonlocal known, losses, lengths
        if len(known) > WORDS_REMEMBERED:
            known, losses, lengths = WordIds(), losses[:0], lengths[:0]
        words = [known.of(LETTERS.findall((text or "").lower())) for text in texts]
        fresh = list(known)[len(lengths) :]
        if fresh and model:
            loss, length = model.models.losses(fresh)
            losses, lengths = np.concatenate([losses, loss]), np.append(lengths, length)
        judged = [judge(ids) for ids in words]
        return {name: [j[i] for j in judged] for i, name in enumerate(("lang_pred", "score", "rejected"))}

    return step


def predict(docs: DataFrame, model: LanguageModel | None, keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` from each whole text.

    The model is as large as the word counts of its bounded sample allow, and goes to the
    executors once as a broadcast variable.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: _new_judge(shared.value), FIELDS, keep=keep_text)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with all their columns."""
    clashing = {f.name: f"own_{f.name}" for f in FIELDS if f.name in docs.columns}
    judged = predict(docs.withColumnsRenamed(clashing), fit(docs), keep_text=True).filter("NOT rejected")
    return judged.drop(*[f.name for f in FIELDS]).withColumnsRenamed({v: k for k, v in clashing.items()})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = table(spark, tables_dir, "documents")
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), fit(docs))
