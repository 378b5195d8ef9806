"""The whole corpus pipeline on a small made-up table."""

import random

import corpus_pipeline
import numpy as np
from quotelake.llm.bpe_vocabulary import read_ranks, vocabulary_path
from quotelake.llm.bpe_codec import VOCABULARY
from quotelake.operators.sizing import work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, alike string, label string"


def made_up_documents():
    rng = random.Random(6)
    words = {"en": ["the", "house", "with", "which", "thing", "weather", "through"], "de": ["der", "nicht", "schön", "zwischen", "straße", "auch", "über"]}
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choice(words[lang]) for _ in range(40))
        rows.append((i, text, lang, f"s{i % 3}"))
    rows += [(100, rows[0][1] + " ", "de", "s0"), (101, rows[1][1] + " house", "en", None), (102, None, None, None), (103, "", None, "s1"), rows[5]]
    return [(*r, len(r[1] or ""), f"digest{r[0]}", f"alike{r[0]}", f"label{r[0]}") for r in rows]


def test_pipeline_keeps_columns_and_drops_copies(spark):
    folder, rows = work_dir(spark, "test-pipeline"), made_up_documents()
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    tokens = {rank: token for token, rank in read_ranks(vocabulary_path(VOCABULARY)).items()}
    texts = {r[0]: r[1] for r in rows}
    assert found and {r["doc_id"] for r in found} <= set(texts) - {0, 101}  # 100 is longer than its copy 0
    for r in found:
        assert [r[c] for c in ("digest", "alike", "label")] == [f"{c}{r['doc_id']}" for c in ("digest", "alike", "label")]
        # The mix takes whole texts or parts of them.
        decoded = b"".join(tokens[i] for i in np.frombuffer(r["token_ids"], "<u4").tolist()).decode()
        assert decoded in (texts[r["doc_id"]] or "") and r["n_tokens"] * 4 == len(r["token_ids"])


def test_pipeline_of_an_empty_table(spark):
    folder = work_dir(spark, "test-pipeline")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
