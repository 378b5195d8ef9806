"""Mix sources to target weights by packing words into fixed-length blocks.

The words of a source form one long stream, cut into blocks of ``BLOCK_WORDS``. The mix is
a number of output shards. For each shard a multinomial draw says how many blocks come
from each source. The slots of a source are mapped to its blocks through a pseudorandom
permutation per epoch, so a block repeats only after all others of its source were used.

Weights 1, 2, 3 repeat over the sources in code-point order (NULL last) and share all
words. A source gives at most ``MOST_EPOCHS`` times its size; what it cannot give goes to
the others by weight. Everything is seeded and independent of file and task layout, so a
rerun gives the same mix. A document without words is never taken, an empty table gives
an empty mix, and repeated rows are separate parts of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.text_columns import table, text_of
from quotelake.operators.sizing import materialize

BLOCK_WORDS = 128
MOST_EPOCHS = 3
SEED = 20250602
#: Draws are made on the driver, in a table of at most this many shards times sources.
MOST_DRAWS = 200_000
LEAST_SHARD_BLOCKS = 4096
#: A task maps about this many slots to blocks.
TASK_SLOTS = 100_000
#: Documents of one source are laid out in groups of about this many.
GROUP_ROWS = 50_000
PLAN = pa.schema(
    [
        ("source_no", pa.int64()),
        ("source", pa.string()),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        ("blocks", pa.int64()),
        ("slots", pa.int64()),
    ]
)


def target_words(sizes: list[int], weights: list[float]) -> list[float]:
    """Share the total of ``sizes`` by weight, no target above ``MOST_EPOCHS`` sizes."""
    targets = [0.0] * len(sizes)
    rest, open_ = float(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > MOST_EPOCHS * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(MOST_EPOCHS * sizes[i])
            rest -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_shards(slots: list[int], seed: int = SEED) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source, first slot, slots) of every draw; the slots of a source add up.

    Each shard is a multinomial draw by what the sources still have to give. The last
    shard takes what is left.
    """
    total, rng = sum(slots), np.random.default_rng(seed)
    shards = max(1, min(total // LEAST_SHARD_BLOCKS, MOST_DRAWS // max(1, len(slots))))
    left = np.array(slots, dtype=np.int64)
    for shard in range(shards):
        if shard == shards - 1 or not left.sum():
            drawn = left.copy()
        else:
            drawn = np.minimum(left, rng.multinomial(total // shards, left / left.sum()))
        first = np.array(slots) - left
        yield from ((shard, int(i), int(first[i]), int(drawn[i])) for i in np.flatnonzero(drawn))
        left = left - drawn


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1: a Feistel network, walked until it lands inside."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng([SEED, key]).integers(1, 2**63, 4, dtype=np.uint64)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _slots_to_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for draw in frame.itertuples():
            for start in range(draw.first, draw.first + draw.slots, 100_000):
                slot = np.arange(start, min(start + 100_000, draw.first + draw.slots))
                epoch, within = slot // draw.blocks, slot % draw.blocks
                block = np.empty_like(slot)
                for e in np.unique(epoch):
                    block[epoch == e] = permuted(within[epoch == e], draw.blocks, draw.source_no * MOST_EPOCHS + int(e))
                yield pd.DataFrame(
                    {"source_no": draw.source_no, "block": block, "epoch": epoch, "shard": draw.shard, "slot": slot}
                )


def lay_out(docs: DataFrame) -> DataFrame:
    """Number every document and place it in its source's stream of words.

    The order within a source follows a hash of the row. Documents are summed in groups
    of bounded size, then the groups are, so no task holds a whole source.
    """
    text = text_of("text")
    sized = materialize(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
            F.md5(text).alias("text_key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = 1 + sized.count() // GROUP_ROWS
    order = F.xxhash64("doc_id", "text_key")
    sized = sized.withColumn("spread", order).withColumn("part", F.pmod("spread", F.lit(groups)))
    within = Window.partitionBy("source", "part").orderBy("spread", "doc_id", "text_key", "row")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    placed = sized.withColumn("in_part", F.sum("size").over(within) - F.col("size"))
    joined = placed.alias("d").join(
        parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part"))
    )
    return materialize(joined.select("d.row", "doc_id", "d.source", "size", "text_key", (F.col("part_start") + F.col("in_part")).alias("start")))


def source_plan(placed: DataFrame) -> list[dict]:
    """Size, target, blocks and slots of each source: one small row per source."""
    rows = placed.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = target_words([r["size"] for r in rows], [1 + i % 3 for i in range(len(rows))])
    plan = []
    for i, (r, target) in enumerate(zip(rows, targets, strict=True)):
        blocks = -(-r["size"] // BLOCK_WORDS)
        slots = min(MOST_EPOCHS * blocks, round(target * blocks / r["size"])) if blocks else 0
        plan.append(
            {"source_no": i, "source": r["source"], "source_size": r["size"], "target": target, "blocks": blocks, "slots": slots}
        )
    return plan


def small_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Rows of the driver as a DataFrame.

    They go through Arrow: for a list of rows Spark starts Python processes of another kind
    on the executors, which then stay in memory beside those of the next steps.
    """
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema))


def drawn_blocks(spark: SparkSession, plan: list[dict]) -> DataFrame:
    """Every slot of the mix: the source, block and epoch it holds, and its shard."""
    draws = [(s, i, first, n, plan[i]["blocks"]) for s, i, first, n in draw_shards([p["slots"] for p in plan])]
    names = ["shard", "source_no", "first", "slots", "blocks"]
    table_ = small_table(spark, draws, pa.schema([(name, pa.int64()) for name in names]))
    fields = "source_no long, block long, epoch long, shard long, slot long"
    tasks = max(1, min(len(draws), sum(p["slots"] for p in plan) // TASK_SLOTS))
    return table_.repartition(tasks, "shard", "source_no").mapInPandas(_slots_to_blocks, fields)


def _plan_table(spark: SparkSession, plan: list[dict]) -> DataFrame:
    return small_table(spark, [tuple(p.values()) for p in plan], PLAN)


def taken_spans(placed: DataFrame, plan: list[dict]) -> DataFrame:
    """The word ranges that the mix takes from each document, once per epoch."""
    spark = placed.sparkSession
    sources = _plan_table(spark, plan).select("source", "source_no")
    named = placed.join(sources, placed["source"].eqNullSafe(sources["source"])).drop("source")
    end = F.col("start") + F.col("size")
    touched = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    pieces = named.filter("size > 0").select("*", F.explode(touched).alias("block"))
    # Spark would guess the size of the slots from the few draws they come from, and broadcast them.
    return pieces.join(drawn_blocks(spark, plan).hint("merge"), ["source_no", "block"]).select(
        "row",
        "text_key",
        "doc_id",
        "epoch",
        (F.greatest("start", F.col("block") * BLOCK_WORDS) - F.col("start")).alias("from_word"),
        (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - F.col("start")).alias("to_word"),
    )


def mixed_words(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken from it."""
    placed = lay_out(docs)
    plan = source_plan(placed)
    taken = taken_spans(placed, plan).groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    sources = _plan_table(docs.sparkSession, plan).select(F.col("source").alias("name"), "source_size", "target")
    return (
        placed.join(taken, "row", "left")
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def _row_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``, which only rows alike in id, source and text share."""
    text_key = F.md5(text_of("text")).alias("text_key")
    return docs.withColumn("_key", F.to_json(F.struct("doc_id", "source", text_key)))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document with the words taken from it, with all its columns.

    A document comes once for each epoch that takes from it. Taken whole it keeps its text;
    else its text is the taken words with the space that follows them. Of rows alike in id,
    source and text, the other columns of one are used for all.
    """
    placed = lay_out(docs)
    key = F.to_json(F.struct("doc_id", "source", "text_key")).alias("_key")
    spans = taken_spans(placed, source_plan(placed)).groupBy("row", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("_spans"),
        F.sum(F.col("to_word") - F.col("from_word")).alias("_taken"),
    )
    spans = placed.select("row", "size", key).join(spans, "row").select("_key", "_spans", (F.col("_taken") == F.col("size")).alias("_whole"))
    keyed = _row_key(docs)
    alike = materialize(placed.groupBy(key).count().filter("count > 1").select("_key"))
    if not alike.isEmpty():
        once = keyed.join(alike, "_key", "left_semi").dropDuplicates(["_key"])
        keyed = keyed.join(alike, "_key", "left_anti").unionByName(once)
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    mixed = keyed.join(spans, "_key").withColumn("_words", F.when(~F.col("_whole"), words))
    runs = F.transform(
        "_spans", lambda s: F.slice("_words", (s["from_word"] + 1).cast("int"), (s["to_word"] - s["from_word"]).cast("int"))
    )
    taken = F.when(F.col("_whole"), F.col("text")).otherwise(F.concat_ws("", F.flatten(runs)))
    return mixed.withColumn("text", taken).select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each."""
    return mixed_words(table(spark, tables_dir, "documents")).drop("source")
