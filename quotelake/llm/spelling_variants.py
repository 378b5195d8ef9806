"""Group words that differ by one letter, by walking a trie that is a table of edges.

Two words are near if they differ by exactly one inserted, deleted or replaced letter. Half
of a word is then untouched in both, at its start or at its end. So each word enters the
trie of all words at the node of its first half, and, read backwards, at that of its last.

From there states of (word, position, node, edits) advance together. At each level they are
joined with the trie's edges: a state follows its own letter, or spends its one edit on a
later letter of the alphabet or on skipping its own, as its neighbour would do the reverse.
A state without edits stops where no other word continues. One with an edit stops where no
word ends as it does; where a single word is left, it has found its neighbour or none.

Words of over ``LONGEST_WALKED`` letters would need as many levels. They are joined with
others by their untouched half instead, and compared letter by letter.

A NULL text has no words. Repeated rows count each time, and other columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.stored_tables import StoredTables
from quotelake.llm.text_columns import WORDS_REMEMBERED, text_of
from quotelake.operators.sizing import materialize

#: UTF-8 of the letters A to Z and of the characters from U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
FEWEST_LETTERS, FEWEST_COUNTED = 7, 2
#: A word's usual form occurs at least so many times as often.
USUAL = 10
#: Ends each word in the trie; it sorts before all letters.
END = "."
LONGEST_WALKED = 32
COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counted: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counted], pa.string()), pa.array(counted.values(), pa.int64())], schema=COUNTS)

    for batch in batches:
        for text in batch.column("text"):
            counted.update(LETTERS.findall(text.as_py().encode("utf-8").lower()))
            if len(counted) > WORDS_REMEMBERED:
                yield rows()
                counted.clear()
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: words of the texts, A to Z in lower case, that are long and frequent enough."""
    counted = docs.select(text_of("text").alias("text")).mapInArrow(_count_words, "word string, n long")
    long_ones = counted.filter(F.length("word") >= FEWEST_LETTERS)
    return long_ones.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= FEWEST_COUNTED)


def _bit(text: Column) -> Column:
    """One of the 64 bits of a long, picked by the hash of a text."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(text), F.lit(64)).cast("int"))


def _edges(unedited: DataFrame) -> DataFrame:
    """``node, letter, below, hashes, rests``: the trie's edges at the level of these states.

    ``below`` counts the words that go on through the edge and ``hashes`` combines their
    hashes, so it is the hash of the word where there is one. ``rests`` has a bit for each
    way in which they end.
    """
    return unedited.groupBy("node", F.col("own").alias("letter")).agg(
        F.count("*").alias("below"),
        F.bit_xor(F.xxhash64("spelt")).alias("hashes"),
        F.bit_or("rest").alias("rests"),
    )


def _advance(states: DataFrame, at: int) -> DataFrame:
    """States whose node is ``at`` letters deep, moved one letter on; ``ended`` if on a neighbour."""
    states = states.withColumns({
        "node": F.xxhash64("backwards", F.left("spelt", F.lit(at))),
        "own": F.substring("spelt", at + 1, 1),
        "ahead": F.substring("spelt", at + 2, 1),
        "rest": _bit(F.expr(f"substring(spelt, {at + 2})")),
        "later_rest": _bit(F.expr(f"substring(spelt, {at + 3})")),
    })
    edges = _edges(states.filter("word IS NULL"))
    can_edit = "word IS NULL AND own != '" + END + "'"
    # A word one letter longer may enter one level later, so a word waits for it.
    goes_on = f"below > 1 OR length(spelt) div 2 > {at}"
    follows = F.expr(f"letter = own AND IF(word IS NULL, {goes_on}, rests & rest != 0)")
    replaces = F.expr(f"{can_edit} AND letter > own AND rests & rest != 0")
    skips = F.expr(f"{can_edit} AND letter = ahead AND own != ahead AND rests & later_rest != 0")
    before, after = F.left("spelt", F.lit(at)), F.expr(f"substring(spelt, {at + 2})")
    original = F.coalesce("word", "spelt").alias("word")
    moves = F.array(
        F.when(follows, F.struct("word", "spelt")),
        F.when(replaces, F.struct(original, F.concat(before, "letter", after).alias("spelt"))),
        F.when(skips, F.struct(original, F.concat(before, after).alias("spelt"))),
    )
    moved = states.join(edges, "node").filter(follows | replaces | skips)
    moved = moved.select("backwards", "below", "hashes", F.explode(F.array_compact(moves)).alias("to"))
    alone = F.expr("to.word IS NOT NULL AND below = 1")
    moved = moved.filter(~alone | (F.col("hashes") == F.xxhash64("to.spelt")))
    return moved.select("backwards", "to.word", "to.spelt", alone.alias("ended"))


def _long_pairs(sided: DataFrame) -> DataFrame:
    """``backwards, word, spelt`` for near words of which one has over ``LONGEST_WALKED`` letters."""
    letters = F.length("spelt") - 1
    words = sided.select("backwards", "half", F.col("spelt").alias("word"), letters.alias("letters"))
    words = words.filter(F.col("letters") > LONGEST_WALKED).withColumn("start", F.xxhash64(F.left("word", F.col("half"))))
    others = sided.filter(letters >= LONGEST_WALKED).select("backwards", "spelt", letters.alias("others"))
    others = others.withColumn("half", F.explode(F.array_distinct(F.expr("array(others div 2, (others + 1) div 2)")).cast("array<int>")))
    others = others.withColumn("start", F.xxhash64(F.left("spelt", F.col("half"))))
    pairs = words.join(others, ["backwards", "half", "start"]).filter("letters - others IN (0, 1)")
    return pairs.filter(F.levenshtein("word", "spelt", 1) == 1).select("backwards", "word", "spelt")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for every two words one edit apart, both ways round."""
    tables = StoredTables(words.sparkSession, "spelling-variants")
    sided = words.select(F.lit(False).alias("backwards"), F.concat("word", F.lit(END)).alias("spelt"))
    sided = sided.union(words.select(F.lit(True), F.concat(F.reverse("word"), F.lit(END))))
    sided = tables.keep(sided.withColumn("half", F.floor((F.length("spelt") - 1) / 2).cast("int")))
    walked = sided.filter(F.length("spelt") - 1 <= LONGEST_WALKED)
    entering = {r["half"] for r in walked.select("half").distinct().collect()}
    frontier, at = None, min(entering, default=0)
    while entering or frontier is not None:
        states = walked.filter(F.col("half") == at).select("backwards", F.lit(None).cast("string").alias("word"), "spelt")
        entering.discard(at)
        if frontier is not None:
            states = states.union(frontier)
        level = tables.keep(_advance(states, at))
        frontier = level.filter("NOT ended").drop("ended")
        at += 1
        if frontier.isEmpty():
            frontier, at = None, min(entering, default=at)
    found = _long_pairs(sided)
    if tables.paths[1:]:
        levels = words.sparkSession.read.schema(level.schema).parquet(*tables.paths[1:])
        found = found.union(levels.filter("ended").select("backwards", "word", "spelt"))
    plain = [F.expr(f"trim(TRAILING '{END}' FROM {c})") for c in ("word", "spelt")]
    word, near = (F.when(F.col("backwards"), F.reverse(c)).otherwise(c) for c in plain)
    pairs = found.select(word.alias("word"), near.alias("near"))
    pairs = materialize(pairs.union(pairs.select("near", "word")).distinct())
    tables.remove()
    return pairs


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per word of ``word, n``: its usual form, the last of the forms it leads to, and neighbours.

    The form is the most frequent neighbour (of equals, the first in code-point order), if it
    occurs ``USUAL`` times as often as the word.
    """
    words = materialize(words.select("word", "n"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).join(known, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.rank") >= USUAL * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    ))
    # Each form is far more frequent than the one before, so few steps lead to the last.
    steps = forms.filter("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots.join(steps, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
