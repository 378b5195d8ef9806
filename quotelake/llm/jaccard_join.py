"""Link near-duplicate texts by an exact Jaccard join on five-word shingles.

Two texts link when their shingle sets have a Jaccard similarity of at least 0.75. Such
texts share a shingle in their prefixes, the first quarter of each set and one more, under
any global order of shingles. The join uses this several times:

1. With the rarest shingles first, a text whose prefix is full of shingles that no other
   text holds links with nothing. One counting pass removes these texts, usually most.
2. For the rest, ``ORDERS`` global orders are laid out, all from rare to common but with
   different ties. A pair is a candidate only if it shares a prefix shingle in every one.
3. Candidates are verified on whole sets, unless earlier links already connect them.

Shingles with the same holders stand together in every order and count as one, so a
passage that many texts quote is one entry of a prefix, not one for each of its shingles.

Texts that can reach each other through prefixes form a neighbourhood. A small one is
compared within one cell. In a large one, the holders of each prefix entry are first
compared with one leader. After that only holders outside the entry's main component are
compared with the entry's other holders, so a huge group of copies costs little more than
one pass, and no link is missed. Near copies of one text share many entries, so the entries
of one leader, or of a whole neighbourhood, are compared as one wherever fewer rows then
travel. A text is not sent to every other once for each entry that they share.

A NULL text or one without words has no shingles and links with nothing; its component is
its own id. Copies and repeated rows belong together. A component is named by its smallest
id that is not NULL. Shingles are compared by 64-bit hashes. An empty table gives an empty
result, and columns of any name pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.graph_components import connected_components
from quotelake.llm.shingle_sets import Shingler, add_up_shares, count_shared, deal_shingles
from quotelake.llm.stored_tables import StoredTables
from quotelake.llm.text_columns import map_texts, table, text_of
from quotelake.operators.sizing import materialize

SIMILARITY = 75  # per cent
ORDERS = 3
BLOCK = 512  # texts
BLOCK_SHINGLES = 500_000
COLUMNS_AT_ONCE = 4096
MOST_PLACES = 2**27  # bits of a bitmap of keys: 16 MB
SHEET_FIELDS = "part long, block long, keys binary, owners binary, counts binary, shingles binary"
TOTAL_FIELDS = "block long, keys binary, owners binary, counts binary, shared binary"
SHARE_FIELDS = "text_key binary, n_shingles long, shared long"
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_shares(texts: DataFrame) -> DataFrame:
    """Per distinct text: its number of shingles, and how many other texts hold at most.

    Shingles travel packed, one row for each block of texts and task, as the blocks of a
    shuffle do, and so do the counts on their way back.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sheets = texts.mapInArrow(deal_shingles(parts), SHEET_FIELDS)
    totals = sheets.groupBy("part").applyInArrow(count_shared, TOTAL_FIELDS)
    shares = totals.groupBy("block").applyInArrow(add_up_shares, SHARE_FIELDS)
    return shares.groupBy("text_key").agg(F.max("n_shingles").alias("n_shingles"), F.max("shared").alias("shared"))


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few others, found without a shuffle of ``rows``.

    Every task gets a bitmap of the hashes of ``keys``, of two bytes a key and at most
    ``MOST_PLACES`` bits. A fuller bitmap lets more of the other rows pass.
    """
    places = min(16 * (1 + keys.count()), MOST_PLACES)
    place = F.pmod(F.xxhash64(key), F.lit(places)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = keys.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmap), bucket == F.col("bucket")).filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(*rows.columns)


def shingled(texts: DataFrame, possible: DataFrame) -> DataFrame:
    """``id, text_key, shingles`` of distinct texts with a ``possible`` key.

    To be stored, as a second run may number them anew.
    """

    def new_step():
        shingler = Shingler()
        return lambda batch: {"shingles": [shingler.of(t).view(np.int64) for t in batch]}

    distinct = likely_among(texts, possible, "text_key").groupBy("text_key").agg(F.first("text").alias("text"))
    distinct = distinct.join(possible, "text_key")
    sets = map_texts(distinct, new_step, [T.StructField("shingles", T.ArrayType(T.LongType()))])
    return sets.withColumn("id", F.monotonically_increasing_id())


def with_prefixes(sets: DataFrame) -> DataFrame:
    """``id, shingles`` and the prefix of each order, for texts whose prefixes others share.

    An entry of a prefix stands for all its shingles that the same texts hold.
    """
    # Shuffled once and read twice. No id is NULL; said here, as Spark would infer it for one of the reads only.
    each = sets.filter("id IS NOT NULL").select("id", F.explode("shingles").alias("shingle")).repartition("shingle")
    held = each.groupBy("shingle").agg(F.count("*").alias("held"), F.bit_xor(F.xxhash64("id")).alias("holders"))
    held = held.filter("held > 1").withColumn("holders", F.xxhash64("held", "holders"))
    shared = each.join(held, "shingle").groupBy("id").agg(F.collect_list(F.struct("held", "holders")).alias("shared"))
    # Shingles that no other text holds come first in every order and fill part of the prefix.
    needed = F.ceil(F.size("shingles") * SIMILARITY / 100)
    rest = F.greatest(F.size("shared") - needed + 1, F.lit(0)).cast("int")

    def prefix(order: int):
        exact = F.lit(order == 0)
        ranked = F.transform(
            "shared",
            lambda s: F.struct(
                F.when(exact, s["held"]).otherwise(F.floor(F.log2(s["held"]))).alias("rarity"),
                F.xxhash64(s["holders"], F.lit(order)).alias("tie"),
                s["holders"].alias("holders"),
            ),
        )
        return F.array_distinct(F.transform(F.slice(F.sort_array(ranked), 1, rest), lambda s: s["holders"]))

    both = sets.select("id", "shingles").join(shared, "id").filter(rest > 0)
    return both.select("id", "shingles", *[prefix(k).alias(f"prefix_{k}") for k in range(ORDERS)])


def neighbourhoods(entries: DataFrame) -> DataFrame:
    """``id, hood``: texts connected through shared ``entry`` values."""
    leaders = entries.groupBy("entry").agg(F.min("id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    edges = entries.join(leaders, "entry").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    return connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("hood"))


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    array = column.combine_chunks()
    values, offsets = array.values.to_numpy(zero_copy_only=False), array.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _share_prefix(prefixes: list[np.ndarray]) -> np.ndarray:
    """Which pairs of texts have a prefix shingle in common."""
    together = np.eye(len(prefixes), dtype=bool)
    shingles, owner = np.concatenate(prefixes), np.repeat(np.arange(len(prefixes)), [len(p) for p in prefixes])
    order = np.argsort(shingles, kind="stable")
    cuts = np.flatnonzero(np.diff(shingles[order])) + 1
    for owners in {tuple(o) for o in np.split(owner[order], cuts) if len(o) > 1}:
        together[np.ix_(owners, owners)] = True
    return together


def _shared_counts(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``rows`` has in common with each text."""
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(shingles, return_inverse=True, return_counts=True)
    column, owner = column[held[column] > 1], owner[held[column] > 1]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(rows), len(sets)), dtype=np.float32)
    starts = np.append(True, np.diff(column) != 0)
    column = np.cumsum(starts) - 1
    for first in range(0, column[-1] + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS_AT_ONCE]))
        held_by = np.zeros((len(sets), COLUMNS_AT_ONCE), dtype=np.float32)
        held_by[owner[part], column[part] - first] = 1
        both += held_by[rows] @ held_by.T
    return both.astype(np.int64)


def link_cell(cell: pa.Table) -> pa.Table:
    """Links that connect the texts of one cell, at most one fewer than texts.

    Only pairs with an ``active`` text and different labels are compared, and of these only
    pairs that share an entry in every prefix the cell has.
    """
    ids, active = cell["id"].to_numpy(), cell["active"].to_numpy()
    _, labels = np.unique(cell["label"].to_numpy(), return_inverse=True)
    sets = _lists(cell["shingles"])
    sizes = np.array([len(s) for s in sets])
    candidates = np.minimum.outer(sizes, sizes) * 100 >= SIMILARITY * np.maximum.outer(sizes, sizes)
    candidates &= active[:, None] & (labels[:, None] != labels)
    for prefix in [name for name in cell.column_names if name.startswith("prefix_")]:
        if candidates.any():
            candidates &= _share_prefix(_lists(cell[prefix]))
    links = []
    rows = np.flatnonzero(candidates.any(axis=1))
    if len(rows):
        both = _shared_counts(sets, rows)
        similar = candidates[rows] & (100 * both >= SIMILARITY * (sizes[rows, None] + sizes - both))
        for i, others in zip(rows, similar):
            others = np.flatnonzero(others)
            while len(others := others[labels[others] != labels[i]]):
                links.append((ids[i], ids[others[0]]))
                labels[labels == labels[others[0]]] = labels[i]
    return pa.table([[a for a, _ in links], [b for _, b in links]], schema=LINKS)


def _link(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys).applyInArrow(link_cell, "a long, b long")


def _numbers(count: str):
    """One row for each number from 0 up to the count."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _blocks_needed():
    """How many blocks hold the rows of a group, by their number and their shingles ``n``."""
    return F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES))


def leader_cells(entries: DataFrame) -> DataFrame:
    """The holders of each entry, in blocks, with the entry's leader as the one active text.

    The leader comes first in a random order of all texts, so the entries of a group of
    copies have few leaders between them, and a text meets each of them once.
    """
    led = entries.select("leader", "id", "n").filter("leader != id").distinct()
    blocks = led.groupBy("leader").agg(_blocks_needed().alias("blocks"))
    members = led.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks", "n")
    leading = blocks.select("leader", F.col("leader").alias("id"), _numbers("blocks").alias("block"))
    cells = members.withColumn("active", F.lit(False)).unionByName(leading.withColumn("active", F.lit(True)))
    return cells.withColumn("label", F.col("id"))


def merged_entries(entries: DataFrame, whole: str) -> DataFrame:
    """Make one entry of all those with the same ``whole``, where fewer rows then travel to cells."""
    rows = F.count("*") * _blocks_needed()
    apart = entries.groupBy(whole, "entry").agg(rows.alias("rows")).groupBy(whole).agg(F.sum("rows").alias("apart"))
    together = entries.select(whole, "id", "n").distinct().groupBy(whole).agg(rows.alias("together"))
    merge = apart.join(together, whole).select(whole, (F.col("together") <= F.col("apart")).alias("merge"))
    entry = F.when(F.col("merge"), F.xxhash64(whole)).otherwise(F.col("entry"))
    return entries.join(merge, whole).withColumn("entry", entry).drop("merge", whole).distinct()


def mixed_cells(entries: DataFrame, links: DataFrame, tables: StoredTables) -> DataFrame:
    """For entries whose holders are not all linked: those outside the main component meet all."""
    found = connected_components(links).withColumnRenamed("node", "id")
    labels = F.coalesce("component", "id").alias("label")
    labelled = tables.keep(entries.join(found, "id", "left").select("entry", "id", "n", labels))
    main = labelled.groupBy("entry", "label").count().groupBy("entry").agg(F.max_by("label", "count").alias("main"))
    outside = labelled.join(main, "entry").filter("label != main").drop("main")
    groups = outside.groupBy("entry").agg(_blocks_needed().alias("groups"))
    sizes = groups.join(labelled.groupBy("entry").agg(_blocks_needed().alias("blocks")), "entry")
    asking = outside.join(sizes, "entry").withColumn("group", F.pmod(F.xxhash64("id", F.lit(2)), "groups"))
    asking = asking.select("entry", "id", "label", "group", _numbers("blocks").alias("block"), F.lit(True).alias("active"))
    asked = labelled.join(sizes, "entry").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    asked = asked.select("entry", "id", "label", _numbers("groups").alias("group"), "block", F.lit(False).alias("active"))
    return asking.unionByName(asked)


def near_links(prefixed: DataFrame, tables: StoredTables) -> DataFrame:
    """Links that connect every pair of similar texts, directly or through others."""
    entries = tables.keep(prefixed.select("id", F.size("shingles").alias("n"), F.explode("prefix_0").alias("entry")))
    hoods = neighbourhoods(entries).join(entries.select("id", "n").distinct(), "id")
    placed = tables.keep(hoods.join(hoods.groupBy("hood").agg(_blocks_needed().alias("blocks")), "hood"))
    small = placed.filter("blocks = 1").select("hood", "id", F.col("id").alias("label"), F.lit(True).alias("active"))
    links = tables.keep(_link(small.join(prefixed, "id"), ["hood"]))
    large = placed.filter("blocks > 1").select("id", "hood")
    if large.isEmpty():
        return links
    entries = entries.join(large, "id")
    leaders = entries.groupBy("entry").agg(F.min_by("id", F.xxhash64("id")).alias("leader"))
    entries = tables.keep(entries.join(leaders, "entry"))
    sets = prefixed.select("id", "shingles")
    led = tables.keep(_link(leader_cells(entries).join(sets, "id"), ["leader", "block"]))
    merged = merged_entries(merged_entries(entries, "leader"), "hood")
    rest = tables.keep(_link(mixed_cells(merged, led, tables).join(sets, "id"), ["entry", "group", "block"]))
    return links.union(led).union(rest)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles`` and the component of its links.

    ``text_key`` tells texts apart, and ``group_key`` components; it is NULL without words.
    """
    texts = docs.select("doc_id", text_of("text").alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    tables = StoredTables(docs.sparkSession, "near-duplicates")  # Spark knows their sizes when it joins
    shares = tables.keep(shingle_shares(texts.select("text_key", "text")))
    enough = F.col("n_shingles") * SIMILARITY <= F.col("shared") * 100
    possible = tables.keep(shares.filter(enough).filter("n_shingles > 0").select("text_key"))
    sets = tables.keep(shingled(texts.select("text_key", "text"), possible))
    components = connected_components(near_links(tables.keep(with_prefixes(sets)), tables))
    keys = sets.select("id", "text_key").join(components.withColumnRenamed("node", "id"), "id")
    grouped = shares.join(keys.select("text_key", "component"), "text_key", "left").select(
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce(F.col("component").cast("string"), F.hex("text_key"))).alias("group_key"),
    )
    known = materialize(texts.select("doc_id", "text_key").join(grouped, "text_key"))
    tables.remove()
    smallest = known.filter("group_key IS NOT NULL").groupBy("group_key").agg(F.min("doc_id").alias("smallest"))
    return known.join(smallest, "group_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        "text_key",
        "group_key",
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: of each component the smallest id.

    All documents without words stay. Rows alike in both id and text stay together.
    """
    found = near_duplicates(docs).filter("group_key IS NOT NULL")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = found.groupBy("group_key").agg(F.min(place).alias("kept")).select("kept.doc_id", "kept.text_key")
    text = text_of("text")
    whole = docs.select(  # the document travels as one column, so its names clash with none
        F.struct("*").alias("document"),
        F.unhex(F.md5(text)).alias("key"),
        text.rlike(r"[^\x20\x09-\x0D]").alias("worded"),
    )
    same = (F.col("key") == F.col("text_key")) & F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
    stay = whole.filter("worded").join(kept, same, "left_semi").union(whole.filter("NOT worded"))
    return stay.select("document.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
