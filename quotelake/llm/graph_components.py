"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.stored_tables import StoredTables
from quotelake.operators.sizing import materialize

ROWS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``).

    In each round every node moves to the neighbour that comes first in a random order,
    and edges within one place vanish. At least a constant share of the nodes is expected
    to vanish as well, so long chains need few rounds too. Hot nodes are aggregated before
    the shuffle.
    """
    tables = StoredTables(edges.sparkSession, "components")
    edges = tables.keep(edges.filter("a != b").distinct())
    moves: list[DataFrame] = []
    while left_over := edges.count():
        tasks = 1 + left_over // ROWS_PER_TASK  # the graph shrinks, and so do its files
        order = F.lit(len(moves))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", order).alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", order).alias("rank"), F.col("a").alias("node"))
        nearest = both.groupBy("a").agg(first.alias("first"))
        move = nearest.select(F.col("a").alias("node"), F.least("first", own)["node"].alias("to"))
        move = tables.keep(move.coalesce(tasks))
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        right = move.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        moved = edges.join(left, "a").join(right, "b").filter("to_a != to_b")
        moved = moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        edges = tables.keep(moved.coalesce(tasks))
    if moves:
        found = moves.pop().withColumnRenamed("to", "component")
    else:
        found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while moves:
        later = found.select(F.col("node").alias("to"), "component")
        joined = moves.pop().join(later, "to", "left")
        found = joined.select("node", F.coalesce("component", "to").alias("component"))
    found = materialize(found)
    tables.remove()
    return found
