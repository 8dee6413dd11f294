"""Connected groups over links, and exact comparisons inside groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.session import work_dir

#: Members of a group that one task compares with as many others at once.
BLOCK = 256
_FOREST_NODES = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over links: each linked node that is not the least of its set, with that least node."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        x, y = find(x), find(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    nodes = [x for x in parent if find(x) != x]
    return np.array(nodes, np.int64), np.array([parent[x] for x in nodes], np.int64)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a = np.concatenate([a, batch["a"].to_numpy()])
        b = np.concatenate([b, batch["b"].to_numpy()])
        if len(a) > _FOREST_NODES:
            a, b = forest(a, b)
            if len(a) > _FOREST_NODES // 2:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                a, b = a[:0], b[:0]
    a, b = forest(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """Group nodes that links (a, b) connect: (node, component), component being the least node.

    Nodes without a link to another node are left out.  Each partition first
    shrinks its links to a union-find forest.  While some node has links to
    several lesser ones or to one that has a lesser one itself, joins and
    minima pull every node towards the least one it reaches.  Forests keep a
    node's links few before these meet, so no group is ever gathered in one task.
    """
    work_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = links.select("a", "b").mapInArrow(_forests, "a long, b long").distinct().checkpoint()
    while True:
        reached = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(b.alias("a"), "b"))).alias("to")).select("to.*")
        least = reached.groupBy("a").agg(F.min("b").alias("m"), F.max("b").alias("last"))
        if least.where("m < last").isEmpty():
            return edges.select(a.alias("node"), b.alias("component"))
        nearer = (edges.join(least.select(a.alias("b"), "m"), "b").select("a", F.col("m").alias("b"))
                  .mapInArrow(_forests, "a long, b long").withColumn("m", F.min("b").over(Window.partitionBy("a"))))
        edges = (nearer.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where(a != b).distinct().checkpoint())


def deal(members: DataFrame) -> DataFrame:
    """Deal the members of each group into blocks, so that a huge group spreads over many tasks.

    members: node, group and joined, a label that members share whose
    comparison is not needed.  The most frequent label of a group has blocks
    of its own, which do not meet one another.  Adds block and the range of
    blocks to meet, meets_from and meets_to.  Only these narrow rows are
    gathered by group; join what is to be compared afterwards.
    """
    labels = members.groupBy("group", "joined").agg(F.count("*").alias("n"))
    sizes = (labels.groupBy("group").agg(F.max(F.struct("n", "joined")).alias("main"), F.sum("n").alias("n"))
             .select("group", F.col("main.joined").alias("main"), (F.col("n") - F.col("main.n")).alias("others"),
                     F.ceil(F.col("main.n") / BLOCK).alias("main_blocks"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("more")))
    own = lambda count: F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), count))
    is_main, last = F.col("joined") == F.col("main"), F.col("main_blocks") + F.col("more") - 1
    alone = F.col("others") == 1
    return members.join(sizes, "group").where("others > 0").select(
        "node", "group", F.when(is_main, own(F.col("main_blocks"))).otherwise(F.col("main_blocks") + own(F.col("more"))).alias("block"),
        F.when(is_main, F.col("main_blocks")).otherwise(0).alias("meets_from"),
        F.when(~is_main & alone, F.col("main_blocks") - 1).otherwise(last).alias("meets_to"))


def meet(dealt: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run `compare` so that every two members whose blocks meet are in exactly one call.

    `compare` gets a table of dealt rows with the further columns low and
    high, the two blocks; where these differ, only members of different
    blocks are to be compared.
    """
    pairs = (dealt.withColumn("other", F.explode(F.sequence("meets_from", "meets_to")))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("meets_from", "meets_to", "other"))

    def call(table: pa.Table) -> pa.Table:
        return compare(table)

    return pairs.groupBy("group", "low", "high").applyInArrow(call, schema)


def compare_members(members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run `compare` so that every two members of a group (node, group and what `compare` needs) meet in one call."""
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, "group").withColumns({
        "block": F.pmod(F.xxhash64("node"), F.col("blocks")), "meets_from": F.lit(0).cast("long"), "meets_to": F.col("blocks") - 1})
    return meet(dealt.drop("blocks"), compare, schema)
