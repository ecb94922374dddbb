"""Sums over all subtrees of a tree, by centroid decomposition.

A tree is cut at its centroid: the deepest node that holds at least half of the
tree's weight. What lies at or below the centroid is summed up and added to every
node from the centroid up to the top. The part above it and each subtree below it are
then cut in the same way. Each cut halves the weight, so even a tree that is one long
path takes few rounds.

Trees too heavy for a task are cut by Spark, all at once in each round. The pieces
are then dealt out, and each task cuts its own on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import map_batches, stored

#: Weight up to which a tree is cut within one task, and nodes of a task, about.
LIGHT, NODES = 1 << 14, 1 << 18


def _cut_on(values: Sequence[str]):
    """Sums over the subtrees of all trees of a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("depth")
        keys = [list(zip(*(table.column(f"{name}_{half}").to_pylist() for half in "ab")))
                for name in ("node", "parent", "top")]
        place = {key: i for i, key in enumerate(keys[0])}
        parent = np.array([-1 if key == top else place[up] for key, up, top in zip(*keys)])
        depth, weight = (table.column(c).to_numpy() for c in ("depth", "weight"))
        sums = subtree_sums_of(parent, depth, weight,
                               np.stack([table.column(v).to_numpy() for v in values], axis=1))
        yield pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks() for c in ("node_a", "node_b")]
            + [pa.array(column) for column in sums.T], ["node_a", "node_b", *values])
    return run


def subtree_sums_of(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray,
                    values: np.ndarray) -> np.ndarray:
    """For each node the sum of ``values`` over its subtree.

    Nodes are given by rising depth, a top has parent -1, and ``weight`` is that of a
    node's whole subtree.
    """
    parent, weight, out = parent.copy(), weight.copy(), np.zeros_like(values)
    top, following = np.arange(len(parent)), np.arange(len(parent))

    def levels(nodes: np.ndarray) -> list[np.ndarray]:
        return np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1)

    for nodes in levels(following):
        inner = nodes[parent[nodes] >= 0]
        top[inner] = top[parent[inner]]
    open_nodes, centroid = following.copy(), np.zeros(len(parent), np.int64)
    while len(open_nodes):
        path = open_nodes[2 * weight[open_nodes] >= weight[top[open_nodes]]]
        # The deepest of a tree comes last and stays.
        centroid[top[path]] = path
        middle = centroid[top]
        for nodes in levels(open_nodes):
            up = parent[nodes]
            following[nodes] = np.where(
                nodes == middle[nodes], -1, np.where(
                    up < 0, nodes, np.where(up == middle[nodes], nodes, following[up])))
        below = open_nodes[following[open_nodes] != top[open_nodes]]
        total = np.zeros_like(values)
        np.add.at(total, top[below], values[below])
        out[path] += total[top[path]]
        above = path[path != middle[path]]
        weight[above] -= weight[middle[above]]
        cut = open_nodes[parent[open_nodes] == middle[open_nodes]]
        parent[cut] = -1
        top[open_nodes] = following[open_nodes]
        open_nodes = open_nodes[following[open_nodes] >= 0]
    return out


def subtree_sums(nodes: DataFrame, steps: DataFrame, values: Sequence[str],
                 light: int = LIGHT) -> DataFrame:
    """Adds up each of ``values`` over every node's subtree: node and the sums.

    ``nodes`` has node, parent (null for the root; both are structs of the numbers a and
    b), depth, weight (that of the whole subtree, counting at least 1 for each node),
    path_id and the values. ``steps`` gives the nodes that a path passes: path_id,
    depth, node and parent. The path of a node's path_id leads through that node.
    """
    spark = nodes.sparkSession
    columns = ["node", "parent", "depth", "path_id", *values]
    sums = [F.sum(v).alias(f"sum_{v}") for v in values]
    tops = nodes.filter("parent is null").select("node.*", "weight").take(2)
    if len(tops) > 1:
        raise ValueError("only one node may be without a parent")
    a, b, total = (F.lit(x).cast("long") for x in (tops[0] if tops else (0, 0, 0)))
    trees = nodes.withColumns({"top": F.struct(a.alias("a"), b.alias("b")), "total": total})
    added, pieces = [], []
    while True:
        trees = stored(trees.select(*columns, "top", "weight", "total"), "trees")
        pieces.append(trees.filter(F.col("total") <= light).drop("total"))
        heavy = trees.filter(F.col("total") > light)
        if heavy.isEmpty():
            break
        on_path = 2 * F.col("weight") >= F.col("total")
        middle = heavy.filter(on_path).groupBy("top").agg(
            F.max(F.struct("depth", "weight", "node")).alias("middle"))
        step = steps.select("path_id", (F.col("depth") - 1).alias("middle_depth"),
                            F.col("node").alias("child"), F.col("parent").alias("child_parent"))
        cut = (heavy.withColumn("on_path", on_path).join(middle, "top")
               .withColumn("middle_depth", F.col("middle.depth"))
               .join(step, ["path_id", "middle_depth"], "left"))
        is_middle = F.col("node") == F.col("middle.node")
        under = (F.col("depth") > F.col("middle_depth")) & F.coalesce(
            F.col("child_parent") == F.col("middle.node"), F.lit(False))
        cut = stored(cut.select(
            *columns, "top", "on_path", (is_middle | under).alias("below"),
            F.when(under, F.col("child")).when(~is_middle, F.col("top")).alias("next_top"),
            F.when(F.col("on_path"), F.col("weight") - F.col("middle.weight"))
            .otherwise(F.col("weight")).alias("weight")), "cut-trees")
        added.append(cut.filter("on_path").join(cut.filter("below").groupBy("top").agg(*sums), "top")
                     .select("node.*", *[F.col(f"sum_{v}").alias(v) for v in values]))
        trees = cut.filter("next_top is not null").select(
            *columns, F.col("next_top").alias("top"), "weight")
        trees = trees.join(trees.groupBy("top").agg(F.max("weight").alias("total")), "top")

    rest = pieces[0]
    for piece in pieces[1:]:
        rest = rest.union(piece)
    halves = [F.col(f"{name}.{half}").alias(f"{name}_{half}")
              for name in ("node", "parent", "top") for half in "ab"]
    tasks = max(spark.sparkContext.defaultParallelism, -(-rest.count() // NODES))
    own = map_batches(rest.select(*halves, "depth", "weight", *values).repartition(tasks, "top_a", "top_b"),
                      _cut_on(values), ", ".join(f"{c} long" for c in ("node_a", "node_b", *values)))
    for one in added:
        own = own.union(one)
    return own.groupBy(F.struct(F.col("node_a").alias("a"), F.col("node_b").alias("b")).alias("node")) \
        .agg(*[F.sum(v).alias(v) for v in values])
