"""The prefix tree of conversations: which beginnings they share, and what that saves.

A node stands for a distinct sequence of first turns. It is known by 128 bits mixed
from the turns and their places, so equal beginnings meet in one node wherever they
are read. Sums over subtrees come from a centroid decomposition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.tables import map_batches, stored
from textloom.llm.tree_sums import subtree_sums

#: Conversation ids written in one piece before they are hashed.
PIECE = 50_000


def _carried(rows: DataFrame, combine: Callable[[str], Column], columns: list[str]) -> DataFrame:
    """Adds to ``columns`` what earlier parts of the same conversation hold, as ``before_...``.

    Only the first conversation of a part can have begun in an earlier one.
    """
    earlier = (Window.partitionBy("conv_id").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("conv_id", "part").agg(*[combine(c).alias(c) for c in columns])
    before = parts.select("conv_id", "part", *[combine(c).over(earlier).alias(f"before_{c}")
                                               for c in columns]).filter(f"before_{columns[0]} is not null")
    return rows.join(before, ["conv_id", "part"], "left")


def number_turns(turns: DataFrame) -> DataFrame:
    """Numbers the turns of each conversation from 1: conv_id, place, role, text, part.

    Turns are ordered by turn, null first, ties by role and text. A null role or text
    becomes empty; rows without a conv_id are left out. A conversation may be longer than
    a task can hold: its turns are dealt out by range, and ``part`` tells which one.
    """
    turns = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    dealt = stored(turns.repartitionByRange("conv_id", "turn", "role")
                   .withColumn("part", F.spark_partition_id()), "turns")
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    rows = _carried(dealt.withColumn("one", F.lit(1)), F.sum, ["one"])
    place = F.row_number().over(within) + F.coalesce("before_one", F.lit(0))
    return rows.select("conv_id", place.alias("place"), "role", "text", "part")


def _steps(turns: DataFrame) -> DataFrame:
    """The nodes that each conversation passes: conv_id, depth, node, parent, words."""
    names = ["a", "b"]
    marks = [F.xxhash64(F.lit(i), "place", "role", "text").alias(n) for i, n in enumerate(names)]
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    rows = stored(number_turns(turns).select("conv_id", "part", "place", words, *marks), "marks")
    within = Window.partitionBy("conv_id", "part").orderBy("place")
    node = {n: F.bit_xor(n).over(within).bitwiseXOR(F.coalesce(f"before_{n}", F.lit(0))) for n in names}
    return (_carried(rows, F.bit_xor, names)
            .select("conv_id", F.col("place").cast("long").alias("depth"), "words", "a", "b",
                    F.struct(*[c.alias(n) for n, c in node.items()]).alias("node"))
            .select("conv_id", "depth", "words", "node", F.struct(
                *[F.col(f"node.{n}").bitwiseXOR(F.col(n)).alias(n) for n in names]).alias("parent")))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversation ids of each node, in order, joined by commas in pieces."""
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            rows = zip(*(batch.slice(at, PIECE).column(c).to_pylist() for c in ("a", "b", "conv_id")))
            found = [(*node, ids) for node, some in groupby(rows, key=lambda r: r[:2])
                     if (ids := [r[2] for r in some])]
            a, b, ids = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), pa.array([i[0] for i in ids]),
                 pa.array([",".join(map(str, i)) for i in ids])], ["a", "b", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, one piece in memory at a time."""
    def pieces() -> Iterator[tuple[int, int, str]]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")))

    def hashes() -> Iterator[tuple[int, int, str]]:
        for node, some in groupby(pieces(), key=lambda r: r[:2]):
            state = sha256(next(some)[2].encode())
            for piece in some:
                state.update(b"," + piece[2].encode())
            yield *node, state.hexdigest()

    for found in batched(hashes(), PIECE):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b", "ends_sha256"])


def _end_hashes(ends: DataFrame) -> DataFrame:
    """node, ends_sha256 of the ids of the conversations that end there.

    A hash takes its input in order, so one task reads all ids of a node; they come to
    it as few long strings.
    """
    order = ["a", "b", "conv_id"]
    ids = ends.select("node.*", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = map_batches(ids, _joined, "a long, b long, first long, ids string")
    pieces = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return map_batches(pieces, _hashed, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of all conversations, one row per node.

    Reads conv_id, turn, role and text of ``turns``, ordered as by :func:`number_turns`;
    other columns are ignored and repeated rows are turns of their own. ``conversations``
    may name further ids (conv_id); those without turns belong to the root alone.
    Without any conversation the result is empty.

    A node is named by conv_id, the smallest of its members (the conversations that begin
    with it), and depth, its number of turns. Further columns: parent_conv_id (null for
    the root), n_convs (members), n_children, n_leaves (nodes without children in its
    subtree), saved_tokens (words that are stored once instead of once per member, over
    its subtree) and ends_sha256 (of the ids of members with no further turn, in numeric
    order, joined by commas).
    """
    steps = stored(_steps(turns), "steps")
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        lengths = (lengths.union(conversations.filter("conv_id is not null")
                                 .select("conv_id", F.lit(0).cast("long")))
                   .groupBy("conv_id").agg(F.max("length").alias("length")))
    lengths = stored(lengths, "lengths")
    zero = F.lit(0).cast("long")
    roots = lengths.select("conv_id", zero.alias("depth"), zero.alias("words"),
                           F.struct(zero.alias("a"), zero.alias("b")).alias("node"),
                           F.lit(None).cast("struct<a:long,b:long>").alias("parent"))
    members = steps.unionByName(roots).join(lengths, "conv_id")
    nodes = stored(members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        # Turns at or below the node, each counted for every conversation.
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children.filter("node is not null"), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", zero)), "nodes")
    sums = subtree_sums(nodes.select(
        "node", "parent", "depth", "weight", F.col("conv_id").alias("path_id"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        steps.withColumnRenamed("conv_id", "path_id"), ["n_leaves", "saved_tokens"])
    ends = _end_hashes(members.filter("depth = length").select("node", "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
