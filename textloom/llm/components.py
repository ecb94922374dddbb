"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import discard, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node for every node of ``links``: (node, component).

    Each round points every node's neighbours at the smallest of them, first
    the larger neighbours and then the smaller ones. Links only ever move
    towards a component's smallest node, until all of them end there. Each
    round reads the last one's stored links, so none repeats earlier work.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("peer"))
    held = stored(pairs.filter("node <> peer").distinct(), "links")
    state = None
    while True:
        both = held.union(held.select("peer", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("peer")).alias("low"))
        pairs = (both.filter("peer > node").join(lowest, "node")
                 .select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct())
        lowest = pairs.groupBy("node").agg(F.min("peer").alias("low"))
        moved = pairs.join(lowest, "node").select(
            F.when(F.col("peer") == F.col("low"), F.col("node")).otherwise(F.col("peer"))
            .alias("node"), F.col("low").alias("peer"))
        last, held = held, stored(moved.distinct(), "links")
        discard(last)
        before, state = state, held.agg(
            F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if state == before:
            break
    whole = held.select("node", F.col("peer").alias("component"))
    return whole.union(held.select("peer", "peer").distinct())
