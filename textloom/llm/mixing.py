"""Mixes documents of several sources to target weights by fair queueing.

Every source lays its shuffled documents end to end, up to three times over.
A document copy gets a virtual finish time: the words its source has laid
down by then, divided by the source's target. A document counts as finished
once half of it is served, so that a long one is as likely to exceed its
source's target as to fall short of it. Taking copies in the order of their
finish times serves all sources in proportion to their targets, until the
total budget is reached. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.tables import stored

#: Weights of the sources in code-point order, repeated; null comes last.
WEIGHTS = (1.0, 2.0, 3.0)
#: A document is used at most this often.
PASSES = 3
#: Ranges of the shuffled order and of finish times, at least.
RANGES = 4096
#: Documents for each range, about; larger tables get more ranges.
RANGE_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   passes: int = PASSES) -> DataFrame:
    """Words to take from each source: weighted shares of all words, capped.

    A target stops at ``passes`` times the source's size; the excess is shared
    again by weight. Sources are capped in the order of cap over weight: one
    is capped if the level that all later ones would get exceeds its own.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)),
                     (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
                     .cast("int")).alias("weight"),
        (F.col("source_size") * float(passes)).alias("cap"))
    level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    after = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = ranked.select(
        "*", ((F.sum("source_size").over(everything)
               - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              / F.sum("weight").over(after)).alias("level"))
    # From the first source that stays under its cap, all share one level.
    shared = F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"),
                          F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap")))
                         .alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = PASSES,
                seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored. A
    null text has size 0 and is never taken, a null source is a source of its
    own. The shuffle is a hash of id and seed, so reruns agree; rows that
    repeat an id and size are interchangeable. An empty table gives an empty
    result.

    Columns: doc_id, size, source_size, target, taken, copies.
    """
    sizes = stored(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document-sizes")
    targets = source_targets(sizes, weights, passes)
    ranges = max(RANGES, 1 << (sizes.count() // RANGE_ROWS).bit_length())
    # A hot source has as many ranges as any other, so no window holds it whole.
    place = F.xxhash64(F.lit(seed), "doc_id")
    rows = sizes.select("*", place.alias("place"), F.shiftrightunsigned(
        place, 64 - (ranges - 1).bit_length()).alias("range"))
    spans = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    spans = spans.select(F.col("source").alias("laid_source"), "range", F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    totals = targets.join(spans, F.col("source").eqNullSafe(F.col("laid_source"))).select(
        "laid_source", F.col("range").alias("laid_range"), "base", "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    laid = rows.withColumn("run", F.sum("size").over(inside))
    queue = stored(laid.join(totals, F.col("source").eqNullSafe(F.col("laid_source"))
                             & (F.col("range") == F.col("laid_range")))
                   .select("doc_id", "size", "source_size", "target",
                           (F.col("base") + F.col("run")).alias("laid")), "fair-queue")

    last = _last_finish(queue, passes, ranges)
    copies = sum((F.when(_finish(i) <= F.lit(last), 1).otherwise(0) for i in range(passes)),
                 F.lit(0))
    copies = F.when(F.col("size") > 0, copies).otherwise(0).cast("int")
    return queue.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def _finish(number: int) -> Column:
    """Virtual time at which half of a document's copy is served in one pass over its source."""
    return F.try_divide(F.col("laid") - F.col("size") / 2 + number * F.col("source_size"),
                        F.col("target"))


def _last_finish(queue: DataFrame, passes: int, ranges: int) -> float:
    """The finish time at which the mix holds as many words as all documents.

    Copies are put in ranges by finish time. Whole ranges are summed, and only
    the range in which the budget runs out is sorted. All targets together are
    the budget, so time 1 is never far from the end; what finishes after time 2
    shares one range.
    """
    part = F.floor(F.least("finish", F.lit(2.0)) * (ranges // 2))
    copies = queue.filter("size > 0").select("size", F.explode(F.array(
        *[_finish(i) for i in range(passes)])).alias("finish")).withColumn("part", part)
    budget = queue.agg(F.sum("size")).first()[0] or 0
    parts = copies.groupBy("part").agg(F.sum("size").alias("words"), F.max("finish").alias("end"))
    running = parts.select("*", F.sum("words").over(Window.orderBy("part")).alias("run"))
    whole = running.filter(F.col("run") <= budget).agg(
        F.max("end"), F.coalesce(F.max("run"), F.lit(0))).first()
    split = running.filter(F.col("run") > budget).agg(F.min("part")).first()[0]
    if split is None:
        return whole[0] or 0.0
    inside = copies.filter(F.col("part") == split).select(
        "finish", F.sum("size").over(Window.orderBy("finish")).alias("run"))
    last = inside.filter(F.col("run") <= budget - whole[1]).agg(F.max("finish")).first()[0]
    return last or whole[0] or 0.0


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it.

    Adds the number of the copy, counted from 1, to the columns of ``docs``. Its column is
    ``copy``, with as many underscores behind it as keep it apart from the others.
    """
    number = "copy"
    while number in map(str.lower, docs.columns):
        number += "_"
    taken = mix_sources(docs, **settings).filter("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.col("copies").alias("taken_copies"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"])).select(
        *[docs[c] for c in docs.columns],
        F.explode(F.sequence(F.lit(1), taken["taken_copies"])).alias(number))
