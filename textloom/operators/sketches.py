"""Mergeable summaries for approximate counting.

Heavy hitters use a batched Misra-Gries summary per partition: Arrow's
``value_counts`` counts each column batch natively, the summary keeps at
most ``k`` counters, and every estimate is low by at most n/(k+1). Summed
over partitions the error stays below N/(k+1), so the candidates of a
support threshold are a bounded set, which a second exact pass counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMMARY = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("estimate", T.LongType()),
    T.StructField("seen", T.LongType()),
])


def misra_gries(df: DataFrame, col: str, k: int) -> DataFrame:
    """Per-partition summaries: item, estimate (never above the truth), seen.

    Each partition also emits one row with a null item whose ``seen`` is the
    number of non-null values it read.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        seen = 0
        for batch in batches:
            values = batch.column(0)
            seen += len(values) - values.null_count
            vc = pc.value_counts(values.drop_null())
            for item, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[item] = counts.get(item, 0) + c
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {w: c - cut for w, c in counts.items() if c > cut}
        items = [None, *counts.keys()]
        ests = [0, *counts.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, type=pa.string()), pa.array(ests, type=pa.int64()),
             pa.array([seen] + [0] * len(counts), type=pa.int64())],
            names=["item", "estimate", "seen"])

    return df.select(F.col(col).cast("string")).mapInArrow(summarize, _SUMMARY)


def frequent_items(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Every value making up at least ``support`` of the non-null values: col, freq.

    Candidates are the values whose summed summary estimate reaches
    ``(support - error) * N``; there are at most ``1 / (support - error)``.
    Their exact frequencies come from a second pass that keeps only them.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1.0 / error)
    summaries = misra_gries(df, col, k)
    merged = summaries.groupBy("item").agg(F.sum("estimate").alias("estimate"),
                                           F.sum("seen").alias("seen")).collect()
    total = sum(r.seen for r in merged if r.item is None)
    floor = (support - error) * total
    limit = math.floor(1.0 / (support - error)) + 1
    candidates = [r.item for r in merged if r.item is not None and r.estimate >= floor]
    if len(candidates) > limit:
        raise AssertionError("summary produced more candidates than its bound")
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{col} string, freq long")
    exact = (df.where(F.col(col).isin(candidates)).groupBy(col)
             .agg(F.count(F.lit(1)).alias("freq")))
    return exact.where(F.col("freq") >= F.lit(support * total))
