"""Global order without a global window: offsets and ranks in two levels.

A window without ``partitionBy`` sends every row to one task. Here rows
carry an order-preserving bucket (a key range). Each bucket is totalled, the
running sum over the few bucket totals gives every bucket its base, and a
running sum inside each bucket adds the rest. Buckets come from values, not
from partition ids, so results do not depend on partitioning and survive a
recomputation after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per key-range bucket when a dense position column (from 0) orders
#: the rows. Bounds the rows of one window partition.
BUCKET_ROWS = 1 << 16

#: Most buckets that quantiles divide a table into.
MOST_BUCKETS = 1 << 10


def key_range_bucket(key: Column | str, width: int = BUCKET_ROWS) -> Column:
    """Order-preserving bucket of a non-negative integer key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.floor(key / F.lit(width)).cast("long")


def quantile_bucket(df: DataFrame, key: str, rows: int = BUCKET_ROWS) -> Column:
    """Order-preserving bucket of any number key of ``df``, with about ``rows`` rows each.

    Bounds come from a quantile sketch of the keys, so a few keys far from the rest
    don't leave the others in one bucket. Beyond :data:`MOST_BUCKETS` buckets grow.
    """
    shares = [i / MOST_BUCKETS for i in range(1, MOST_BUCKETS)]
    count, bounds = df.agg(F.count(key), F.percentile_approx(key, shares, 10 * MOST_BUCKETS)).first()
    buckets = min(MOST_BUCKETS, -(-count // rows))
    chosen = sorted({bounds[i * MOST_BUCKETS // buckets - 1] for i in range(1, buckets)})
    if not chosen:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, chosen)), lambda bound: bound < F.col(key)))


def prefix_sum(df: DataFrame, value_col: str, order_cols: Sequence[str],
               buckets: Sequence[Column], out_col: str = "start_offset",
               groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over all rows before each row.

    ``order_cols`` must order the rows uniquely (within each of ``groups``,
    whose sums start again from 0); ``buckets`` must be non-decreasing along
    that order. The first row gets 0.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    with_b = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    inside = Window.partitionBy(*groups, *names).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = with_b.withColumn(
        "_run", F.sum(F.col(value_col).cast("long")).over(inside))
    totals = within.groupBy(*groups, *names).agg(F.max("_run").alias("_total"))
    before = Window.partitionBy(*groups).orderBy(*names).rowsBetween(
        Window.unboundedPreceding, -1)
    bases = totals.select(*groups, *names,
                          F.coalesce(F.sum("_total").over(before), F.lit(0))
                          .cast("long").alias("_base"))
    return (within.join(bases, [*groups, *names])
            .withColumn(out_col, F.col("_base") + F.col("_run")
                        - F.col(value_col).cast("long"))
            .drop(*names, "_run", "_base"))


def positions(df: DataFrame, order_cols: Sequence[str], buckets: Sequence[Column],
              out_col: str = "position", groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``out_col``: the 0-based rank of each row in ``order_cols`` order."""
    return (prefix_sum(df.withColumn("_one", F.lit(1)), "_one", order_cols, buckets, out_col,
                       groups).drop("_one"))


def fill_forward(df: DataFrame, value: Column, order_cols: Sequence[str], buckets: Sequence[Column],
                 out_col: str, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``out_col``: the last ``value`` that isn't null, at or before each row.

    ``order_cols``, ``buckets`` and ``groups`` are as in :func:`prefix_sum`; the value
    is carried from bucket to bucket. Rows before the first value get null.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    with_b = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)], value.alias("_value"))
    inside = Window.partitionBy(*groups, *names).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = with_b.withColumn("_last", F.last("_value", ignorenulls=True).over(inside))
    ends = with_b.groupBy(*groups, *names).agg(F.max(F.when(
        F.col("_value").isNotNull(), F.struct(*order_cols, "_value")))["_value"].alias("_end"))
    before = Window.partitionBy(*groups).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*groups, *names, F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    return (within.join(carried, [*groups, *names])
            .withColumn(out_col, F.coalesce("_last", "_carried"))
            .drop(*names, "_value", "_last", "_carried"))
