"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are exact integer inner products. Each is computed modulo several small
primes by a fast float32 matrix product, whose sums are small enough to be exact,
and put together from its remainders.

Every anchor meets every row once per pass, in blocks: rows are dealt out to
blocks of bounded size, each block gets a copy of the anchors and holds only its
own rows and a few anchors in memory. A block reports its best rows for each
anchor; ranking those gives the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.tables import map_batches, stored

#: Rows of a block, and the fewest worth a task of their own.
ROWS, FEWEST = 65_536, 2_048
#: Anchors scored at once against a block, and columns multiplied at once.
ANCHORS, WIDTH = 64, 256
#: Largest whole number up to which float32 holds every one.
EXACT = 1 << 24


def moduli(width: int, bound: int) -> list[int]:
    """Primes whose remainders tell apart all whole numbers from -bound to bound.

    They are so small that the sum of ``width`` products of two remainders is exact.
    """
    largest = 2 * int((EXACT / max(width, 1)) ** 0.5) + 1
    found, reach = [], 1
    for number in range(min(largest, 4093), 2, -2):
        if reach > 2 * bound:
            break
        if all(number % d for d in range(3, int(number ** 0.5) + 1, 2)):
            found.append(number)
            reach *= number
    return found


def remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainder of smallest size of each value, from -(prime // 2) to prime // 2."""
    return values - prime * np.rint(values / prime)


def inner_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``left`` and ``right``, given modulo each prime."""
    digits, total, place = [], 0, 1
    for i, (prime, a, b) in enumerate(zip(primes, left, right, strict=True)):
        digit = np.zeros((len(a), len(b)))
        for at in range(0, a.shape[1], WIDTH):
            digit = remainders(digit + a[:, at:at + WIDTH] @ b[:, at:at + WIDTH].T, prime)
        # Chinese remaindering: each further prime gives one more digit of the result.
        for known, base in zip(digits, primes[:i]):
            digit = remainders((digit - known) * pow(base, -1, prime), prime)
        digits.append(digit)
        total = total + digit.astype(np.int64) * np.int64(place)
        # Wraps around beyond 64 bits, as do the sums; the result itself fits.
        place = (place * prime + (1 << 63)) % (1 << 64) - (1 << 63)
    return total


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` by falling score, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Parts of the batches with one block each, and whether they hold anchors."""
    for batch in batches:
        key = batch.column("block").to_numpy() * 2 + batch.column("is_anchor").to_numpy(
            zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(key[start]) // 2, bool(key[start] % 2), batch.slice(start, end - start)


def _scored(batches: Iterator[pa.RecordBatch], primes: list[int]) -> Iterator[tuple]:
    """Each anchor with the ids, labels and scores of all rows of a block."""
    def matrix(parts: list[pa.RecordBatch]) -> list[np.ndarray]:
        size = sum(len(p) for p in parts)
        values = np.concatenate([p.column("vector").flatten().to_numpy() for p in parts])
        values = values.reshape(size, -1).astype(np.float64)
        return [remainders(values, p).astype(np.float32) for p in primes]

    current, parts, right = None, [], None
    for block, is_anchor, part in _groups(batches):
        if block != current:
            current, parts, right = block, [], None
        if not is_anchor:
            parts.append(part)
            continue
        if not parts:
            continue
        if right is None:
            right = matrix(parts)
            ids, labels = (np.concatenate([p.column(c).to_numpy() for p in parts])
                           for c in ("vec_id", "label"))
        for at in range(0, len(part), ANCHORS):
            anchors = part.slice(at, ANCHORS)
            for row, scores in zip(anchors.drop_columns(["vector"]).to_pylist(),
                                   inner_products(matrix([anchors]), right, primes), strict=True):
                yield row, ids, labels, scores


def _batch(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns.values()],
        list(columns))


def _positives(primes: list[int], count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, labels, scores in _scored(batches, primes):
            own = np.flatnonzero((labels == row["label"]) & (ids != row["vec_id"]))
            own = own[best(scores[own], ids[own], count)]
            yield _batch({"anchor_id": [np.full(len(own), row["vec_id"])],
                          "positive_id": [ids[own]], "positive_score": [scores[own]]})
    return run


def _negatives(primes: list[int], count: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        for row, ids, labels, scores in _scored(batches, primes):
            other = labels != row["label"]
            found = {name: [] for name in names}
            for positive in row["positives"]:
                high = positive["positive_score"]
                low = -(-percent * high // 100)
                near = np.flatnonzero(other & (scores <= high) & (scores >= low))
                near = near[best(scores[near], ids[near], count)]
                for name, value in zip(names, (row["vec_id"], positive["positive_id"], high)):
                    found[name].append(np.full(len(near), value))
                found["negative_id"].append(ids[near])
                found["negative_score"].append(scores[near])
            yield _batch(found)
    return run


def _first(df: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if one is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def mine_hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    Reads vec_id, label, embedding and anchor (whether to search for this row); other
    columns are ignored. Components are multiplied by ``scale`` and rounded down. An
    anchor's positives are the rows of its label that score highest with it. The
    negatives of a positive are the highest-scoring rows of other labels among
    those that reach ``percent`` per cent of its score and don't exceed it. Ties
    go to the smaller vec_id.

    A row takes no part if its vec_id, label or embedding is null or a component is
    null or not finite. A shorter embedding counts as ending in zeros. Of rows that
    repeat a vec_id, the one with the smallest label, then embedding, counts. An
    anchor without positives or negatives gives no row, nor does an empty table.
    Scores beyond 64 bits are an error.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.
    """
    spark = rows.sparkSession
    vector = whole_numbers(F.col("embedding"), scale)
    usable = (rows.select("vec_id", F.struct(
        F.col("label").cast("long").alias("label"), vector.alias("vector"),
        F.coalesce("anchor", F.lit(False)).alias("anchor")).alias("row"))
        .filter("vec_id is not null and row.label is not null and row.vector is not null"))
    usable = stored(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                    .agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    count, width, size = usable.agg(
        F.count("*"), F.max(F.size("vector")),
        F.max(F.array_max(F.transform("vector", F.abs)))).first()
    bound = (width or 0) * (size or 0) ** 2
    if bound >= 1 << 63:
        raise ValueError(f"scores of {width} components up to {size} may exceed 64 bits")
    primes = moduli(min(width or 0, WIDTH), bound) or [3]
    blocks = max(1, -(-count // ROWS), min(spark.sparkContext.defaultParallelism, count // FEWEST))

    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector"))))
    members = usable.select("vec_id", "label", "vector", F.lit(False).alias("is_anchor"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    anchors = usable.filter("anchor").select("vec_id", "label", "vector", F.lit(True).alias("is_anchor"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block")

    def in_blocks(queries: DataFrame) -> DataFrame:
        both = members.unionByName(queries.select("*", everywhere), allowMissingColumns=True)
        return both.repartition(blocks, "block").sortWithinPartitions("block", "is_anchor")

    near = map_batches(in_blocks(anchors), _positives(primes, positives),
                       "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(near, "vec_id"), "anchors")
    hard = map_batches(in_blocks(asked), _negatives(primes, negatives, percent),
                       "anchor_id long, positive_id long, positive_score long,"
                       " negative_id long, negative_score long")
    hard = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                       "negative_score")
