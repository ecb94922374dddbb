"""Packing sequences into windows of fixed length with little padding.

Only the number of pieces of each length matters for a packing. So the lengths are
counted, the packing is planned for counts instead of pieces, and each piece finds its
place by its rank among those of its length. The plan has a few rows per length however
many pieces there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.operators.batching import pad_to
from textloom.operators.ordering import positions, quantile_bucket


def plan_windows(counts: dict[int, int], room: int) -> tuple[list[tuple[int, ...]], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of windows.

    Longest first, each piece goes into the fullest window that still has room, or into
    a new one. Returns rows of length, first_rank, last_rank, per_window, first_window
    and offset: the pieces of these ranks fill windows in turn, ``per_window`` each.
    """
    # Alike windows as [room left, number, first window]; only the room tells them apart.
    alike: list[list[int]] = []
    places, windows = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        grown: list[list[int]] = []
        for group in sorted(g for g in alike if g[0] >= length):
            if not left:
                break
            alike.remove(group)
            per_window = group[0] // length
            # All full, one with the last few pieces, and those that none reach.
            for each, number in ((per_window, min(group[1], left // per_window)), (left, 1)):
                each = min(each, left)
                if each and number and group[1]:
                    places.append((length, rank, rank + each * number, each, group[2],
                                   room - group[0]))
                    grown.append([group[0] - each * length, number, group[2]])
                    rank, left = rank + each * number, left - each * number
                    group = [group[0], group[1] - number, group[2] + number]
            if group[1]:
                grown.append(group)
        per_window = room // length
        for each, number in ((per_window, left // per_window), (left % per_window, 1)):
            if each and number:
                places.append((length, rank, rank + each * number, each, windows, 0))
                grown.append([room - each * length, number, windows])
                rank, windows = rank + each * number, windows + number
        alike += grown
    return places, windows


def cut_pieces(seqs: DataFrame, length: int) -> DataFrame:
    """Pieces of at most ``length`` ids: seq_id, seq_offset, input_ids. Only longer sequences are cut."""
    starts = F.sequence(F.lit(0), F.size("input_ids") - 1, F.lit(length))
    return (seqs.where(F.size("input_ids") > 0)
            .select("seq_id", "input_ids", F.explode(starts).alias("seq_offset"))
            .withColumn("input_ids", F.slice("input_ids", F.col("seq_offset") + 1, F.lit(length))))


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Adds n_tokens, window_id (from 0 without gaps) and window_offset to ``pieces``."""
    sized = pieces.withColumn("n_tokens", F.size("input_ids"))
    counts = {r.n_tokens: r["count"] for r in sized.groupBy("n_tokens").count().collect()}
    if not counts:
        return sized.withColumns({"window_id": F.lit(0).cast("long"), "window_offset": F.lit(0)})
    places, _ = plan_windows(counts, length)
    plan = pieces.sparkSession.createDataFrame(
        places, "n_tokens int, first_rank long, last_rank long, per_window int, first_window long,"
                " first_offset int")
    ranked = positions(sized, ["seq_id", "seq_offset"], [quantile_bucket(pieces, "seq_id")], "rank",
                       groups=["n_tokens"])
    place = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "n_tokens")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")))
            .withColumns({
                "window_id": F.col("first_window") + F.floor(place / F.col("per_window")),
                "window_offset": (F.col("first_offset") + place % F.col("per_window") * F.col("n_tokens"))
                .cast("int")})
            .drop("rank", *[c for c in plan.columns if c != "n_tokens"]))


def padded_windows(packed: DataFrame, length: int, pad_id: int) -> DataFrame:
    """One row per window: window_id, input_ids padded on the right, and piece_numbers.

    ``piece_numbers`` tells for each position which piece of the window it belongs to, from
    1; it is 0 where padding stands. A window holds at most ``length`` pieces.
    """
    rows = packed.groupBy("window_id").agg(F.array_sort(F.collect_list(
        F.struct("window_offset", "input_ids"))).alias("rows"))

    def filled(values: Column, pad: int) -> Column:
        return pad_to(F.flatten(values), F.lit(length), pad)

    numbers = F.transform("rows", lambda r, i: F.transform(r["input_ids"], lambda _: i + 1))
    return rows.select("window_id", filled(F.col("rows.input_ids"), pad_id).alias("input_ids"),
                       filled(numbers, 0).alias("piece_numbers"))
