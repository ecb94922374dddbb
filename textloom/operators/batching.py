"""Training-batch preparation: epoch shuffles, batch numbering, padding.

The shuffle is a hash order: each (seed, epoch, key) gets the MD5 of
``"seed:epoch:key"``, so the permutation is reproducible and independent of
how the rows are partitioned. Positions inside an epoch come from a
two-level count over hash-prefix buckets (MD5 is uniform, so buckets are
even), never from a single window over all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.operators.ordering import positions

#: Hex digits of the shuffle key that form a position bucket (16**3 buckets).
BUCKET_HEX_DIGITS = 3


def shuffle_epochs(df: DataFrame, key: str, epochs: int = 2, seed: int = 42) -> DataFrame:
    """One row per epoch and example with ``shuffle_key`` and 0-based ``position``."""
    per_epoch = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = per_epoch.withColumn(
        "shuffle_key", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("epoch").cast("string"),
                                         F.col(key).cast("string"))))
    bucket = F.substring("shuffle_key", 1, BUCKET_HEX_DIGITS)
    ranked = positions(keyed, ["shuffle_key", key], [bucket], "position", groups=["epoch"])
    return ranked.withColumn("epoch", F.col("epoch").cast("int"))


def assign_batches(df: DataFrame, batch_size: int = 8, position_col: str = "position") -> DataFrame:
    """Adds batch_id (position div batch_size) and slot (position mod batch_size)."""
    return (df.withColumn("batch_id", F.floor(F.col(position_col) / batch_size).cast("long"))
            .withColumn("slot", (F.col(position_col) % batch_size).cast("int")))


def pad_to(ids: Column, width: Column, pad_id: int) -> Column:
    """``ids`` right-padded with ``pad_id`` up to ``width``."""
    return F.concat(ids, F.array_repeat(F.lit(pad_id), width - F.size(ids)))


def mask_to(ids: Column, width: Column) -> Column:
    """1 for every real id and 0 for every pad, from lengths (the pad id may be a real id)."""
    return F.concat(F.array_repeat(F.lit(1), F.size(ids)),
                    F.array_repeat(F.lit(0), width - F.size(ids)))


def pad_batches(df: DataFrame, group_cols: list[str], key_col: str, pad_id: int,
                ids_col: str = "input_ids", label_col: str | None = None,
                keys_name: str = "keys") -> DataFrame:
    """One row per batch: keys, padded ids and masks (and labels) in slot order.

    A batch holds at most batch-size rows, so gathering it is bounded.
    """
    fields = ["slot", key_col, ids_col] + ([label_col] if label_col else [])
    grouped = df.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("_rows"))
    width = F.array_max(F.transform("_rows", lambda r: F.size(r[ids_col])))
    cols = [*group_cols,
            F.transform("_rows", lambda r: r[key_col]).alias(keys_name),
            F.transform("_rows", lambda r: pad_to(r[ids_col], width, pad_id)).alias("input_ids"),
            F.transform("_rows", lambda r: mask_to(r[ids_col], width)).alias("attention_mask")]
    if label_col:
        cols.append(F.transform("_rows", lambda r: r[label_col]).alias("labels"))
    return grouped.select(*cols)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                added: T.StructType) -> DataFrame:
    """Applies ``fn`` to Arrow column batches, keeping the input columns.

    ``fn`` returns a mapping of column name to array (one value per row);
    a returned name that is already an input column replaces it. Filters and
    column choices must come before this step: they do not pass through it.
    """
    added_names = [f.name for f in added.fields]
    kept = [f for f in df.schema.fields if f.name not in added_names]
    schema = T.StructType(kept + list(added.fields))
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = fn(batch)
            cols = [new[n] if n in new else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.mapInArrow(run, schema)


def stream_windows(seqs: DataFrame, ids_col: str, start_col: str, length: int,
                   keep_last: bool = False) -> DataFrame:
    """Cuts a concatenated token stream into next-token training windows.

    ``seqs`` holds one row per piece of the stream: its token array
    ``ids_col`` and the global position ``start_col`` of its first token.
    Window ``w`` reads stream positions ``w*length`` up to ``w*length+length``:
    ``input_ids`` are those tokens and ``target_ids`` the same positions
    shifted by one. The stream's last token is a target only, so the final
    window may be shorter; no token is dropped. With ``keep_last`` it is an
    input too, whose target is null.

    Each piece sends only the slice it contributes to each window it touches,
    so the shuffle carries arrays, not one row per token, and a window group
    never holds more than ``length + 1`` tokens however skewed the pieces are.
    """
    if length < 1:
        raise ValueError("window length must be positive")
    span = F.lit(length).cast("long")
    start = F.col(start_col).cast("long")
    end = start + F.size(ids_col)
    bounded = seqs.where(F.size(ids_col) > 0).select(
        start.alias("_start"), end.alias("_end"), F.col(ids_col).alias("_ids"))
    # Integer division keeps window numbers exact at any stream length.
    first = F.expr(f"greatest(0L, (_start - 1) div {int(length)})")
    last = F.expr(f"(_end - 1) div {int(length)}")
    touched = bounded.select("*", F.explode(F.sequence(first, last)).alias("window_id"))
    lo = F.greatest(F.col("_start"), F.col("window_id") * span)
    hi = F.least(F.col("_end"), F.col("window_id") * span + span + 1)
    pieces = touched.select(
        "window_id", lo.alias("piece_start"),
        F.slice("_ids", (lo - F.col("_start") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"))
    joined = pieces.groupBy("window_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece_start", "piece"))),
                              lambda p: p["piece"])).alias("_tokens"))
    if keep_last:
        # Only the stream's last window lacks the token after its end.
        joined = joined.withColumn("_tokens", F.when(
            F.size("_tokens") <= length, F.array_append("_tokens", F.lit(None).cast("int")))
            .otherwise(F.col("_tokens")))
    n = F.size("_tokens")
    return (joined.where(n > 1)
            .select("window_id", (F.col("window_id") * span).alias("start_pos"),
                    F.slice("_tokens", 1, n - 1).alias("input_ids"),
                    F.slice("_tokens", 2, n - 1).alias("target_ids")))
