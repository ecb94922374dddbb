"""Pretraining windows and held-out documents.

A window is a fixed run of positions of the token stream. Windows ignore where
documents end, so each position is read exactly once an epoch.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import normalised_label
from textloom.operators.batching import assign_batches, shuffle_epochs, stream_windows
from textloom.operators.ordering import key_range_bucket, prefix_sum
from textloom.operators.packing import cut_pieces, pack_pieces, padded_windows
from textloom.plans.documents import DOC_KEYS, EOS_ID, PAD_ID, encoded_documents
from textloom.plans.sequences import CONTEXT_LENGTH, ended_sequences, sequence_offsets
from textloom.session import job_folder
from textloom.sources import tables
from textloom.sources.datasets import path_exists

EPOCHS, SEED, BATCH_SIZE = 2, 42, 8
#: Tokens in a file of a stream stored by position.
TOKENS_PER_FILE = 1 << 24
#: Weight of the single-token share in a pair's probability, in pairs.
PRIOR_PAIRS = 100


def _window(position: str, length: int) -> Column:
    at = F.col(position)
    return ((at - at % length) / length).cast("long")


def windows_of_stream(tokens: DataFrame, length: int) -> DataFrame:
    """Windows of stored tokens (global_pos, token_id): window_id, input_ids, target_ids.

    Targets are the tokens at the next position, null where none is stored. Only
    positions count, so appending to the stream changes none but its last window.
    A window also gets the first token of the next one, its last target.
    """
    window = _window("global_pos", length)
    readers = F.when((F.col("global_pos") % length == 0) & (window > 0),
                     F.array(window, window - 1)).otherwise(F.array(window))
    rows = (tokens.select(F.explode(readers).alias("window_id"), "global_pos", "token_id")
            .groupBy("window_id")
            .agg(F.array_sort(F.collect_list(F.struct("global_pos", "token_id"))).alias("rows"))
            .withColumn("own", F.filter("rows", lambda r: r["global_pos"]
                                        < (F.col("window_id") + 1) * length)))

    def target(row: Column, i: Column) -> Column:
        following = F.get("rows", i + 1)
        return F.when(following["global_pos"] == row["global_pos"] + 1, following["token_id"])

    return rows.where(F.size("own") > 0).select(
        "window_id", F.col("own.token_id").alias("input_ids"),
        F.transform("own", target).alias("target_ids"))


def stored_stream_windows(spark: SparkSession, root: str,
                          length: int = CONTEXT_LENGTH) -> DataFrame:
    """Windows of the stored token stream, as by :func:`windows_of_stream`."""
    tokens = tables.read_table(spark, root, "stored_tokens").select("global_pos", "token_id")
    return windows_of_stream(tokens, length)


def write_stream_by_position(tokens: DataFrame, folder: str) -> None:
    """Stores global_pos and token_id in files of neighbouring positions.

    ``<folder>/ranges`` lists each file with its first and last position.
    """
    spark = tokens.sparkSession
    tokens = tokens.select("global_pos", "token_id")
    files = max(1, -(-tokens.count() // TOKENS_PER_FILE))
    (tokens.repartitionByRange(files, "global_pos").sortWithinPartitions("global_pos")
     .write.parquet(f"{folder}/tokens"))
    (spark.read.parquet(f"{folder}/tokens").groupBy(F.col("_metadata.file_name").alias("file"))
     .agg(F.min("global_pos").alias("first"), F.max("global_pos").alias("last"))
     .write.parquet(f"{folder}/ranges"))


def read_batch(spark: SparkSession, folder: str, epoch: int, batch_id: int,
               batch_size: int = BATCH_SIZE, seed: int = SEED,
               length: int = CONTEXT_LENGTH) -> DataFrame:
    """One shuffled batch of the stream in ``folder``: slot, window_id, input_ids, target_ids.

    Windows are ordered by a hash of their number alone, so the batch is known before any
    token is read. Only files with one of its positions are opened. The stream has no gaps.
    """
    ranges = spark.read.parquet(f"{folder}/ranges")
    last = ranges.agg(F.max("last")).first()[0]
    windows = spark.range(0 if last is None else last // length + 1).withColumnRenamed("id", "window_id")
    order = shuffle_epochs(windows, "window_id", epoch + 1, seed).where(F.col("epoch") == epoch)
    batch = {r.window_id: r.slot for r in assign_batches(order, batch_size)
             .where(F.col("batch_id") == batch_id).collect()}

    def in_batch(first: str, last: str) -> Column:
        """Whether a range of positions meets a window or its last target."""
        return reduce(or_, [(F.col(first) <= (w + 1) * length) & (F.col(last) >= w * length)
                            for w in batch], F.lit(False))

    files = [f"{folder}/tokens/{r.file}" for r in ranges.where(in_batch("first", "last")).collect()]
    tokens = (spark.read.schema("global_pos long, token_id int").parquet(*files) if files
              else spark.createDataFrame([], "global_pos long, token_id int"))
    slots = spark.createDataFrame(list(batch.items()), "window_id long, slot int")
    return (windows_of_stream(tokens.where(in_batch("global_pos", "global_pos")), length)
            .join(F.broadcast(slots), "window_id").select("slot", "window_id", "input_ids", "target_ids"))


def read_stored_batch(spark: SparkSession, root: str, epoch: int = 1, batch_id: int = 0,
                      folder: str | None = None) -> DataFrame:
    """A training batch of the stored stream, by its number.

    The stream is first stored by position in ``folder``; later calls with the same folder
    read it there.
    """
    folder = folder or job_folder(spark, "stream-by-position")
    if not path_exists(spark, f"{folder}/ranges/_SUCCESS"):
        write_stream_by_position(tables.read_table(spark, root, "stored_tokens"), folder)
    return read_batch(spark, folder, epoch, batch_id)


def pack_training_windows(spark: SparkSession, root: str, folder: str | None = None,
                          length: int = CONTEXT_LENGTH) -> DataFrame:
    """Packs whole sequences into training windows; cuts only those longer than a window.

    ``<folder>/windows`` gets the padded windows. One row per piece: seq_id, seq_offset,
    n_tokens, window_id, window_offset.
    """
    folder = folder or job_folder(spark, "packed-windows")
    cut_pieces(ended_sequences(spark, root), length).write.parquet(f"{folder}/pieces")
    pack_pieces(spark.read.parquet(f"{folder}/pieces"), length).write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    padded_windows(packed, length, PAD_ID).write.parquet(f"{folder}/windows")
    return packed.select("seq_id", "seq_offset", "n_tokens", "window_id", "window_offset")


def window_document_spans(spark: SparkSession, root: str,
                          length: int = CONTEXT_LENGTH) -> DataFrame:
    """Which documents each window holds, and where.

    window_id, doc_start (stream position of the document's start), doc_id,
    window_offset and doc_offset (where its first token here lies in the window
    and in the document) and n_tokens. A document stored twice counts as two.
    """
    tokens = tables.read_table(spark, root, "stored_tokens")
    spans = (tokens.groupBy(_window("global_pos", length).alias("window_id"),
                            (F.col("global_pos") - F.col("pos")).alias("doc_start"), "doc_id")
             .agg(F.min("global_pos").alias("first"), F.min("pos").alias("doc_offset"),
                  F.count(F.lit(1)).cast("int").alias("n_tokens")))
    return spans.select("window_id", "doc_start", "doc_id",
                        (F.col("first") - F.col("window_id") * length).cast("int")
                        .alias("window_offset"), "doc_offset", "n_tokens")


def window_epoch_batches(spark: SparkSession, root: str, epochs: int = EPOCHS, seed: int = SEED,
                         batch_size: int = BATCH_SIZE) -> DataFrame:
    """The windows of the encoded sequences, shuffled for each epoch and cut into batches.

    Returns the stored table, whose files hold epoch, batch_id and slot in order:
    epoch, batch_id, slot, window_id, input_ids, target_ids. Only window numbers
    are shuffled into their places; the tokens join them afterwards.
    """
    folder = job_folder(spark, "window-batches")
    stream_windows(sequence_offsets(ended_sequences(spark, root)), "input_ids", "start_offset",
                   CONTEXT_LENGTH, keep_last=True).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    places = assign_batches(shuffle_epochs(windows.select("window_id"), "window_id", epochs, seed),
                            batch_size)
    order = ["epoch", "batch_id", "slot"]
    (places.join(windows, "window_id").select(*order, "window_id", "input_ids", "target_ids")
     .repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/batches"))
    return spark.read.parquet(f"{folder}/batches")


def _split_documents(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The encoded documents with their split, stored in ``folder``.

    A checksum of doc_id holds out one document in 16, with all its versions.
    """
    held_out = F.md5(F.concat(F.lit(f"{SEED}:"), F.col("doc_id").cast("string"))).startswith("0")
    (encoded_documents(spark, root, ["doc_id", "lang"], with_ids=True)
     .withColumn("split", F.when(held_out, "validation").otherwise("train"))
     .write.parquet(f"{folder}/documents"))
    return spark.read.parquet(f"{folder}/documents")


def holdout_token_streams(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """A train and a validation token stream, each with positions from 0.

    Writes ``<folder>/tokens/split=...`` (global_pos, token_id, in order) and
    returns each document's place: split, doc_id, shard, row_in_shard,
    start_offset, n_tokens.
    """
    folder = folder or job_folder(spark, "holdout-streams")
    placed = prefix_sum(_split_documents(spark, root, folder), "n_tokens", DOC_KEYS,
                        [F.col("shard"), key_range_bucket("row_in_shard")], groups=["split"])
    placed.write.parquet(f"{folder}/placed")
    docs = spark.read.parquet(f"{folder}/placed")
    (docs.repartitionByRange("split", "start_offset")
     .select("split", "start_offset", F.posexplode("input_ids").alias("pos", "token_id"))
     .select("split", (F.col("start_offset") + F.col("pos")).alias("global_pos"), "token_id")
     .sortWithinPartitions("split", "global_pos")
     .write.partitionBy("split").parquet(f"{folder}/tokens"))
    return docs.select("split", "doc_id", *DOC_KEYS, "start_offset", "n_tokens")


def bigram_baseline_loss(spark: SparkSession, root: str) -> DataFrame:
    """Loss of next-token guesses from pair counts, on held-out documents by language.

    lang, documents, tokens, unigram_loss and bigram_loss (nats per token). The
    pair counts of the train documents are stored. Held-out tokens are summed by
    pair before they meet the counts, so frequent pairs make no large groups.
    """
    folder = job_folder(spark, "pair-counts")
    docs = (_split_documents(spark, root, folder)
            .withColumn("lang", normalised_label("lang")))
    contexts = F.concat(F.array(F.lit(EOS_ID)),
                        F.slice("input_ids", F.lit(1), F.size("input_ids") - 1))
    pairs = (docs.select("split", "lang", F.explode(F.arrays_zip(
        contexts.alias("context"), F.col("input_ids").alias("token_id"))).alias("p"))
        .select("split", "lang", "p.context", "p.token_id"))
    (pairs.where("split = 'train'").groupBy("context", "token_id")
     .agg(F.count(F.lit(1)).alias("occurrences")).write.parquet(f"{folder}/pairs"))
    seen = spark.read.parquet(f"{folder}/pairs")
    singles = seen.groupBy("token_id").agg(F.sum("occurrences").alias("n"))
    starts = seen.groupBy("context").agg(F.sum("occurrences").alias("n_context"))
    total = seen.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("total"))
    size = tables.tok_vocab(spark, root).agg(F.count(F.lit(1)).alias("size"))
    base = total.first()[0] + size.first()[0]

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    unigram = (count("n") + 1) / F.lit(base)
    bigram = (count("occurrences") + PRIOR_PAIRS * unigram) / (count("n_context") + PRIOR_PAIRS)
    losses = (pairs.where("split = 'validation'").groupBy("lang", "context", "token_id")
              .agg(F.count(F.lit(1)).alias("times"))
              .join(seen, ["context", "token_id"], "left").join(singles, "token_id", "left")
              .join(starts, "context", "left").groupBy("lang")
              .agg(F.sum("times").alias("tokens"),
                   F.sum(-F.log(unigram) * F.col("times")).alias("unigram"),
                   F.sum(-F.log(bigram) * F.col("times")).alias("bigram")))
    held_out = (docs.where("split = 'validation'").groupBy(F.col("lang").alias("_lang"))
                .agg(F.count(F.lit(1)).alias("documents")))
    return (losses.join(held_out, F.col("lang").eqNullSafe(F.col("_lang")))
            .select("lang", "documents", "tokens",
                    (F.col("unigram") / F.col("tokens")).alias("unigram_loss"),
                    (F.col("bigram") / F.col("tokens")).alias("bigram_loss")))
