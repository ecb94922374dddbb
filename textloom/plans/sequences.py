"""Jobs over already-encoded model input (``encoded_seqs``).

Rows sharing a seq_id are re-delivered copies and count once. The order
key of the concatenated stream is seq_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.batching import stream_windows
from textloom.operators.encoding import append_eos, eos_terminated
from textloom.operators.ordering import positions, prefix_sum, quantile_bucket
from textloom.operators.sequence_models import (CausalAttention, TransformerStack,
                                                embed_tokens, run_sequence_model)
from textloom.plans.documents import EOS_ID, PAD_ID
from textloom.session import job_folder
from textloom.sources import tables

BATCH_SIZE = 8
MAX_LENGTH = 4096
#: Positions a pretraining window holds; the model reads 512 positions.
CONTEXT_LENGTH = 512


def distinct_sequences(spark: SparkSession, root: str) -> DataFrame:
    return tables.encoded_seqs(spark, root).dropDuplicates(["seq_id"])


def append_eos_marker(spark: SparkSession, root: str, eos_id: int | None = EOS_ID) -> DataFrame:
    """Every sequence ended by the end-of-text id: seq_id, doc_id, input_ids."""
    seqs = distinct_sequences(spark, root).select("seq_id", "doc_id", "input_ids")
    return append_eos(seqs, eos_id)


def ended_sequences(spark: SparkSession, root: str) -> DataFrame:
    seqs = distinct_sequences(spark, root).where(F.col("input_ids").isNotNull())
    return seqs.select("seq_id", eos_terminated("input_ids", EOS_ID).alias("input_ids"))


def sequence_offsets(seqs: DataFrame) -> DataFrame:
    """Adds n_tokens and start_offset in seq_id order (two-level running sum)."""
    sized = seqs.withColumn("n_tokens", F.size("input_ids"))
    return prefix_sum(sized, "n_tokens", ["seq_id"], [quantile_bucket(sized, "seq_id")])


def document_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Stream start of every EOS-ended sequence: seq_id, n_tokens, start_offset."""
    return sequence_offsets(ended_sequences(spark, root)).select(
        "seq_id", "n_tokens", "start_offset")


def explode_token_stream(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of the concatenated stream: global_pos, seq_id, pos, token_id."""
    offsets = sequence_offsets(ended_sequences(spark, root))
    tokens = offsets.select("seq_id", "start_offset",
                            F.posexplode("input_ids").alias("pos", "token_id"))
    return tokens.select((F.col("start_offset") + F.col("pos")).alias("global_pos"),
                         "seq_id", F.col("pos").cast("int").alias("pos"), "token_id")


def token_stream_windows(spark: SparkSession, root: str,
                         length: int = CONTEXT_LENGTH) -> DataFrame:
    """The concatenated stream cut into pretraining windows of ``length`` positions.

    window_id, start_pos (global position of the first input), input_ids and
    target_ids (the next token at every input position). The stream is every
    distinct sequence, EOS-ended, in seq_id order, so windows cross document
    boundaries the way a pretraining loop reads them.
    """
    offsets = sequence_offsets(ended_sequences(spark, root))
    return stream_windows(offsets, "input_ids", "start_offset", length)


def inner_eos_sequences(spark: SparkSession, root: str, eos_id: int = EOS_ID) -> DataFrame:
    """Sequences holding the end-of-text id before their last position."""
    seqs = distinct_sequences(spark, root).where(F.col("input_ids").isNotNull())
    ids = F.col("input_ids")
    inner = F.size(F.filter(ids, lambda x, i: (x == F.lit(eos_id)) & (i < F.size(ids) - 1)))
    return (seqs.select("seq_id", inner.alias("inner_eos"), F.size(ids).alias("length"))
            .where(F.col("inner_eos") > 0))


def unknown_ids(seqs: DataFrame, vocab: DataFrame) -> DataFrame:
    """seq_id, token_id, n: how often a sequence holds an id that ``vocab`` lacks.

    Known ids drop out in the join with the vocabulary, so only unknown ones
    are counted. Null ids count as known.
    """
    used = seqs.select("seq_id", F.explode("input_ids").alias("token_id"))
    return (used.where(F.col("token_id").isNotNull())
            .join(vocab.select("token_id"), "token_id", "left_anti")
            .groupBy("seq_id", "token_id").agg(F.count(F.lit(1)).alias("n")))


def classify_sequences(seqs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``seqs`` with ``reason`` (null when valid) and ``bad_ids``, the sorted ids not in ``vocab``."""
    bad = (unknown_ids(seqs, vocab).groupBy(F.col("seq_id").alias("_seq"))
           .agg(F.array_sort(F.collect_list("token_id")).alias("_bad")))
    return (seqs.join(bad, F.col("seq_id").eqNullSafe(F.col("_seq")), "left")
            .withColumn("bad_ids", F.coalesce("_bad", F.array().cast("array<int>")))
            .withColumn("reason", F.when(F.col("input_ids").isNull(), F.lit("null_ids"))
                        .when(F.size("bad_ids") > 0, F.lit("unknown_id")))
            .drop("_seq", "_bad"))


def invalid_token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Quarantines sequences with null ids or ids outside the vocabulary.

    Valid sequences are written to their own table (a new folder in the
    checkpoint area); the invalid ones are returned with their reason.
    """
    checked = classify_sequences(distinct_sequences(spark, root),
                                 tables.tok_vocab(spark, root)).persist()
    valid = checked.where(F.col("reason").isNull()).select("seq_id", "doc_id", "input_ids",
                                                           "written_at")
    valid.write.mode("overwrite").parquet(job_folder(spark, "valid-sequences"))
    return checked.where(F.col("reason").isNotNull()).select("seq_id", "reason", "bad_ids")


def valid_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sequences whose ids are non-null and all have a vector."""
    checked = classify_sequences(distinct_sequences(spark, root),
                                 tables.token_vectors(spark, root))
    return checked.where(F.col("reason").isNull()).select("seq_id", "input_ids")


def embed_token_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every token of the valid sequences with its vector: seq_id, pos, token_id, embedding."""
    tokens = valid_sequences(spark, root).select(
        "seq_id", F.posexplode("input_ids").alias("pos", "token_id"))
    out = embed_tokens(tokens, tables.token_vectors(spark, root))
    return out.select("seq_id", F.col("pos").cast("int").alias("pos"), "token_id", "embedding")


def embedding_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Ids used in model input that have no vector: token_id, occurrences, sequences."""
    missing = unknown_ids(distinct_sequences(spark, root), tables.token_vectors(spark, root))
    return missing.groupBy("token_id").agg(F.sum("n").cast("long").alias("occurrences"),
                                           F.count(F.lit(1)).alias("sequences"))


def causal_attention_hidden(spark: SparkSession, root: str) -> DataFrame:
    """Hidden state of every token under one causal attention head: seq_id, pos, hidden."""
    return run_sequence_model(valid_sequences(spark, root), tables.token_vectors(spark, root),
                              CausalAttention(), "tokens", max_length=MAX_LENGTH)


def last_position_hidden(spark: SparkSession, root: str) -> DataFrame:
    """The causal model's hidden state at each sequence's last position."""
    return run_sequence_model(valid_sequences(spark, root), tables.token_vectors(spark, root),
                              CausalAttention(), "last", max_length=MAX_LENGTH)


def mean_sequence_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Mean token embedding of each non-empty valid sequence: seq_id, length, mean_vector."""
    return run_sequence_model(valid_sequences(spark, root), tables.token_vectors(spark, root),
                              None, "mean", max_length=None)


def token_sequences_forward(spark: SparkSession, root: str, n_layers: int = 2,
                            n_heads: int = 4, n_kv_heads: int = 2, seed: int = 0) -> DataFrame:
    """Hidden states of a seeded transformer stack (RMSNorm, causal attention blocks)."""
    vectors = tables.token_vectors(spark, root)
    dim = vectors.select(F.max(F.size("vector"))).first()[0]
    model = TransformerStack.seeded(dim, n_layers, n_heads, n_kv_heads, seed)
    return run_sequence_model(valid_sequences(spark, root), vectors, model, "tokens",
                              max_length=MAX_LENGTH)


def batch_slots(seqs: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Adds batch_id and slot: consecutive groups of ``batch_size`` in seq_id order."""
    ranked = positions(seqs, ["seq_id"], [quantile_bucket(seqs, "seq_id")], "rank")
    return (ranked.withColumn("batch_id", F.floor(F.col("rank") / batch_size).cast("long"))
            .withColumn("slot", (F.col("rank") % batch_size).cast("int")).drop("rank"))


def pad_rows(ids: Column, width: Column, pad_id: int) -> Column:
    """``ids`` right-padded with ``pad_id`` to ``width``."""
    return F.concat(ids, F.array_repeat(F.lit(pad_id), width - F.size(ids)))


def mask_row(ids: Column, width: Column) -> Column:
    """1 for each real id, 0 for each pad: built from lengths, never from values."""
    return F.concat(F.array_repeat(F.lit(1), F.size(ids)),
                    F.array_repeat(F.lit(0), width - F.size(ids)))


def pad_batches(spark: SparkSession, root: str, pad_id: int = PAD_ID) -> DataFrame:
    """Batches of eight in seq_id order, right-padded: batch_id, seq_ids, input_ids, attention_mask.

    A batch holds at most eight rows, so gathering one is bounded.
    """
    seqs = distinct_sequences(spark, root).where(F.col("input_ids").isNotNull())
    slots = batch_slots(seqs.select("seq_id", "input_ids"))
    grouped = slots.groupBy("batch_id").agg(F.array_sort(F.collect_list(
        F.struct("slot", "seq_id", "input_ids"))).alias("rows"))
    width = F.array_max(F.transform("rows", lambda r: F.size(r["input_ids"])))
    return grouped.select(
        "batch_id",
        F.transform("rows", lambda r: r["seq_id"]).alias("seq_ids"),
        F.transform("rows", lambda r: pad_rows(r["input_ids"], width, pad_id)).alias("input_ids"),
        F.transform("rows", lambda r: mask_row(r["input_ids"], width)).alias("attention_mask"))


def padded_cell_count(spark: SparkSession, root: str) -> DataFrame:
    """Real and padded cells when sequences are batched by eight in seq_id order."""
    seqs = distinct_sequences(spark, root).where(F.col("input_ids").isNotNull())
    slots = batch_slots(seqs.select("seq_id", F.size("input_ids").alias("n")))
    per_batch = slots.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                              F.max("n").alias("width"),
                                              F.sum("n").alias("cells"))
    totals = per_batch.agg(F.count(F.lit(1)).alias("batches"),
                           F.sum("rows").cast("long").alias("sequences"),
                           F.sum("cells").cast("long").alias("token_cells"),
                           F.sum(F.col("rows") * F.col("width")).cast("long").alias("total_cells"))
    return totals.select("batches", "sequences", "token_cells",
                         (F.col("total_cells") - F.col("token_cells")).alias("pad_cells"),
                         "total_cells")


# DuckDB statements over the same tables that state what the simple jobs
# above return; the test suite compares the jobs with them.

APPEND_EOS_MARKER_SQL = """
SELECT seq_id, doc_id,
       CASE WHEN input_ids IS NULL THEN NULL
            WHEN len(input_ids) > 0 AND input_ids[len(input_ids)] = 5 THEN input_ids
            ELSE list_append(input_ids, 5) END AS input_ids
FROM (SELECT DISTINCT * FROM encoded_seqs)
"""

DOCUMENT_START_OFFSETS_SQL = f"""
SELECT seq_id, CAST(len(input_ids) AS INTEGER) AS n_tokens,
       CAST(coalesce(sum(len(input_ids)) OVER (ORDER BY seq_id ROWS BETWEEN UNBOUNDED PRECEDING
                                                AND 1 PRECEDING), 0) AS BIGINT) AS start_offset
FROM ({APPEND_EOS_MARKER_SQL}) WHERE input_ids IS NOT NULL
"""

INNER_EOS_SEQUENCES_SQL = """
SELECT seq_id,
       CAST(len(list_filter(input_ids[1:len(input_ids) - 1], lambda x: x = 5)) AS INTEGER)
         AS inner_eos,
       CAST(len(input_ids) AS INTEGER) AS length
FROM (SELECT DISTINCT * FROM encoded_seqs)
WHERE input_ids IS NOT NULL
  AND len(list_filter(input_ids[1:len(input_ids) - 1], lambda x: x = 5)) > 0
"""

PADDED_CELL_COUNT_SQL = """
WITH s AS (SELECT seq_id, len(input_ids) AS n,
                  (row_number() OVER (ORDER BY seq_id) - 1) // 8 AS batch_id
           FROM (SELECT DISTINCT * FROM encoded_seqs) WHERE input_ids IS NOT NULL),
b AS (SELECT batch_id, count(*) AS rows, max(n) AS width, sum(n) AS cells
      FROM s GROUP BY batch_id)
SELECT CAST(count(*) AS BIGINT) AS batches, CAST(sum(rows) AS BIGINT) AS sequences,
       CAST(sum(cells) AS BIGINT) AS token_cells,
       CAST(sum(rows * width) - sum(cells) AS BIGINT) AS pad_cells,
       CAST(sum(rows * width) AS BIGINT) AS total_cells
FROM b
"""
