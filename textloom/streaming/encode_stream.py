"""Structured Streaming jobs that encode and count rows as they arrive.

Each job reads a table folder as a file stream with a declared schema,
drops re-delivered copies with streaming de-duplication (its state lives
in the checkpoint, in RocksDB where available), and writes with progress
kept in the checkpoint: a restarted query resumes from its last committed
micro-batch, so rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.text import normalised_label
from textloom.functions.tokenizer import Tokenizer
from textloom.operators.encoding import encode_examples, eos_terminated, require_eos
from textloom.plans.documents import CLS_ID, DOC_KEYS, EOS_ID, SEP_ID, pretrained_tokenizer
from textloom.session import job_folder
from textloom.sources import tables
from textloom.sources.datasets import is_folder

#: Stored size of the files that one micro-batch takes. Each batch opens and saves the
#: whole de-duplication state, so many small files must share one.
BATCH_BYTES = 1 << 30

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


def read_table_stream(spark: SparkSession, root: str, name: str,
                      bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The files of table ``name`` under ``root`` as a stream, with its declared schema.

    The table is one file or a folder to which part files are added. A micro-batch takes
    files of about ``bytes_per_batch`` in all, and one at least.
    """
    stream = spark.readStream.schema(tables.SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch)
    path = tables.table_path(root, name)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def encode_shard_stream(rows: DataFrame, tokenizer: Tokenizer, folder: str,
                        eos_id: int | None = EOS_ID):
    """Starts the stream that encodes arriving web_docs rows into ``folder``.

    Rows with null content go to ``folder/quarantine``; the others, with ids
    ended by EOS, to ``folder/encoded``. Every micro-batch writes to its own
    sub-folder, replaced if the batch is re-run after a restart.
    """
    eos = require_eos(eos_id)
    unique = rows.dropDuplicates(DOC_KEYS)
    # Ids are null where the content is, so the text isn't kept beside them.
    shaped = unique.select(*DOC_KEYS, "doc_id", tokenizer.encode("content").alias("_ids"))
    shaped = shaped.select(*DOC_KEYS, "doc_id", eos_terminated("_ids", eos).alias("input_ids"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("input_ids").isNull()).select(*DOC_KEYS, "doc_id")
         .write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}"))
        (batch.where(F.col("input_ids").isNotNull())
         .select("shard", "row_in_shard", "doc_id", "input_ids")
         .write.mode("overwrite").parquet(f"{folder}/encoded/batch={batch_id}"))
        batch.unpersist()

    return (shaped.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def stream_encode_shards(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encodes web_docs read as a stream; returns the encoded rows once consumed.

    A later call with the same ``folder`` goes on where the last one ended.
    """
    _use_rocksdb(spark)
    folder = folder or job_folder(spark, "encode-stream")
    query = encode_shard_stream(read_table_stream(spark, root, "web_docs"),
                                pretrained_tokenizer(spark, root), folder)
    query.awaitTermination()
    schema = T.StructType([T.StructField("shard", T.IntegerType()),
                           T.StructField("row_in_shard", T.LongType()),
                           T.StructField("doc_id", T.LongType()),
                           T.StructField("input_ids", T.ArrayType(T.IntegerType()))])
    return spark.read.schema(schema).parquet(f"{folder}/encoded/*")


def stream_tokens_per_language(spark: SparkSession, root: str,
                               folder: str | None = None) -> DataFrame:
    """Running documents and tokens per language over web_docs read as a stream.

    The aggregate state is kept in the checkpoint; each micro-batch replaces
    the result table with the current totals. A later call with the same
    ``folder`` adds the files that came since.
    """
    _use_rocksdb(spark)
    folder = folder or job_folder(spark, "language-stream")
    tok = pretrained_tokenizer(spark, root)
    rows = read_table_stream(spark, root, "web_docs").where(F.col("content").isNotNull())
    unique = rows.dropDuplicates(DOC_KEYS)
    sized = unique.select(normalised_label("lang").alias("lang"),
                          tok.encoded_length("content", EOS_ID).alias("n_tokens"))
    totals = sized.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"),
                                       F.sum("n_tokens").cast("long").alias("tokens"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/totals")

    query = (totals.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/totals")


def stream_review_encoding(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encodes arriving reviews into classifier inputs with an exactly-once file sink.

    A later call with the same ``folder`` goes on where the last one ended.
    """
    _use_rocksdb(spark)
    folder = folder or job_folder(spark, "review-stream")
    tok = pretrained_tokenizer(spark, root)
    reviews = read_table_stream(spark, root, "reviews").dropDuplicates(["review_id"])
    encoded = encode_examples(reviews.select("review_id", "split", "label", "text"), tok,
                              "text", CLS_ID, SEP_ID).drop("text")
    query = (encoded.writeStream.format("parquet").outputMode("append")
             .option("path", f"{folder}/encoded")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/encoded").select(
        "review_id", "split", "label", "input_ids", "attention_mask")
