"""A folder of plain-text files as one stored token stream.

Documents are runs of lines between blank ones. Lines are encoded one by one: no word
crosses a newline, so the ids of a document are those of its lines in a row, and even a
file without any blank line is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.tokenizer import Tokenizer
from textloom.operators.encoding import require_eos
from textloom.operators.ordering import key_range_bucket, prefix_sum
from textloom.plans.documents import EOS_ID, pretrained_tokenizer
from textloom.session import job_folder
from textloom.sources import tables
from textloom.sources.datasets import read_text_documents, write_text_files


def end_documents(lines: DataFrame, eos_id: int | None) -> DataFrame:
    """Ends each document's last line with ``eos_id`` unless its last id is that already.

    ``lines`` holds file, first_line, line_no and input_ids; a line may have no ids.
    """
    eos = require_eos(eos_id)
    last = F.when(F.size("input_ids") > 0,
                  F.struct("line_no", F.try_element_at("input_ids", F.lit(-1)).alias("token_id")))
    ends = lines.groupBy("file", "first_line").agg(
        F.max("line_no").alias("line_no"), F.max(last)["token_id"].alias("last_id"))
    open_ends = ends.where(~F.col("last_id").eqNullSafe(eos)).select("file", "line_no",
                                                                     F.lit(True).alias("open"))
    return (lines.join(open_ends, ["file", "line_no"], "left")
            .withColumn("input_ids", F.when(F.col("open"), F.array_append("input_ids", F.lit(eos)))
                        .otherwise(F.col("input_ids"))).drop("open"))


def text_files_to_token_stream(spark: SparkSession, paths: str, tokenizer: Tokenizer,
                               eos_id: int | None, folder: str,
                               in_folders: bool = False) -> DataFrame:
    """Encodes text files and stores their token stream in ``<folder>/tokens``.

    Documents are ordered by file name and line. The stored table has global_pos and
    token_id, in order. Returns one row per document: file, first_line, last_line,
    start_offset, n_tokens.
    """
    lines = read_text_documents(spark, paths, in_folders)
    (lines.select("file", "first_line", "line_no", tokenizer.encode("text").alias("input_ids"))
     .write.parquet(f"{folder}/lines"))
    ended = end_documents(spark.read.parquet(f"{folder}/lines"), eos_id)
    sized = ended.withColumn("n_tokens", F.size("input_ids"))
    prefix_sum(sized, "n_tokens", ["file", "line_no"], [F.col("file"), key_range_bucket("line_no")],
               "start_offset").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    (placed.select("start_offset", "input_ids").repartitionByRange("start_offset")
     .select("start_offset", F.posexplode("input_ids").alias("pos", "token_id"))
     .select((F.col("start_offset") + F.col("pos")).alias("global_pos"), "token_id")
     .sortWithinPartitions("global_pos").write.parquet(f"{folder}/tokens"))
    return placed.groupBy("file", "first_line").agg(
        F.max("line_no").alias("last_line"), F.min("start_offset").alias("start_offset"),
        F.sum("n_tokens").cast("int").alias("n_tokens"))


def text_corpus_to_token_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes the training lines as text files, reads these back and stores their token stream.

    ``folder`` takes the files (``texts``) and the stream (``tokens``).
    """
    folder = folder or job_folder(spark, "text-corpus")
    write_text_files(tables.corpus_lines(spark, root), f"{folder}/texts")
    return text_files_to_token_stream(spark, f"{folder}/texts", pretrained_tokenizer(spark, root),
                                      EOS_ID, folder, in_folders=True)
