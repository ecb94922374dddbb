"""The operators applied to whole tables of a folder (``<folder>/<name>.parquet``).

Models are tested on documents they have not learned from: a checksum of the
document id holds the same share of them out in every run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.decontamination import find_benchmark_items
from textloom.llm.exact_duplicates import exact_duplicates
from textloom.llm.html_text import extract_main_text, train_block_labeller
from textloom.llm.katz import score_texts
from textloom.llm.language_id import identify_languages, train_language_model
from textloom.llm.licenses import scan_licenses
from textloom.llm.mixing import mix_sources
from textloom.llm.near_duplicates import near_duplicates
from textloom.llm.token_files import read_token_files, write_token_files
from textloom.llm.toxicity import score_toxicity, train_toxicity_model
from textloom.session import job_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the one of ``parts`` that is kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    model = train_language_model(docs.filter(~held_out(3, 1)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of three words."""
    return near_duplicates(read(spark, folder, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with which one."""
    return find_benchmark_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = train_toxicity_model(docs, labels.filter(~held_out(4, 2)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text and the one that stays of each."""
    return exact_duplicates(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, folder, "pages")
    return extract_main_text(pages, train_block_labeller(pages))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read(spark, folder, "documents")
    return score_texts(docs.select("doc_id", "text", held_out(7, 2).alias("held_out")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(read(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents."""
    return scan_licenses(read(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str,
                         tokenizers: str | None = None) -> DataFrame:
    """Writes the ids of all documents as token files and sums up what these hold.

    ``tokenizers`` is the folder of the tokenizer, by default that of TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = job_folder(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), files, tokenizer, end_id=1)
    return read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
