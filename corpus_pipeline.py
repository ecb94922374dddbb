"""Turns raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents it keeps. ``run`` writes every stage's result as Parquet before the
next one reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.llm.decontamination import drop_contaminated
from textloom.llm.exact_duplicates import drop_exact_duplicates
from textloom.llm.language_id import keep_identified, train_language_model
from textloom.llm.mixing import mixed_documents
from textloom.llm.near_duplicates import drop_near_duplicates
from textloom.llm.tables import stored


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    return keep_identified(docs, train_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of the documents with the same text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares most runs of five words."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target shares."""
    return mixed_documents(docs)


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
