"""Streams over tables stored as many small files."""

import os

import pytest
from pyspark.sql import functions as F

from textloom.plans import corpus_stats, reviews
from textloom.sources import tables
from textloom.streaming import encode_stream


@pytest.fixture
def part_files(spark, sf0001, tmp_path):
    """The smallest tables with web_docs and reviews in six files each."""
    root = tmp_path / "tables"
    for name in ("web_docs", "reviews"):
        tables.read_table(spark, sf0001, name).repartition(6).write.parquet(f"{root}/{name}.parquet")
    for name in ("tok_vocab", "tok_merges"):
        os.symlink(f"{sf0001}/{name}.parquet", root / f"{name}.parquet")
    return str(root)


def test_small_files_share_a_batch(spark, part_files, tmp_path):
    got = encode_stream.stream_encode_shards(spark, part_files, str(tmp_path / "out"))
    source = tables.read_table(spark, part_files, "web_docs").dropDuplicates(["shard", "row_in_shard"])
    assert len(list((tmp_path / "out" / "encoded").glob("batch=*"))) == 1
    assert got.count() == source.where(F.col("content").isNotNull()).count()
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine/*")
    assert rejected.count() == source.where(F.col("content").isNull()).count()


def _batches(folder):
    return [name for name in os.listdir(folder / "checkpoint" / "commits") if name.isdigit()]


def test_language_totals_take_one_batch(spark, part_files, tmp_path):
    got = encode_stream.stream_tokens_per_language(spark, part_files, str(tmp_path / "out"))
    assert len(_batches(tmp_path / "out")) == 1
    assert sorted(map(repr, got.collect())) == sorted(
        map(repr, corpus_stats.tokens_per_language(spark, part_files).collect()))


def test_reviews_take_one_batch(spark, part_files, tmp_path):
    got = encode_stream.stream_review_encoding(spark, part_files, str(tmp_path / "out"))
    assert len(_batches(tmp_path / "out")) == 1
    assert sorted(map(repr, got.collect())) == sorted(
        map(repr, reviews.encode_review_examples(spark, part_files).collect()))
