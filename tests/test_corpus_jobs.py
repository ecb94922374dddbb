"""Corpus jobs against brute-force recomputation in plain Python."""

import collections

import duckdb
from pyspark.sql import functions as F

from textloom.functions.bpe import BpeCodec
from textloom.plans import corpus_stats, reviews


def python_codec(folder):
    v = duckdb.sql(f"SELECT token_id, token, is_special FROM '{folder}/tok_vocab.parquet' "
                   "ORDER BY token_id").fetchall()
    m = duckdb.sql(f"SELECT lhs, rhs FROM '{folder}/tok_merges.parquet' ORDER BY rank").fetchall()
    return BpeCodec(v, m)


def test_tokens_per_language_brute_force(spark, sf001):
    codec = python_codec(sf001)
    docs = duckdb.sql(f"SELECT DISTINCT shard, row_in_shard, lang, content "
                      f"FROM '{sf001}/web_docs.parquet' WHERE content IS NOT NULL").fetchall()
    expected = collections.defaultdict(lambda: [0, 0])
    for _, _, lang, text in docs:
        ids = codec.encode(text)
        if not ids or ids[-1] != 5:
            ids.append(5)
        key = None if lang is None else lang.strip().lower()
        expected[key][0] += 1
        expected[key][1] += len(ids)
    got = {r.lang: [r.documents, r.tokens] for r in
           corpus_stats.tokens_per_language(spark, sf001).collect()}
    assert got == dict(expected)


def test_shuffle_example(spark):
    from textloom.operators.batching import shuffle_epochs
    keys = spark.createDataFrame([(k,) for k in range(10)], "review_id long").repartition(3)
    out = shuffle_epochs(keys, "review_id", 2, 42).collect()
    order = {e: [r.review_id for r in sorted((r for r in out if r.epoch == e),
                                              key=lambda r: r.position)] for e in (0, 1)}
    assert order[0] == [4, 0, 6, 2, 1, 3, 5, 9, 7, 8]
    assert order[1] == [2, 5, 1, 8, 0, 9, 6, 7, 3, 4]


def test_classifier_beats_majority(spark, sf001):
    metrics = reviews.evaluate_review_classifier(spark, sf001).first()
    labels = duckdb.sql(f"SELECT label FROM (SELECT DISTINCT * FROM '{sf001}/reviews.parquet') "
                        "WHERE lower(trim(split)) = 'test' AND label IN (0, 1) "
                        "AND text IS NOT NULL").fetchall()
    majority = max(collections.Counter(l for (l,) in labels).values()) / len(labels)
    assert metrics.rows == len(labels)
    assert metrics.accuracy > majority


def test_round_trip_accounts_for_every_character(spark, sf0001):
    from pyspark.sql import functions as F

    from textloom.sources import tables
    out = corpus_stats.tokenizer_round_trip(spark, sf0001)
    docs = tables.web_docs(spark, sf0001).where(F.col("content").isNotNull())
    assert out.count() == docs.dropDuplicates(["shard", "row_in_shard"]).count()
    assert out.where(~F.col("accounted")).count() == 0
    # Text decodes back unchanged (up to white space) unless characters were dropped.
    assert out.where((F.col("dropped_chars") == 0) & F.col("first_difference").isNotNull()) \
        .count() == 0


def test_first_difference(spark):
    from pyspark.sql import functions as F

    from textloom.plans.corpus_stats import first_difference
    rows = [("abc", "abc", None), ("abc", "abd", 3), ("ab", "abc", 3), ("", "x", 1),
            ("é世界", "é世", 3)]
    df = spark.createDataFrame([r[:2] for r in rows], "a string, b string")
    got = [r.d for r in df.select(first_difference(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [r[2] for r in rows]


def test_length_bands(spark):
    from pyspark.sql import functions as F

    from textloom.plans.reviews import length_band
    df = spark.createDataFrame([(n,) for n in (1, 2, 64, 65, 128, 129, 256, 257, 512, 513, 9000)],
                               "n int")
    got = [(r.b.band, r.b.lo, r.b.hi) for r in
           df.select(length_band(F.col("n")).alias("b")).orderBy("n").collect()]
    assert got == [("1-64", 1, 64)] * 3 + [("65-128", 65, 128)] * 2 \
        + [("129-256", 129, 256)] * 2 + [("257-512", 257, 512)] * 2 + [(">512", 513, None)] * 2


def test_length_bands_add_up_to_evaluation(spark, sf0001):
    from textloom.plans import reviews as review_jobs
    bands = review_jobs.classifier_by_length(spark, sf0001).collect()
    whole = review_jobs.evaluate_review_classifier(spark, sf0001).first()
    assert sum(b.rows for b in bands) == whole.rows
    ce = sum(b.rows * b.mean_cross_entropy for b in bands) / whole.rows
    acc = sum(b.rows * b.accuracy for b in bands) / whole.rows
    assert abs(ce - whole.mean_cross_entropy) < 1e-9 and abs(acc - whole.accuracy) < 1e-9


def test_first_difference_looks_at_characters_of_unequal_texts_only(spark, monkeypatch):
    texts = spark.createDataFrame([("ab", "ab"), ("ab", "ac"), ("ab", "abc"), (None, "a")],
                                  "a string, b string")
    found = [r[0] for r in texts.select(corpus_stats.first_difference(F.col("a"), F.col("b"))).collect()]
    assert found == [None, 2, 3, None]
    monkeypatch.setattr(corpus_stats, "characters", lambda text: F.split(
        F.raise_error(F.concat(F.lit("looked at "), text)).cast("string"), ""))
    equal = texts.where("a = b").select(corpus_stats.first_difference(F.col("a"), F.col("b")))
    assert [r[0] for r in equal.collect()] == [None]
