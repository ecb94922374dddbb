"""Ordering, padding, attention and the stored token stream."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from textloom.operators.encoding import append_eos
from textloom.operators.ordering import key_range_bucket, prefix_sum
from textloom.operators.sequence_models import (QUERY_ROWS, CausalAttention, causal_attention,
                                                run_sequence_model)
from textloom.plans import sequences, token_store
from textloom.plans.documents import pretrained_tokenizer
from textloom.sources import tables


def test_attention_worked_example(spark):
    seqs = spark.createDataFrame([(7, [0, 1, 2])], "seq_id long, input_ids array<int>")
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])],
                                  "token_id int, vector array<float>")
    out = run_sequence_model(seqs, table, CausalAttention(), "tokens").orderBy("pos").collect()
    expected = [[1.0, 0.0], [0.330238, 0.669762], [0.751745, 0.751745]]
    for row, want in zip(out, expected):
        assert np.allclose(row.hidden, want, atol=1e-5)


def test_attention_over_several_blocks():
    q, k, v = np.random.default_rng(1).standard_normal((3, 2 * QUERY_ROWS + 9, 4))
    scores = np.where(np.tri(len(q), dtype=bool), q @ k.T / 2, -np.inf)
    weights = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    assert np.allclose(causal_attention(q, k, v), weights @ v)


def test_a_task_takes_a_bounded_number_of_ids(spark):
    seqs = spark.createDataFrame([(i, [0] * 100) for i in range(50)],
                                 "seq_id long, input_ids array<int>").coalesce(1)
    table = spark.createDataFrame([(0, [1.0, 0.0])], "token_id int, vector array<float>")
    out = run_sequence_model(seqs, table, CausalAttention(), "tokens", part_tokens=100)
    assert out.rdd.getNumPartitions() == 50
    assert out.count() == 5000


def test_missing_vector_fails(spark):
    seqs = spark.createDataFrame([(1, [0, 9])], "seq_id long, input_ids array<int>")
    table = spark.createDataFrame([(0, [1.0, 0.0])], "token_id int, vector array<float>")
    with pytest.raises(Exception, match="no embedding vector for token id 9"):
        run_sequence_model(seqs, table, CausalAttention(), "tokens").collect()


def test_eos_rules(spark):
    df = spark.createDataFrame([(0, [5, 6]), (1, []), (2, [7, 0]), (3, [8, 0, 9]), (4, [0, 0]),
                                (5, None)], "k int, input_ids array<int>")
    once = append_eos(df, 0)
    twice = append_eos(once, 0)
    got = {r.k: r.input_ids for r in once.collect()}
    assert got == {0: [5, 6, 0], 1: [0], 2: [7, 0], 3: [8, 0, 9, 0], 4: [0, 0], 5: None}
    assert {r.k: r.input_ids for r in twice.collect()} == got
    with pytest.raises(ValueError):
        append_eos(df, None)


def test_offsets_equal_concatenation_and_ignore_partitioning(spark):
    # Made-up keys with gaps, spanning several key-range buckets.
    rows = [(k * 37, [k % 5] * (k % 4)) for k in range(300)]
    df = spark.createDataFrame(rows, "seq_id long, input_ids array<int>")
    results = []
    for parts in (1, 7):
        sized = df.repartition(parts).withColumn("n", F.size("input_ids"))
        out = prefix_sum(sized, "n", ["seq_id"], [key_range_bucket("seq_id", 100)])
        results.append(sorted((r.seq_id, r.start_offset) for r in out.collect()))
    assert results[0] == results[1]
    running, expected = 0, []
    for k, ids in sorted(rows):
        expected.append((k, running))
        running += len(ids)
    assert results[0] == expected


def test_padding_round_trip(spark, sf001):
    batches = sequences.pad_batches(spark, sf001).collect()
    stored = {r.seq_id: r.input_ids for r in
              tables.encoded_seqs(spark, sf001).dropDuplicates(["seq_id"])
              .where("input_ids is not null").collect()}
    seen = {}
    for b in batches:
        assert len(b.seq_ids) <= 8
        for sid, ids, mask in zip(b.seq_ids, b.input_ids, b.attention_mask):
            assert len(ids) == len(mask) == max(len(x) for x in b.input_ids) if ids else True
            seen[sid] = ids[:sum(mask)]
    assert seen == stored


def test_resume_equals_uninterrupted_run(spark, sf0001):
    docs = tables.web_docs(spark, sf0001)
    tok = pretrained_tokenizer(spark, sf0001)
    from textloom.session import job_folder
    whole = token_store.TokenStreamStore(spark, job_folder(spark, "t-whole"), tok)
    expected = sorted(whole.run(docs).collect())
    resumed = token_store.TokenStreamStore(spark, job_folder(spark, "t-resume"), tok,
                                           shards_per_job=1)
    with pytest.raises(token_store.JobStopped):
        resumed.run(docs, stop_after=0)
    assert sorted(resumed.run(docs).collect()) == expected
    # the offsets tile the stream without gaps
    running = 0
    for r in sorted(expected, key=lambda r: r.start_offset):
        assert r.start_offset == running
        running += r.n_tokens
    tokens = resumed.tokens().orderBy("global_pos").collect()
    assert [t.global_pos for t in tokens] == list(range(running))


def test_offsets_tile_across_several_shards(spark, sf0001):
    # spread the small table over three shards, so each shard's offsets must
    # continue exactly where the previous shard's tokens end
    docs = tables.web_docs(spark, sf0001).withColumn(
        "shard", (F.col("row_in_shard") % 3).cast("int"))
    tok = pretrained_tokenizer(spark, sf0001)
    from textloom.session import job_folder
    store = token_store.TokenStreamStore(spark, job_folder(spark, "t-shards"), tok,
                                         shards_per_job=2)
    stored = sorted(store.run(docs).collect(), key=lambda r: r.start_offset)
    assert len({r.shard for r in stored}) == 3
    running = 0
    for r in stored:
        assert r.start_offset == running
        running += r.n_tokens
    checks = token_store.validate_token_stream(
        docs.where(F.col("content").isNotNull()).select("shard", "row_in_shard").distinct(),
        store.documents(), store.tokens(),
        store.manifest_table(), store.eos_id)
    assert all(r.failures == 0 for r in checks.collect())
