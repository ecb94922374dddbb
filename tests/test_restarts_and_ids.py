"""Jobs called again with their folder, id checks, and values of encoded tables."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_corpus_jobs import python_codec
from textloom.operators.sequence_models import CausalAttention, run_sequence_model
from textloom.plans import reviews, sequences, token_store
from textloom.plans.documents import CLS_ID, EOS_ID, SEP_ID
from textloom.sources import tables
from textloom.streaming import encode_stream


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def growing(spark, sf0001, tmp_path):
    """A folder whose table holds half of its part files, and a function that adds the rest."""
    for name in ("tok_vocab", "tok_merges"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")

    def start(name, key):
        whole = spark.read.parquet(f"{sf0001}/{name}.parquet")
        half = F.pmod(F.xxhash64(key), F.lit(2))
        path = str(tmp_path / f"{name}.parquet")
        whole.where(half == 0).coalesce(1).write.parquet(path)
        return str(tmp_path), lambda: (whole.where(half == 1).coalesce(1)
                                       .write.mode("append").parquet(path))
    return start


@pytest.mark.parametrize("job,name,key", [
    (encode_stream.stream_encode_shards, "web_docs", "row_in_shard"),
    (encode_stream.stream_tokens_per_language, "web_docs", "row_in_shard"),
    (encode_stream.stream_review_encoding, "reviews", "review_id"),
])
def test_stream_goes_on_in_its_folder(spark, sf0001, growing, tmp_path, job, name, key):
    root, add_rest = growing(name, key)
    folder = str(tmp_path / "job")
    first = rows(job(spark, root, folder))
    add_rest()
    second = rows(job(spark, root, folder))
    assert first != second
    assert second == rows(job(spark, sf0001))


def test_stored_stream_goes_on_in_its_folder(spark, sf0001, tmp_path):
    folder = str(tmp_path / "store")
    once = token_store.shards_to_token_stream(spark, sf0001, folder)
    expected = rows(once)
    files = sorted(p.name for p in (tmp_path / "store").rglob("*.parquet"))
    assert rows(token_store.shards_to_token_stream(spark, sf0001, folder)) == expected
    assert sorted(p.name for p in (tmp_path / "store").rglob("*.parquet")) == files
    assert rows(token_store.resume_token_stream_write(spark, sf0001)) == expected


def test_ids_missing_from_a_vocabulary_with_gaps(spark):
    vocab = spark.createDataFrame([(0,), (5,), (1_000_000,)], "token_id int")
    seqs = spark.createDataFrame(
        [(1, [0, 5]), (2, [7, 5, -1, 7]), (3, None), (4, []), (None, [6]), (5, [None, 1_000_000])],
        "seq_id long, input_ids array<int>")
    got = {r.seq_id: (r.reason, r.bad_ids) for r in
           sequences.classify_sequences(seqs, vocab).collect()}
    assert got == {1: (None, []), 2: ("unknown_id", [-1, 7]), 3: ("null_ids", []), 4: (None, []),
                   None: ("unknown_id", [6]), 5: (None, [])}
    counts = {(r.seq_id, r.token_id): r.n for r in sequences.unknown_ids(seqs, vocab).collect()}
    assert counts == {(2, 7): 2, (2, -1): 1, (None, 6): 1}


def test_embedding_coverage(spark, sf001):
    known = {r.token_id for r in tables.token_vectors(spark, sf001).collect()}
    expected = {}
    for r in sequences.distinct_sequences(spark, sf001).collect():
        for i in set(r.input_ids or ()) - known:
            n, s = expected.get(i, (0, 0))
            expected[i] = n + r.input_ids.count(i), s + 1
    got = {r.token_id: (r.occurrences, r.sequences)
           for r in sequences.embedding_coverage_check(spark, sf001).collect()}
    assert got == expected


def test_token_vectors_and_means(spark, sf0001):
    vectors = {r.token_id: r.vector for r in tables.token_vectors(spark, sf0001).collect()}
    ids = {r.seq_id: r.input_ids for r in sequences.valid_sequences(spark, sf0001).collect()}
    tokens = sequences.embed_token_rows(spark, sf0001).collect()
    assert len(tokens) == sum(map(len, ids.values()))
    assert all(ids[r.seq_id][r.pos] == r.token_id and r.embedding == vectors[r.token_id]
               for r in tokens)
    means = {r.seq_id: r for r in sequences.mean_sequence_embeddings(spark, sf0001).collect()}
    assert set(means) == {k for k, v in ids.items() if v}
    for k, r in means.items():
        assert np.allclose(r.mean_vector, np.mean([vectors[i] for i in ids[k]], axis=0))


@pytest.mark.parametrize("output", ["tokens", "last", "mean"])
def test_small_output_batches_hold_the_same_rows(spark, output):
    seqs = spark.createDataFrame([(k, [k % 2] * (k % 4)) for k in range(40)],
                                 "seq_id long, input_ids array<int>").coalesce(1)
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0])],
                                  "token_id int, vector array<float>")
    whole, small = (run_sequence_model(seqs, table, CausalAttention(), output, output_values=n)
                    for n in (1 << 20, 1))
    assert rows(whole) == rows(small)


def test_review_examples(spark, sf001):
    codec = python_codec(sf001)
    texts = {r.review_id: r.text for r in reviews.distinct_reviews(spark, sf001).collect()}
    got = reviews.encode_review_examples(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.review_id]
        assert r.input_ids == (None if text is None else
                               [CLS_ID, *codec.encode(text.lower()), SEP_ID])
        assert r.attention_mask == (None if text is None else [1] * len(r.input_ids))


def test_stored_batches_hold_every_training_review(spark, sf001):
    examples = {r.review_id: (r.label, r.input_ids) for r in
                reviews.usable_training_reviews(spark, sf001).collect()}
    for epoch in range(reviews.EPOCHS):
        seen = {}
        for b in reviews.store_padded_batches(spark, sf001).where(F.col("epoch") == epoch).collect():
            assert len({len(ids) for ids in b.input_ids}) == 1
            for key, ids, mask, label in zip(b.review_ids, b.input_ids, b.attention_mask, b.labels):
                seen[key] = label, ids[:sum(mask)]
        assert seen == examples


def test_whole_review_job_equals_its_steps(spark, sf001):
    def scores(df):
        return {r.review_id: r.prob_positive for r in df.collect()}
    whole = scores(reviews.review_classifier_finetune(spark, sf001))
    single = scores(reviews.predict_reviews(spark, sf001))
    assert whole and all(abs(p - single[k]) < 1e-4 for k, p in whole.items())


def test_upserted_documents_are_the_latest_versions(spark, sf001):
    codec = python_codec(sf001)
    latest = {}
    for r in tables.web_docs(spark, sf001).collect():
        key = (r.written_at, r.shard, r.row_in_shard)
        if r.doc_id not in latest or key > latest[r.doc_id][0]:
            latest[r.doc_id] = key, r.content
    got = token_store.upsert_encoded_docs(spark, sf001).collect()
    assert len(got) == len(latest)
    for r in got:
        key, text = latest[r.doc_id]
        ids = None if text is None else codec.encode(text)
        if ids is not None and (not ids or ids[-1] != EOS_ID):
            ids = [*ids, EOS_ID]
        assert (r.written_at, r.shard, r.row_in_shard) == key and r.input_ids == ids


def test_restart_takes_few_jobs_for_many_shards(spark, sf0001, tmp_path, monkeypatch):
    for name in ("tok_vocab", "tok_merges"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    docs = tables.read_table(spark, sf0001, "web_docs")
    (docs.withColumn("shard", (F.col("row_in_shard") % 6).cast("int"))
     .write.parquet(f"{tmp_path}/web_docs.parquet"))
    jobs = []
    for step in ("_stage", "_publish"):
        def counted(store, *args, step=step, run=getattr(token_store.TokenStreamStore, step)):
            jobs.append(step)
            return run(store, *args)
        monkeypatch.setattr(token_store.TokenStreamStore, step, counted)
    got = rows(token_store.resume_token_stream_write(spark, str(tmp_path)))
    assert jobs == ["_stage", "_publish", "_publish"]
    assert got == rows(token_store.shards_to_token_stream(spark, str(tmp_path)))
