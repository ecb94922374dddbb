"""What storing a token stream reads, and the files it leaves."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from textloom.plans import token_store
from textloom.sources import tables


@pytest.fixture
def store(spark, sf0001, tmp_path):
    return token_store.TokenStreamStore(spark, str(tmp_path / "store"),
                                        token_store.pretrained_tokenizer(spark, sf0001))


def test_each_text_is_read_once(spark, sf0001, store):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    docs = tables.read_table(spark, sf0001, "web_docs")
    store.run(docs.withColumn("content", seen.asNondeterministic()("content")))
    assert read.value == docs.count()


def test_missing_and_repeated_texts(spark, store):
    # Made-up rows: copies, empty and missing texts, a position with and without text.
    rows = [(1, 0, 0, "one two"), (1, 0, 0, "one two"), (2, 0, 1, None), (2, 0, 1, None),
            (3, 0, 2, ""), (4, 1, 0, None), (5, 2, 0, "three"), (5, 2, 0, None), (1, 2, 1, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, shard int, row_in_shard long, content string")
    got = sorted(store.run(docs).collect(), key=lambda r: r.start_offset)
    assert [(r.doc_id, r.shard, r.row_in_shard) for r in got] == [(1, 0, 0), (3, 0, 2), (5, 2, 0), (1, 2, 1)]
    starts = [sum(r.n_tokens for r in got[:i]) for i in range(5)]
    assert [r.start_offset for r in got] == starts[:4] and got[1].n_tokens == 1
    missing = spark.read.parquet(f"{store.folder}/quarantine").collect()
    assert sorted((r.doc_id, r.shard, r.row_in_shard) for r in missing) == [(2, 0, 1), (4, 1, 0), (5, 2, 0)]
    assert store.manifest() == {0: (2, starts[2], 0), 1: (0, 0, starts[2]),
                                2: (2, starts[4] - starts[2], starts[2])}
    assert [r.global_pos for r in store.tokens().orderBy("global_pos").collect()] == list(range(starts[4]))


def test_token_files_hold_ranges_of_bounded_length(spark, sf0001, store, monkeypatch):
    monkeypatch.setattr(token_store, "TOKENS_PER_TASK", 5_000)
    longest = store.run(tables.web_docs(spark, sf0001)).agg(F.max("n_tokens")).first()[0]
    ranges = []
    for file in Path(store.folder).glob("tokens/shard=*/*.parquet"):
        places = pq.ParquetFile(file).read(["global_pos"])["global_pos"].to_pylist()
        ranges.append((places[0], places[-1] + 1))
        assert places == list(range(*ranges[-1])) and len(places) < 5_000 + longest
    ranges.sort()
    assert len(ranges) > 4 and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_restart_lists_the_shards_once(spark, sf0001, monkeypatch):
    expected = sorted(token_store.shards_to_token_stream(spark, sf0001).collect())
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def seen(shard):
        read.add(1)
        return shard

    docs = tables.read_table(spark, sf0001, "web_docs")
    monkeypatch.setattr(tables, "web_docs", lambda *_: docs.withColumn("shard", seen.asNondeterministic()("shard")))
    assert sorted(token_store.resume_token_stream_write(spark, sf0001).collect()) == expected
    assert read.value == 2 * docs.count()  # once for the list, once to encode
