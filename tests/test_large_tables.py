"""Embedding tables too large to broadcast, and encoding that runs once."""

import random

import pytest

from textloom.operators import sequence_models as M
from textloom.plans import token_store
from textloom.sources import tables


@pytest.fixture
def rows(spark):
    draw = random.Random(3)
    table = spark.createDataFrame([(i, [i * 0.5, -i * 0.25, 1.0]) for i in range(200)],
                                  "token_id int, vector array<float>")
    # One id makes up half of all tokens.
    seqs = [(i, [draw.choice([7, draw.randrange(200)]) for _ in range(draw.randint(0, 30))])
            for i in range(300)] + [(900, None)]
    return spark.createDataFrame(seqs, "seq_id long, input_ids array<int>"), table


@pytest.mark.parametrize("output", ["tokens", "last", "mean"])
def test_same_results_without_a_broadcast(rows, monkeypatch, output):
    seqs, table = rows
    expected = M.run_sequence_model(seqs, table, M.CausalAttention(), output).collect()
    monkeypatch.setattr(M, "MAX_BROADCAST_TABLE_BYTES", 0)
    got = M.run_sequence_model(seqs, table, M.CausalAttention(), output).collect()
    assert len(got) == len(expected) and set(map(repr, got)) == set(map(repr, expected))


def test_a_part_gets_each_vector_once(rows):
    seqs, table = rows
    sent = M.with_own_vectors(seqs, table, part_tokens=1000).where("not is_sequence")
    ids = [(r.part, r.token_id) for r in sent.collect()]
    assert len(ids) == len(set(ids)) < seqs.selectExpr("explode(input_ids)").count()


def test_an_id_without_vector_fails(rows, monkeypatch):
    seqs, table = rows
    monkeypatch.setattr(M, "MAX_BROADCAST_TABLE_BYTES", 0)
    with pytest.raises(Exception, match="no embedding vector for token id 7"):
        M.run_sequence_model(seqs, table.where("token_id <> 7"), M.CausalAttention()).collect()


def test_offsets_encode_documents_once(spark, sf0001, tmp_path):
    plan = token_store.document_offsets(spark, sf0001)._jdf.queryExecution().toString()
    assert "encode_text" not in plan
    store = token_store.TokenStreamStore(spark, str(tmp_path), token_store.pretrained_tokenizer(spark, sf0001))
    store.run(tables.web_docs(spark, sf0001))
    assert not list(tmp_path.glob("encoded-*"))
