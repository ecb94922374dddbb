"""What an encoding worker keeps in memory, whatever the texts."""

from types import SimpleNamespace

import pyarrow as pa

from textloom.functions import tokenizer
from textloom.functions.bpe import BpeCodec
from textloom.plans import corpus_stats

TOKENS = [(0, "a", False), (1, "b", False), (2, "ab", False)]


def test_long_words_are_not_kept():
    codec = BpeCodec(TOKENS, [("a", "b")])
    assert codec.encode("ab " + "ab" * 5_000) == [2] * 5_001
    assert max(map(len, codec._cache)) < 100


def test_a_worker_keeps_few_codecs(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CODECS", {})
    for key in range(5):
        shared = SimpleNamespace(value=(BpeCodec, TOKENS, []))
        assert tokenizer.codec_for((key, shared)) is tokenizer.codec_for((key, shared))
    assert list(tokenizer._CODECS) == [3, 4]


def test_ids_become_one_array():
    lists = [[1, 2], None, [], [3]]
    found = tokenizer._id_lists(iter(lists))
    assert found.to_pylist() == lists
    assert found.values.nbytes == 4 * 3


def test_texts_are_taken_a_slice_at_a_time(monkeypatch):
    monkeypatch.setattr(tokenizer, "_SLICE_ROWS", 2)
    texts = ["a", None, "", "b", "c"]
    assert list(tokenizer._values(pa.array(texts))) == texts


def test_results_are_handed_over_a_slice_at_a_time(monkeypatch):
    monkeypatch.setattr(tokenizer, "_SLICE_ROWS", 2)
    batches = [pa.array(["a", None, "b"]), pa.array([], pa.string()), pa.array(["c"])]
    assert [part.to_pylist() for part in tokenizer._slices(batches)] == [["a", None], ["b"], ["c"]]


def test_lengths_need_no_ids_outside_the_worker(spark, sf0001):
    plan = corpus_stats.doc_token_lengths(spark, sf0001)._jdf.queryExecution().toString()
    assert "encoded_length" in plan and "encode_text" not in plan


def test_lengths_count_the_end_once(spark):
    vocab = spark.createDataFrame([*TOKENS, (3, "<end>", True)], "token_id int, token string, is_special boolean")
    merges = spark.createDataFrame([(0, "a", "b")], "rank int, lhs string, rhs string")
    texts = [("ab a",), ("ab<end>",), ("<end>a",), ("",), (None,)]
    length = tokenizer.Tokenizer.from_tables(vocab, merges).encoded_length("text", 3)
    rows = spark.createDataFrame(texts, "text string").select("text", length.alias("n")).collect()
    assert {r.text: r.n for r in rows} == {"ab a": 3, "ab<end>": 2, "<end>a": 3, "": 1, None: None}
