"""Byte-level tokenizer: training equals one merge at a time, and every text comes back."""

import random

import regex

from textloom.functions import bpe
from textloom.functions.bpe import ByteBpeCodec
from textloom.functions.text import RUN_PATTERN
from textloom.plans import token_store
from textloom.plans.tokenizer_training import END_OF_TEXT, byte_level_token_stream, learn_byte_tokenizer
from textloom.plans import tokenizer_training
from textloom.sources import tables

from test_bpe_training import brute_force_train


def test_training_equals_one_merge_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenizer_training, "VOCAB_SIZE", 330)
    draw = random.Random(8)
    texts = ["".join(draw.choice(["é", "ê", "你", "  ", "\n", "ab", "a", "!", "🙂"]) for _ in range(12))
             for _ in range(60)] + ["", "\x00 ", "aaaa"]
    words = {}
    for text in texts:
        for run in regex.findall(RUN_PATTERN, text):
            spelled = run.encode().decode("latin-1")
            words[spelled] = words.get(spelled, 0) + 1
    words |= {chr(b): 0 for b in range(256) if chr(b) not in words}
    tokens, merges = brute_force_train(words, 330, [END_OF_TEXT])
    frame = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    learned = learn_byte_tokenizer(frame, str(tmp_path))
    assert [r.token for r in learned.vocab.orderBy("token_id").collect()] == tokens
    assert [(r.lhs, r.rhs) for r in learned.merges.orderBy("rank").collect()] == [m[:2] for m in merges]


def test_merges_apply_within_runs_and_bytes_come_back():
    tokens = [(0, END_OF_TEXT, True)] + [(b + 1, chr(b), False) for b in range(256)]
    codec = ByteBpeCodec(tokens + [(257, "Ã©", False), (258, "  ", False)], [("Ã", "©"), (" ", " ")])
    assert codec.encode("é   a") == [257, 258, 33, 98]
    assert codec.encode(f"{END_OF_TEXT}é") == [0, 257]
    text = "\r\n \x00Ünï 你好🙂 <|endoftext|>　 é"
    assert codec.decode(codec.encode(text)) == text


def test_many_texts_are_merged_side_by_side(monkeypatch):
    """The same ids as text by text, although only runs too long for it are merged alone."""
    # "abc" comes about in two ways, and merging it can make an earlier pair possible.
    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("abc", "a"), ("a", "bc"), ("a", "a"), ("Ã", "©"),
              ("©", "Ã"), ("aa", "a"), (" ", " ")]
    tokens = [(0, END_OF_TEXT, True)] + [(b + 1, chr(b), False) for b in range(256) if chr(b) != "!"]
    tokens += [(300 + i, t, False) for i, t in enumerate(sorted({a + b for a, b in merges}))]
    draw = random.Random(5)
    pool = ["a", "a", "b", "c", "é", "  ", "!", "你", END_OF_TEXT]
    texts = ["".join(draw.choice(pool) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "!", "ab" * 500]
    alone = ByteBpeCodec(tokens, merges)
    expected = [None if t is None else alone.encode(t) for t in texts]
    monkeypatch.setattr(bpe, "_GROUP_LENGTH", 1_000)
    codec, merged = ByteBpeCodec(tokens, merges), []
    monkeypatch.setattr(codec, "_merge", lambda word: merged.append(word) or alone._merge(word))
    assert list(codec.encode_all(texts)) == expected
    assert merged == ["ab" * 500]
    assert max(map(len, codec._cache)) <= bpe._CACHED_LENGTH


def test_documents_come_back_exactly(spark, folder, tmp_path):
    rows = byte_level_token_stream(spark, folder, str(tmp_path)).collect()
    docs = {(r.shard, r.row_in_shard): r for r in tables.web_docs(spark, folder).collect()
            if r.content is not None}
    assert len(rows) == len(docs)
    vocab = [r.token for r in spark.read.parquet(f"{tmp_path}/tokenizer/vocab").orderBy("token_id").collect()]
    start = 0
    for r in sorted(rows, key=lambda r: (r.shard, r.row_in_shard)):
        source = docs[r.shard, r.row_in_shard]
        assert (r.doc_id, r.start_offset) == (source.doc_id, start)
        start += len(r.input_ids)
        text = "".join(vocab[i] for i in r.input_ids).encode("latin-1").decode()
        assert text == source.content + ("" if source.content.endswith(END_OF_TEXT) else END_OF_TEXT)
    plain = token_store.document_offsets(spark, folder).count()
    assert plain == len(rows)
