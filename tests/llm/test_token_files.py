"""Token files: optimal code lengths, exact round trips, and ids equal to the tokenizer's."""

import os
import random
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from textloom.llm import token_files
from textloom.llm.token_files import Code, code_lengths, read_token_files, write_token_files
from textloom.session import checkpoint_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def entropy_code_cost(counts):
    """Bits of an unlimited Huffman code, by joining the two rarest again and again."""
    import heapq
    heap, cost = [int(c) for c in counts], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_optimal_and_limited():
    draw = np.random.default_rng(3)
    counts = draw.integers(1, 1000, 300)
    bits = code_lengths(counts, 30).astype(int)
    assert (counts * bits).sum() == entropy_code_cost(counts)
    assert (0.5 ** bits).sum() == 1
    # Counts that grow like this would need 39 bits.
    steep = np.array([2 ** i for i in range(40)])
    bits = code_lengths(steep, 8).astype(int)
    assert bits.max() == 8 and (0.5 ** bits).sum() == 1
    assert list(code_lengths(np.array([7]))) == [1]


@pytest.mark.parametrize("kinds,count", [(1, 5), (2, 3000), (500, 1), (500, 1024), (5000, 70_000)])
def test_code_words_decode_to_the_same_ids(kinds, count):
    draw = np.random.default_rng(kinds)
    known = np.sort(draw.choice(100_000, kinds, replace=False))
    ids = known[np.minimum(draw.geometric(0.01, count) - 1, kinds - 1)].astype(np.uint32)
    code = Code(known, code_lengths(np.bincount(np.searchsorted(known, ids), minlength=kinds) + 1))
    data, starts = code.encode(ids)
    assert (code.decode(data, starts[::token_files.STEP], count) == ids).all()


def test_files_hold_the_ids_of_whole_texts(spark, monkeypatch):
    draw = random.Random(4)
    pool = ["Hello", "Ça", "vá", "it's", "don'T", "x<|endoftext|>y", "12345", "你好",
            "ΟΔΟΣ", "a b", "\x1f", "...", "　", "İ"]
    texts = ["".join(draw.choice(pool) + draw.choice(" \n\t\r ") for _ in range(draw.randint(0, 60)))
             for _ in range(300)] + [None, "", " ", "w" * 50_000, "many words " * 20_000]
    rows = [(draw.choice([i, 7, None]), t, "x", 1) for i, t in enumerate(texts)]
    monkeypatch.setattr(token_files, "BLOCK", 5000)
    folder = f"{checkpoint_dir(spark)}/files-{uuid.uuid4().hex}"
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")
    write_token_files(docs.repartition(5), folder, TOKENIZER, 1)

    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((doc is not None, doc or 0,
                       (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
                      for doc, text, *_ in rows)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id is not None, r.doc_id or 0, tuple(np.frombuffer(r.ids, "<u4").tolist()))
                  for r in got) == expected
    assert [r.doc_id is not None and r.doc_id or -1 for r in got] == sorted(
        doc or -1 for doc, *_ in rows)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]


def test_new_words_share_one_text(monkeypatch):
    """Also when a word holds the character that stands between them."""
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), 1)
    asked, ids_of = [], encoder.ids_of
    monkeypatch.setattr(encoder, "ids_of", lambda texts: asked.append(len(texts)) or ids_of(texts))
    texts = ["Some new Words, İ ΟΔΟΣ", None, "It's NEW: e\u0301E\u0301", "<|ENDOFTEXT|> and <|endoftext|>"]
    marked = ["one\x01two \x01 three", "\x01\x01"]
    for some in (texts, marked, texts):
        assert [ids.tolist() for ids in encoder.encode(some)] == [
            [*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in some]
    assert asked[0] == 1 and len(asked) == 3


def test_no_documents(spark):
    folder = f"{checkpoint_dir(spark)}/files-{uuid.uuid4().hex}"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, TOKENIZER, 1)
    assert read_token_files(spark, folder).count() == 0
