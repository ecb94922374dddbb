"""BPE training on Spark against one-merge-at-a-time training in plain Python."""

import random

import pytest

from textloom.operators import bpe_training
from textloom.operators.bpe_training import train_bpe

SPECIALS = ("[UNK]", "[CLS]", "[SEP]", "[PAD]", "[MASK]")


def brute_force_train(words, vocab_size, specials):
    """Merge the most frequent pair (ties: smallest (left id, right id)) until full."""
    tokens = list(specials) + sorted({c for w in words for c in w})
    ids = {t: i for i, t in enumerate(tokens)}
    table = [([ids[c] for c in w], f) for w, f in words.items()]
    merges = []
    while len(tokens) < vocab_size:
        counts = {}
        for syms, f in table:
            for pair in zip(syms, syms[1:]):
                counts[pair] = counts.get(pair, 0) + f
        if not counts:
            break
        (a, b), c = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        joined = tokens[a] + tokens[b]
        new = ids.get(joined)
        if new is None:
            new = len(tokens)
            tokens.append(joined)
            ids[joined] = new
        merges.append((tokens[a], tokens[b], c))
        for k, (syms, f) in enumerate(table):
            out, i = [], 0
            while i < len(syms):
                if i + 1 < len(syms) and syms[i] == a and syms[i + 1] == b:
                    out.append(new)
                    i += 2
                else:
                    out.append(syms[i])
                    i += 1
            table[k] = (out, f)
    return tokens, merges


def frame(spark, words):
    return spark.createDataFrame(list(words.items()), "word string, freq long")


def test_worked_example(spark):
    words = {"low": 5, "lower": 2, "newest": 6, "widest": 3}
    model = train_bpe(frame(spark, words), vocab_size=21, special_tokens=SPECIALS)
    assert [(l, r) for l, r, _ in model.merges] == [
        ("e", "s"), ("es", "t"), ("l", "o"), ("lo", "w"), ("e", "w"), ("n", "ew")]
    assert model.tokens[5:15] == list("deilnorstw")


@pytest.mark.parametrize("words,size,merges", [
    ({"aaa": 2, "bc": 3}, 4, [("a", "a")]),
    ({"cd": 1, "ab": 1}, 5, [("a", "b")]),
    ({"abc": 1}, 2, []),
    ({"ab": 1}, 100, [("a", "b")]),
])
def test_small_cases(spark, words, size, merges):
    model = train_bpe(frame(spark, words), vocab_size=size, special_tokens=())
    assert [(l, r) for l, r, _ in model.merges] == merges


def random_words(seed, n=300):
    rng = random.Random(seed)
    alphabet = "abcde" + "你好世" + "é"
    words = {}
    for _ in range(n):
        w = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9)))
        words[w] = words.get(w, 0) + rng.randint(1, 4)
    return words


@pytest.mark.parametrize("piece_symbols", [40, 200, 2_000_000])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_training_equals_brute_force(spark, seed, piece_symbols, monkeypatch):
    words = random_words(seed)
    tokens, merges = brute_force_train(words, 100, SPECIALS)
    # Smaller pieces mean more rounds, with fewer merges in each.
    monkeypatch.setattr(bpe_training, "PIECE_SYMBOLS", piece_symbols)
    model = train_bpe(frame(spark, words), vocab_size=100, special_tokens=SPECIALS)
    assert model.tokens == tokens
    assert model.merges == merges


def test_stopped_training_goes_on(spark, tmp_path):
    words = frame(spark, random_words(4))
    whole = train_bpe(words, vocab_size=120)
    for stop in (7, 30, None, None):
        model = train_bpe(words, vocab_size=120, folder=str(tmp_path), stop_after=stop)
    assert model == whole
    stored = spark.read.parquet(f"{tmp_path}/merges").orderBy("rank").collect()
    assert [(r.lhs, r.rhs, r.freq) for r in stored] == whole.merges
    assert [r["rank"] for r in stored] == list(range(len(whole.merges)))


def test_pair_counts_follow_from_changed_words(spark):
    from pyspark.sql import functions as F

    words = spark.createDataFrame([(3, [1, 2, 1, 2]), (2, [2, 1]), (5, [4, 4, 4]), (1, [1, 2])],
                                  "freq long, syms array<int>")
    new = F.array().cast("array<int>")

    def counts(table, before=None):
        return {(r.pair >> 32, r.pair & 0xFFFFFFFF): r.freq
                for r in bpe_training._pair_counts(table, before).collect()}

    assert counts(words.withColumn("was", new)) == {(1, 2): 7, (2, 1): 5, (4, 4): 10}
    merged = bpe_training._merged_words(words, [(1, 2, 9)])
    assert sorted((r.syms, r.was) for r in merged.collect() if r.was) == [
        ([9], [1, 2]), ([9, 9], [1, 2, 1, 2])]
    assert merged.where("was IS NULL").count() == 2
    before = bpe_training._pair_counts(words.withColumn("was", new), None)
    assert counts(merged, before) == {(9, 9): 3, (2, 1): 2, (4, 4): 10}


def test_merged_pieces_replace_the_runs_of_words(spark, monkeypatch):
    """Words get the symbols that merging each of them on its own would give."""
    rng = random.Random(5)
    rows = [(n, [rng.randrange(5) for _ in range(rng.randint(2, 12))]) for n in range(1, 400)]
    words = spark.createDataFrame(rows, "freq long, syms array<int>")
    pairs = [(1, pair) for pair in ((0, 1), (1, 2), (2, 2), (3, 0))]
    merges = [(0, 1, 9), (9, 2, 10), (2, 2, 11), (3, 0, 12), (11, 2, 13)]
    before = [syms for _, syms in bpe_training._pieces(words, pairs, len(pairs))[0]]
    after = []
    for syms in before:
        for merge in merges:
            syms = bpe_training.merge_word(syms, *merge)[0]
        after.append(syms)
    expected = sorted(map(repr, bpe_training._merged_words(words, merges).collect()))
    monkeypatch.setattr(bpe_training, "merge_word", None)
    got = bpe_training._replaced(words, pairs, before, after)
    assert sorted(map(repr, got.collect())) == expected
