"""Symbol pairs and the first merge, against plain Python."""

from collections import Counter

from textloom.operators import vocabulary as V
from textloom.plans import tokenizer_training as training


def expected_pairs(words):
    pairs = Counter()
    for word, freq in words.items():
        for pair in zip(word, word[1:]):
            pairs[pair] += freq
    return pairs


def merged(word, pair):
    out, at = [], 0
    while at < len(word):
        step = 2 if pair and (*word[at:at + 2],) == pair else 1
        out.append(word[at:at + step])
        at += step
    return out


def test_pairs_and_first_merge_of_the_corpus(spark, folder):
    words = {r.word: r.freq for r in training.word_frequencies(spark, folder).collect()}
    pairs = expected_pairs(words)
    got = training.symbol_pair_counts(spark, folder).collect()
    assert len(got) == len(pairs) and {(r.lhs, r.rhs): r.freq for r in got} == pairs
    ids = {r.token: r.token_id for r in training.base_vocabulary(spark, folder).collect()}
    ranked = sorted(pairs, key=lambda p: (-pairs[p], ids[p[0]], ids[p[1]]))[:512]
    top = training.top_symbol_pairs(spark, folder).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(i, *p, pairs[p]) for i, p in enumerate(ranked, 1)]
    table = training.apply_merge_round(spark, folder).collect()
    assert len(table) == len(words)
    assert {r.word: (r.freq, r.symbols) for r in table} == {
        w: (f, merged(w, ranked[0])) for w, f in words.items()}


def test_overlapping_pairs_and_ties(spark):
    counts = spark.createDataFrame([("aaa", 2), ("b", 9), ("𝒳c", 4)], "word string, freq long")
    pairs = V.symbol_pairs(counts)
    assert {r.pair: r.freq for r in pairs.collect()} == {"aa": 4, "𝒳c": 4}
    assert V.top_pairs(pairs, 1) == [("aa", 4)]
