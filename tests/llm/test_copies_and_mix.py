"""Exact copies, near copies, connected groups and the source mix, on small made-up rows."""

import random
import re

import numpy as np
import pytest

from textloom.llm.components import connected_components
from textloom.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from textloom.llm.mixing import mix_sources, mixed_documents, source_targets
from textloom.llm.near_duplicates import near_duplicates, sign

DOCS = "doc_id long, text string, source string, salt int, kept string"


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame([(*row, 1, "x") for row in rows] if schema == DOCS else rows, schema)


def test_exact_copies_keep_the_largest_id(spark):
    docs = frame(spark, [(1, "a", "s"), (5, "a", "s"), (3, "A", "s"), (4, None, "s"), (2, "", None),
                         (None, "a", "s"), (7, "b" * 100_000, "s"), (7, "b" * 100_000, "s")])
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {(1, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False), (3, 3, 1, True),
                     (4, 4, 2, True), (2, 4, 2, False), (7, 7, 2, True)}
    assert exact_duplicates(docs).count() == 8
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [3, 4, 5, 7, 7]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(10, 40)] + [(100, i) for i in range(101, 120)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 120), 100)}


def test_signatures_estimate_overlap():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [pool[:2000], pool[500:2500]]
    owners = np.repeat([0, 1], 2000)
    signatures = sign(np.concatenate(sets), owners, 2, 144)
    assert abs((signatures[0] == signatures[1]).mean() - 1500 / 2500) < 0.15


def brute_force_groups(texts, words, percent):
    sets = {}
    for doc, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))
                     } if found else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_copies_match_brute_force(spark, words, percent):
    draw = random.Random(4)
    texts = {900: None, 901: "", 902: " \n\t", 903: "One", 904: "one", 905: "one two", 906: "!"}
    for i in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice((6, 60, 200)))]
        for j in range(12):
            copy = list(base)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            texts[i * 20 + j] = " ".join(copy)
    rows = [(d, t, "s") for d, t in texts.items()]
    result = near_duplicates(frame(spark, rows), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force_groups(
        texts, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)


def test_near_copies_of_odd_tables(spark):
    assert near_duplicates(frame(spark, [(1, "a b", "s")]).limit(0)).count() == 0
    odd = near_duplicates(frame(spark, [(None, "a b c", "s"), (2, "a b c", "s"), (2, "a b c", "s")]))
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in odd.collect()) == [
        (0, 0, True), (2, 2, True), (2, 2, True)]


def test_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 60), ("b", 1), ("c", 10), (None, 29), ("d", 0)],
                                  "source string, size long")
    target = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights in order: a 1, b 2, c 3, d 1, null 2. b and c stop at three times their size.
    assert target["b"] == 3 and target["c"] == 30 and target["d"] == 0
    assert target["a"] == pytest.approx(67 / 3) and target[None] == pytest.approx(2 * 67 / 3)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(1, 30), "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = frame(spark, [*rows, (3001, None, None), (3002, "", "hot")])
    mix = mix_sources(docs).toPandas()
    assert len(mix) == 3002 and (mix.taken <= 3 * mix["size"]).all()
    assert mix["size"].sum() - 30 <= mix.taken.sum() <= mix["size"].sum()
    for (target, _), taken in mix.groupby(["target", "source_size"]).taken.sum().items():
        assert abs(taken - target) <= 60
    again = mix_sources(docs.repartition(7)).toPandas()
    assert mix.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mixed_documents(docs).count() == mix.copies.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_long_documents_as_often_as_it_leaves_them_out(spark):
    rows = [(i, "w " * (400 if i % 10 == 0 else 5), f"s{i % 7}") for i in range(1400)]
    mix = mix_sources(frame(spark, rows)).toPandas()
    sources = mix.groupby(mix.doc_id % 7)
    gaps = sources.taken.sum() - sources.target.first()
    # Half a document at the source's own end, and as much where the budget runs out.
    assert gaps.abs().max() <= 400


def test_mix_keeps_a_column_named_copy(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "mine"), (2, "c", "t", None)],
                                 "doc_id long, text string, source string, Copy string")
    mixed = mixed_documents(docs)
    assert mixed.columns == ["doc_id", "text", "source", "Copy", "copy_"]
    assert {r.Copy for r in mixed.filter("doc_id = 1").collect()} <= {"mine"}
