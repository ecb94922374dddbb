"""Cases that only whole inputs and exact comparisons find. All texts are made up."""

import random
import time

import numpy as np

from textloom.llm.decontamination import find_benchmark_items
from textloom.llm.html_text import read_blocks
from textloom.llm.near_duplicates import banding, link_within


def found(spark, docs, items):
    rows = find_benchmark_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                spark.createDataFrame(list(items.items()), "item_id long, text string"))
    return {(r.doc_id, r.item_id, r.verbatim) for r in rows.collect()}


def test_items_in_scripts_without_spaces(spark):
    items = {1: "小明有5个苹果，他又买了7个苹果。请问小明现在一共有多少个苹果？",
             2: "太郎は本を12冊持っています。花子に3冊あげました。残りは何冊ですか。"}
    docs = {10: "前面的文字。" + items[1] + "后面还有别的内容。", 11: items[1].replace("5", "18").replace("7", "26"),
            12: "序文です。" + items[2], 13: items[2].replace("12", "40").replace("3", "9"),
            14: "今天天气很好，我们一起去公园散步，看到了很多花。", 15: "今日は天気がいいので、公園へ散歩に行きました。"}
    assert found(spark, docs, items) == {(10, 1, True), (11, 1, False), (12, 2, True), (13, 2, False)}


def test_items_of_few_words_are_whole_sentences(spark):
    items = {1: "Why?", 2: "Name three rivers.", 3: "Define entropy"}
    docs = {10: "He left. Why? Nobody knows.", 11: "That is why nobody knows.", 12: "Task:\nname three rivers\nDone",
            13: "They can name three rivers. It helps.", 14: "Define entropy", 15: "Define entropy first."}
    assert {(d, i) for d, i, _ in found(spark, docs, items)} == {(10, 1), (12, 2), (14, 3)}


def test_an_end_tag_closes_its_element_at_any_depth():
    deep = "<main><section id=a>" + "<div>" * 3000 + "inside" + "</section>after</main>end"
    flat = "<main><section id=a>inside</section>after</main>end"
    a, b = read_blocks(deep), read_blocks(flat)
    assert a.texts == b.texts == ["inside", "after", "end"]
    for place in (1, 2):
        assert np.allclose(a.paths[place], b.paths[place])


def plain_components(sets, percent):
    group = list(range(len(sets)))
    plain = [set(s.tolist()) for s in sets]
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(plain[i] & plain[j]) >= percent * len(plain[i] | plain[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_links_equal_comparing_all_pairs():
    draw = random.Random(6)
    for percent in (50, 80, 85, 100):
        sets = []
        for _ in range(120):
            base = set(sets[draw.randrange(len(sets))].tolist() if sets and draw.random() < 0.8
                       else draw.sample(range(500), draw.randint(1, 40)))
            base = set(draw.sample(sorted(base), max(1, len(base) - draw.randint(0, 3))))
            sets.append(np.array(sorted(base | set(draw.sample(range(500), draw.randint(0, 3)))), np.uint64))
        got = link_within(sets, percent)
        names = {}
        assert [names.setdefault(c, i) for i, c in enumerate(got.tolist())] == plain_components(sets, percent)


def test_a_long_chain_of_near_copies_takes_seconds():
    # Each text changes a few shingles of the one before, so only neighbours are alike.
    chain = [np.arange(i * 8, i * 8 + 100, dtype=np.uint64) for i in range(8000)]
    start = time.perf_counter()
    assert set(link_within(chain, 85).tolist()) == {0}
    copies = [np.append(np.arange(400, dtype=np.uint64), np.uint64(1000 + i)) for i in range(4000)]
    assert set(link_within(copies, 85).tolist()) == {0}
    assert time.perf_counter() - start < 30


def test_bands_follow_the_similarity():
    assert banding(85) == (24, 6)
    for percent in (50, 80, 85, 95):
        bands, rows = banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands < 1.3e-5
    assert banding(100)[0] == 1
