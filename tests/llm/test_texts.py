"""Benchmark search, page text, licences, tool calls and the language model, on made-up rows."""

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from textloom.llm.decontamination import drop_contaminated, find_benchmark_items
from textloom.llm.html_text import BlockLabeller, extract_main_text, read_blocks, train_block_labeller
from textloom.llm.katz import discounts, score_texts
from textloom.llm.licenses import find_licenses, scan_licenses
from textloom.llm.tool_calls import Argument, link_tool_calls

ITEM = ("A farmer named Peter has 12 apples and gives 5 of them to his neighbour before he walks"
        " 3 km home and then Peter eats another 12 apples.")


def test_benchmark_items_are_found_with_other_numbers(spark):
    other = ITEM.replace("Peter", "Maria").replace("12", "40").replace(" 5 ", " 9 ")
    mixed = ITEM.replace("12", "40", 1)
    docs = spark.createDataFrame(
        [(1, f"Some words first. {ITEM} And after."), (2, f"He said: {other}"), (3, mixed),
         (4, "A farmer walks home and eats apples every day of the week."), (5, None), (6, ""),
         (7, ITEM.upper()), (8, "short item here now"), (1, f"Some words first. {ITEM} And after.")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [(10, ITEM), (11, "short item here now"), (12, None), (13, "too short"), (10, ITEM)],
        "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, benchmark).collect()}
    assert {(1, 10), (2, 10), (8, 11)} <= set(found) <= {(1, 10), (2, 10), (7, 10), (8, 11)}
    assert found[1, 10].verbatim and not found[2, 10].verbatim
    # In document 3 "12" stands once for 40 and once for 12: a phrasing, not a new version.
    assert (3, 10) not in found
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert {3, 4, 5, 6} <= kept and not kept & {1, 2, 8}
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def leaks(spark, texts, items):
    """Document and item numbers of what is found, counted from 0."""
    docs, benchmark = (spark.createDataFrame(list(enumerate(t)), f"{key} long, text string")
                       for t, key in ((texts, "doc_id"), (items, "item_id")))
    return {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}


def test_edited_and_partly_quoted_benchmark_items_are_found(spark):
    short = "Every morning the old baker sells 4 warm loaves to hungry children near the bridge"
    long = " ".join(f"{w}{v}" for v in "abcdefghij" for w in ("red", "tree", "sun", "lake", "hill",
                                                               "road", "bird", "stone"))
    words = long.split()
    texts = [short.replace("warm", "warm fresh"), short.replace("4", "4.50"),
             ITEM.replace("neighbour", "kind neighbour"), ITEM.replace("of them ", ""),
             "Before. " + " ".join(words[20:50]) + " and after.", " ".join(words[20:32]),
             " ".join(w for k, w in enumerate(words) if k % 13 != 12)]
    assert leaks(spark, texts, [short, ITEM, long]) == {
        (0, 0), (1, 0), (2, 1), (3, 1), (4, 2), (6, 2)}


def test_benchmark_items_are_found_with_other_names_at_sentence_starts(spark):
    item = "Tom has 5 apples. Tom buys 7 more apples. How many apples does Tom have?"
    single = "Peter feeds 3 ducks at the pond. Maria feeds 9 more. How many ducks were fed?"
    texts = [item.replace("Tom", "Anna"), f"He said, {item}", item.lower(),
             single.replace("Peter", "Olga").replace("Maria", "Hans"),
             item.replace("Tom", "Anna", 1).replace("does Tom", "does Olga")]
    assert leaks(spark, texts, [item, single]) == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 0)}


def test_benchmark_items_of_numbers_are_found_word_for_word(spark):
    items = ["Compute 48 + 76 - 12.", "12, 15, 18, 21, 24, 27, 30, 33, 36"]
    texts = [f"First, some words. {items[0]} Then more.", f"Go on: {items[1]}, and so on.",
             "Compute 48 + 77 - 12.", "12, 15, 18, 22, 25, 28, 31, 34, 37"]
    assert leaks(spark, texts, items) == {(0, 0), (1, 1)}


def page(i):
    words = [f"term{(i * 7 + k * 13) % 97}" for k in range(60)]
    return (f"<html><head><title>T{i}</title><script>var a='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/'>{words[0]}</a><li><a href='/x'>{words[1]}</a></ul></nav>"
            f"<div class='ad'>{' '.join(words[2:9])}</div><article><h1>{words[9]} &amp; co</h1>"
            f"<p>{' '.join(words[10:40])}<p><b>{words[40]}</b>\n {words[41]}</p></article>"
            f"<footer>&copy; {words[42]}</footer></body></html>", words)


def test_main_text_of_unseen_pages(spark):
    train = spark.createDataFrame([(i, "u", page(i)[0]) for i in range(120)],
                                  "page_id long, url string, html string")
    labeller = train_block_labeller(train)
    tests = [(i, "u", page(i)[0]) for i in range(200, 240)]
    tests += [(1, None, None), (2, "", ""), (3, "u", "<p"), (4, "u", "<!-- open"), (5, "u", "a<b>c")]
    got = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(tests, train.schema), labeller).collect()}
    assert len(got) == len(tests) and got[1].text == got[2].text == got[4].text == ""
    right = 0
    for i in range(200, 240):
        words = page(i)[1]
        right += got[i].text == "\n".join(
            [f"{words[9]} & co", " ".join(words[10:40]), f"{words[40]} {words[41]}"])
        assert got[i].n_chars == len(got[i].text)
    assert right >= 38
    assert extract_main_text(train.limit(0), labeller).count() == 0


def test_blocks_of_broken_markup():
    blocks = read_blocks("<div>a<p>b<br>c<li>d</span></div></div>e" + "<div>" * 3000 + "f")
    assert blocks.texts == ["a", "b c", "d", "e", "f"]


def test_labeller_slopes_match_differences():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3, 4, 5)).astype(np.float64)
    real = np.array([[1, 1, 1, 1], [1, 1, 0, 0], [1, 1, 1, 0]], float)
    y = draw.integers(0, 2, (3, 4)) * real
    net = BlockLabeller(5, 3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}

    def loss():
        z = net.logits(x, real)
        return ((np.logaddexp(0, z) - y * z) * real).sum() / real.sum()

    slopes = net.gradients(x, real, y)
    for name, at in (("forward", (0, 1)), ("forward", (6, 5)), ("backward", (2, 10)), ("out", (4,))):
        value = net.weights[name][at]
        net.weights[name][at] = value + 1e-3
        up = loss()
        net.weights[name][at] = value - 1e-3
        change = (up - loss()) / 2e-3
        net.weights[name][at] = value
        assert slopes[name][at] == pytest.approx(change, rel=0.02, abs=1e-4)


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this"
           " software, to deal in it. The above copyright notice and this permission notice shall"
           " be included in all copies.")
    assert [f[0] for f in find_licenses(f"The MIT License\n{mit}\nTHE SOFTWARE IS PROVIDED \"AS"
                                        " IS\", WITHOUT WARRANTY OF ANY KIND.")] == ["MIT"]
    text = "Intro.\nThis work is licensed under the GNU General Public License, version 3."
    (license_id, start, end, _), = find_licenses(text)
    assert license_id == "GPL-3.0" and text[start:end].startswith("This work")
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, None), (3, ""),
            (4, "I lost my driving licence."), (5, "x\nReleased under the MIT License. More.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "Apache-2.0"), (5, "MIT")}


MIT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize("text, license_id", [
    (MIT, "MIT"), (GPL, "GPL-3.0"), (GPL.replace("Foundation,", "Foundation;"), "GPL-3.0"),
    (BSD, "BSD-3-Clause"), (MPL, "MPL-2.0")])
def test_wrapped_licence_texts(text, license_id):
    for mark in ("", "# ", " * ", "// ", "dnl "):
        for end in ("\n", "\r\n"):
            marked = end.join(mark + line for line in text.split("\n"))
            assert [f[0] for f in find_licenses(marked)] == [license_id], (mark, end)


def test_spdx_lines():
    text = "// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0)\nint x;"
    assert [f[0] for f in find_licenses(text)] == ["MIT", "GPL-2.0"]


def test_tool_calls(spark):
    rows = [  # made-up messages; some calls are broken on purpose
        (1, 0, "user", "hi", None, None, None), (1, 3, "assistant", None, "a", "add", '{"y":2,"x":1}'),
        (1, 1, "tool", "3", "a", None, None), (1, 4, "assistant", "", "b", "add", '{"x":"1"}'),
        (1, 5, "tool", "?", "zz", None, None), (1, 6, "assistant", "", "c", "add", "{"),
        (1, 7, "assistant", "", "a", "add", '{"x":1,"y":2}'), (1, 8, "assistant", "", "d", "nix", "{}"),
        (1, 9, "assistant", "", None, "add", '{"x":1,"y":2.5}'), (None, None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string,"
                                           " call_id string, tool string, arguments string")
    schemas = {"add": (Argument("x", "integer"), Argument("y", "number"))}
    got = {r.turn: r for r in link_tool_calls(messages, schemas).collect()}
    assert {t: r.status for t, r in got.items()} == {
        0: "message", 3: "linked", 1: "linked", 4: "invalid", 5: "no call", 6: "invalid",
        7: "repeated", 8: "invalid", 9: "no result", None: "message"}
    assert got[4].errors == ["x: not integer", "y: missing"] and got[8].errors == ["unknown tool"]
    assert (got[1].after_turn, got[1].place) > (got[3].after_turn, got[3].place)
    call = json.loads(got[3].message)["tool_call"]
    assert call["arguments"] == '{"x":1,"y":2}' == json.loads(got[7].message)["tool_call"]["arguments"]
    assert link_tool_calls(messages.limit(0), schemas).count() == 0


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "</s>"]


def test_language_model_matches_brute_force(spark):
    rows = [(i, " ".join(f"w{(i * k * k) % 23}" for k in range(i % 40)), i % 5 == 0)
            for i in range(200)] + [(500, None, True), (501, "unseen W1 words", True), (502, "", False)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(
        rows, "doc_id long, text string, held_out boolean")).collect()}
    single, pairs, triples = Counter(), Counter(), Counter()
    for _, text, held in rows:
        if not held:
            single.update(words(text))
            pairs.update(zip(["</s>", *words(text)], words(text)))
            triples.update(zip(["</s>", *words(text)], words(text), words(text)[1:]))
    total = sum(single.values())
    factor = discounts([sum(n == r for n in pairs.values()) for r in range(1, 7)])
    alone = {w: (single[w] + 1) / (total + len(single) + 1) for _, t, _ in rows for w in words(t)}
    shares, lower = defaultdict(float), defaultdict(float)
    taken = {p: n * (factor[n] if n < 6 else 1) / (single[p[0]] + 1) for p, n in pairs.items()}
    for (a, b), share in taken.items():
        shares[a] += share
        lower[a] += alone[b]
    factor = discounts([sum(n == r for n in triples.values()) for r in range(1, 7)])
    longer = {t: n * (factor[n] if n < 6 else 1) / (pairs[t[:2]] + 1) for t, n in triples.items()}
    for (a, b, c), share in longer.items():
        shares[a, b] += share
        lower[a, b] += taken[b, c]

    def after(*seen):
        """Probability of the last word after the others."""
        if len(seen) == 1:
            return alone[seen[0]]
        start = seen[0] if len(seen) == 2 else seen[:2]
        return (taken | longer).get(seen) or after(*seen[1:]) * (1 - shares[start]) / (
            1 - lower[start])

    for doc, text, _ in rows:
        history = ["</s>", *words(text)]
        score = sum(math.log10(after(*history[max(0, k - 2):k + 1])) for k in range(1, len(history)))
        assert got[doc].score == pytest.approx(score)
        assert got[doc].base_score == pytest.approx(sum(math.log10(alone[w]) for w in words(text)))
        assert got[doc].n_known == sum(single[w] > 0 for w in words(text))
    assert got[500].train_tokens == total
    empty = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert score_texts(empty).count() == 0
