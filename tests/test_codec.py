"""The per-text BPE codec against a brute-force encoder and worked examples."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from textloom.functions.bpe import BpeCodec
from textloom.functions.text import WORD_PATTERN

WORDS = regex.compile(WORD_PATTERN)


def brute_force_merge(symbols, merges):
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
    rank = {pair: i for i, pair in enumerate(merges)}
    symbols = list(symbols)
    while True:
        best = None
        for i in range(len(symbols) - 1):
            r = rank.get((symbols[i], symbols[i + 1]))
            if r is not None and (best is None or r < best[0]):
                best = (r, i)
        if best is None:
            return symbols
        i = best[1]
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]


def small_tokenizer():
    specials = ["[UNK]", "[CLS]", "[SEP]", "[PAD]", "[MASK]", "<|endoftext|>"]
    chars = sorted(set("abcdelnorstw"))
    merges = [("e", "s"), ("es", "t"), ("l", "o"), ("lo", "w"), ("e", "w"), ("n", "ew"),
              ("a", "a"), ("aa", "a"), ("b", "c")]
    tokens = specials + chars + [l + r for l, r in merges]
    seen, vocab = set(), []
    for t in tokens:
        if t not in seen:
            seen.add(t)
            vocab.append(t)
    table = [(i, t, i < len(specials)) for i, t in enumerate(vocab)]
    return BpeCodec(table, merges), {t: i for i, t in enumerate(vocab)}, merges


def test_word_rule_examples():
    assert WORDS.findall("Hey, you_2!! l'été") == ["Hey", ",", "you_2", "!!", "l", "'", "été"]
    assert WORDS.findall("你好，世界。ok") == ["你好", "，", "世界", "。", "ok"]
    # no-break, ideographic spaces, tab and carriage return only separate
    assert WORDS.findall("a b　c\td\r\ne") == ["a", "b", "c", "d", "e"]


def test_encode_examples():
    codec, ids, _ = small_tokenizer()
    assert codec.encode("lowest") == [ids["low"], ids["est"]]
    # the unseen 'z' is dropped before merging, so its neighbours merge
    assert codec.encode("lowz") == [ids["low"]]
    assert codec.encode("lozw") == [ids["low"]]
    assert codec.encode("") == []
    assert codec.encode(" \t ") == []
    assert codec.encode("aaa") == [ids["aaa"]]
    assert codec.encode("aaaa") == [ids["aa"], ids["aa"]]


def test_special_spellings_become_ids():
    codec, ids, _ = small_tokenizer()
    assert codec.encode("low<|endoftext|>") == [ids["low"], ids["<|endoftext|>"]]
    assert codec.encode("[CLS][cls]") == [ids["[CLS]"], ids["c"], ids["l"], ids["s"]]
    out, dropped = codec.encode_counting_drops("[SEP]xyz")
    assert out == [ids["[SEP]"]] and dropped == 3


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdelnorstwz ,.　", max_size=40))
def test_codec_equals_brute_force(text):
    codec, ids, merges = small_tokenizer()
    expected = []
    for word in WORDS.findall(text):
        kept = [c for c in word if c in ids]
        expected.extend(ids[t] for t in brute_force_merge(kept, merges))
    assert codec.encode(text) == expected


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdelnorstw \t\n\r 　xyz", max_size=40))
def test_decode_returns_text_without_white_space_and_unknowns(text):
    codec, _, _ = small_tokenizer()
    known = set("abcdelnorstw")
    assert codec.decode(codec.encode(text)) == "".join(c for c in text if c in known)


def test_decode_keeps_specials_and_rejects_unknown_ids():
    codec, ids, _ = small_tokenizer()
    assert codec.decode(codec.encode("new <|endoftext|>lowest")) == "new<|endoftext|>lowest"
    assert codec.decode([]) == ""
    try:
        codec.decode([len(ids) + 5])
    except ValueError as err:
        assert "not in the vocabulary" in str(err)
    else:
        raise AssertionError("an unknown id must be refused")
