"""WordPiece inputs: worked examples, laws over made-up text, and the training batches."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from textloom.functions.tokenizer import WordPieceTokenizer
from textloom.functions.wordpiece import WordPieceCodec, plain_words
from textloom.operators.encoding import encode_examples
from textloom.plans import reviews

VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "cafe", "play", "##ing", "##s", "!"]
PIECES = [("[UNK]", True, False), ("a", False, False), ("ab", False, False), ("b", False, False),
          ("a", False, True), ("bc", False, True), ("c", False, True), (".", False, False),
          ("中", False, False), ("σ", False, False)]
CODEC = WordPieceCodec([(i, *p) for i, p in enumerate(PIECES)], 0)


def tokenizer(spark):
    rows = [(i, t, t.startswith("[")) for i, t in enumerate(VOCAB)]
    return WordPieceTokenizer.from_marked(
        spark.createDataFrame(rows, "token_id int, token string, is_special boolean"), unknown_id=1)


def test_worked_examples(spark):
    texts = {"Cafés PLAYING!!": [2, 4, 7, 5, 6, 8, 8, 3], "playx": [2, 1, 3], "": [2, 3], None: None,
             "play[SEP]ing play": [2, 5, 3, 1, 5, 3], "[sep]": [2, 1, 1, 1, 3],
             "play" + "s" * 96: [2, 5] + [7] * 96 + [3], "play" + "s" * 97: [2, 1, 3],
             "pl\x00a​y �!": [2, 5, 8, 3]}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = encode_examples(df, tokenizer(spark), cls_id=2, sep_id=3).collect()
    assert {r.text: r.input_ids for r in rows} == texts
    assert all(r.attention_mask == (r.input_ids and [1] * len(r.input_ids)) for r in rows)


def test_longest_token_first_even_if_the_rest_then_fails():
    assert CODEC.encode("abc abbc aa 中a. Σσ") == [2, 6, 2, 5, 1, 4, 8, 1, 7, 0]
    assert CODEC.encode("ba b中 σΣ,") == [3, 4, 3, 8, 0, 0]


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet=st.sampled_from("abcABCÁç.中 \n\t́​ΣσIİ$é"), max_size=30))
def test_case_and_accents_do_not_matter(text):
    ids = CODEC.encode(text)
    # Letter by letter: a whole word's last sigma would turn into another letter.
    assert CODEC.encode("".join(c.swapcase() for c in text)) == ids
    assert CODEC.encode(unicodedata.normalize("NFC", text)) == ids
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    assert CODEC.encode(bare) == ids and plain_words(bare) == plain_words(text)


def test_inputs_and_batches_of_all_reviews(spark, folder, tmp_path):
    got = reviews.review_inputs(spark, folder, tokenizer(spark), str(tmp_path)).collect()
    texts = {r.review_id: r.text for r in reviews.distinct_reviews(spark, folder).collect()}
    assert len(got) == len(texts) == len({r.review_id for r in got})
    assert all((r.input_ids is None) == (texts[r.review_id] is None) for r in got)
    ids = {r.review_id: r.input_ids for r in got}
    usual = reviews.store_padded_batches(spark, folder).orderBy("epoch", "batch_id").collect()
    batches = spark.read.parquet(f"{tmp_path}/batches").orderBy("epoch", "batch_id").collect()
    assert [(r.epoch, r.batch_id, r.review_ids, r.labels) for r in batches] == [
        (r.epoch, r.batch_id, r.review_ids, r.labels) for r in usual]
    for r in batches:
        for key, row, mask in zip(r.review_ids, r.input_ids, r.attention_mask, strict=True):
            assert row[:sum(mask)] == ids[key] and set(row[sum(mask):]) <= {3}
