"""Windows, held-out streams and the pair-count baseline against plain Python."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest

from textloom.operators import sequence_models
from textloom.plans import pretraining, reviews, sequences, tokenizer_training
from textloom.sources import tables


def held_out(doc_id):
    return hashlib.md5(f"42:{doc_id}".encode()).hexdigest().startswith("0")


def test_stored_windows_equal_a_cut_by_position(spark, sf0001, tmp_path):
    stored = tables.read_table(spark, sf0001, "stored_tokens")
    # One position in 50 goes missing, made up for this test.
    stored.where("global_pos % 50 != 7").write.parquet(f"{tmp_path}/stored_tokens.parquet")
    rows = spark.read.parquet(f"{tmp_path}/stored_tokens.parquet").collect()
    token = {r.global_pos: r.token_id for r in rows}
    expected = defaultdict(lambda: ([], []))
    for at in sorted(token):
        expected[at // 512][0].append(token[at])
        expected[at // 512][1].append(token.get(at + 1))
    got = pretraining.stored_stream_windows(spark, str(tmp_path)).collect()
    assert {r.window_id: (r.input_ids, r.target_ids) for r in got} == dict(expected)

    spans = defaultdict(list)
    for r in rows:
        spans[r.global_pos // 512, r.global_pos - r.pos, r.doc_id].append((r.global_pos, r.pos))
    got = pretraining.window_document_spans(spark, str(tmp_path)).collect()
    assert len(got) == len(spans)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == {
        k: (min(v)[0] - 512 * k[0], min(v)[1], len(v)) for k, v in spans.items()}


def test_window_batches_hold_every_window_once_an_epoch(spark, sf0001):
    stream = [r.token_id for r in sequences.explode_token_stream(spark, sf0001)
              .orderBy("global_pos").collect()]
    windows = range(-(-len(stream) // 512))
    got = {(r.epoch, r.batch_id * 8 + r.slot): r[3:]
           for r in pretraining.window_epoch_batches(spark, sf0001).collect()}
    assert len(got) == 2 * len(windows)
    for epoch in (0, 1):
        order = sorted(windows, key=lambda w: (
            hashlib.md5(f"42:{epoch}:{w}".encode()).hexdigest(), w))
        for place, w in enumerate(order):
            inputs, targets = stream[w * 512:][:512], (stream + [None])[w * 512 + 1:][:512]
            assert got[epoch, place] == (w, inputs, targets)


def test_tuning_scores_only_the_chosen_setting_on_test(spark, sf001):
    rows = reviews.tune_review_classifier(spark, sf001, (0.02, 0.5)).collect()
    best = min(rows, key=lambda r: (r.validation_cross_entropy, r.setting))
    assert [r.setting for r in rows if r.chosen] == [best.setting]
    assert [r.test_accuracy is not None for r in rows] == [r.chosen for r in rows]
    assert best.test_accuracy > 0.8


def test_size_curve_ends_at_the_learned_vocabulary(spark, sf0001):
    rows = [tuple(r) for r in tokenizer_training.vocabulary_size_curve(spark, sf0001, 500)
            .orderBy("vocab_size").collect()]
    base = tokenizer_training.base_vocabulary(spark, sf0001).count()
    learned = tokenizer_training.text_files_to_bpe_tokenizer(spark, sf0001).count()
    assert rows[0][:2] == (base, 0) and rows[0][3] == 1 and rows[-1][0] == learned
    assert all(size % 500 == 0 for size, *_ in rows[1:-1])
    assert all(a[2] > b[2] for a, b in zip(rows, rows[1:]))
    # Without a pair left, every word is one token.
    words = tokenizer_training.word_frequencies(spark, sf0001).groupBy().sum("freq").first()[0]
    assert rows[-1][2] == words


@pytest.mark.parametrize("job", ["last_position_hidden", "mean_sequence_embeddings"])
def test_large_embedding_tables_are_joined(spark, sf0001, job, monkeypatch):
    run = getattr(sequences, job)
    expected = {r.seq_id: r for r in run(spark, sf0001).collect()}
    monkeypatch.setattr(sequence_models, "MAX_BROADCAST_TABLE_BYTES", 0)
    assert {r.seq_id: r for r in run(spark, sf0001).collect()} == expected
