"""Packed windows against piece-by-piece packing, and batches fetched by number."""

import random
import shutil

from hypothesis import given, settings
from hypothesis import strategies as st

from textloom.operators.batching import assign_batches, shuffle_epochs
from textloom.operators.packing import plan_windows
from textloom.plans import pretraining, sequences


def windows_needed(lengths, room):
    """Longest first, each piece into the fullest window that has room."""
    left = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in left if r >= length]
        if fitting:
            left[left.index(min(fitting))] -= length
        else:
            left.append(room - length)
    return len(left)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=120))
def test_plan_equals_packing_piece_by_piece(lengths):
    counts = {n: lengths.count(n) for n in lengths}
    places, windows = plan_windows(counts, 40)
    assert windows == windows_needed(lengths, 40)
    cells = set()
    for length, first, last, each, window, offset in places:
        for i in range(last - first):
            start = offset + i % each * length
            assert start + length <= 40
            cells |= {(window + i // each, cell) for cell in range(start, start + length)}
    assert len(cells) == sum(lengths) and {w for w, _ in cells} == set(range(windows))
    assert sum(last - first for _, first, last, *_ in places) == len(lengths)


def test_sequences_lie_whole_in_windows(spark, folder, tmp_path):
    ids = {r.seq_id: r.input_ids for r in sequences.ended_sequences(spark, folder).collect()}
    rows = pretraining.pack_training_windows(spark, folder, str(tmp_path)).collect()
    lengths = [min(512, len(seq) - at) for seq in ids.values() for at in range(0, len(seq), 512)]
    assert sorted(r.n_tokens for r in rows) == sorted(lengths)
    assert len({(r.seq_id, r.seq_offset) for r in rows}) == len(rows)
    windows = {r.window_id: r for r in spark.read.parquet(f"{tmp_path}/windows").collect()}
    assert set(windows) == set(range(windows_needed(lengths, 512)))
    end, number = {}, {}
    for r in sorted(rows, key=lambda r: (r.window_id, r.window_offset)):
        assert r.window_offset == end.get(r.window_id, 0)
        end[r.window_id] = r.window_offset + r.n_tokens
        number[r.window_id] = number.get(r.window_id, 0) + 1
        place = slice(r.window_offset, end[r.window_id])
        window = windows[r.window_id]
        assert window.input_ids[place] == ids[r.seq_id][r.seq_offset:r.seq_offset + r.n_tokens]
        assert set(window.piece_numbers[place]) == {number[r.window_id]}
    for w, window in windows.items():
        assert window.input_ids[end[w]:] == [3] * (512 - end[w])
        assert len(window.piece_numbers) == 512 and not any(window.piece_numbers[end[w]:])


def test_batches_equal_those_of_the_whole_store(spark, folder):
    whole = pretraining.stored_stream_windows(spark, folder)
    expected = (assign_batches(shuffle_epochs(whole, "window_id", 2, 42), 8)
                .where("epoch = 1 AND batch_id = 0").select("slot", "window_id", "input_ids", "target_ids"))
    got = pretraining.read_stored_batch(spark, folder)
    assert got.dtypes == expected.dtypes
    assert got.orderBy("slot").collect() == expected.orderBy("slot").collect()


def test_only_files_of_the_batch_are_opened(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pretraining, "TOKENS_PER_FILE", 100)
    tokens = list(range(2_003))
    random.Random(1).shuffle(tokens)
    pretraining.write_stream_by_position(spark.createDataFrame(
        [(i, i * 7) for i in tokens], "global_pos long, token_id int"), str(tmp_path))
    ranges = spark.read.parquet(f"{tmp_path}/ranges").collect()
    assert len(ranges) > 15
    seen = []
    for number in range(26):
        rows = pretraining.read_batch(spark, str(tmp_path), 1, number, length=10)
        windows = [r.window_id for r in rows.collect()]
        seen += windows
        needed = {r.file for r in ranges for w in windows if r.first <= w * 10 + 10 and r.last >= w * 10}
        assert {f.rsplit("/", 1)[1] for f in rows.inputFiles()} == needed
    assert sorted(seen) == list(range(201))
    assert pretraining.read_batch(spark, str(tmp_path), 1, 26, length=10).count() == 0
    # A file that the batch doesn't need may even be missing.
    rows = pretraining.read_batch(spark, str(tmp_path), 0, 3, length=10)
    needed = {f.rsplit("/", 1)[1] for f in rows.inputFiles()}
    copy = tmp_path / "copy"
    shutil.copytree(tmp_path / "ranges", copy / "ranges")
    (copy / "tokens").mkdir()
    for file in needed:
        shutil.copy(tmp_path / "tokens" / file, copy / "tokens" / file)
    again = pretraining.read_batch(spark, str(copy), 0, 3, length=10)
    assert again.orderBy("slot").collect() == rows.orderBy("slot").collect()
    assert [r.input_ids[0] for r in again.collect()] == [r.window_id * 70 for r in again.collect()]
