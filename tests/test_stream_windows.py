"""Pretraining windows over the concatenated token stream."""

import pytest
from pyspark.sql import functions as F

from textloom.operators.batching import stream_windows
from textloom.operators.ordering import key_range_bucket, prefix_sum
from textloom.plans import sequences


def brute_windows(pieces, length):
    """Concatenates the pieces in order and cuts the stream by hand."""
    stream = [t for _, ids in sorted(pieces) for t in ids]
    out = {}
    for w, start in enumerate(range(0, max(len(stream) - 1, 0), length)):
        chunk = stream[start:start + length + 1]
        out[w] = (start, chunk[:-1], chunk[1:])
    return out


def offsets_of(spark, rows):
    df = spark.createDataFrame(rows, "seq_id long, input_ids array<int>")
    sized = df.withColumn("n_tokens", F.size("input_ids"))
    return prefix_sum(sized, "n_tokens", ["seq_id"], [key_range_bucket("seq_id")])


@pytest.mark.parametrize("length", [1, 3, 4, 7, 50])
def test_windows_match_brute_force(spark, length):
    # Odd rows: empty arrays, single tokens, pieces longer than a window,
    # and a stream length that is a multiple of some window lengths.
    rows = [(1, [5, 6, 7]), (2, []), (3, [8]), (4, list(range(100, 117))), (5, [9, 9]),
            (6, [1]), (7, []), (8, list(range(200, 209)))]
    got = {r.window_id: (r.start_pos, r.input_ids, r.target_ids)
           for r in stream_windows(offsets_of(spark, rows), "input_ids", "start_offset",
                                   length).collect()}
    assert got == brute_windows(rows, length)


def test_every_token_once_as_input_and_target(spark):
    rows = [(i, list(range(i * 10, i * 10 + (i % 5)))) for i in range(40)]
    total = sum(len(ids) for _, ids in rows)
    out = stream_windows(offsets_of(spark, rows), "input_ids", "start_offset", 6)
    sizes = out.select(F.sum(F.size("input_ids")).alias("i"),
                       F.sum(F.size("target_ids")).alias("t"),
                       F.max(F.size("input_ids")).alias("m")).first()
    assert sizes.i == sizes.t == total - 1
    assert sizes.m == 6


def test_short_streams(spark):
    one = offsets_of(spark, [(1, [4])])
    assert stream_windows(one, "input_ids", "start_offset", 4).count() == 0
    two = offsets_of(spark, [(1, [4]), (2, [5])])
    row = stream_windows(two, "input_ids", "start_offset", 4).first()
    assert (row.input_ids, row.target_ids) == ([4], [5])
    with pytest.raises(ValueError):
        stream_windows(two, "input_ids", "start_offset", 0)


def test_table_windows_cover_stream(spark, sf0001):
    length = 64
    windows = sequences.token_stream_windows(spark, sf0001, length)
    stream = sequences.explode_token_stream(spark, sf0001)
    n = stream.count()
    assert windows.count() == -(-(n - 1) // length)
    by_pos = {r.global_pos: r.token_id for r in stream.collect()}
    for r in windows.collect():
        assert r.start_pos == r.window_id * length
        assert r.input_ids == [by_pos[r.start_pos + i] for i in range(len(r.input_ids))]
        assert r.target_ids == [by_pos[r.start_pos + i + 1] for i in range(len(r.target_ids))]
