"""Byte-pair-encoding training in rounds over the distributed table of distinct words.

A merge depends on the one before it, so merges are chosen one at a time. What
they depend on is far smaller than the corpus. Each round

1. brings the stored counts of adjacent symbol pairs up to date, from the words that
   the last round changed, and takes the most frequent pairs;
2. cuts every word into its runs of those pairs and adds up equal runs. Only
   these summed pieces reach the driver, and a round takes as many pairs as
   keep them within ``PIECE_SYMBOLS``;
3. merges pair after pair in the pieces, while the best pair there certainly
   outranks every pair that the pieces do not show;
4. puts the merged pieces in place of the old ones in the word table, where it lies, so
   that no word is merged on its own.

Why this equals merging one pair at a time over all words: each occurrence of a
chosen pair lies inside a piece, so its count is whole. A pair across the edge
of a piece stems from a pair that was not chosen and is at most as frequent. The
exception is a token that comes about in two ways: a pair with it may occur
inside pieces and across edges. Such a pair is ranked by the most it can count,
and the round ends when it comes first.

Ties go to the smallest (left id, right id); merging runs left to right without
overlap; training stops at the target size or when no pair is left; the alphabet
is always kept whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import DEFAULT_SPECIAL_TOKENS
from textloom.functions.tokenizer import ship_package
from textloom.session import checkpoint_dir

#: Symbols in all pieces that the driver merges in one round, at most.
PIECE_SYMBOLS = 500_000
#: Pairs that the first round tries to take.
FIRST_PAIRS = 1 << 17
#: How many times the pairs of a round the next one tries to take: merging shortens the pieces.
GROWTH = 4
#: Merges after which they are stored, when training keeps a folder.
STORE_EVERY = 10_000

MERGES_SCHEMA = "rank int, lhs string, rhs string, freq long, replaced long"

Pair = tuple[int, int]
Merge = tuple[int, int, int]


@dataclass
class BpeModel:
    """A vocabulary (ids in order) and its merges, in the order made.

    ``merges`` holds (left, right, frequency when chosen); ``replaced`` how many
    pairs of the corpus each merge joined, which overlaps make fewer.
    """

    tokens: list[str]
    n_special: int
    merges: list[tuple[str, str, int]] = field(default_factory=list)
    replaced: list[int] = field(default_factory=list)

    def __post_init__(self):
        self.ids = {token: i for i, token in enumerate(self.tokens)}

    def join(self, left: str, right: str, freq: int) -> int:
        """Adds a merge; returns the id of the joined token, which may have existed."""
        joined = left + right
        if joined not in self.ids:
            self.ids[joined] = len(self.tokens)
            self.tokens.append(joined)
        self.merges.append((left, right, freq))
        self.replaced.append(0)
        return self.ids[joined]

    def vocab_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(i, t, i < self.n_special) for i, t in enumerate(self.tokens)],
            "token_id int, token string, is_special boolean")

    def merges_frame(self, spark, start: int = 0) -> DataFrame:
        """The merges from number ``start`` on."""
        rows = zip(self.merges[start:], self.replaced[start:])
        return spark.createDataFrame([(start + i, *merge, n) for i, (merge, n) in enumerate(rows)],
                                     MERGES_SCHEMA)


def train_bpe(counts: DataFrame, vocab_size: int = 30_000, min_frequency: int = 0,
              special_tokens: Sequence[str] = DEFAULT_SPECIAL_TOKENS,
              folder: str | None = None, stop_after: int | None = None,
              characters: Sequence[str] | None = None) -> BpeModel:
    """Learns a vocabulary and merges from a ``word, freq`` table.

    The alphabet is that of the words, or ``characters``, in order, which must cover it.

    With a ``folder``, merges are appended to ``<folder>/merges`` as training
    proceeds, and a later call with the same words goes on after the last one
    stored there. ``stop_after`` ends training early, at that many merges.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    # The words are read twice, which should not count them in the texts again.
    counts = counts.select("freq", "word").checkpoint()
    chars = characters or _alphabet(counts)
    model = BpeModel([*special_tokens, *chars], len(special_tokens))
    points, first_id = np.array([ord(c) for c in chars], np.int64), len(special_tokens)
    words = counts.where(F.char_length("word") > 1).mapInArrow(
        lambda batches: (_spelled(b, points, first_id) for b in batches), _WORDS)

    stored = _stored_merges(spark, folder)
    done = [(model.ids[r.lhs], model.ids[r.rhs], model.join(r.lhs, r.rhs, r.freq)) for r in stored]
    model.replaced = [r.replaced for r in stored]
    saved = len(stored)

    def save(all_of_them: bool = False) -> None:
        nonlocal saved
        due = len(model.merges) - saved
        if folder and (due >= STORE_EVERY or all_of_them and (due or not saved)):
            (model.merges_frame(spark, saved).coalesce(1)
             .write.mode("append").parquet(f"{folder}/merges"))
            saved = len(model.merges)

    def finished() -> bool:
        return (len(model.tokens) >= vocab_size
                or stop_after is not None and len(model.merges) >= stop_after)

    take, counted = FIRST_PAIRS, None
    # To the pair counts, all words are new at first.
    words = _merged_words(words, done).withColumn("was", F.array().cast("array<int>"))
    while not finished():
        words = words.checkpoint()
        counted = _pair_counts(words, counted).checkpoint()
        # Words of one symbol are done.
        words = words.where(F.size("syms") > 1).select(*_NAMES)
        pairs = _top_pairs(counted, take + 1)
        pieces, taken = _pieces(words, pairs, take)
        before = [syms for _, syms in pieces]
        floor = pairs[taken] if taken < len(pairs) else None
        done = _merge_pieces(pieces, floor, model, max(1, min_frequency), finished, save)
        if floor is None or not done:
            break
        words = _replaced(words, pairs[:taken], before, [syms for _, syms in pieces])
        take = GROWTH * taken
        save(all_of_them=True)
    save(all_of_them=True)
    return model


def _stored_merges(spark, folder: str | None) -> list:
    if not folder:
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/merges")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return []
    return spark.read.schema(MERGES_SCHEMA).parquet(f"{folder}/merges").orderBy("rank").collect()


# Words and pieces are tables of freq and syms, the symbol ids in order.
_WORDS = "freq long, syms array<int>"
_NAMES = ["freq", "syms"]
# A word that changed also has its symbols from before; ``was`` is null in all others.
_CHANGES = f"{_WORDS}, was array<int>"


def _alphabet(counts: DataFrame) -> list[str]:
    """The distinct characters of the words, in code-point order."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = "".join(batch.column("word").to_pylist())
            found = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32())], names=["point"])

    rows = counts.mapInArrow(points, "point int").distinct().collect()
    return [chr(point) for point in sorted(r.point for r in rows)]


def _spelled(batch: pa.RecordBatch, points: np.ndarray, first_id: int) -> pa.RecordBatch:
    """Words as the ids of their characters; ``points`` are the alphabet's code points."""
    words = batch.column("word").to_pylist()
    text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    ids = (np.searchsorted(points, text) + first_id).astype(np.int32)
    offsets = np.cumsum([0, *map(len, words)], dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column("freq"), pa.ListArray.from_arrays(offsets, ids)], names=_NAMES)


def _symbols(batch: pa.RecordBatch, column: str = "syms") -> tuple[np.ndarray, ...]:
    """freq and length per word; symbols, and the pair each starts (-1 at a word's end)."""
    syms = batch.column(column)
    lengths = np.diff(np.asarray(syms.offsets))
    ids = np.asarray(syms.flatten()).astype(np.int64)
    pairs = np.full(len(ids), -1)
    pairs[:-1] = ids[:-1] << 32 | ids[1:]
    pairs[np.cumsum(lengths)[lengths > 0] - 1] = -1
    return np.asarray(batch.column("freq")), lengths, ids, pairs


def _pair_counts(words: DataFrame, before: DataFrame | None) -> DataFrame:
    """The count of every pair: ``before``, plus what the changed words gained and lost."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, weights = [], []
            for column, sign in (("syms", 1), ("was", -1)):
                freq, lengths, _, pairs = _symbols(batch, column)
                inside = pairs >= 0
                found.append(pairs[inside])
                weights.append(sign * np.repeat(freq, lengths)[inside])
            distinct, which = np.unique(np.concatenate(found), return_inverse=True)
            sums = np.zeros(len(distinct), np.int64)
            np.add.at(sums, which, np.concatenate(weights))
            yield pa.RecordBatch.from_arrays([pa.array(distinct[sums != 0]),
                                              pa.array(sums[sums != 0])], names=["pair", "freq"])

    changes = words.where("was IS NOT NULL").mapInArrow(count, "pair long, freq long")
    return ((changes if before is None else before.unionByName(changes))
            .groupBy("pair").agg(F.sum("freq").alias("freq")).where("freq > 0"))


def _top_pairs(counts: DataFrame, k: int) -> list[tuple[int, Pair]]:
    """The ``k`` most frequent pairs with their counts, best first."""
    top = counts.orderBy(F.desc("freq"), "pair").limit(k).toArrow()
    return [(n, (p >> 32, p & 0xFFFFFFFF))
            for n, p in zip(top["freq"].to_pylist(), top["pair"].to_pylist())]


def _pieces(words: DataFrame, pairs: list[tuple[int, Pair]],
            take: int) -> tuple[list[tuple[int, list[int]]], int]:
    """Summed runs of the first pairs, and how many pairs were taken."""
    taken = min(take, len(pairs))
    while True:
        chosen = _keys(pairs[:taken])
        runs = (words.mapInArrow(lambda batches: (_runs(b, chosen) for b in batches
                                                  if b.num_rows), _WORDS)
                .groupBy("syms").agg(F.sum("freq").alias("freq")).persist())
        try:
            size = runs.agg(F.sum(F.size("syms"))).first()[0] or 0
            if size <= PIECE_SYMBOLS or taken == 1:
                table = runs.toArrow()
                return list(zip(table["freq"].to_pylist(), table["syms"].to_pylist())), taken
        finally:
            runs.unpersist()
        taken = max(1, min(taken // 2, taken * PIECE_SYMBOLS // size))


def _keys(pairs: list[tuple[int, Pair]]) -> np.ndarray:
    """The pairs as sorted single numbers, as :func:`_symbols` gives them."""
    return np.sort(np.array([a << 32 | b for _, (a, b) in pairs], np.int64))


def _run_places(pairs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest runs in which every adjacent pair is one of ``chosen``."""
    edges = np.diff(np.concatenate([[0], np.isin(pairs, chosen).astype(np.int8), [0]]))
    starts = np.flatnonzero(edges == 1)
    return starts, np.flatnonzero(edges == -1) + 1 - starts


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all spans, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _runs(batch: pa.RecordBatch, chosen: np.ndarray) -> pa.RecordBatch:
    """The symbols of the runs of ``chosen`` pairs, with the frequency of their word."""
    freq, lengths, ids, pairs = _symbols(batch)
    starts, sizes = _run_places(pairs, chosen)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    syms = pa.ListArray.from_arrays(offsets.astype(np.int32),
                                    ids[_spans(starts, sizes)].astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(freq, lengths)[starts]), syms],
                                      names=_NAMES)


class _Pieces:
    """Symbol sequences one after another, found again by a hash of their symbols."""

    def __init__(self, before: list[list[int]], after: list[list[int]]):
        self.sizes, self.ids = _flat(before)
        self.new_sizes, self.new_ids = _flat(after)
        self.base = 0x9E3779B97F4A7C15
        while True:
            hashes = self.hashes(self.ids, self.sizes)
            order = np.argsort(hashes)
            if not (np.diff(hashes[order]) == 0).any():
                break
            self.base += 2
        self.order, self.sorted = order, hashes[order]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.new_starts = np.cumsum(self.new_sizes) - self.new_sizes

    def hashes(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        powers = np.cumprod(np.full(sizes.max(), self.base, np.uint64))
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat((ids + 1).astype(np.uint64) * powers[_spans(0 * starts, sizes)], starts)

    def find(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of each sequence of ``ids``, -1 if it is none of the pieces."""
        hashes = self.hashes(ids, sizes)
        found = self.order[np.minimum(np.searchsorted(self.sorted, hashes), len(self.order) - 1)]
        maybe = np.flatnonzero(self.sizes[found] == sizes)
        out = np.full(len(sizes), -1)
        if len(maybe):
            known = self.ids[_spans(self.starts[found[maybe]], sizes[maybe])]
            given = ids[_spans((np.cumsum(sizes) - sizes)[maybe], sizes[maybe])]
            begins = np.cumsum(sizes[maybe]) - sizes[maybe]
            equal = maybe[np.logical_and.reduceat(known == given, begins)]
            out[equal] = found[equal]
        return out


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return sizes, np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum())


def _replaced(words: DataFrame, pairs: list[tuple[int, Pair]], before: list[list[int]],
              after: list[list[int]]) -> DataFrame:
    """``words`` with their runs of ``pairs`` as in ``after`` where they were as in ``before``.

    ``was`` holds the old symbols of changed words.
    """
    changed = [i for i, (old, new) in enumerate(zip(before, after)) if len(old) != len(new)]
    chosen = _keys(pairs)
    pieces = _Pieces([before[i] for i in changed], [after[i] for i in changed])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, lengths, ids, pairs = _symbols(batch)
            starts, sizes = _run_places(pairs, chosen)
            found = pieces.find(ids[_spans(starts, sizes)], sizes) if len(starts) else starts
            starts, sizes, found = (x[found >= 0] for x in (starts, sizes, found))
            # How many symbols come in the place of each.
            room = np.ones(len(ids), np.int64)
            room[_spans(starts, sizes)] = 0
            kept = room > 0
            room[starts] = pieces.new_sizes[found]
            ends = np.concatenate([[0], np.cumsum(room)])
            out = np.empty(ends[-1], np.int32)
            out[ends[:-1][kept]] = ids[kept]
            out[_spans(ends[starts], room[starts])] = pieces.new_ids[
                _spans(pieces.new_starts[found], room[starts])]
            offsets = ends[np.concatenate([[0], np.cumsum(lengths)])]
            syms = pa.ListArray.from_arrays(offsets.astype(np.int32), out)
            yield from _changes(batch, syms, np.diff(offsets) != lengths)

    return words.mapInArrow(run, _CHANGES)


def _changes(batch: pa.RecordBatch, syms: pa.Array, changed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``batch`` with the new symbols ``syms``; ``was`` holds the old ones of ``changed`` words."""
    same, old = batch.filter(pa.array(~changed)), batch.filter(pa.array(changed))
    names = [*_NAMES, "was"]
    yield pa.RecordBatch.from_arrays(
        [*same.columns, pa.nulls(same.num_rows, pa.list_(pa.int32()))], names=names)
    yield pa.RecordBatch.from_arrays(
        [old.column("freq"), syms.filter(pa.array(changed)), old.column("syms")], names=names)


def _merge_pieces(rows: list[tuple[int, list[int]]], floor: tuple[int, Pair] | None,
                  model: BpeModel, min_frequency: int, finished: Callable[[], bool],
                  save: Callable[[], None]) -> list[Merge]:
    """Merges pair after pair in ``rows``, while exact; returns (left, right, joined) ids.

    ``floor`` is the best pair that was not chosen, None if all were.
    """
    counts: dict[Pair, int] = {}
    where: dict[Pair, set[int]] = {}
    beside: dict[int, set[Pair]] = {}

    def add(pair: Pair, freq: int, row: int) -> None:
        if pair not in counts:
            counts[pair] = 0
            where[pair] = set()
            for symbol in pair:
                beside.setdefault(symbol, set()).add(pair)
        counts[pair] += freq
        where[pair].add(row)

    for row, (freq, syms) in enumerate(rows):
        for pair in zip(syms, syms[1:]):
            add(pair, freq, row)
    chosen = frozenset(counts)
    # The symbols that a token made in this round began and ended with before it.
    firsts: dict[int, frozenset[int]] = {}
    lasts: dict[int, frozenset[int]] = {}
    widest = 1

    def most(pair: Pair) -> int:
        """The count of ``pair`` in the pieces and, at most, across their edges."""
        count = counts.get(pair, 0)
        if floor is None or widest == 1 or not count:
            return count
        ends = lasts.get(pair[0], frozenset((pair[0],)))
        begins = firsts.get(pair[1], frozenset((pair[1],)))
        if len(ends) * len(begins) == 1:
            return count
        return count + floor[0] * sum((a, b) not in chosen for a in ends for b in begins)

    heap = [(-n, pair) for pair, n in counts.items()]
    heapq.heapify(heap)
    made: list[Merge] = []
    while heap and not finished():
        negative, pair = heapq.heappop(heap)
        bound = most(pair)
        if bound != -negative:
            if 0 < bound < -negative:
                heapq.heappush(heap, (-bound, pair))
            continue
        freq = counts[pair]
        if freq < min_frequency or bound > freq:
            break
        if floor is not None and (freq <= floor[0] * widest if widest > 1
                                  else (-freq, pair) > (-floor[0], floor[1])):
            break
        left, right = pair
        size = len(model.tokens)
        joined = model.join(model.tokens[left], model.tokens[right], freq)
        made.append((left, right, joined))
        grown: set[Pair] = set()
        holding, where[pair] = where[pair], set()
        for row in holding:
            row_freq, syms = rows[row]
            out, sites = merge_word(syms, left, right, joined)
            if not sites:
                continue
            model.replaced[-1] += row_freq * len(sites)
            for k in {k for i, _ in sites for k in (i - 1, i, i + 1) if 0 <= k < len(syms) - 1}:
                counts[syms[k], syms[k + 1]] -= row_freq
            for k in {k for _, j in sites for k in (j - 1, j) if 0 <= k < len(out) - 1}:
                add((out[k], out[k + 1]), row_freq, row)
                grown.add((out[k], out[k + 1]))
            rows[row] = row_freq, out
        if floor is not None:
            begins = firsts.get(left, frozenset((left,)))
            ends = lasts.get(right, frozenset((right,)))
            if joined < size:
                begins |= firsts.get(joined, frozenset((joined,)))
                ends |= lasts.get(joined, frozenset((joined,)))
            firsts[joined], lasts[joined] = begins, ends
            if len(begins) > 1 or len(ends) > 1:
                widest = max(map(len, firsts.values())) * max(map(len, lasts.values()))
                grown |= beside.get(joined, set())
        for new in grown:
            if counts[new] > 0:
                heapq.heappush(heap, (-most(new), new))
        save()
    return made


def merge_word(syms: list[int], left: int, right: int,
               joined: int) -> tuple[list[int], list[tuple[int, int]]]:
    """``syms`` with each (left, right) as ``joined``, left to right without overlap.

    Also returns the index of each merge before and after.
    """
    out: list[int] = []
    sites: list[tuple[int, int]] = []
    start = i = 0
    while True:
        try:
            i = syms.index(left, i, len(syms) - 1)
        except ValueError:
            return out + syms[start:], sites
        if syms[i + 1] == right:
            out += syms[start:i]
            sites.append((i, len(out)))
            out.append(joined)
            start = i = i + 2
        else:
            i += 1


def _merged_words(words: DataFrame, merges: list[Merge]) -> DataFrame:
    """``words`` after ``merges``, made in order; ``was`` holds the old symbols of changed ones."""
    if not merges:
        return words
    numbers: dict[Pair, list[int]] = {}
    for number, (left, right, _) in enumerate(merges):
        numbers.setdefault((left, right), []).append(number)
    merging = np.sort(np.array([a << 32 | b for a, b in numbers], np.int64))

    def merged(syms: list[int]) -> list[int]:
        due = [n for pair in set(zip(syms, syms[1:])) for n in numbers.get(pair, ())]
        heapq.heapify(due)
        last = -1
        while due:
            number = heapq.heappop(due)
            if number == last:
                continue
            last = number
            syms, sites = merge_word(syms, *merges[number])
            for _, j in sites:
                for k in (j - 1, j):
                    if 0 <= k < len(syms) - 1:
                        for n in numbers.get((syms[k], syms[k + 1]), ()):
                            if n > last:
                                heapq.heappush(due, n)
        return syms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*_NAMES, "was"]
        for batch in batches:
            _, lengths, _, pairs = _symbols(batch)
            changes = np.zeros(batch.num_rows, bool)
            changes[np.repeat(np.arange(batch.num_rows), lengths)[np.isin(pairs, merging)]] = True
            same, old = batch.filter(pa.array(~changes)), batch.filter(pa.array(changes))
            symbols = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*same.columns, pa.nulls(same.num_rows, symbols)], names=names)
            new = pa.array(map(merged, old.column("syms").to_pylist()), symbols)
            yield pa.RecordBatch.from_arrays([old.column("freq"), new, old.column("syms")],
                                             names=names)

    return words.mapInArrow(run, _CHANGES)
