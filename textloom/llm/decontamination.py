"""Finds benchmark items in documents, also with other numbers and names.

Texts are turned into templates: numbers, names and units become typed
placeholders. Windows of template words are joined by hash with those of the
benchmark. Where windows line up, each placeholder value of the item must
stand for one value in the document throughout; otherwise the two only share
a phrasing. Windows of the texts' own words are joined as well and find what a
document repeats word for word.

An added or dropped word moves all words after it. Matches that are moved by a
little more or less than each other are therefore put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import map_batches, stored
from textloom.llm.words import ALPHANUMERIC, mix, runs, text_groups, word_hashes

#: Words in a window. An item with fewer words is one window; one with up to
#: twice as many is searched by shorter windows, which fit beside an edit.
WINDOW = 8
#: Items with fewer template words are only looked for word for word, and those with
#: fewer words only where they are all of a sentence.
SHORTEST = 4
#: Share of an item's windows that a document must hold.
COVERAGE = 0.5
#: So many words of an item in a row are a hit, however long the item is.
PASSAGE = 24
#: Positions of the filter that documents' windows are first tried on.
FILTER_BITS = 1 << 24

#: Units of measurement; one of them after a number becomes a placeholder.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonnes ounce"
         " ounces pound pounds lb lbs ml l litre litres liter liters gallon gallons second seconds"
         " minute minutes hour hours day days week weeks month months year years cent cents dollar"
         " dollars euro euros percent degree degrees").split()

_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))
_UNIT_HASHES = np.sort(word_hashes(np.frombuffer(" ".join(UNITS).encode(), np.uint8),
                                   ALPHANUMERIC)[0])
_SENTENCE_END = np.zeros(256, np.int32)
_SENTENCE_END[list(b".!?:\n\r")] = 1


#: Characters of scripts without spaces (kana and ideographs, Thai and Lao), and the full
#: stops, commas and brackets that go with them, in UTF-8.
_UNSPACED = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
                       rb"|\xe0[\xb8-\xbb][\x80-\xbf]")
_STOPS = re.compile(rb"\xe3\x80[\x81\x82\x88-\x91]|\xef\xbc[\x81\x88\x89\x8c\x8e\x9a\x9b\x9f]")


def spaced(text: bytes | None) -> bytes:
    """``text`` with each character of a script without spaces as a word of its own."""
    return _UNSPACED.sub(rb" \g<0> ", _STOPS.sub(b". ", text or b""))


def _byte(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return data[np.minimum(at, len(data) - 1)]


def template_words(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Template word, own word and first byte of every template word in a buffer.

    Then follow the hash and the first byte of every single word, and whether it
    opens a sentence.

    A number starts with a digit and may have decimals. A name starts with a capital and a small
    letter. Numbers or names in a row are one placeholder.

    Any word may open a sentence with a capital. The lowest bit of an own word
    says that it does, so that such a placeholder can stand for anything.
    """
    # Accented Latin capitals count as small letters, as A-Z do in the hashes.
    accents = np.flatnonzero(data[:-1] == 0xC3) + 1
    folded = data.copy()
    folded[accents[data[accents] <= 0x9E]] += 32
    # A point between digits belongs to the number, as any byte above 127 would.
    points = np.flatnonzero(folded[1:-1] == ord(".")) + 1
    digit = (folded >= 48) & (folded <= 57)
    folded[points[digit[points - 1] & digit[points + 1]]] = 0x80
    words, firsts, ends = word_hashes(folded, ALPHANUMERIC)
    if not len(words):
        return words, words, firsts, words, firsts, np.empty(0, bool)
    first = data[firsts]
    stops = np.concatenate([[0], np.cumsum(_SENTENCE_END[folded])])
    opens = np.concatenate([[True], stops[firsts[1:]] > stops[ends[:-1]]])
    accented = first == 0xC3
    capital = (first >= 65) & (first <= 90) | accented & (_byte(data, firsts + 1) <= 0x9E)
    after = firsts + 1 + accented
    follows, then = _byte(data, after), _byte(data, after + 1)
    small = (follows >= 97) & (follows <= 122) | (follows == 0xC3) & (then > 0x9E)
    number = (first >= 48) & (first <= 57)
    name = capital & small
    unit = np.isin(words, _UNIT_HASHES) & np.concatenate([[False], number[:-1]])
    template = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, words)))
    again = np.concatenate([[False], (template[1:] == template[:-1]) & ~opens[1:]])
    starts = np.flatnonzero(~(again & (template <= _NAME)))
    # A placeholder for several words stands for all of them.
    held = np.bitwise_xor.reduceat(mix(words + np.arange(len(words), dtype=np.uint64)
                                       - np.repeat(starts, np.diff(np.append(starts, len(words)))
                                                   ).astype(np.uint64)), starts)
    held = held & ~np.uint64(1) | opens[starts]
    return template[starts], held, firsts[starts], words, firsts, opens


def window_hashes(template: np.ndarray, opens: np.ndarray, size: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window and whether at least half of its words tell something.

    Numbers, units and names within a sentence do not.
    """
    if len(template) < size:
        return np.empty(0, np.uint64), np.empty(0, bool)
    literal = np.concatenate([[0], np.cumsum((template > _UNIT) | (template == _NAME) & opens)])
    return runs(template, size), 2 * (literal[size:] - literal[:-size]) >= size


def run_starts(bits: int, size: int) -> int:
    """The places in a bit set at which ``size`` set bits in a row start."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        bits &= bits >> step
        reach += step
    return bits


def whole_windows(words: int, size: int) -> int:
    """How many windows of ``size`` lie in a set of words, with gaps of one word filled."""
    return run_starts(words | (words << 1) & (words >> 1), size).bit_count()


def _search_size(words: int) -> int:
    """Words of the windows by which an item of so many words is searched."""
    return words if words <= WINDOW else min(WINDOW, max(SHORTEST, (words - 1) // 2))


_WINDOWS = ("key long, window long, place int, slots array<long>, size int, exact boolean,"
            " span int, total int")


def _windows(sizes: dict[bool, list[int]] | None, wanted):
    """Windows of each text; those of documents only where the filter has them.

    ``exact`` windows are made of a text's own words, the others of template
    words. Coverage is measured by ``total`` windows of ``span`` words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if wanted is None else np.unpackbits(
            np.frombuffer(wanted.value, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = [spaced(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            rows = []
            for start, _, data, begins in text_groups(texts):
                template, held, firsts, words, word_firsts, starts_sentence = template_words(data)
                # Mixed once more, a window of own words never equals one of template words.
                words = mix(words)
                cuts = [*np.searchsorted(firsts, begins), len(template)]
                word_cuts = [*np.searchsorted(word_firsts, begins), len(words)]
                for i in range(len(begins)):
                    a, b = cuts[i], cuts[i + 1]
                    own = words[word_cuts[i]:word_cuts[i + 1]]
                    edges = np.append(starts_sentence[word_cuts[i]:word_cuts[i + 1]], True)
                    edges[0] = True
                    for exact, text, opens in ((False, template[a:b], held[a:b] & 1 == 1),
                                               (True, own, np.ones(len(own), bool))):
                        if sizes is None and len(text) < (1 if exact else SHORTEST):
                            continue
                        for size in [_search_size(len(text))] if sizes is None else sizes[exact]:
                            hashes, telling = window_hashes(text, opens, size)
                            if exact or known is not None:
                                telling = np.ones(len(hashes), bool)
                            if known is not None:
                                telling = known[hashes & np.uint64(FILTER_BITS - 1)]
                            if size < SHORTEST and len(hashes):
                                # Both ends of so few words must be those of a sentence.
                                telling = telling & edges[:-size] & edges[size:]
                            places = np.flatnonzero(telling).tolist()
                            span, total = min(WINDOW, len(text)), 0
                            if known is None:
                                reach = 0
                                for at in places:
                                    reach |= ((1 << size) - 1) << at
                                total = whole_windows(reach, span)
                            for at in places:
                                inside = slice(a + at, a + at + size)
                                slots = [] if exact else held[inside][
                                    template[inside] <= _UNIT].view(np.int64)
                                rows.append((ids[start + i], int(hashes[at].view(np.int64)), at,
                                             slots, size, exact, span, total))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (
                    pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int32(),
                    pa.bool_(), pa.int32(), pa.int32()), strict=True)],
                ["key", "window", "place", "slots", "size", "exact", "span", "total"])
    return run


def _window_filter(windows: DataFrame) -> bytes:
    """Which filter positions the benchmark's windows take, as a bit string.

    Its length is fixed, whatever the size of the benchmark: a large benchmark
    fills it, so more windows of documents go on to the join.
    """
    place = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = windows.select(place.alias("place")).groupBy(
        F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    whole = bytearray(FILTER_BITS // 8)
    for row in parts.collect():
        # Spark's bitmaps count positions and parts from 1; each part has 4,096 bytes.
        start = (row["part"] - 1) * 4096
        whole[start:start + 4096] = row["bits"]
    return bytes(whole)


class _Match:
    """The words of an item that a document holds at one shift, and their placeholders."""

    def __init__(self):
        self.words, self.bound, self.consistent, self.verbatim = 0, {}, True, True

    def add(self, at: int, size: int, own: list[int], slots: list[int]) -> None:
        self.words |= ((1 << size) - 1) << at
        for mine, other in zip(own, slots, strict=True):
            self.verbatim &= mine | 1 == other | 1
            if not mine & 1:
                self.consistent &= self.bound.setdefault(mine, other | 1) == other | 1

    def agrees(self, bound: dict[int, int]) -> bool:
        return all(bound.get(mine, other) == other for mine, other in self.bound.items())


def _best(matches: dict[int, _Match], span: int, total: int, coverage: float
          ) -> tuple[float, bool] | None:
    """Largest coverage of an item by matches at neighbouring shifts, and whether verbatim."""
    best, used = None, set()
    near = max(WINDOW, total // 4)
    for shift in sorted(matches, key=lambda s: -matches[s].words.bit_count()):
        if shift in used or not matches[shift].consistent:
            continue
        words, bound = matches[shift].words, dict(matches[shift].bound)
        verbatim = matches[shift].verbatim
        for away in range(1, near + 1):
            for other in (shift - away, shift + away):
                match = matches.get(other)
                if match and match.consistent and match.agrees(bound):
                    words |= match.words
                    bound |= match.bound
                    verbatim &= match.verbatim
                    used.add(other)
        share = min(1.0, whole_windows(words, span) / total)
        if share >= coverage or run_starts(matches[shift].words, PASSAGE):
            found = share, verbatim
            best = found if best is None else (max(best[0], share), best[1] or found[1])
    return best


def _aligner(coverage: float):
    """Decides for each document and item, whose common windows follow each other."""
    def decide(rows: Iterator[tuple]) -> tuple[float, bool] | None:
        matches, measures = {False: {}, True: {}}, {}
        for _, _, exact, place, at, size, span, total, own, slots in rows:
            matches[exact].setdefault(place - at, _Match()).add(at, size, own, slots)
            measures[exact] = span, total
        found = phrasing = None
        if False in measures:
            span, total = measures[False]
            found = _best(matches[False], span, total, coverage)
            phrasing = any(not m.consistent and whole_windows(m.words, span) >= coverage * total
                           for m in matches[False].values())
        if True in measures and not (found and found[1]):
            # Where placeholders contradict each other, only a whole copy or passage counts.
            copy = _best(matches[True], *measures[True], 1.0 if phrasing else coverage)
            if copy:
                found = max(copy[0], found[0] if found else 0.0), copy[0] == 1.0
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        hits = ((*pair, *found) for pair, group in groupby(rows, key=lambda r: r[:2])
                if (found := decide(group)))
        while part := list(islice(hits, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*part, strict=True)],
                ["doc_id", "item_id", "coverage", "verbatim"])
    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE
                         ) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. A document holds an item if at
    least ``coverage`` of the item's windows agree, a few added, dropped or
    changed words aside, and every number, name or unit of the item stands for
    one value in the document. It also holds an item of which it repeats a
    passage of ``PASSAGE`` words. An item of fewer than four words must be a whole
    sentence or line of the document. In scripts without spaces each character is a
    word. Null and empty texts hold nothing. Repeated rows count once. An
    empty table on either side gives an empty result.

    Columns: doc_id, item_id, coverage (0 to 1), verbatim (whether all numbers,
    names and units are the item's own).
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter("item_id is not null").distinct()
    items = stored(map_batches(items.repartition(8), _windows(None, None), _WINDOWS),
                   "benchmark-windows")
    sizes = {False: [], True: []}
    for row in items.select("exact", "size").distinct().collect():
        sizes[row["exact"]].append(row["size"])
    wanted = spark.sparkContext.broadcast(_window_filter(items))
    found = map_batches(docs.select("doc_id", "text"), _windows(sizes, wanted), _WINDOWS)
    # A passage that many documents share is spread over 16 copies of its windows.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    found = found.select(F.col("key").alias("doc_id"), "window", "place", "slots").withColumn(
        "salt", salt)
    salted = items.select(F.col("key").alias("item_id"), "window", F.col("place").alias("at"),
                          F.col("slots").alias("own"), "exact", "size", "span", "total",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(15).cast("long")))
                          .alias("salt"))
    met = found.join(salted, ["window", "salt"]).select(
        "doc_id", "item_id", "exact", "place", "at", "size", "span", "total", "own", "slots")
    return map_batches(met.repartition("doc_id", "item_id").sortWithinPartitions(
        "doc_id", "item_id"), _aligner(coverage),
        "doc_id long, item_id long, coverage double, verbatim boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, benchmark).select(F.col("doc_id").alias("found_id"))
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")
