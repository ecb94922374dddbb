"""Token ids of a corpus as compact files, and their way back.

A folder of token files holds three Parquet tables:

- ``code``: token_id and bits, the length of the id's code word. Code words are
  canonical: shorter ones come first, equally long ones in the order of their ids,
  so the lengths are the whole code.
- ``blocks``: runs of whole documents in the order of their ids. Each has part and
  before (its file and the ids before it there), doc_ids, lengths (ids of each
  document), data (the code words, one after another, first bit highest) and marks
  (the bit at which every 1,024th id starts, as 64-bit numbers).
- ``parts``: part, start (ids in all parts before it) and n_tokens.

A block is read without any other. Its marks let all its stretches of 1,024 ids be
decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textloom.llm.tables import map_batches, stored

#: Ids of a block and of a part, about; ids between two marks.
BLOCK, PART, STEP = 1 << 20, 1 << 24, 1 << 10
#: Most bits of a code word, unless there are too many different ids for it.
LONGEST = 16
#: Different words whose ids a Python worker remembers.
REMEMBERED = 500_000
#: Shows whether a tokenizer treats words as :class:`WordEncoder` does.
PROBE = "One day, Ann's café:\n\"Two  of 12!\" (Élan)."
#: A control character that texts hardly ever hold, as a word between two others.
BETWEEN = " \x01 "


class WordEncoder:
    """Ids of texts, for a tokenizer that folds case and looks at each word between spaces alone.

    Only words not met before go through the tokenizer, many in one text, since it takes
    twice as long for each word alone. ``end_id`` follows each text.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        # The end of a text is a word of its own.
        self.places: dict[str | None, int] = {None: 0}
        self.ids = np.array([end_id], np.uint32)
        self.ends, self.used = np.array([0, 1]), np.array([2])
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.exact = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        expected = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        if self.encode([PROBE])[0].tolist() != [*expected, end_id]:
            raise ValueError("the tokenizer doesn't look at each word alone")

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places`` in a row, and where each word ends."""
        starts = self.ends[places]
        ends = np.cumsum(self.ends[places + 1] - starts)
        lengths = np.diff(ends, prepend=0)
        return self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())], ends

    def add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.used = np.concatenate([self.used, np.zeros(len(words), np.int64)])

    def learn(self, words: list[str]) -> None:
        """Adds new words."""
        ids = np.array(self.ids_of([BETWEEN.join(words)])[0], np.uint32)
        gaps = np.flatnonzero(ids == self.between[0]) if len(self.between) == 1 else ids[:0]
        if len(gaps) == len(words) - 1:
            self.add(words, np.delete(ids, gaps), np.append(gaps, len(ids)) - np.arange(len(words)))
            return
        # A word holds the character itself.
        found = self.ids_of(words)
        self.add(words, np.fromiter(chain.from_iterable(found), np.uint32),
                 np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def forget(self) -> None:
        """Keeps only the words that were used more than once."""
        kept = np.flatnonzero(self.used > 1)
        words = list(self.places)
        ids, ends = self.gather(kept)
        self.places = {words[i]: place for place, i in enumerate(kept.tolist())}
        self.ids, self.ends = ids, np.concatenate([[0], ends])
        self.used = np.where(kept == 0, 2, 0)

    def folded(self, text: str) -> str:
        """``text`` with A-Z in lower case, unless that could spell a special token."""
        lower = text.encode().lower().decode()
        return text if any(token in lower for token in self.exact) else lower

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if len(self.places) > REMEMBERED:
            self.forget()
        split = [self.folded(t or "").replace("\n", " ").split(" ") for t in texts]
        if new := set().union(*split).difference(self.places):
            self.learn(list(new))
        for words in split:
            words.append(None)
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64)
        self.used += np.bincount(places, minlength=len(self.used))
        ids, ends = self.gather(places)
        return np.split(ids, ends[np.cumsum([len(words) for words in split])[:-1] - 1])


@lru_cache(maxsize=1)
def word_encoder(definition: str, end_id: int) -> WordEncoder:
    """The encoder of a Python worker, which goes on knowing the words of earlier tasks."""
    return WordEncoder(definition, end_id)


def _encoder(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value, end_id)
        for batch in batches:
            for at in range(0, len(batch), 256):
                docs = batch.slice(at, 256)
                ids = encoder.encode(docs.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [docs.column(0), pa.array([len(i) for i in ids], pa.int32()),
                     pa.array([pa.compress(i.tobytes(), "zstd", asbytes=True) for i in ids])],
                    ["doc_id", "n_tokens", "ids"])
    return run


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint32)
            for data, size in zip(batch.column("ids").to_pylist(),
                                  batch.column("n_tokens").to_pylist(), strict=True)]


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a partition."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 256):
            found = np.bincount(np.concatenate(_ids(batch.slice(at, 256))), minlength=len(total))
            found[:len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])],
                                     ["token_id", "count"])


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each id's code word: the fewest in total with none over ``longest``.

    Package-merge: at each level the ids meet the pairs formed one level below, the
    rarest first. An id's code word gets a bit for each level at which it is chosen.
    """
    size = len(counts)
    if size < 2:
        return np.ones(size, np.uint8)
    longest = max(longest, (size - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    weights, pairs, levels = counts[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        levels.append(place < size)
        both = both[place]
        pairs = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    bits, chosen = np.zeros(size, np.uint8), 2 * (size - 1)
    for is_id in reversed(levels):
        ids = int(is_id[:chosen].sum())
        bits[order[:ids]] += 1
        chosen = 2 * (chosen - ids)
    return bits


class Code:
    """Canonical code words for ids, given their lengths."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        self.longest = int(bits.max())
        order = np.lexsort((ids, bits))
        self.ids, self.bits = ids[order].astype(np.uint32), bits[order].astype(np.int64)
        #: How many of the values of ``longest`` bits start with each code word.
        self.room = np.int64(1) << (self.longest - self.bits)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code words of ``ids`` and the bit at which each starts."""
        word, bits = np.zeros((2, int(self.ids.max()) + 1), np.uint64)
        word[self.ids] = (np.cumsum(self.room) - self.room).astype(np.uint64)
        bits[self.ids] = self.bits.astype(np.uint64)
        ends = np.cumsum(bits[ids])
        starts = ends - bits[ids]
        # Each code word lies in one or two of these 32-bit pieces.
        piece = (starts >> np.uint64(5)).astype(np.int64)
        value = (word[ids] << np.uint64(64 - self.longest)) >> (starts & np.uint64(31))
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        out = np.zeros(int(ends[-1]) // 32 + 2, np.uint64)
        out[piece[first]] |= np.bitwise_or.reduceat(value >> np.uint64(32), first)
        out[piece[first] + 1] |= np.bitwise_or.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes()[:-(-int(ends[-1]) // 8)], starts

    def decode(self, data: bytes, marks: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids, all stretches that start at ``marks`` side by side."""
        found = np.zeros(1 << self.longest, np.int64)
        found[:self.room.sum()] = np.repeat(np.arange(len(self.ids)), self.room)
        # The last stretch may be short and is read beyond its end.
        spare = STEP * self.longest // 8 + 16
        pieces = np.frombuffer(data + bytes(spare + -len(data) % 4), ">u4").astype(np.uint64)
        pairs = pieces[:-1] << np.uint64(32) | pieces[1:]
        place, out = marks.astype(np.int64), np.empty((STEP, len(marks)), np.uint32)
        for step in range(STEP):
            shift = (64 - self.longest - (place & 31)).astype(np.uint64)
            value = (pairs[place >> 5] >> shift).astype(np.int64) & (len(found) - 1)
            word = found[value]
            out[step] = self.ids[word]
            place += self.bits[word]
        return out.T.ravel()[:count]


def _packer(code: Code | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, docs, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            data, starts = code.encode(np.concatenate(texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                 pa.array([starts[::STEP].astype("<u8").tobytes()]), pa.array([data])],
                ["part", "before", "doc_ids", "lengths", "marks", "data"])

        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                for doc, ids in zip(some.column("doc_id").to_pylist(), _ids(some), strict=True):
                    docs.append(doc)
                    texts.append(ids)
                    size += len(ids)
                    if size >= BLOCK:
                        yield block()
                        before, docs, texts, size = before + size, [], [], 0
        if docs:
            yield block()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes the texts of ``docs`` and writes them as token files to a new ``folder``.

    Reads doc_id and text; other columns are ignored. ``tokenizer_file`` is a file of
    the tokenizers library whose tokenizer never joins words over a space. Each
    document ends in ``end_id``, so a null or empty text has that id alone. Documents
    come in the order of doc_id, null first; repeated ones are all kept.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    encoded = stored(map_batches(docs.select(F.col("doc_id").cast("long"), "text"),
                                 _encoder(definition, end_id),
                                 "doc_id long, n_tokens int, ids binary"), "token-ids")
    # One row for each id of the vocabulary at most.
    counts = (map_batches(encoded, _counter, "token_id int, count long")
              .groupBy("token_id").agg(F.sum("count").alias("count")).toPandas()
              .sort_values("token_id"))
    ids, total = counts["token_id"].to_numpy(np.int64), int(counts["count"].sum())
    bits = code_lengths(counts["count"].to_numpy(np.int64))
    spark.createDataFrame([(int(i), int(b)) for i, b in zip(ids, bits)], "token_id int, bits int") \
        .coalesce(1).write.parquet(f"{folder}/code")
    parts = max(-(-total // PART), min(spark.sparkContext.defaultParallelism, -(-total // BLOCK)), 1)
    # Copies of one document id may fill more than one part.
    ordered = (encoded.repartitionByRange(parts, "doc_id", F.crc32("ids"))
               .sortWithinPartitions("doc_id", F.crc32("ids"), "ids"))
    blocks = map_batches(ordered, _packer(Code(ids, bits) if total else None),
                         "part int, before long, doc_ids array<long>, lengths array<int>,"
                         " marks binary, data binary")
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)
    # One row for each part of some million ids.
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(tokens).alias("n_tokens"))
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    sizes.select("part", start.alias("start"), "n_tokens").write.parquet(f"{folder}/parts")


def _unpacker(code: Code | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, docs, lengths, marks, data = (
                    batch.column(c)[i].as_py() for c in ("start", "doc_ids", "lengths", "marks", "data"))
                ends = np.cumsum(lengths)
                ids = code.decode(data, np.frombuffer(marks, "<u8"), int(ends[-1])).astype("<u4")
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + starts, pa.int64()),
                     pa.array(lengths, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files.

    Columns: doc_id, start (ids of all documents before it), n_tokens and ids, a
    binary of little-endian unsigned 32-bit numbers.
    """
    lengths = spark.read.parquet(f"{folder}/code").toPandas()
    code = Code(*(lengths[c].to_numpy(np.int64) for c in ("token_id", "bits"))) if len(lengths) else None
    blocks = spark.read.parquet(f"{folder}/blocks").join(
        spark.read.parquet(f"{folder}/parts").select("part", F.col("start").alias("part_start")), "part")
    return map_batches(
        blocks.select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths",
                      "marks", "data"),
        _unpacker(code), "doc_id long, start long, n_tokens long, ids binary")
