"""Three-word language model with Katz backoff, trained on and applied to a corpus.

A word that followed the two before it in training gets its discounted share
of the triple counts. Any other word gets its probability after the one word
before it, which in turn is a share of the pair counts or else of the
single-word counts. Each step back is weighted such that the probabilities
after the same words sum to one. The discounts are Good-Turing estimates from
how many pairs or triples were seen once, twice and so on.

Counting and looking up work on chunks of the corpus. A chunk asks only once
for each distinct word, pair and triple it holds, and the questions are dealt out
by hash range. A word or phrase that fills the corpus is therefore one question
per chunk, and no range is larger than the others. Within each range lies one
partition of the count tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import discard, map_batches, stored
from textloom.llm.words import SPACED, mix, words_by_text

#: Tokens of a chunk, and of a hash range, about.
CHUNK, RANGE = 1_000_000, 2_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Ends every text and stands before its first word.
END = np.uint64(0)

_CHUNKS = ("chunk long, doc_ids array<long>, held array<boolean>, lengths array<int>,"
           " words int, vocabulary binary, tokens binary")
_ASKED = "range int, chunk long, size int, keys binary, counts binary, opens binary"
_TOLD = ("range int, chunk long, counts binary, first binary, opens binary, tokens long,"
         " kinds long, seen array<long>")


_ZSTD = pa.Codec("zstd", compression_level=3)


def _packed(array: np.ndarray) -> bytes:
    """Compressed numbers. All first bytes lie together, then all second ones: that packs best."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    return _ZSTD.compress(planes.tobytes(), asbytes=True)


def _unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as their differences, whose high bytes are mostly zero."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(_unpacked(data, count, np.uint64), dtype=np.uint64)


def _packed_shares(values: np.ndarray) -> bytes:
    """Fractions, of which many are equal, so their bytes stay together."""
    return _ZSTD.compress(values.tobytes(), asbytes=True)


def _flags(values: np.ndarray) -> bytes:
    return np.packbits(values).tobytes()


def _bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).view(bool)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the documents of a partition into chunks of word numbers."""
    # A row number that no other partition gives; a chunk is named by its first.
    row = TaskContext.get().partitionId() << 33
    ids, held, texts, size = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        vocabulary, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([row]), pa.array([ids], pa.list_(pa.int64())),
             pa.array([held], pa.list_(pa.bool_())),
             pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
             pa.array([len(vocabulary)], pa.int32()), pa.array([_packed_keys(vocabulary)]),
             pa.array([_packed(tokens.astype(np.uint32))])],
            ["chunk", "doc_ids", "held", "lengths", "words", "vocabulary", "tokens"])

    for batch in batches:
        data = batch.column(2).cast(pa.binary()).to_pylist()
        for doc, out, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                   words_by_text(data, SPACED), strict=True):
            ids.append(doc)
            held.append(bool(out))
            texts.append(np.append(words, END))
            size += len(texts[-1])
            if size >= CHUNK:
                yield chunk()
                row += len(ids)
                ids, held, texts, size = [], [], [], 0
    if ids:
        yield chunk()


class _Chunk:
    """The tokens of a chunk, its distinct pairs and triples and which tokens train."""

    def __init__(self, row: dict):
        self.row = row
        self.lengths = np.array(row["lengths"])
        self.vocabulary = _unpacked_keys(row["vocabulary"], row["words"])
        self.tokens = _unpacked(row["tokens"], int(self.lengths.sum()), np.uint32)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.trains = np.repeat(~np.array(row["held"], dtype=bool), self.lengths)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pair hashes in order, where each occurs first, and each token's pair."""
        words = self.vocabulary[self.tokens]
        # The end of one text stands before the next.
        before = np.concatenate([[END], words[:-1]])
        return np.unique(mix(before * np.uint64(0x9FB21C651E98DF25) + words),
                         return_index=True, return_inverse=True)

    def triples(self, pairs: np.ndarray, pair: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct triple hashes in order, where each occurs first, each triple and its token.

        The first word of a text has only the end token before it, so no triple.
        """
        at = np.delete(np.arange(len(self.tokens)), self.starts)
        keys, first, triple = np.unique(
            mix(pairs[pair[at - 1]] * np.uint64(0xC2B2AE3D27D4EB4F)
                + self.vocabulary[self.tokens[at]]), return_index=True, return_inverse=True)
        return keys, at[first], triple, at


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where the sorted ``keys`` pass from one hash range to the next."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(j)[i].as_py() for j, name in enumerate(batch.schema.names)}


def _asker(order: int, ranges: int):
    """Sends each chunk's distinct words, pairs or triples, with training counts, to their ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = _Chunk(row)
            trains = chunk.trains
            # What a held-out token follows may need a backoff weight.
            followed = np.flatnonzero(~trains) - 1
            if order > 1:
                keys, _, tokens = chunk.pairs()
                if order > 2:
                    keys, _, tokens, at = chunk.triples(keys, tokens)
                    trains, followed = trains[at], followed[:0]
            else:
                # Words hash to themselves, except that the end must share a range's order.
                keys, tokens = chunk.vocabulary, chunk.tokens
            counts, opens = np.bincount(tokens[trains], minlength=len(keys)), np.zeros(len(keys), bool)
            # The token before a chunk's first is an end, as is its last.
            opens[tokens[followed]] = True
            cuts = _cuts(keys, ranges)
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([row["chunk"]] * len(full), pa.int64()),
                 pa.array(np.diff(cuts)[full], pa.int32()),
                 *(pa.array([pack(values[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())
                   for pack, values in ((_packed_keys, keys), (_packed, counts), (_flags, opens)))],
                ["range", "chunk", "size", "keys", "counts", "opens"])
    return run


def _teller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers each question with the counts of the whole corpus.

    Exactly one chunk is told that it holds a word, pair or triple ``first``, so that
    sums over chunks count everything once. All are told whether a held-out token follows
    it anywhere.
    """
    for part, rows in groupby(_rows(batches), key=lambda r: r["range"]):
        rows = list(rows)
        sizes = [r["size"] for r in rows]
        keys, first, place = np.unique(
            np.concatenate([_unpacked_keys(r["keys"], r["size"]) for r in rows]),
            return_index=True, return_inverse=True)
        opens = np.zeros(len(keys), bool)
        opens[place[np.concatenate([_bits(r["opens"], r["size"]) for r in rows])]] = True
        counts = np.concatenate([_unpacked(r["counts"], n, np.int64)
                                 for r, n in zip(rows, sizes, strict=True)])
        totals = np.bincount(place, counts, len(keys)).astype(np.int64)
        own = np.zeros(len(place), bool)
        own[first[totals > 0]] = True
        seen = np.bincount(np.minimum(totals, DISCOUNTED + 2),
                           minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
        cuts = np.cumsum(sizes)[:-1]
        answers = np.split(totals[place], cuts)
        # The sums over the range go with its first row.
        others = len(rows) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(rows), pa.int32()), pa.array([r["chunk"] for r in rows]),
             pa.array([_packed(a) for a in answers], pa.binary()),
             *(pa.array([_flags(part) for part in np.split(flags, cuts)], pa.binary())
               for flags in (own, opens[place])),
             pa.array([int(totals.sum())] + [0] * others),
             pa.array([int((totals > 0).sum())] + [0] * others),
             pa.array([seen.tolist()] + [[0] * len(seen)] * others, pa.list_(pa.int64()))],
            ["range", "chunk", "counts", "first", "opens", "tokens", "kinds", "seen"])


def discounts(seen: list[int]) -> np.ndarray:
    """Factor for each pair or triple count from 0 to ``DISCOUNTED``; larger counts keep theirs.

    ``seen[r - 1]`` of them occurred ``r`` times. Where a small corpus gives no
    usable Good-Turing estimate, half an occurrence is taken off instead.
    """
    number = np.array([0, *seen], dtype=float)
    factors = np.ones(DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (DISCOUNTED + 1) * number[DISCOUNTED + 1] / number[1]
        for r in range(1, DISCOUNTED + 1):
            factor = ((r + 1) * number[r + 1] / number[r] / r - beyond) / (1 - beyond)
            factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def _share(count: np.ndarray, before: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Discounted share of pairs or triples among all that start with the same words.

    One unit of each start's count stays free for words never seen after it.
    """
    kept = np.where(count > DISCOUNTED, 1.0, factors[np.minimum(count, DISCOUNTED)])
    return kept * count / (before + 1.0)


def _told(rows: list[dict], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts and both marks of a chunk's words, pairs or triples, from all ranges in order."""
    counts, first, opens = [np.empty(0, np.int64)], [np.empty(0, bool)], [np.empty(0, bool)]
    for row in rows:
        size = int(sizes[row["range"]])
        counts.append(_unpacked(row["counts"], size, np.int64))
        first.append(_bits(row["first"], size))
        opens.append(_bits(row["opens"], size))
    return np.concatenate(counts), np.concatenate(first), np.concatenate(opens)


_SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long,"
           " base_score double, score double, chunk long, range int, given int, keys binary,"
           " shares binary, lower binary, size int, asked binary, rows binary, times binary")


def _scorer(ranges: int, total: int, kinds: int, factors: list[np.ndarray]):
    """Scores each chunk's texts but for the backoff weights, and asks for those."""
    floor = np.log10(total + kinds + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), key=lambda r: r["chunk"]):
            by_kind = {k: list(g) for k, g in groupby(rows, key=lambda r: r["kind"])}
            yield from score(_Chunk(by_kind[0][0]), *(by_kind.get(k, []) for k in (1, 2, 3)))

    def score(chunk: _Chunk, *told: list[dict]) -> Iterator[pa.RecordBatch]:
        keys, at, pair = chunk.pairs()
        triple_keys, triple_at, triple, inner = chunk.triples(keys, pair)
        (count, _, opens), (pair_count, first, pair_opens), (triple_count, triple_first, _) = (
            _told(rows, np.diff(_cuts(k, ranges)))
            for rows, k in zip(told, (chunk.vocabulary, keys, triple_keys), strict=True))
        end = int(np.searchsorted(chunk.vocabulary, END))
        tokens = chunk.tokens.astype(np.int64)
        before = np.concatenate([[end], tokens[:-1]])
        base = np.log10(count + 1.0) - floor

        share = _share(pair_count, count[before[at]], factors[0])
        triple_share = _share(triple_count, pair_count[pair[triple_at - 1]], factors[1])
        known, triple_known = pair_count[pair] > 0, triple_count[triple] > 0
        with np.errstate(divide="ignore"):
            logs = np.where(known, np.log10(share)[pair], base[tokens])
            logs[inner] = np.where(triple_known, np.log10(triple_share)[triple], logs[inner])
        starts = chunk.starts
        row = chunk.row["chunk"] + np.arange(len(starts))
        yield _batch(
            row=row, doc_id=pa.array(chunk.row["doc_ids"], pa.int64()),
            held_out=pa.array(chunk.row["held"], pa.bool_()), n_tokens=chunk.lengths,
            n_known=np.add.reduceat((count > 0)[tokens].astype(np.int64), starts),
            base_score=np.add.reduceat(base[tokens], starts), score=np.add.reduceat(logs, starts))

        # Texts with words that never followed those before; unknown ones have weight 1.
        one = np.flatnonzero(first & opens[before[at]])
        open_at = np.flatnonzero(~known & (count[before] > 0))
        yield questions(chunk, row, 0, chunk.vocabulary, before[at[one]], share[one],
                        10 ** base[tokens[at[one]]], before[open_at], open_at)
        one = np.flatnonzero(triple_first & pair_opens[pair[triple_at - 1]])
        open_at = inner[~triple_known & (pair_count[pair[inner - 1]] > 0)]
        yield questions(chunk, row, ranges, keys, pair[triple_at[one] - 1], triple_share[one],
                        share[pair[triple_at[one]]], pair[open_at - 1], open_at)

    def questions(chunk: _Chunk, row: np.ndarray, offset: int, keys: np.ndarray,
                  start: np.ndarray, share: np.ndarray, below: np.ndarray,
                  open_start: np.ndarray, open_at: np.ndarray) -> pa.RecordBatch:
        """What seen words take after each start, of the probability and of the shorter model's.

        Goes to the ranges of the starts, with the texts that need their weights.
        """
        shares = np.bincount(start, share, len(keys))
        lower = np.bincount(start, below, len(keys))
        texts = len(chunk.starts)
        text = np.searchsorted(chunk.starts, open_at, side="right") - 1
        asked, times = np.unique(open_start * texts + text, return_counts=True)
        asked, text = np.divmod(asked, texts)
        gives = np.flatnonzero(lower)
        given, wanted = _cuts(keys[gives], ranges), _cuts(keys[asked], ranges)
        parts = np.flatnonzero(np.diff(given) + np.diff(wanted))

        def cut(values: np.ndarray, cuts: np.ndarray, pack=_packed) -> pa.Array:
            return pa.array([pack(values[cuts[i]:cuts[i + 1]]) for i in parts], pa.binary())

        return _batch(
            chunk=np.full(len(parts), chunk.row["chunk"]), range=parts + offset,
            given=np.diff(given)[parts], keys=cut(keys[gives], given, _packed_keys),
            shares=cut(shares[gives], given, _packed_shares), lower=cut(lower[gives], given, _packed_shares),
            size=np.diff(wanted)[parts],
            asked=cut(keys[asked], wanted, _packed_keys), rows=cut(row[text], wanted),
            times=cut(times, wanted))
    return run


def _batch(**columns) -> pa.RecordBatch:
    """Rows of the scoring step; columns that are not given are null."""
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(),
             "int": pa.int32(), "binary": pa.binary()}
    size = len(next(iter(columns.values())))
    fields = [field.split() for field in _SCORED.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.nulls(size, kinds[kind]) if (value := columns.get(name)) is None
         else value if isinstance(value, pa.Array) else pa.array(value, kinds[kind])
         for name, kind in fields], [name for name, _ in fields])


def _weigher(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Backoff weights of a range's words or pairs, for the texts of each chunk that asks for them."""
    for _, rows in groupby(_rows(batches), key=lambda r: r["range"]):
        rows = list(rows)
        shares, lower = (np.concatenate([np.frombuffer(pa.decompress(
            r[name], 8 * r["given"], "zstd", asbytes=True), float) for r in rows])
            for name in ("shares", "lower"))
        keys = np.concatenate([_unpacked_keys(r["keys"], r["given"]) for r in rows])
        words, place = np.unique(keys, return_inverse=True)
        weight = np.log10((1 - np.bincount(place, shares)) / (1 - np.bincount(place, lower)))
        answers = []
        for row in rows:
            if size := row["size"]:
                at = np.searchsorted(words, _unpacked_keys(row["asked"], size))
                docs, text = np.unique(_unpacked(row["rows"], size, np.int64), return_inverse=True)
                times = _unpacked(row["times"], size, np.int64)
                answers.append((row["chunk"], docs.tobytes(),
                                np.bincount(text, times * weight[at]).tobytes()))
        if answers:
            chunks, docs, sums = zip(*answers, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(chunks), pa.array(docs), pa.array(sums)],
                                             ["chunk", "rows", "weights"])


def _adder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up what all ranges say about the texts of a chunk."""
    for _, rows in groupby(_rows(batches), key=lambda r: r["chunk"]):
        rows = list(rows)
        docs, text = np.unique(np.frombuffer(b"".join(r["rows"] for r in rows), np.int64),
                               return_inverse=True)
        weights = np.frombuffer(b"".join(r["weights"] for r in rows), float)
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.bincount(text, weights))],
                                         ["row", "weight"])


def _by(df: DataFrame, key: str, parts: int, *order: str) -> DataFrame:
    return df.repartition(parts, key).sortWithinPartitions(key, *order)


def _count(chunks: DataFrame, order: int, ranges: int) -> DataFrame:
    """What each chunk is told of its words (order 1), pairs (2) or triples (3)."""
    asked = map_batches(chunks, _asker(order, ranges), _ASKED)
    return stored(map_batches(_by(asked, "range", ranges), _teller, _TOLD), f"lm-counts-{order}")


def _score(chunks: DataFrame, told: list[DataFrame], parts: int, ranges: int, total: int,
           kinds: int) -> DataFrame:
    """Scores without backoff weights, and the questions for these."""
    factors = [discounts(list(counts.agg(*[F.coalesce(F.sum(F.col("seen")[r]), F.lit(0))
                                           for r in range(DISCOUNTED + 1)]).first()))
               for counts in told[1:]]
    both = chunks.withColumn("kind", F.lit(0))
    for kind, counts in enumerate(told, 1):
        both = both.unionByName(counts.select("chunk", "range", "counts", "first", "opens",
                                              F.lit(kind).alias("kind")), allowMissingColumns=True)
    return stored(map_batches(_by(both, "chunk", parts, "kind", "range"),
                              _scorer(ranges, total, kinds, factors), _SCORED), "lm-scores")


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how likely the model finds its whole text.

    Reads doc_id, text and held_out; other columns are ignored. The model
    learns from the rows that are not held out. Words are split at ASCII white
    space, A-Z are lower-cased, and an end token follows the last word; a null
    text counts as empty and has the end token only. If everything is held out,
    all words are unknown and equally likely. An empty table gives an empty
    result.

    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by single words, with one added
    to each count) and score (by the backoff model).
    """
    chunks = stored(map_batches(docs.select("doc_id", "held_out", "text"), _chunks, _CHUNKS),
                    "lm-chunks")
    number, tokens = chunks.agg(F.count("*"), F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda s, n: s + n))).first()
    ranges = max(8, (tokens or 0) // RANGE)
    told = [_count(chunks, order, ranges) for order in (1, 2, 3)]
    total, kinds = told[0].agg(F.coalesce(F.sum("tokens"), F.lit(0)),
                               F.coalesce(F.sum("kinds"), F.lit(0))).first()
    scored = _score(chunks, told, max(8, number // 2), ranges, total, kinds)
    discard(chunks, *told)
    questions = scored.filter("range is not null").select(
        "range", "chunk", "given", "keys", "shares", "lower", "size", "asked", "rows", "times")
    answers = map_batches(_by(questions, "range", 2 * ranges), _weigher,
                          "chunk long, rows binary, weights binary")
    weights = map_batches(_by(answers, "chunk", max(8, number // 2)), _adder,
                          "row long, weight double")
    return scored.filter("row is not null").join(weights, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"))
