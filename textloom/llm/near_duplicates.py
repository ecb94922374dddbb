"""Near-duplicate documents by SuperMinHash signatures, banding and union-find.

A signature keeps, for each of its positions, the smallest value that any
shingle offers there. A shingle offers its values in rounds: round ``j`` puts
a value between ``j`` and ``j + 1`` at the next place of its own random
permutation. Once every position holds less than ``j``, no later round can
change the signature, so long texts need only a few rounds. Offering through
permutations spreads a text's values evenly, which gives signatures of lower
variance than independent hashes.

Texts that agree in a whole band of positions become candidates. Candidates
that hang together are put side by side with their full texts, and only exact
shingle overlap links them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.components import connected_components
from textloom.llm.tables import map_batches, stored
from textloom.llm.words import SPACED, mix, shingles, words_by_text

#: Chance with which two texts that are just similar enough never meet, and most
#: positions of a signature.
MISSED, POSITIONS = 1 / 85_000, 150
#: Shingles signed at once.
SIGNED = 1 << 16
#: Documents and characters of one comparison block.
BLOCK_DOCS, BLOCK_CHARS = 4000, 1 << 24

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def sign(elements: np.ndarray, owners: np.ndarray, count: int, size: int) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets, one row of ``size`` values each.

    ``elements`` holds the distinct hashes of all sets and ``owners`` the row
    of each. A set without elements keeps the largest value everywhere.
    """
    table = np.full((count, size), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = table.reshape(-1)
    for start in range(0, len(elements), SIGNED):
        part, owner = elements[start:start + SIGNED], owners[start:start + SIGNED]
        places = np.tile(np.arange(size, dtype=np.uint16), (len(part), 1))
        for j in range(size):
            draw = mix(part + np.uint64(j) * np.uint64(0xD1342543DE82EF95))
            swap = j + (((draw & _LOW) * np.uint64(size - j)) >> _HALF).astype(np.int64)
            row = np.arange(len(part))
            place = places[row, swap]
            places[row, swap] = places[:, j]
            np.minimum.at(flat, owner * size + place,
                          (np.uint64(j) << _HALF) | (draw >> _HALF))
            unfinished = table.max(axis=1) >> _HALF > np.uint64(j)
            going = unfinished[owner]
            if not going.all():
                part, owner, places = part[going], owner[going], places[going]
            if not len(part):
                break
    return table


def banding(percent: int) -> tuple[int, int]:
    """Bands, and positions in each, for texts that share ``percent`` of their shingles.

    Long bands bring few texts together by chance, so they are as long as fits.
    """
    for rows in range(16, 0, -1):
        agree = (percent / 100) ** rows
        bands = 1 if agree == 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))
        if bands * rows <= POSITIONS:
            break
    return bands, rows


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each signature; the band's number is part of it."""
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    grouped = signatures[:, :bands * rows].reshape(-1, bands, rows)
    for i in range(rows):
        keys = mix(keys ^ grouped[:, :, i])
    return keys


def _signer(words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            sets = [shingles(w, words)
                    for w in words_by_text(batch.column(1).cast(pa.binary()).to_pylist(), SPACED)]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                       for s in sets]
            keys = np.zeros((len(sets), bands), dtype=np.uint64)
            start = 0
            while start < len(sets):
                end = start + 1
                held = sizes[start]
                while end < len(sets) and held + sizes[end] <= SIGNED:
                    held += sizes[end]
                    end += 1
                owners = np.repeat(np.arange(end - start), sizes[start:end])
                keys[start:end] = band_keys(sign(np.concatenate(sets[start:end]), owners,
                                                 end - start, bands * rows), bands, rows)
                start = end
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, bands), pa.int32()),
                pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes), pa.array(digests, pa.binary()), lists],
                ["doc_id", "n_shingles", "digest", "bands"])
    return run


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def link_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each shingle set under exact overlap.

    Two sets are linked if ``100 * shared >= percent * all`` of their distinct
    shingles. A set is compared with those that no component has taken yet, so
    a large group of copies is used up quickly. A linked set lacks few of its
    shingles, so it holds one of its rarest: where these lead to fewer sets, only
    those are compared, so a long chain is followed quickly, too.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, rank, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of each set, the rarest first, and sets of each shingle.
    rank = rank[np.lexsort((seen[rank], owner))]
    starts, holders = np.cumsum(sizes) - sizes, owner[np.argsort(rank, kind="stable")]
    first_holder, inside = np.cumsum(seen) - seen, np.zeros(len(seen), bool)
    component = np.full(len(sets), -1, dtype=np.int64)
    free = np.arange(len(sets))
    while len(free):
        seed, free = free[0], free[1:]
        component[seed], queue = seed, [seed]
        while queue and len(free):
            at = queue.pop()
            own = rank[starts[at]:starts[at] + sizes[at]]
            rare = own[:sizes[at] - -(-percent * sizes[at] // 100) + 1]
            near = free
            if seen[rare].sum() < len(free):
                near = np.unique(holders[_spread(first_holder[rare], seen[rare])])
                near = near[component[near] < 0]
            near = near[(sizes[near] * 100 >= percent * sizes[at])
                        & (sizes[at] * 100 >= percent * sizes[near]) & (sizes[near] > 0)]
            if not len(near):
                continue
            inside[own] = True
            overlap = np.add.reduceat(inside[rank[_spread(starts[near], sizes[near])]].astype(np.int64),
                                      np.cumsum(sizes[near]) - sizes[near])
            inside[own] = False
            found = near[100 * overlap >= percent * (sizes[at] + sizes[near] - overlap)]
            component[found] = seed
            queue.extend(found.tolist())
            free = free[component[free] < 0]
    return component


def _linker(words: int, percent: int):
    """Links the documents of each block, which arrive together and in order."""
    def links(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        sets = [shingles(w, words) for w in words_by_text(texts, SPACED)]
        component = link_within(sets, percent)
        ids = np.array(ids, dtype=np.int64)
        linked = component != np.arange(len(ids))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(ids[component[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            rows = zip(keys, batch.column(3).to_pylist(),
                       batch.column(4).cast(pa.binary()).to_pylist(), strict=True)
            for key, doc, text in rows:
                if key != block:
                    if len(ids) > 1:
                        yield links(ids, texts)
                    block, ids, texts = key, [], []
                ids.append(doc)
                texts.append(text)
        if len(ids) > 1:
            yield links(ids, texts)
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: the group of near copies it belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document's set
    holds its distinct runs of ``words`` words, A-Z lower-cased; a shorter text
    has one run of all its words. Two documents are linked if they share at
    least ``percent`` of all their distinct runs, and groups follow links. A
    text that is null or has no words has no run and no links, nor has a row
    without ``doc_id``. Rows that repeat a ``doc_id`` share its group. An empty
    table gives an empty result.

    Columns: doc_id, n_shingles, component_id (the smallest id of the group),
    kept (whether the document is that one).
    """
    signed = stored(map_batches(
        docs.select("doc_id", "text"), _signer(words, *banding(percent)),
        "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    named = signed.filter("n_shingles > 0 and doc_id is not null")
    # Documents with the same set form a class; one of each goes on.
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = named.select("doc_id", "digest").join(classes, "digest").filter(
        "doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    firsts = named.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"),
                        "left_semi").select("doc_id", F.explode("bands").alias("band"))
    buckets = firsts.groupBy("band").agg(F.min("doc_id").alias("centre"),
                                         F.count("*").alias("held")).filter("held > 1")
    candidates = firsts.join(buckets, "band").filter("doc_id <> centre").select(
        F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    clusters = connected_components(candidates)
    links = stored(copies.union(_exact_links(docs, clusters, words, percent)), "near-links")
    groups = connected_components(links)
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def _exact_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of one candidate cluster, by their full texts.

    A cluster too large for one block is cut into parts, and every two parts
    meet in a block of their own, so no task holds more than two parts.
    """
    # The members of all clusters grow with the input, so they are never broadcast.
    members = docs.select("doc_id", "text").join(
        clusters.hint("merge"), F.col("doc_id") == F.col("node")).select(
        "component", "doc_id", "text").dropDuplicates(["doc_id"])
    members = stored(members, "near-members")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS),
        F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = members.join(sizes, "component").select(
        "component", part.alias("part"), other.alias("other"), "doc_id", "text").select(
        "component", F.least("part", "other").alias("part"),
        F.greatest("part", "other").alias("other"), "doc_id", "text")
    blocks = blocks.repartition("component", "part", "other").sortWithinPartitions(
        "component", "part", "other")
    return map_batches(blocks, _linker(words, percent), "a long, b long")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    kept = near_duplicates(docs, **settings).filter("kept").select(
        F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
