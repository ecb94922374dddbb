"""A tokenizer as two tables, and its encoding UDFs.

The vocabulary (token_id, token, is_special) and the ranked merge list
(rank, lhs, rhs) are model artifacts of bounded size, independent of the
corpus they encode. They are collected once, size-checked, and broadcast
to the executors, where each Python worker builds one :class:`BpeCodec` and
reuses it for every batch of every task it runs.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.bpe import BpeCodec, ByteBpeCodec
from textloom.functions.wordpiece import WordPieceCodec

#: Largest vocabulary or merge list that is broadcast to executors. Real
#: tokenizers hold 30,000 to 300,000 entries; a bigger table means the input
#: is not a tokenizer.
MAX_TOKENIZER_ENTRIES = 2_000_000

IDS_TYPE = T.ArrayType(T.IntegerType())

#: Codecs that a worker keeps; workers outlive the queries whose codecs they built.
MOST_CODECS = 2

#: Texts that are Python objects at a time.
_SLICE_ROWS = 256

_CODECS: dict[str, BpeCodec | WordPieceCodec] = {}


def ship_package(spark: SparkSession) -> None:
    """Make the library importable by Python workers.

    An installed package needs nothing. Run from a source checkout, the
    package folder is zipped once per application and added with
    ``addPyFile``, so workers on any machine can import it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_textloom_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, arc)
    fd, path = tempfile.mkstemp(prefix="textloom-", suffix=".zip")
    with os.fdopen(fd, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(path)
    sc._textloom_shipped = True


@dataclass
class Tokenizer:
    """A BPE tokenizer given as its vocabulary and merge tables."""

    vocab: DataFrame
    merges: DataFrame
    _broadcast: object = field(default=None, repr=False)
    codec: ClassVar[type] = BpeCodec

    @classmethod
    def from_tables(cls, vocab: DataFrame, merges: DataFrame) -> "Tokenizer":
        return cls(vocab.select("token_id", "token", "is_special"),
                   merges.select("rank", "lhs", "rhs"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tokenizer":
        """Read a tokenizer written by :meth:`save`."""
        return cls.from_tables(spark.read.parquet(f"{folder}/vocab"),
                               spark.read.parquet(f"{folder}/merges"))

    def save(self, folder: str) -> str:
        """Write the tokenizer as two Parquet tables; :meth:`load` reads it back."""
        self.vocab.orderBy("token_id").coalesce(1).write.mode("overwrite").parquet(f"{folder}/vocab")
        self.merges.orderBy("rank").coalesce(1).write.mode("overwrite").parquet(f"{folder}/merges")
        return folder

    @property
    def spark(self) -> SparkSession:
        return self.vocab.sparkSession

    def token_id(self, token: str) -> int:
        rows = self.vocab.where(F.col("token") == token).select("token_id").take(1)
        if not rows:
            raise KeyError(f"token {token!r} is not in the vocabulary")
        return int(rows[0][0])

    def broadcast(self):
        """(key, broadcast) of both tables, size-checked and built once."""
        if self._broadcast is None:
            tokens = sorted((r.token_id, r.token, bool(r.is_special)) for r in bounded_rows(self.vocab))
            merges = [(r.lhs, r.rhs) for r in sorted(bounded_rows(self.merges), key=lambda r: r.rank)]
            self._broadcast = share(self.spark, self.codec, tokens, merges)
        return self._broadcast

    def encode(self, text: Column | str) -> Column:
        """array<int> ids of ``text``; null for null text."""
        return _encode_udf(self.broadcast())(_col(text))

    def encoded_length(self, text: Column | str, end_id: int) -> Column:
        """Number of ids of ``text`` once they end in ``end_id``; null for null text.

        The ids themselves stay in the worker, one text's at a time.
        """
        return _length_udf(self.broadcast(), end_id)(_col(text))

    def encode_counting_drops(self, text: Column | str) -> Column:
        """struct<input_ids: array<int>, n_dropped: int> of ``text``."""
        return _encode_drops_udf(self.broadcast())(_col(text))

    def decode(self, ids: Column | str) -> Column:
        """Text of the token ids ``ids`` (spellings joined); null for null ids."""
        return _decode_udf(self.broadcast())(_col(ids))


class ByteTokenizer(Tokenizer):
    """A byte-level BPE tokenizer: its ids decode back to the exact text.

    Its tables spell tokens in ISO-8859-1, one character for each byte.
    """

    codec = ByteBpeCodec


@dataclass
class WordPieceTokenizer:
    """A lower-casing WordPiece tokenizer given as its vocabulary table.

    ``vocab`` has token_id, token, is_special and continues: whether the token goes on
    within a word instead of starting one. ``unknown_id`` stands for a word that the
    vocabulary can't spell.
    """

    vocab: DataFrame
    unknown_id: int
    _broadcast: object = field(default=None, repr=False)

    @classmethod
    def from_marked(cls, vocab: DataFrame, unknown_id: int, mark: str = "##") -> "WordPieceTokenizer":
        """From a vocabulary that writes ``mark`` before tokens that go on within a word."""
        continues = F.col("token").startswith(mark) & (F.char_length("token") > len(mark))
        token = F.when(continues, F.substring("token", len(mark) + 1, 1 << 30)).otherwise(F.col("token"))
        return cls(vocab.select("token_id", token.alias("token"), "is_special",
                                continues.alias("continues")), unknown_id)

    def broadcast(self):
        """(key, broadcast) of the table, size-checked and built once."""
        if self._broadcast is None:
            tokens = [(r.token_id, r.token, bool(r.is_special), bool(r.continues))
                      for r in bounded_rows(self.vocab)]
            self._broadcast = share(self.vocab.sparkSession, WordPieceCodec, tokens, self.unknown_id)
        return self._broadcast

    def encode(self, text: Column | str) -> Column:
        """array<int> ids of ``text``; null for null text."""
        return _encode_udf(self.broadcast())(_col(text))


def bounded_rows(table: DataFrame) -> list:
    """The rows of a tokenizer table; one over the limit is refused after a row too many."""
    rows = table.limit(MAX_TOKENIZER_ENTRIES + 1).collect()
    if len(rows) > MAX_TOKENIZER_ENTRIES:
        raise ValueError(
            f"tokenizer too large to broadcast: over {MAX_TOKENIZER_ENTRIES} tokens or merges")
    return rows


def share(spark: SparkSession, codec: type, *parts: object) -> tuple[str, object]:
    """A codec's type and arguments for the executors, and the key under which they keep it."""
    ship_package(spark)
    return uuid.uuid4().hex, spark.sparkContext.broadcast((codec, *parts))


def codec_for(shared) -> BpeCodec | WordPieceCodec:
    """The worker's codec for a broadcast tokenizer, built on first use."""
    key, bc = shared
    codec = _CODECS.get(key)
    if codec is None:
        while len(_CODECS) >= MOST_CODECS:
            del _CODECS[next(iter(_CODECS))]
        kind, *parts = bc.value
        codec = _CODECS[key] = kind(*parts)
    return codec


def _slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The batches in slices, so that the results of a whole batch are never held at once."""
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def _values(column: pa.Array) -> Iterator:
    """The values of ``column`` as Python objects, a slice at a time."""
    for start in range(0, len(column), _SLICE_ROWS):
        yield from column.slice(start, _SLICE_ROWS).to_pylist()


def _id_lists(lists: Iterable[list[int] | None]) -> pa.Array:
    """The lists as one array, holding four bytes for each id while it grows."""
    ids, offsets = array("i"), []
    for found in lists:
        offsets.append(None if found is None else len(ids))
        if found:
            ids.extend(found)
    offsets.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.array(ids, np.int32)))


def _encode_udf(bc):
    @F.arrow_udf(IDS_TYPE)
    def encode_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(bc)
        for arr in _slices(batches):
            yield _id_lists(codec.encode_all(_values(arr)))
    return encode_text


def _length_udf(bc, end_id: int):
    def length(ids: list[int]) -> int:
        return len(ids) + (ids[-1:] != [end_id])

    @F.arrow_udf(T.IntegerType())
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(bc)
        for arr in batches:
            yield pa.array([None if ids is None else length(ids)
                            for ids in codec.encode_all(_values(arr))], pa.int32())
    return encoded_length


_DROPS_TYPE = T.StructType([T.StructField("input_ids", IDS_TYPE),
                            T.StructField("n_dropped", T.IntegerType())])


def _encode_drops_udf(bc):
    @F.arrow_udf(_DROPS_TYPE)
    def encode_text_drops(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(bc)
        for arr in _slices(batches):
            drops = []

            def lists():
                for t in _values(arr):
                    ids, dropped = (None, None) if t is None else codec.encode_counting_drops(t)
                    drops.append(dropped)
                    yield ids

            ids = _id_lists(lists())
            yield pa.StructArray.from_arrays([ids, pa.array(drops, type=pa.int32())],
                                             names=["input_ids", "n_dropped"])
    return encode_text_drops


def _decode_udf(bc):
    @F.arrow_udf(T.StringType())
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(bc)
        for arr in batches:
            yield pa.array([None if ids is None else codec.decode(ids)
                            for ids in _values(arr)], type=pa.string())
    return decode_ids


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
