"""Embedding lookup and batch inference of small sequence models.

Sequences are independent: each task takes sequences of a bounded number of
ids, looks these up in the embedding table and runs the model with NumPy. Only
the ids are shuffled. The embedding table and the model weights are
broadcast after a size check; of a table beyond the limit, each part of the
sequences gets the vectors that it needs (:func:`with_own_vectors`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.tokenizer import ship_package
from textloom.session import checkpoint_dir

#: Largest embedding table (in bytes of float32) broadcast to executors.
MAX_BROADCAST_TABLE_BYTES = 512 << 20

#: Longest sequence a model is run on; attention is quadratic in length.
MAX_LENGTH = 4096

#: Ids of the sequences that one task takes, about.
PART_TOKENS = 1 << 18

#: Positions whose attention is computed at a time.
QUERY_ROWS = 128

#: Numbers after which an output batch ends; a sequence is never split.
OUTPUT_VALUES = 1 << 22


def table_fits_broadcast(table: DataFrame, vector_col: str = "vector") -> bool:
    """Whether the embedding table is small enough to broadcast."""
    stats = table.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vector_col)).alias("d")).first()
    return (stats.n or 0) * (stats.d or 0) * 4 <= MAX_BROADCAST_TABLE_BYTES


def embed_tokens(tokens: DataFrame, table: DataFrame, id_col: str = "token_id",
                 vector_col: str = "vector", out_col: str = "embedding") -> DataFrame:
    """Attaches the vector of every token row; an id without a vector fails the job.

    The table is broadcast when its size allows, so a hot id (such as the
    end-of-text marker) causes no skew; otherwise a shuffle join runs, with
    adaptive execution splitting skewed partitions.
    """
    vectors = table.select(F.col("token_id").alias("_vid"), F.col(vector_col).alias(out_col))
    if table_fits_broadcast(table, vector_col):
        vectors = F.broadcast(vectors)
    joined = tokens.join(vectors, tokens[id_col] == vectors["_vid"], "left")
    missing = F.raise_error(F.concat(F.lit("no embedding vector for token id "),
                                     F.col(id_col).cast("string")))
    return (joined.withColumn(out_col, F.when(F.col("_vid").isNull() & F.col(id_col).isNotNull(),
                                              missing).otherwise(F.col(out_col)))
            .drop("_vid"))


@dataclass
class CausalAttention:
    """One causal attention head with identity projections, no norm, no residual."""

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return causal_attention(x, x, x)


@dataclass
class TransformerStack:
    """Embedding, then ``n_layers`` blocks ``x + attention(rmsnorm(x))``.

    Attention has ``n_heads`` query heads sharing ``n_kv_heads`` key/value
    heads, bias-free projections and causal masking; RMSNorm uses
    ``eps = 2**-23``. Weights are (dim_in, dim_out) matrices.
    """

    dim: int
    n_heads: int
    n_kv_heads: int
    layers: list[dict] = field(default_factory=list)
    eps: float = 2.0 ** -23

    @classmethod
    def seeded(cls, dim: int, n_layers: int, n_heads: int, n_kv_heads: int,
               seed: int = 0) -> "TransformerStack":
        """A stack with reproducible random weights (scaled by 1/sqrt(dim))."""
        if n_heads % n_kv_heads:
            raise ValueError("n_heads must be a multiple of n_kv_heads")
        rng = np.random.default_rng(seed)
        head_dim = dim // n_heads
        scale = 1.0 / np.sqrt(dim)
        layers = []
        for _ in range(n_layers):
            layers.append({
                "wq": rng.standard_normal((dim, head_dim * n_heads)) * scale,
                "wk": rng.standard_normal((dim, head_dim * n_kv_heads)) * scale,
                "wv": rng.standard_normal((dim, head_dim * n_kv_heads)) * scale,
                "wo": rng.standard_normal((head_dim * n_heads, dim)) * scale,
                "gain": np.ones(dim),
            })
        return cls(dim, n_heads, n_kv_heads, layers)

    def hidden(self, x: np.ndarray) -> np.ndarray:
        head_dim = self.dim // self.n_heads
        share = self.n_heads // self.n_kv_heads
        for layer in self.layers:
            h = rms_norm(x, layer["gain"], self.eps)
            q, k, v = h @ layer["wq"], h @ layer["wk"], h @ layer["wv"]
            heads = []
            for i in range(self.n_heads):
                j = i // share
                heads.append(causal_attention(q[:, i * head_dim:(i + 1) * head_dim],
                                              k[:, j * head_dim:(j + 1) * head_dim],
                                              v[:, j * head_dim:(j + 1) * head_dim]))
            x = x + np.concatenate(heads, axis=1) @ layer["wo"]
        return x


def rms_norm(x: np.ndarray, gain: np.ndarray, eps: float) -> np.ndarray:
    return gain * x / np.sqrt(np.mean(x * x, axis=-1, keepdims=True) + eps)


def causal_attention(q: np.ndarray, k: np.ndarray, v: np.ndarray) -> np.ndarray:
    """softmax(q kᵀ / sqrt(d)) v with position i attending to positions <= i."""
    n, d = q.shape
    out = np.empty((n, v.shape[1]))
    scaled, later = q / np.sqrt(d), np.triu(np.ones((QUERY_ROWS, QUERY_ROWS), bool), 1)
    # Positions after a block are not looked at, so half of all pairs are never computed.
    for start in range(0, n, QUERY_ROWS):
        end = min(start + QUERY_ROWS, n)
        w = scaled[start:end] @ k[:end].T
        w[:, start:][later[:end - start, :end - start]] = -np.inf
        w -= w.max(axis=1, keepdims=True)
        np.exp(w, out=w)
        out[start:end] = (w @ v[:end]) / w.sum(axis=1, keepdims=True)
    return out


_OUT_ROWS = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("hidden", T.ArrayType(T.FloatType())),
])

_OUT_LAST = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("hidden", T.ArrayType(T.FloatType())),
])

_OUT_MEAN = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("mean_vector", T.ArrayType(T.DoubleType())),
])


def _broadcast_table(table: DataFrame, vector_col: str):
    rows = table.select("token_id", vector_col).collect()
    if not rows:
        raise ValueError("empty embedding table")
    dim = len(rows[0][1])
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    mat = np.array([r[1] for r in rows], dtype=np.float64).reshape(len(rows), dim)
    ship_package(table.sparkSession)
    return table.sparkSession.sparkContext.broadcast((ids, mat))


def _lookup(ids_arr: np.ndarray, known: np.ndarray, mat: np.ndarray,
            order: np.ndarray) -> np.ndarray:
    where = np.searchsorted(known, ids_arr, sorter=order)
    where = np.clip(where, 0, len(known) - 1)
    rows = order[where]
    bad = known[rows] != ids_arr
    if bad.any():
        raise ValueError(f"no embedding vector for token id {int(ids_arr[bad][0])}")
    return mat[rows]


def _parts(seqs: DataFrame, part_tokens: int) -> int:
    """Parts of about ``part_tokens`` ids, and one for each core at least."""
    tokens = seqs.agg(F.sum(F.size("input_ids"))).first()[0] or 0
    return max(seqs.sparkSession.sparkContext.defaultParallelism, -(-tokens // part_tokens))


def with_own_vectors(seqs: DataFrame, table: DataFrame, vector_col: str = "vector",
                     part_tokens: int = PART_TOKENS) -> DataFrame:
    """Sequences in parts of about ``part_tokens`` ids, each after the vectors it needs.

    A part asks once for each of its distinct ids, so a vector is not sent again for
    every token. Columns: part, is_sequence, seq_id, input_ids, token_id, vector.
    """
    parts = _parts(seqs, part_tokens)
    dealt = seqs.select("seq_id", "input_ids",
                        F.pmod(F.xxhash64("seq_id"), F.lit(parts)).alias("part"))
    asked = (dealt.select("part", F.explode("input_ids").alias("token_id"))
             .where(F.col("token_id").isNotNull()).distinct())
    answers = embed_tokens(asked, table, vector_col=vector_col, out_col="vector").withColumn(
        "is_sequence", F.lit(False))
    both = dealt.withColumn("is_sequence", F.lit(True)).unionByName(answers, allowMissingColumns=True)
    return both.repartition(parts, "part").sortWithinPartitions("part", "is_sequence").select(
        "part", "is_sequence", "seq_id", "input_ids", "token_id", "vector")


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Batches of sequences with the ids and vectors of their part."""
    part, ids, vectors = None, [], []
    for batch in batches:
        is_sequence = np.asarray(batch.column("is_sequence"))
        key = np.asarray(batch.column("part")) * 2 + is_sequence
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            rows = batch.slice(start, end - start)
            if key[start] // 2 != part:
                part, ids, vectors = key[start] // 2, [], []
            if is_sequence[start]:
                known = np.concatenate([*ids, np.empty(0, np.int64)])
                mat = np.concatenate(vectors) if vectors else np.empty((0, 0))
                ids, vectors = [known], [mat]
                yield rows, known, mat, np.argsort(known, kind="stable")
            else:
                ids.append(np.asarray(rows.column("token_id"), dtype=np.int64))
                vectors.append(np.asarray(rows.column("vector").flatten(), dtype=np.float64)
                               .reshape(len(rows), -1))


def run_sequence_model(seqs: DataFrame, table: DataFrame, model, output: str = "tokens",
                       vector_col: str = "vector",
                       max_length: int | None = MAX_LENGTH,
                       output_values: int = OUTPUT_VALUES,
                       part_tokens: int = PART_TOKENS) -> DataFrame:
    """Runs ``model.hidden`` over every sequence of ``seqs`` (seq_id, input_ids).

    ``output``: ``"tokens"`` gives seq_id, pos, hidden for every position;
    ``"last"`` gives seq_id, length, hidden at the last position (empty
    sequences give no row); ``"mean"`` gives seq_id, length and the mean
    input embedding (no model). A sequence longer than ``max_length`` fails
    the job. Results leave a task in batches of about ``output_values`` numbers; a task
    takes sequences of about ``part_tokens`` ids.
    """
    # Stored once, since the ids are counted before they are dealt out.
    checkpoint_dir(table.sparkSession)
    seqs = seqs.select("seq_id", "input_ids").checkpoint()
    if table_fits_broadcast(table, vector_col):
        shared = _broadcast_table(table, vector_col)
        seqs = seqs.repartition(_parts(seqs, part_tokens), "seq_id")
    else:
        ship_package(table.sparkSession)
        shared = None
        seqs = with_own_vectors(seqs, table, vector_col, part_tokens)
    schema = {"tokens": _OUT_ROWS, "last": _OUT_LAST, "mean": _OUT_MEAN}[output]

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared:
            known, mat = shared.value
            found = zip(batches, repeat(known), repeat(mat), repeat(np.argsort(known, kind="stable")))
        else:
            found = _by_part(batches)
        dtype = np.float64 if output == "mean" else np.float32
        for batch, known, mat, order in found:
            seq_ids = batch.column("seq_id").to_pylist()
            id_lists = batch.column("input_ids").to_pylist()
            out_ids, out_pos, out_vecs, held = [], [], [], 0
            for sid, ids in zip(seq_ids, id_lists):
                if ids is None:
                    continue
                if max_length is not None and len(ids) > max_length:
                    raise ValueError(f"sequence {sid} has {len(ids)} ids, more than "
                                     f"max_length {max_length}")
                if not ids:
                    continue
                if held >= output_values:
                    yield _vectors_batch(schema, out_ids, out_pos, out_vecs)
                    out_ids, out_pos, out_vecs, held = [], [], [], 0
                x = _lookup(np.asarray(ids, dtype=np.int64), known, mat, order)
                if output == "mean":
                    h = x.mean(axis=0, keepdims=True)
                else:
                    h = model.hidden(x)
                    if output == "last":
                        h = h[-1:]
                out_ids += [sid] * len(h)
                out_pos.append(np.arange(len(h)) if output == "tokens" else [len(ids)])
                out_vecs.append(h.astype(dtype))
                held += h.size
            if out_ids:
                yield _vectors_batch(schema, out_ids, out_pos, out_vecs)

    return seqs.mapInArrow(infer, schema)


def _vectors_batch(schema: T.StructType, ids: list, pos: list, vecs: list) -> pa.RecordBatch:
    """One row per id; ``pos`` and ``vecs`` hold the numbers and vectors of a sequence each."""
    vectors = np.concatenate(vecs)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, type=pa.int64()), pa.array(np.concatenate(pos).astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.reshape(-1)))],
        names=schema.names)
