"""The pretraining documents, encoded once per query plan.

A document is a ``web_docs`` row at a distinct (shard, row_in_shard): rows at
the same position are re-delivered copies. Encoding is narrow and runs where
the rows lie; only the small per-document result (keys, a few labels and
the token count) is shuffled to drop the copies, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.tokenizer import Tokenizer
from textloom.operators.encoding import eos_terminated, require_eos
from textloom.sources import tables

#: Id of ``<|endoftext|>`` in the pretrained tokenizer's vocabulary.
EOS_ID = 5

#: Id of ``[PAD]`` in the pretrained tokenizer's vocabulary.
PAD_ID = 3

#: Ids of ``[CLS]`` and ``[SEP]``, the classifier's start and end markers.
CLS_ID = 1
SEP_ID = 2

DOC_KEYS = ["shard", "row_in_shard"]


def pretrained_tokenizer(spark: SparkSession, root: str) -> Tokenizer:
    """The tokenizer stored beside the corpus as ``tok_vocab`` and ``tok_merges``."""
    return Tokenizer.from_tables(tables.tok_vocab(spark, root), tables.tok_merges(spark, root))


def special_spellings(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(token_id, token) of the special tokens, a handful of rows."""
    rows = (tables.tok_vocab(spark, root).where("is_special")
            .select("token_id", "token").orderBy("token_id").collect())
    return [(r.token_id, r.token) for r in rows]


def encoded_documents(spark: SparkSession, root: str, columns: Sequence[str] = (),
                      with_ids: bool = False, eos_id: int | None = EOS_ID,
                      tokenizer: Tokenizer | None = None) -> DataFrame:
    """Distinct documents with non-null content and ``n_tokens`` after EOS.

    Columns: shard, row_in_shard, the requested ``columns`` and n_tokens,
    plus ``input_ids`` (ids ended by ``eos_id``) when ``with_ids``.
    """
    eos = require_eos(eos_id)
    tok = tokenizer or pretrained_tokenizer(spark, root)
    docs = tables.web_docs(spark, root).where(F.col("content").isNotNull())
    if not with_ids:
        return docs.select(*DOC_KEYS, *columns, tok.encoded_length("content", eos).alias("n_tokens")
                           ).dropDuplicates(DOC_KEYS)
    raw = docs.select(*DOC_KEYS, *columns, tok.encode("content").alias("_ids"))
    kept = [c for c in raw.columns if c != "_ids"]
    ids = raw.select(*kept, eos_terminated("_ids", eos).alias("input_ids"))
    return ids.withColumn("n_tokens", F.size("input_ids")).dropDuplicates(DOC_KEYS)
