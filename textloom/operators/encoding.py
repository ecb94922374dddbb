"""Encoding steps: ids of texts, end-of-text markers, classifier inputs.

All are narrow (no shuffle): each row is encoded where it lies, and the
results stay in the JVM as array columns for the steps that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions.tokenizer import Tokenizer, WordPieceTokenizer


def require_eos(eos_id: int | None) -> int:
    """The end-of-text id; a missing id is an error before any row is read."""
    if eos_id is None:
        raise ValueError("the tokenizer defines no end-of-text id (eos_id is None)")
    return int(eos_id)


def eos_terminated(ids: Column | str, eos_id: int | None) -> Column:
    """``ids`` ending in ``eos_id``: appended unless already last.

    Only the last id is tested, so inner markers stay and the step is
    idempotent; an empty list becomes ``[eos_id]``; null stays null.
    """
    eos = require_eos(eos_id)
    ids = F.col(ids) if isinstance(ids, str) else ids
    return (F.when(F.try_element_at(ids, F.lit(-1)) == F.lit(eos), ids)
            .otherwise(F.array_append(ids, F.lit(eos))))


def append_eos(df: DataFrame, eos_id: int | None, ids_col: str = "input_ids") -> DataFrame:
    """Ends every sequence of ``ids_col`` with ``eos_id`` unless it already does."""
    return df.withColumn(ids_col, eos_terminated(ids_col, eos_id))


def ones_like(ids: Column | str) -> Column:
    """A list of 1s as long as ``ids``; null for null."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.transform(ids, lambda _: F.lit(1))


def encode_examples(df: DataFrame, tokenizer: Tokenizer | WordPieceTokenizer, text_col: str = "text",
                    cls_id: int = 1, sep_id: int = 2, max_length: int | None = None,
                    flag_truncated: bool = False) -> DataFrame:
    """Adds ``input_ids`` and ``attention_mask`` for a sequence classifier.

    Texts are lower-cased; a WordPiece tokenizer does that itself, after it has found
    special tokens. Neither padded nor (without ``max_length``) truncated. With
    ``flag_truncated`` a boolean ``truncated`` column tells which rows lost
    ids to ``max_length``.
    """
    text = F.col(text_col)
    read = text if isinstance(tokenizer, WordPieceTokenizer) else F.lower(text)
    full = F.concat(F.array(F.lit(cls_id)), tokenizer.encode(read),
                    F.array(F.lit(sep_id)))
    out = df.withColumn("_full_ids", F.when(text.isNull(), F.lit(None)).otherwise(full))
    if max_length is not None:
        if max_length < 2:
            raise ValueError("max_length must leave room for both markers")
        cut = F.when(F.size("_full_ids") > max_length,
                     F.concat(F.slice("_full_ids", 1, max_length - 1),
                              F.array(F.lit(sep_id))))
        out = out.withColumn("input_ids", cut.otherwise(F.col("_full_ids")))
        if flag_truncated:
            out = out.withColumn("truncated", F.size("_full_ids") > max_length)
    else:
        out = out.withColumn("input_ids", F.col("_full_ids"))
        if flag_truncated:
            out = out.withColumn("truncated", F.when(text.isNotNull(), F.lit(False)))
    return out.withColumn("attention_mask", ones_like("input_ids")).drop("_full_ids")
