"""Counting steps of tokenizer training: words, characters, symbol pairs.

Training works on the table of distinct words with their corpus frequency,
never on the raw corpus twice. Every count is a grouped sum with partial
(map-side) aggregation, so a word or pair that makes up a large share of
the corpus is summed inside each task before the shuffle.

Characters are numbered in code-point order, so the order of two-character
strings is the order of their (left id, right id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.text import DEFAULT_SPECIAL_TOKENS, characters, words


def pre_tokenize(df: DataFrame, text_col: str = "text",
                 keys: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per word occurrence: ``keys``, pos (0-based in the text), word."""
    return df.select(*keys, F.posexplode(words(text_col)).alias("pos", "word"))


def word_counts(word_rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Frequency of each distinct word (per ``group_cols``): word, freq."""
    return word_rows.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("freq"))


def text_word_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """word, freq over every word occurrence of ``text_col``."""
    return word_counts(df.select(F.explode(words(text_col)).alias("word")))


def character_frequencies(counts: DataFrame) -> DataFrame:
    """ch, freq: occurrences of each code point across all word occurrences."""
    return (counts.select(F.explode(characters("word")).alias("ch"), "freq")
            .groupBy("ch").agg(F.sum("freq").cast("long").alias("freq")))


def alphabet(counts: DataFrame) -> DataFrame:
    """Distinct characters of the words (one row each): ch."""
    return counts.select(F.explode(characters("word")).alias("ch")).distinct()


def base_vocabulary(counts: DataFrame,
                    special_tokens: Sequence[str] = DEFAULT_SPECIAL_TOKENS) -> DataFrame:
    """Special tokens as ids 0.., then every character in code-point order.

    String order in Spark is UTF-8 byte order, which is code-point order.
    The alphabet has at most one row per code point, so numbering it in one
    window is bounded.
    """
    spark = counts.sparkSession
    n_special = len(special_tokens)
    specials = spark.createDataFrame(
        [(i, t, True) for i, t in enumerate(special_tokens)],
        "token_id int, token string, is_special boolean")
    chars = (alphabet(counts)
             .withColumn("token_id", (F.row_number().over(Window.orderBy("ch"))
                                      + F.lit(n_special - 1)).cast("int"))
             .select("token_id", F.col("ch").alias("token"), F.lit(False).alias("is_special")))
    return specials.unionByName(chars)


def symbol_pairs(counts: DataFrame) -> DataFrame:
    """pair (two characters), freq: adjacent characters of the words, weighted by freq.

    Overlaps count ('aaa' holds (a, a) twice); one-character words give none.
    """
    chars = characters("word")
    n = F.greatest(F.size(chars) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(chars, F.lit(1), n), F.slice(chars, F.lit(2), n),
                       lambda lhs, rhs: F.concat(lhs, rhs))
    return (counts.where(F.char_length("word") > 1)
            .select(F.explode(pairs).alias("pair"), "freq")
            .groupBy("pair").agg(F.sum("freq").cast("long").alias("freq")))


def top_pairs(pairs: DataFrame, k: int) -> list[tuple[str, int]]:
    """The ``k`` most frequent pairs, ties by (left id, right id); a distributed top-k."""
    rows = pairs.orderBy(F.desc("freq"), F.asc("pair")).limit(k).collect()
    return [(r.pair, int(r.freq)) for r in rows]
