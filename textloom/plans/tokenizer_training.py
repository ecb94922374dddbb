"""Tokenizer training jobs over plain-text training lines.

``corpus_lines`` holds text files split at newlines (file, line_no, text).
Every line is its own text; lines are never joined. Words follow the
whitespace pre-tokenizer rule of :mod:`textloom.functions.text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import DEFAULT_SPECIAL_TOKENS, byte_runs
from textloom.functions.tokenizer import ByteTokenizer, Tokenizer
from textloom.operators import vocabulary as V
from textloom.operators.bpe_training import BpeModel, train_bpe
from textloom.plans.documents import DOC_KEYS
from textloom.plans.token_store import TokenStreamStore
from textloom.session import job_folder
from textloom.sources import tables

#: Default target vocabulary size of BPE training.
VOCAB_SIZE = 30_000
#: The special token of a byte-level tokenizer.
END_OF_TEXT = "<|endoftext|>"
#: Candidate pairs reported by the top-pairs step.
TOP_PAIRS = 512


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The training lines exactly as stored: file, line_no, text."""
    return tables.corpus_lines(spark, root).select("file", "line_no", "text")


def pre_tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence: file, line_no, pos, word."""
    return V.pre_tokenize(tables.corpus_lines(spark, root), "text", ("file", "line_no"))


def line_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """word, freq over all training lines."""
    return V.text_word_counts(tables.corpus_lines(spark, root), "text")


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Corpus frequency of every distinct word: word, freq."""
    return line_word_counts(spark, root)


def word_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies per training file: file, word, freq."""
    words = V.pre_tokenize(tables.corpus_lines(spark, root), "text", ("file",))
    return V.word_counts(words.select("file", "word"), ["file"]).select("file", "word", "freq")


def character_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each character in training words: ch, freq."""
    return V.character_frequencies(line_word_counts(spark, root))


def base_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Five special tokens, then the characters of the words in code-point order."""
    return V.base_vocabulary(line_word_counts(spark, root), DEFAULT_SPECIAL_TOKENS)


def symbol_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent character pairs inside words, weighted by word frequency: lhs, rhs, freq."""
    pairs = V.symbol_pairs(line_word_counts(spark, root))
    return pairs.select(F.substring("pair", 1, 1).alias("lhs"),
                        F.substring("pair", 2, 1).alias("rhs"), "freq")


def top_symbol_pairs(spark: SparkSession, root: str, k: int = TOP_PAIRS) -> DataFrame:
    """The k most frequent character pairs, ties by (left id, right id): rank, lhs, rhs, freq.

    Character ids follow code-point order, so ordering the two-character
    pair string orders by (left id, right id). ``limit`` after ``orderBy``
    is a distributed top-k; only k rows are numbered.
    """
    pairs = V.symbol_pairs(line_word_counts(spark, root))
    top = pairs.orderBy(F.desc("freq"), F.asc("pair")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("freq"), F.asc("pair"))).cast("int"))
    return ranked.select("rank", F.substring("pair", 1, 1).alias("lhs"),
                         F.substring("pair", 2, 1).alias("rhs"), "freq")


def apply_merge_round(spark: SparkSession, root: str) -> DataFrame:
    """The word table after the first merge: word, freq, symbols.

    In each word every non-overlapping occurrence of the top pair, scanning
    left to right, becomes one symbol; a regular expression that prefers the
    pair over a single character does exactly that scan.
    """
    counts = line_word_counts(spark, root)
    best = V.top_pairs(V.symbol_pairs(counts), 1)
    if best:
        pattern = r"\Q" + best[0][0].replace(r"\E", r"\E\\E\Q") + r"\E|(?s)."
    else:
        pattern = r"(?s)."
    return counts.select("word", "freq",
                         F.regexp_extract_all("word", F.lit(pattern), F.lit(0)).alias("symbols"))


def learn_byte_tokenizer(texts: DataFrame, folder: str, text_col: str = "text") -> ByteTokenizer:
    """Learns a byte-level tokenizer and stores it as ``<folder>/vocab`` and ``/merges``.

    Id 0 is the end-of-text token, ids 1 to 256 are the bytes, then come merged tokens.
    Training that was stopped goes on after the last merge stored there.
    """
    counts = V.word_counts(texts.select(F.explode(byte_runs(text_col)).alias("word")))
    model = train_bpe(counts, VOCAB_SIZE, special_tokens=[END_OF_TEXT], folder=folder,
                      characters=[chr(byte) for byte in range(256)])
    model.vocab_frame(texts.sparkSession).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/vocab")
    return ByteTokenizer.load(texts.sparkSession, folder)


def byte_level_token_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stores the documents as a token stream from which every text can be read back exactly.

    The tokenizer is learned from the training lines and stored in ``<folder>/tokenizer``,
    the stream in ``<folder>/stream``; a later call with the same folder goes on where an
    earlier one stopped. One row per document: shard, row_in_shard, doc_id, start_offset,
    input_ids.
    """
    folder = folder or job_folder(spark, "byte-level-stream")
    tokenizer = learn_byte_tokenizer(tables.corpus_lines(spark, root), f"{folder}/tokenizer")
    store = TokenStreamStore(spark, f"{folder}/stream", tokenizer, eos_id=0)
    store.run(tables.web_docs(spark, root))
    return store.documents().select(*DOC_KEYS, "doc_id", "start_offset", "input_ids")


def learn_tokenizer(counts: DataFrame, folder: str) -> BpeModel:
    """Learns a tokenizer from ``word, freq`` and stores it as ``<folder>/vocab`` and ``/merges``.

    :meth:`Tokenizer.load` reads that folder. Training that was stopped goes on
    after the last merge stored there.
    """
    model = train_bpe(counts, vocab_size=VOCAB_SIZE, special_tokens=DEFAULT_SPECIAL_TOKENS,
                      folder=folder)
    model.vocab_frame(counts.sparkSession).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/vocab")
    return model


def text_files_to_bpe_tokenizer(spark: SparkSession, root: str,
                                folder: str | None = None) -> DataFrame:
    """Learns a tokenizer from the training lines; returns its stored vocabulary.

    ``folder`` takes the tokenizer, or a new one under the checkpoint folder. A
    later call with the same folder goes on where an earlier one stopped.
    """
    folder = folder or job_folder(spark, "line-tokenizer")
    learn_tokenizer(line_word_counts(spark, root), folder)
    return Tokenizer.load(spark, folder).vocab


def learned_merges(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The ranked merge list learned from the training lines: rank, lhs, rhs, freq.

    ``folder`` as in :func:`text_files_to_bpe_tokenizer`.
    """
    folder = folder or job_folder(spark, "line-tokenizer")
    learn_tokenizer(line_word_counts(spark, root), folder)
    return spark.read.parquet(f"{folder}/merges").select("rank", "lhs", "rhs", "freq")


def resume_tokenizer_training(spark: SparkSession, root: str, folder: str | None = None,
                              stop_after: int = 1_000) -> DataFrame:
    """Stops training after ``stop_after`` merges, starts it again and returns all merges.

    Shows that a restart loses, repeats and renumbers nothing: the result is
    that of :func:`learned_merges`.
    """
    folder = folder or job_folder(spark, "line-tokenizer")
    train_bpe(line_word_counts(spark, root), vocab_size=VOCAB_SIZE,
              special_tokens=DEFAULT_SPECIAL_TOKENS, folder=folder, stop_after=stop_after)
    return learned_merges(spark, root, folder)


def vocabulary_size_curve(spark: SparkSession, root: str, step: int = 1_000) -> DataFrame:
    """Tokens that the training text takes at each vocabulary size.

    One row before any merge, one at each multiple of ``step`` entries and one at
    the final size: vocab_size, merges, tokens, chars_per_token (null without text).
    A merge shortens the text by the number of pairs it joins, so one training
    gives every row.
    """
    counts = line_word_counts(spark, root)
    model = learn_tokenizer(counts, job_folder(spark, "line-tokenizer"))
    chars = counts.agg(F.sum(F.char_length("word") * F.col("freq"))).first()[0] or 0
    known = {lhs + rhs for lhs, rhs, _ in model.merges}
    size, tokens = len(model.tokens) - len(known), chars
    rows = [(size, 0, tokens)]
    for made, ((lhs, rhs, _), replaced) in enumerate(zip(model.merges, model.replaced), 1):
        tokens -= replaced
        if lhs + rhs in known:
            known.remove(lhs + rhs)
            size += 1
            if size % step == 0 or not known:
                rows.append((size, made, tokens))
    return spark.createDataFrame(
        [(*row, chars / row[2] if row[2] else None) for row in rows],
        "vocab_size int, merges int, tokens long, chars_per_token double")


def train_bpe_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Learns a tokenizer from the pretraining documents' text; returns its vocabulary."""
    docs = (tables.web_docs(spark, root).where(F.col("content").isNotNull())
            .select(*DOC_KEYS, "content").dropDuplicates(DOC_KEYS))
    folder = job_folder(spark, "document-tokenizer")
    learn_tokenizer(V.text_word_counts(docs, "content"), folder)
    return Tokenizer.load(spark, folder).vocab


def encode_with_learned_tokenizer(spark: SparkSession, root: str) -> DataFrame:
    """Encodes the documents with a tokenizer learned from the training lines.

    One row per document: shard, row_in_shard, n_tokens (no EOS added) and
    n_dropped (characters outside the learned alphabet).
    """
    folder = job_folder(spark, "line-tokenizer")
    learn_tokenizer(line_word_counts(spark, root), folder)
    tok = Tokenizer.load(spark, folder)
    docs = (tables.web_docs(spark, root).where(F.col("content").isNotNull())
            .select(*DOC_KEYS, tok.encode_counting_drops("content").alias("enc")))
    return (docs.select(*DOC_KEYS, F.size("enc.input_ids").alias("n_tokens"),
                        F.col("enc.n_dropped").alias("n_dropped"))
            .dropDuplicates(DOC_KEYS))


# DuckDB statements over the same tables that state what the simple jobs
# above return; the test suite compares the jobs with them.

#: The word rule in RE2 syntax (DuckDB), equal to :data:`WORD_PATTERN`.
WORD_PATTERN_RE2 = (r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+|[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}"
                    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

READ_TEXT_LINES_SQL = "SELECT file, line_no, text FROM corpus_lines"

PRE_TOKENIZE_WORDS_SQL = f"""
SELECT file, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT file, line_no, regexp_extract_all(text, '{WORD_PATTERN_RE2}') AS w
      FROM corpus_lines)
"""

WORD_FREQUENCIES_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS freq
FROM (SELECT unnest(regexp_extract_all(text, '{WORD_PATTERN_RE2}')) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNTS_BY_FILE_SQL = f"""
SELECT file, word, CAST(count(*) AS BIGINT) AS freq
FROM (SELECT file, unnest(regexp_extract_all(text, '{WORD_PATTERN_RE2}')) AS word
      FROM corpus_lines)
GROUP BY file, word
"""
