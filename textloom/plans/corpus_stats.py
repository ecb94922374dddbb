"""Token statistics of the pretraining corpus, for sizing and mixing runs.

Every job encodes each document once, narrowly, reduces it to a few numbers
or a per-document token histogram, and only then shuffles. Aggregations are
partial (map-side) first, so a dominant host, language or token (the
end-of-text id occurs in every document) adds no skew to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import (WHITE_SPACE_CHARS, WHITE_SPACE_CLASS, characters,
                                     code_points, normalised_label, words)
from textloom.plans.documents import (DOC_KEYS, encoded_documents,
                                      pretrained_tokenizer, special_spellings)
from textloom.session import checkpoint_dir
from textloom.sources import tables

PERCENTILES = (0.5, 0.9, 0.99)
MODEL_POSITIONS = 512


def tokens_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens (after EOS) per normalised language."""
    docs = encoded_documents(spark, root, [normalised_label("lang").alias("lang")])
    return docs.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"),
                                    F.sum("n_tokens").cast("long").alias("tokens"))


def tokens_per_style(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per normalised (style, lang)."""
    docs = encoded_documents(spark, root, [normalised_label("style").alias("style"),
                                           normalised_label("lang").alias("lang")])
    return docs.groupBy("style", "lang").agg(F.count(F.lit(1)).alias("documents"),
                                             F.sum("n_tokens").cast("long").alias("tokens"))


def tokens_per_source_host(spark: SparkSession, root: str) -> DataFrame:
    """Documents, tokens and share of all tokens per source host."""
    docs = encoded_documents(spark, root, ["source_host"])
    per_host = docs.groupBy("source_host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n_tokens").cast("long").alias("tokens"))
    # The per-host table is stored once, so the total and the result both
    # read it rather than encoding the corpus twice.
    checkpoint_dir(spark)
    per_host = per_host.checkpoint()
    total = per_host.select(F.sum("tokens")).scalar()
    return per_host.withColumn("token_share", F.col("tokens") / total)


def tokens_per_crawl_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily documents and tokens by UTC crawl date, with the running total."""
    # Days since 1970 in UTC, whatever time zone the session has.
    day = F.date_from_unix_date(F.floor(F.unix_micros("crawled_at") / 86_400_000_000).cast("int"))
    docs = encoded_documents(spark, root, [day.alias("day")])
    daily = docs.groupBy("day").agg(F.count(F.lit(1)).alias("documents"),
                                    F.sum("n_tokens").cast("long").alias("tokens"))
    # One row per calendar day: the running total is over a short series.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_tokens", F.sum("tokens").over(upto).cast("long"))


def long_document_report(spark: SparkSession, root: str) -> DataFrame:
    """Per language: documents, those over 512 tokens, their share, the longest."""
    docs = encoded_documents(spark, root, [normalised_label("lang").alias("lang")])
    return (docs.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("n_tokens") > MODEL_POSITIONS, 1)).alias("over_512"),
        F.max("n_tokens").cast("long").alias("max_tokens"))
        .withColumn("share_over_512", F.col("over_512") / F.col("documents"))
        .select("lang", "documents", "over_512", "share_over_512", "max_tokens"))


def doc_token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Characters and tokens (after EOS) of every document."""
    docs = encoded_documents(spark, root, ["doc_id", code_points("content").cast("long")
                                           .alias("n_chars")])
    return docs.select("shard", "row_in_shard", "doc_id", "n_chars", "n_tokens")


def chars_per_token_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Characters per token by language, the end-of-text marker not counted."""
    tok = pretrained_tokenizer(spark, root)
    docs = (tables.web_docs(spark, root).where(F.col("content").isNotNull())
            .select(*DOC_KEYS, normalised_label("lang").alias("lang"),
                    code_points("content").alias("n_chars"),
                    F.size(tok.encode("content")).alias("n_ids"))
            .dropDuplicates(DOC_KEYS))
    return (docs.groupBy("lang").agg(F.sum("n_chars").cast("long").alias("chars"),
                                     F.sum("n_ids").cast("long").alias("tokens"))
            .withColumn("chars_per_token",
                        F.when(F.col("tokens") > 0, F.col("chars") / F.col("tokens"))))


def fertility_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per pre-tokenized word by language (a special spelling is one word)."""
    tok = pretrained_tokenizer(spark, root)
    specials = special_pattern([s for _, s in special_spellings(spark, root)])
    content = F.col("content")
    if specials:
        n_words = (F.size(F.regexp_extract_all(content, F.lit(specials), F.lit(0)))
                   + F.size(words(F.regexp_replace(content, specials, " "))))
    else:
        n_words = F.size(words(content))
    docs = (tables.web_docs(spark, root).where(content.isNotNull())
            .select(*DOC_KEYS, normalised_label("lang").alias("lang"),
                    n_words.alias("n_words"), F.size(tok.encode("content")).alias("n_ids"))
            .dropDuplicates(DOC_KEYS))
    return (docs.groupBy("lang").agg(F.sum("n_words").cast("long").alias("words"),
                                     F.sum("n_ids").cast("long").alias("tokens"))
            .withColumn("tokens_per_word",
                        F.when(F.col("words") > 0, F.col("tokens") / F.col("words"))))


def token_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank percentiles of document token counts per language.

    Documents are first counted per (lang, length); the cumulative counts run
    over that histogram, whose size is bounded by the longest document, not
    by the number of documents.
    """
    docs = encoded_documents(spark, root, [normalised_label("lang").alias("lang")])
    hist = docs.groupBy("lang", "n_tokens").agg(F.count(F.lit(1)).alias("n"))
    by_lang = Window.partitionBy("lang")
    upto = by_lang.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding,
                                                   Window.currentRow)
    cum = (hist.withColumn("cum", F.sum("n").over(upto))
           .withColumn("total", F.sum("n").over(by_lang)))
    wanted = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(round(p * 100)).alias("p100"))
                       for p in PERCENTILES])
    # Smallest length whose cumulative share reaches p, in integer arithmetic.
    hits = (cum.select("*", F.inline(wanted))
            .where(F.col("cum") * 100 >= F.col("p100") * F.col("total")))
    return (hits.groupBy("lang", "p").agg(F.min("n_tokens").cast("long").alias("tokens"))
            .select("lang", "p", "tokens"))


def approx_token_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of document token counts per language.

    A mergeable quantile sketch per language (rank error 1/1000), so the
    cost is one pass with partial aggregation, whatever the corpus size.
    """
    docs = encoded_documents(spark, root, [normalised_label("lang").alias("lang")])
    qs = docs.groupBy("lang").agg(
        F.percentile_approx("n_tokens", list(PERCENTILES), 1000).alias("q"))
    return (qs.select("lang", F.posexplode("q").alias("i", "tokens"))
            .withColumn("p", F.element_at(F.array(*[F.lit(p) for p in PERCENTILES]),
                                          F.col("i") + 1))
            .select("lang", "p", F.col("tokens").cast("long").alias("tokens")))


def _token_histogram(docs: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group_cols, token_id, occurrences, documents) from per-document ids.

    Each document contributes one entry per token and one per distinct
    token, exploded together and summed with partial aggregation.
    """
    entries = F.concat(
        F.transform("input_ids", lambda t: F.struct(t.alias("token_id"),
                                                    F.lit(1).alias("occ"),
                                                    F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("input_ids"),
                    lambda t: F.struct(t.alias("token_id"), F.lit(0).alias("occ"),
                                       F.lit(1).alias("doc"))))
    exploded = docs.select(*group_cols, F.inline(entries))
    return exploded.groupBy(*group_cols, "token_id").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("doc").cast("long").alias("documents"))


def token_id_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and documents of every token id in the whole stream."""
    docs = encoded_documents(spark, root, with_ids=True)
    hist = _token_histogram(docs, [])
    vocab = tables.tok_vocab(spark, root).select("token_id", "token")
    return (hist.join(vocab, "token_id", "left")
            .select("token_id", "token", "occurrences", "documents"))


def unused_vocab_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary entries that no document's ids (after EOS) contain."""
    docs = encoded_documents(spark, root, with_ids=True)
    used = docs.select(F.explode(F.array_distinct("input_ids")).alias("token_id")).distinct()
    vocab = tables.tok_vocab(spark, root)
    return vocab.join(used, "token_id", "left_anti").select("token_id", "token", "is_special")


def top_tokens_per_language(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of each language (ties by token id)."""
    docs = encoded_documents(spark, root, [normalised_label("lang").alias("lang")],
                             with_ids=True)
    counts = (docs.select("lang", F.explode("input_ids").alias("token_id"))
              .groupBy("lang", "token_id").agg(F.count(F.lit(1)).alias("occurrences")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("occurrences"), "token_id")))
    vocab = tables.tok_vocab(spark, root).select("token_id", "token")
    return (ranked.where(F.col("rank") <= k).join(vocab, "token_id", "left")
            .select("lang", F.col("rank").cast("int"), "token_id", "token", "occurrences"))


def special_pattern(spellings: list[str]) -> str:
    """Java regex matching any of ``spellings`` literally, longest first."""
    ordered = sorted(spellings, key=len, reverse=True)
    return "|".join(r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E" for s in ordered)


def special_literal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose text spells a special token, with occurrence counts."""
    specials = special_spellings(spark, root)
    content = F.col("content")
    counts = F.array(*[
        F.struct(F.lit(tok).alias("token"),
                 F.size(F.regexp_extract_all(content, F.lit(special_pattern([tok])),
                                             F.lit(0))).alias("occurrences"))
        for _, tok in specials])
    docs = (tables.web_docs(spark, root).where(content.isNotNull())
            .select(*DOC_KEYS, F.filter(counts, lambda s: s["occurrences"] > 0).alias("hits"))
            .where(F.size("hits") > 0)
            .dropDuplicates(DOC_KEYS))
    return docs.select(*DOC_KEYS, F.inline("hits"))


def dropped_character_counts(spark: SparkSession, root: str) -> DataFrame:
    """Characters the pretrained tokenizer drops, with occurrences and documents.

    ``translate`` deletes every character of the (bounded) alphabet and all
    white space in one hash lookup per character, so only the rare dropped
    characters leave the text scan and reach the shuffle.
    """
    vocab = tables.tok_vocab(spark, root)
    n_vocab = vocab.count()
    if n_vocab > 2_000_000:
        raise ValueError(f"vocabulary of {n_vocab} entries is too large to inline")
    alphabet = [r.token for r in vocab.where(~F.col("is_special") & (F.length("token") == 1))
                .select("token").collect()]
    specials = special_pattern([s for _, s in special_spellings(spark, root)])
    content = F.col("content")
    plain = F.regexp_replace(content, specials, " ") if specials else content
    leftover = F.translate(plain, "".join(sorted(set(alphabet))) + WHITE_SPACE_CHARS, "")
    docs = (tables.web_docs(spark, root).where(content.isNotNull())
            .select(*DOC_KEYS, characters(leftover).alias("chars"))
            .where(F.size("chars") > 0)
            .dropDuplicates(DOC_KEYS))
    per_doc = (docs.select(*DOC_KEYS, F.explode("chars").alias("ch"))
               .groupBy(*DOC_KEYS, "ch").agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("ch").agg(F.sum("n").cast("long").alias("occurrences"),
                                     F.count(F.lit(1)).alias("documents"))


def first_difference(left: Column, right: Column) -> Column:
    """1-based index of the first code point where two texts differ; null if equal."""
    pairs = F.arrays_zip(characters(left).alias("a"), characters(right).alias("b"))
    marks = F.transform(pairs, lambda p, i: F.when(~p["a"].eqNullSafe(p["b"]), i + 1))
    # Most texts are equal, which needs no look at their characters.
    return F.when(left == right, F.lit(None)).otherwise(F.array_min(marks))


def tokenizer_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each document encoded by the pretrained tokenizer and decoded back.

    Encoding drops white space and characters without a token, so the
    decoded text is compared with the source minus its white space.
    source_chars, white_space, dropped_chars and decoded_chars are code
    point counts; ``accounted`` says the first equals the sum of the other
    three, and first_difference is the 1-based position in the source
    without white space where the decoded text first differs (null when
    they are equal). Every step is narrow; only the per-document result
    rows are de-duplicated by the copy key.
    """
    tok = pretrained_tokenizer(spark, root)
    docs = tables.web_docs(spark, root).where(F.col("content").isNotNull())
    encoded = docs.select(*DOC_KEYS, "doc_id", "content",
                          tok.encode_counting_drops("content").alias("_enc"))
    stripped = F.regexp_replace("content", f"[{WHITE_SPACE_CLASS}]+", "")
    decoded = encoded.select(*DOC_KEYS, "doc_id", "content",
                             F.col("_enc.n_dropped").alias("dropped_chars"),
                             tok.decode(F.col("_enc.input_ids")).alias("_decoded"))
    out = decoded.select(
        *DOC_KEYS, "doc_id",
        code_points("content").alias("source_chars"),
        (code_points("content") - code_points(stripped)).alias("white_space"),
        "dropped_chars",
        code_points("_decoded").alias("decoded_chars"),
        first_difference(stripped, F.col("_decoded")).alias("first_difference"))
    accounted = (F.col("source_chars") == F.col("white_space") + F.col("dropped_chars")
                 + F.col("decoded_chars"))
    return out.withColumn("accounted", accounted).dropDuplicates(DOC_KEYS)
