"""Groups of documents with identical text, safe against very large groups.

Equal texts are combined three times: inside each task, inside each salted
digest group, and over the winners of the salts. All three group by the full
text beside its digest, so only identical texts ever meet in a group. Only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of one digest are spread.
SALTS = 256


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: which document stands for its text.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty. Of equal texts the row with the largest ``doc_id`` stays;
    rows that repeat a ``doc_id`` share its fate, and a null ``doc_id`` stays
    only where its text has no other. An empty table gives an empty result.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", text.alias("text"), F.sha2(F.encode(text, "UTF-8"), 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    # Spark sums up inside each task before it shuffles, so a text leaves a
    # task once per salt however many copies the task has read.
    salted = rows.groupBy("text_sha256", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = salted.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    # Every text of a digest was compared above. Two texts under one digest
    # would make the lookup by digest wrong, so they end the job.
    by_digest = winners.groupBy("text_sha256").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size")).select(
        "text_sha256", "keep_id",
        F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long"))
        .alias("group_size"))
    salts_of = salted.select("text_sha256", "salt").distinct()
    answers = salts_of.join(by_digest, "text_sha256")
    return (rows.select("doc_id", "text_sha256", "salt")
            .join(answers, ["text_sha256", "salt"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document for each distinct text, the one with the largest id."""
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
