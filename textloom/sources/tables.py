"""Declared schemas and readers of the input tables.

Tables live as ``<root>/<name>.parquet``. Reading with a declared schema
means a changed or damaged file fails at once instead of flowing on with an
inferred type, and lets every file of a table share one schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("row_in_shard", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source_host", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("posted_at", T.TimestampType()),
])

ENCODED_SEQS_SCHEMA = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("input_ids", T.ArrayType(T.IntegerType())),
    T.StructField("written_at", T.TimestampType()),
])

TOK_VOCAB_SCHEMA = T.StructType([
    T.StructField("token_id", T.IntegerType()),
    T.StructField("token", T.StringType()),
    T.StructField("is_special", T.BooleanType()),
])

TOK_MERGES_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("lhs", T.StringType()),
    T.StructField("rhs", T.StringType()),
])

TOKEN_VECTORS_SCHEMA = T.StructType([
    T.StructField("token_id", T.IntegerType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "web_docs": WEB_DOCS_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "encoded_seqs": ENCODED_SEQS_SCHEMA,
    "tok_vocab": TOK_VOCAB_SCHEMA,
    "tok_merges": TOK_MERGES_SCHEMA,
    "token_vectors": TOKEN_VECTORS_SCHEMA,
}


#: Keys under which rows of a table are re-delivered copies. The readers of
#: the tables behind costly Python steps hash-partition by them when a scan
#: is too coarse (see :func:`spread`), which the de-duplication on the same
#: keys then reuses.
COPY_KEYS = {
    "web_docs": ["shard", "row_in_shard"],
    "reviews": ["review_id"],
    "encoded_seqs": ["seq_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df``, hash-partitioned by ``keys`` when its scan yields fewer
    partitions than the cluster has cores.

    These tables feed Python steps (encoding, inference) that cost far more
    per row than the scan. A table stored as a few large row groups scans as
    a few tasks and would leave most cores idle. A large input already scans
    as many partitions and is returned unchanged, with no shuffle of its
    text. The partition count is explicit, so adaptive execution does not
    coalesce the small input back into one task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    wanted = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(wanted, *keys)


def web_docs(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "web_docs"), COPY_KEYS["web_docs"])


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    # Reviews are short: their encoding is cheap next to the classifier's
    # iterations, which run best on few, adaptively coalesced partitions.
    return read_table(spark, root, "reviews")


def encoded_seqs(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "encoded_seqs"), COPY_KEYS["encoded_seqs"])


def tok_vocab(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tok_vocab")


def tok_merges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tok_merges")


def token_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_vectors")
