"""Reading files, order over sparse keys, and results that must not depend on settings."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from textloom.operators.ordering import prefix_sum, quantile_bucket
from textloom.plans import corpus_stats, token_store
from textloom.sources import datasets, tables
from textloom.streaming.encode_stream import read_table_stream


def test_line_numbers_restart_in_every_file(spark, tmp_path):
    texts = {"a.txt": ["one", "", "three"], "b.txt": ["x", "y"],
             "long.txt": [f"line {i}" for i in range(1, 4001)]}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        read = datasets.read_text_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {}
    for row in sorted(read, key=lambda r: r.line_no):
        found.setdefault(row.file.rsplit("/", 1)[1], []).append((row.line_no, row.text))
    assert found == {name: list(enumerate(lines, 1)) for name, lines in texts.items()}


def test_only_the_requested_shard_files_are_read(spark, tmp_path):
    for shard in (0, 3, 7):
        source = spark.createDataFrame([(f"text {shard} {i}",) for i in range(3)], "content string")
        pq.write_table(source.toArrow(), tmp_path / datasets.shard_file_name(shard))
    rows = datasets.read_shards(spark, str(tmp_path), [7, 5, 0], source.schema)
    assert {f.rsplit("/", 1)[1] for f in rows.inputFiles()} == {"part-00000.parquet",
                                                                "part-00007.parquet"}
    assert [(r.shard, r.row_in_shard) for r in rows.orderBy("order", "row_in_shard").collect()
            ] == [(7, 0), (7, 1), (7, 2), (0, 0), (0, 1), (0, 2)]


def test_sparse_keys_share_buckets(spark):
    rows = spark.range(2000).select((F.col("id") * 5_000_000 + 17).alias("key"),
                                    (F.col("id") % 7).alias("size"))
    bucket = quantile_bucket(rows, "key", rows=500)
    assert rows.select(bucket).distinct().count() <= 5
    got = [r.start_offset for r in prefix_sum(rows, "size", ["key"], [bucket]).orderBy("key").collect()]
    assert got == [sum(i % 7 for i in range(n)) for n in range(2000)]


def test_a_key_far_from_the_rest_leaves_buckets_even(spark):
    rows = spark.range(200_000).union(spark.sql("SELECT 1000000000000L"))
    sizes = [r["count"] for r in rows.groupBy(quantile_bucket(rows, "id", rows=5_000)).count().collect()]
    assert len(sizes) > 30 and max(sizes) <= 2 * sum(sizes) / len(sizes)
    got = prefix_sum(rows.selectExpr("id", "1 AS n"), "n", ["id"], [quantile_bucket(rows, "id", 5_000)])
    assert got.where("start_offset <> least(id, 200000)").count() == 0


def test_crawl_days_do_not_depend_on_the_session(spark, sf0001):
    expected = corpus_stats.tokens_per_crawl_day(spark, sf0001).orderBy("day").collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        again = corpus_stats.tokens_per_crawl_day(spark, sf0001).orderBy("day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == expected


def test_stored_token_files_are_in_stream_order(spark, sf0001, tmp_path):
    docs = tables.web_docs(spark, sf0001)
    docs = docs.withColumn("shard", (F.col("row_in_shard") % 3).cast("int"))
    store = token_store.TokenStreamStore(
        spark, str(tmp_path / "store"), token_store.pretrained_tokenizer(spark, sf0001))
    store.run(docs.repartition(6))
    files = list((tmp_path / "store").glob("tokens/shard=*/*.parquet"))
    assert len({f.parent for f in files}) == 3
    positions = []
    for file in files:
        places = pq.ParquetFile(file).read(["global_pos"])["global_pos"].to_pylist()
        assert places == sorted(places)
        positions += places
    assert sorted(positions) == list(range(len(positions)))


def test_a_table_in_part_files_is_read_as_a_stream(spark, sf0001, tmp_path):
    tables.read_table(spark, sf0001, "reviews").repartition(3).write.parquet(
        f"{tmp_path}/reviews.parquet")
    query = (read_table_stream(spark, str(tmp_path), "reviews").writeStream.format("memory")
             .queryName("part_files").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("part_files").count() == tables.read_table(spark, sf0001, "reviews").count()
