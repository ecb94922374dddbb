"""Readers of named datasets, numbered shard files and plain-text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.text import is_blank
from textloom.operators.ordering import fill_forward, prefix_sum


def read_dataset(spark: SparkSession, root: str, name: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """All splits of a dataset as one table whose first column is ``split``.

    A dataset stored with ``split=<name>`` folders exposes ``split`` as a
    partition column (so a filter on it prunes folders); unsplit data gets
    ``split = 'train'``. One schema, declared or inferred once, covers all
    files.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        path = f"{root.rstrip('/')}/{name}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if "split" not in df.columns:
        df = df.withColumn("split", F.lit("train"))
    return df.select("split", *[c for c in df.columns if c != "split"])


def file_system(spark: SparkSession, path: str):
    """The file system that Spark reads a path from, and the path in it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = file_system(spark, path)
    return files.exists(place)


def delete_path(spark: SparkSession, path: str) -> None:
    """Deletes a file or folder that the caller made."""
    files, place = file_system(spark, path)
    files.delete(place, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = file_system(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def shard_file_name(shard: int) -> str:
    """File name of a numbered corpus shard: five digits with leading zeros."""
    return f"part-{int(shard):05d}.parquet"


def read_shards(spark: SparkSession, folder: str, shards: Sequence[int],
                schema: T.StructType) -> DataFrame:
    """Reads only the files of the requested shards; missing shards give no rows.

    Adds ``shard`` (the file's number), ``row_in_shard`` (row position in the
    file, from Parquet row indexes) and ``order`` (position of the shard in
    the request), so (order, row_in_shard) is corpus order.
    """
    paths = {}
    for i, s in enumerate(shards):
        path = f"{folder.rstrip('/')}/{shard_file_name(s)}"
        if path_exists(spark, path):
            paths[path] = (int(s), i)
    if not paths:
        fields = [f for f in schema.fields if f.name not in ("shard", "row_in_shard")]
        empty = T.StructType(fields + [T.StructField("shard", T.IntegerType()),
                                       T.StructField("row_in_shard", T.LongType()),
                                       T.StructField("order", T.IntegerType())])
        return spark.createDataFrame([], empty)
    df = spark.read.schema(schema).parquet(*paths)
    file_of = F.col("_metadata.file_name")
    mapping = F.create_map(*[x for s, i in paths.values()
                             for x in (F.lit(shard_file_name(s)),
                                       F.struct(F.lit(s).alias("s"), F.lit(i).alias("i")))])
    where = mapping[file_of]
    out = df.select(*[c for c in df.columns if c not in ("shard", "row_in_shard")],
                    where["s"].alias("shard"),
                    F.col("_metadata.row_index").alias("row_in_shard"),
                    where["i"].alias("order"))
    return out


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Writes ``file, line_no, text`` as UTF-8 text, each line followed by one newline.

    Each file gets a folder ``file=<name>`` of its own, so names may hold any character.
    """
    (lines.repartition("file").sortWithinPartitions("file", "line_no").select("file", "text")
     .write.option("lineSep", "\n").partitionBy("file").text(folder))


def _numbered_lines(spark: SparkSession, paths: Sequence[str] | str, in_folders: bool) -> DataFrame:
    """Lines of text files with their number, and the file split each was read from.

    Lines are numbered without gathering a file in one task: each file split
    is counted, the running sum over the (few) splits of a file gives each
    split's first line number, and rows inside a split keep their read order.
    """
    reader = spark.read.option("lineSep", "\n")
    if in_folders:
        reader = reader.schema("value string, file string")
    rows = reader.text(paths if isinstance(paths, str) else list(paths))
    path = F.col("_metadata.file_path")
    lines = rows.select(F.col("value").alias("text"), (F.col("file") if in_folders else path).alias("file"),
                        F.struct(path, F.col("_metadata.file_block_start")).alias("split"),
                        F.monotonically_increasing_id().alias("read_order"), F.lit(1).alias("one"))
    numbered = prefix_sum(lines, "one", ["split", "read_order"], [F.col("split")], "before",
                          groups=["file"])
    return numbered.withColumn("line_no", F.col("before") + 1).drop("before", "one")


def read_text_files(spark: SparkSession, paths: Sequence[str] | str,
                    in_folders: bool = False) -> DataFrame:
    """Plain-text files as one row per line: file, line_no (from 1), text.

    Only a newline ends a line; a carriage return stays in it. ``file`` is the path, or
    with ``in_folders`` the name given by a folder ``file=<name>``.
    """
    return _numbered_lines(spark, paths, in_folders).select("file", "line_no", "text")


def read_text_documents(spark: SparkSession, paths: Sequence[str] | str,
                        in_folders: bool = False) -> DataFrame:
    """The non-blank lines of text files with the document each belongs to.

    A document is a run of lines without a blank one (empty or only Unicode white space)
    and is known by its file and first_line. Its lines stay rows, so a document may be
    longer than a file split, or than a task can hold. Columns: file, first_line, line_no,
    text; ``in_folders`` as in :func:`read_text_files`.
    """
    lines = _numbered_lines(spark, paths, in_folders)
    after_blank = F.when(is_blank("text"), F.col("line_no") + 1)
    placed = fill_forward(lines, after_blank, ["split", "read_order"], [F.col("split")],
                          "first_line", groups=["file"])
    return placed.where(~is_blank("text")).select(
        "file", F.coalesce("first_line", F.lit(1)).cast("long").alias("first_line"), "line_no", "text")
