"""Steps shared by the operators: stored tables and functions over Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from textloom.functions.tokenizer import ship_package
from textloom.session import checkpoint_dir
from textloom.sources.datasets import delete_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under ``spark.checkpoint.dir`` and reads it back.

    Later steps then start from files that outlive a lost executor instead of
    repeating the work behind ``df``. Every call takes a new folder.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables that :func:`stored` returned, once nothing reads them again."""
    for table in tables:
        delete_path(table.sparkSession, table.stored_path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]],
                                                  Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``function`` over the Arrow batches of each partition, with the library at hand."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
