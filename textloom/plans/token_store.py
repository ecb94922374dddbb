"""The stored token stream: encode shards, number every token, resume, append.

Layout of a store folder::

    staged/shard=N/     per document: keys, ids ended by EOS, offset inside the shard
    staged_totals/      documents and tokens of every staged shard
    docs/shard=N/       per document: doc_id, row_in_shard, start_offset, n_tokens, input_ids
    tokens/shard=N/     per token: global_pos, doc_id, pos, token_id, ordered by global_pos
    quarantine/shard=N/ rows whose content is null
    manifest/           one row per committed shard: shard, documents, tokens, start_offset

A shard counts as stored only once its manifest row is written, after its
data: a job stopped at any point leaves no partial shard visible, and a
restart redoes exactly the uncommitted shards. Staging first makes the
per-shard token totals known, so every shard's global start is the running
sum over the small manifest and shards are written in parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.tokenizer import Tokenizer
from textloom.operators.encoding import eos_terminated, require_eos
from textloom.operators.ordering import key_range_bucket, prefix_sum
from textloom.plans.documents import DOC_KEYS, EOS_ID, encoded_documents, pretrained_tokenizer
from textloom.session import checkpoint_dir, job_folder
from textloom.sources import tables
from textloom.sources.datasets import delete_path, path_exists

#: Stream positions per bucket when stored offsets are summed again.
OFFSET_BUCKET_TOKENS = 1 << 24

#: Shards staged or published per Spark job, at least.
SHARDS_PER_JOB = 64
#: Jobs that a run is divided into, at most: staging reads the documents once for each.
MOST_JOBS = 8
#: Stream positions that one task sorts and writes, at most, besides its last document's.
TOKENS_PER_TASK = 1 << 21
#: Default rows per file of the offset-ordered document files.
ROWS_PER_FILE = 100_000


class JobStopped(RuntimeError):
    """Raised when a run is told to stop after a number of committed shards."""


class TokenStreamStore:
    """Resumable, appendable token stream of a corpus in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer,
                 eos_id: int | None = EOS_ID, shards_per_job: int = SHARDS_PER_JOB):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tokenizer = tokenizer
        self.eos_id = eos_id
        self.shards_per_job = shards_per_job

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _read_small(self, name: str) -> list:
        path = self._path(name)
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.parquet(path).collect()

    def manifest(self) -> dict[int, tuple[int, int, int]]:
        """Committed shards: shard -> (documents, tokens, start_offset)."""
        return {r.shard: (r.documents, r.tokens, r.start_offset)
                for r in self._read_small("manifest")}

    def staged(self) -> dict[int, tuple[int, int]]:
        return {r.shard: (r.documents, r.tokens) for r in self._read_small("staged_totals")}

    def run(self, docs: DataFrame, shards: Sequence[int] | None = None,
            stop_after: int | None = None) -> DataFrame:
        """Encodes and stores the given shards of ``docs`` (web_docs rows).

        Only the listed shards are read (default: every shard of ``docs``).
        New shards must come after every stored shard, so stored offsets
        never change. ``stop_after`` stops the run after that many newly
        committed shards, as an interruption would.
        """
        eos = require_eos(self.eos_id)
        if shards is None:
            shards = [r.shard for r in docs.select("shard").distinct().collect()]
        wanted = sorted(set(int(s) for s in shards))
        committed = self.manifest()
        pending = [s for s in wanted if s not in committed]
        if committed and pending and min(pending) < max(committed):
            raise ValueError("new shards must come after every stored shard; "
                             f"stored up to {max(committed)}, new from {min(pending)}")
        staged = self.staged()
        for group in self._groups([s for s in pending if s not in staged]):
            self._stage(docs, group, eos)
        staged = self.staged()
        start = max((st + n for _, n, st in committed.values()), default=0)
        starts = {}
        for s in pending:
            starts[s] = start
            start += staged[s][1]
        due = pending[:stop_after]
        for group in self._groups(due):
            self._publish(group, {s: starts[s] for s in group}, staged)
        if len(due) < len(pending):
            raise JobStopped(f"stopped after {len(due)} shards")
        return self.offsets()

    def _groups(self, shards: list[int]) -> list[list[int]]:
        """``shards`` in the groups that one job each handles."""
        size = max(self.shards_per_job, -(-len(shards) // MOST_JOBS))
        return [shards[i:i + size] for i in range(0, len(shards), size)]

    def _stage(self, docs: DataFrame, group: list[int], eos: int) -> None:
        keys = [*DOC_KEYS, "doc_id"]
        encoded = (docs.where(F.col("shard").isin(group))
                   .select(F.col("content").isNull().alias("missing"), *keys,
                           self.tokenizer.encode("content").alias("_ids"))
                   .select("missing", *keys, eos_terminated("_ids", eos).alias("input_ids"))
                   .dropDuplicates(["missing", *DOC_KEYS])
                   .withColumn("n_tokens", F.size("input_ids")))
        # Stored once: the quarantine and the offsets (twice) read it without encoding again.
        once = self._path(f"encoded-{uuid.uuid4().hex}")
        encoded.write.partitionBy("missing").parquet(once)
        encoded = self.spark.read.schema(encoded.schema).parquet(once)
        (encoded.where("missing").select(*keys).hint("rebalance", "shard")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("shard").parquet(self._path("quarantine")))
        rel = prefix_sum(encoded.where("NOT missing").drop("missing"), "n_tokens", DOC_KEYS,
                         [key_range_bucket("row_in_shard")], "rel_offset", groups=["shard"])
        (rel.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("shard").parquet(self._path("staged")))
        delete_path(self.spark, once)
        staged = self.spark.read.parquet(self._path("staged")).where(F.col("shard").isin(group))
        totals = {s: (s, 0, 0) for s in group}
        totals |= {r.shard: tuple(r) for r in staged.groupBy("shard").agg(
            F.count(F.lit(1)), F.sum("n_tokens")).collect()}
        (self.spark.createDataFrame(list(totals.values()), "shard int, documents long, tokens long")
         .coalesce(1).write.mode("append").parquet(self._path("staged_totals")))

    def _publish(self, group: list[int], starts: dict[int, int],
                 staged: dict[int, tuple[int, int]]) -> None:
        base = self.spark.createDataFrame(list(starts.items()), "shard int, shard_start long")
        docs = (self.spark.read.parquet(self._path("staged")).where(F.col("shard").isin(group))
                .join(F.broadcast(base), "shard")
                .withColumn("start_offset", F.col("shard_start") + F.col("rel_offset"))
                .select("shard", "doc_id", "row_in_shard", "start_offset", "n_tokens",
                        "input_ids"))
        # Writing by shard needs the shard first in the order; any other order is lost.
        (docs.sortWithinPartitions("shard", "start_offset")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("shard").parquet(self._path("docs")))
        stored = self.spark.read.parquet(self._path("docs")).where(F.col("shard").isin(group))
        # Whole documents are dealt out by position, so no single token is shuffled. Positions
        # have no gaps: equal ranges of them are equal parts, without a look at the documents.
        first, total = min(starts.values()), sum(staged[s][1] for s in group)
        cores = self.spark.sparkContext.defaultParallelism
        width = min(TOKENS_PER_TASK, total // cores + 1)
        part = key_range_bucket(F.col("start_offset") - first, width).cast("int")
        tokens = stored.repartitionById(total // width + 1, part).select(
            "shard", "doc_id", "start_offset", F.posexplode("input_ids").alias("pos", "token_id"))
        (tokens.select("shard", (F.col("start_offset") + F.col("pos")).alias("global_pos"),
                       "doc_id", F.col("pos").cast("int").alias("pos"), "token_id")
         .sortWithinPartitions("shard", "global_pos")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("shard").parquet(self._path("tokens")))
        entries = [(s, staged[s][0], staged[s][1], starts[s]) for s in group]
        (self.spark.createDataFrame(entries, "shard int, documents long, tokens long, "
                                             "start_offset long")
         .coalesce(1).write.mode("append").parquet(self._path("manifest")))

    def offsets(self) -> DataFrame:
        """Per stored document: doc_id, shard, row_in_shard, start_offset, n_tokens."""
        committed = sorted(self.manifest())
        if not committed:
            return self.spark.createDataFrame(
                [], "doc_id long, shard int, row_in_shard long, start_offset long, n_tokens int")
        docs = self.spark.read.parquet(self._path("docs"))
        return (docs.where(F.col("shard").isin(committed))
                .select("doc_id", F.col("shard").cast("int").alias("shard"), "row_in_shard",
                        "start_offset", "n_tokens"))

    def documents(self) -> DataFrame:
        """Stored documents of committed shards, with their input_ids."""
        return (self.spark.read.parquet(self._path("docs"))
                .where(F.col("shard").isin(sorted(self.manifest())))
                .withColumn("shard", F.col("shard").cast("int")))

    def manifest_table(self) -> DataFrame:
        return self.spark.read.parquet(self._path("manifest"))

    def tokens(self) -> DataFrame:
        committed = sorted(self.manifest())
        return (self.spark.read.parquet(self._path("tokens"))
                .where(F.col("shard").isin(committed)).drop("shard"))


def _store(spark: SparkSession, root: str, name: str, folder: str | None = None):
    return TokenStreamStore(spark, folder or job_folder(spark, name),
                            pretrained_tokenizer(spark, root), EOS_ID)


def shards_to_token_stream(spark: SparkSession, root: str, folder: str | None = None,
                           shards: Sequence[int] | None = None) -> DataFrame:
    """Encodes every shard into a stored token stream; returns per-document offsets.

    With the ``folder`` of an earlier call, only shards not yet stored there
    are encoded: the rest of a stopped run, or new ones. A caller that knows the
    shard numbers gives them as ``shards``, which saves a scan for them.
    """
    store = _store(spark, root, "token-stream", folder=folder)
    return store.run(tables.web_docs(spark, root), shards)


def resume_token_stream_write(spark: SparkSession, root: str) -> DataFrame:
    """Runs the stream job, stops it with half of its shards committed, restarts it,
    and returns the stored offsets (equal to one uninterrupted run).

    A single shard is stopped between its encoding and its commit.
    """
    folder = job_folder(spark, "token-stream-resume")
    docs = tables.web_docs(spark, root)
    shards = [r.shard for r in docs.select("shard").distinct().collect()]
    try:
        _store(spark, root, "", folder=folder).run(docs, shards, stop_after=len(shards) // 2)
    except JobStopped:
        pass
    return shards_to_token_stream(spark, root, folder, shards)


def append_new_shards(spark: SparkSession, root: str) -> DataFrame:
    """Stores the shards below the median shard number, then appends the rest."""
    store = _store(spark, root, "token-stream-append")
    docs = tables.web_docs(spark, root)
    numbers = sorted(r.shard for r in docs.select("shard").distinct().collect())
    median = numbers[(len(numbers) - 1) // 2] if len(numbers) % 2 else \
        (numbers[len(numbers) // 2 - 1] + numbers[len(numbers) // 2]) / 2
    first = [s for s in numbers if s < median]
    store.run(docs, first)
    return store.run(docs, [s for s in numbers if s not in first])


def validate_token_stream(source_keys: DataFrame, docs: DataFrame, tokens: DataFrame,
                          manifest: DataFrame, eos_id: int = EOS_ID) -> DataFrame:
    """Checks a stored token stream against its source; one row per check.

    ``source_keys`` holds the document keys that must be stored, ``docs``,
    ``tokens`` and ``manifest`` the store's tables. Each row gives the check,
    the rows it looked at and how many failed:

    - documents_stored_once: source documents missing, stored twice, or
      stored without a source row;
    - offsets_contiguous: documents whose start_offset differs from the sum
      of n_tokens of all documents before them in offset order;
    - eos_at_document_end: documents not ended by EOS or whose n_tokens is
      not the length of their ids;
    - tokens_in_place: stream positions not holding exactly one token row
      equal to the document's id at that position;
    - manifest_totals: shards whose manifest documents, tokens or start do
      not match the stored documents.

    Every check is an aggregation on a key spread evenly over the stream
    (document key, range of positions, shard), with map-side partial aggregation.
    """
    keyed = (source_keys.select(*DOC_KEYS, F.lit(1).alias("_src"), F.lit(0).alias("_dst"))
             .unionByName(docs.select(*DOC_KEYS, F.lit(0).alias("_src"), F.lit(1).alias("_dst"))))
    presence = (keyed.groupBy(*DOC_KEYS).agg(F.sum("_src").alias("s"), F.sum("_dst").alias("d"))
                .agg(F.lit("documents_stored_once").alias("check"),
                     F.sum("s").alias("checked"),
                     F.count_if((F.col("s") != 1) | (F.col("d") != 1)).alias("failures")))

    summed = prefix_sum(docs.select(*DOC_KEYS, "start_offset", "n_tokens"), "n_tokens",
                        ["start_offset", *DOC_KEYS],
                        [key_range_bucket("start_offset", OFFSET_BUCKET_TOKENS)], "_expected")
    contiguous = summed.agg(F.lit("offsets_contiguous").alias("check"),
                            F.count(F.lit(1)).alias("checked"),
                            F.count_if(F.col("_expected") != F.col("start_offset"))
                            .alias("failures"))

    ended = docs.agg(F.lit("eos_at_document_end").alias("check"),
                     F.count(F.lit(1)).alias("checked"),
                     F.count_if(F.coalesce(
                         (F.element_at("input_ids", -1) != F.lit(eos_id))
                         | (F.size("input_ids") != F.col("n_tokens")), F.lit(True)))
                     .alias("failures"))

    in_place = _tokens_in_place(docs, tokens)

    shard_totals = docs.groupBy("shard").agg(
        F.count(F.lit(1)).alias("_documents"), F.sum("n_tokens").cast("long").alias("_tokens"),
        F.min("start_offset").alias("_start"))
    listed = manifest.select(F.col("shard").cast("int").alias("shard"), "documents", "tokens",
                             "start_offset")
    matched = listed.join(shard_totals, "shard", "full_outer")
    same = ((F.col("documents") == F.coalesce(F.col("_documents"), F.lit(0)))
            & (F.col("tokens") == F.coalesce(F.col("_tokens"), F.lit(0)))
            & ((F.col("documents") == 0) | (F.col("start_offset") == F.col("_start"))))
    totals = matched.agg(F.lit("manifest_totals").alias("check"),
                         F.count(F.lit(1)).alias("checked"),
                         F.count_if(~F.coalesce(same, F.lit(False))).alias("failures"))

    parts = [presence, contiguous, ended, in_place, totals]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check", F.coalesce(F.col("checked"), F.lit(0)).cast("long").alias("checked"),
                      F.col("failures").cast("long").alias("failures"))


def _tokens_in_place(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """The check of every stream position.

    Ranges of positions are compared first, by a checksum of their tokens and by the number
    of distinct positions, so that no single token is shuffled. Only the positions of ranges
    that differ are then compared one by one.
    """
    fields = ["doc_id", "pos", "token_id"]
    expected = docs.select("doc_id", "start_offset",
                           F.posexplode("input_ids").alias("pos", "token_id")).select(
        (F.col("start_offset") + F.col("pos")).alias("global_pos"), *fields)

    def placed(rows: DataFrame, is_stored: int) -> DataFrame:
        return rows.select(F.col("global_pos").cast("long").alias("global_pos"),
                           F.coalesce(F.bitmap_bucket_number("global_pos"), F.lit(-1)).alias("range"),
                           *[F.col(c).cast("long").alias(c) for c in fields],
                           F.lit(1 - is_stored).alias("_e"), F.lit(is_stored).alias("_s"))

    def ranges(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("range").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.bit_xor(F.xxhash64("global_pos", *fields)).alias(f"{prefix}_sum"),
            F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("global_pos")))
            .alias(f"{prefix}_positions"))

    expected, stored = placed(expected, 0), placed(tokens, 1)
    same = ((F.col("e_sum") == F.col("s_sum")) & (F.col("e_rows") == F.col("s_rows"))
            & (F.col("e_rows") == F.col("e_positions")) & (F.col("s_rows") == F.col("s_positions")))
    checkpoint_dir(docs.sparkSession)
    compared = (ranges(expected, "e").join(ranges(stored, "s"), "range", "full_outer")
                .select("range", "e_rows", F.coalesce(same, F.lit(False)).alias("same")).checkpoint())
    counts = compared.where("same").select(F.col("e_rows").alias("checked"),
                                           F.lit(0).cast("long").alias("failures"))
    differing = compared.where("NOT same").select("range")
    if not differing.isEmpty():
        per_pos = expected.unionByName(stored).join(differing, "range", "left_semi").groupBy(
            "global_pos").agg(
            F.sum("_e").alias("e"), F.sum("_s").alias("s"),
            *[F.min(c).alias(f"lo_{c}") for c in fields],
            *[F.max(c).alias(f"hi_{c}") for c in fields])
        differs = F.lit(False)
        for c in fields:
            differs = differs | (F.col(f"lo_{c}") != F.col(f"hi_{c}"))
        counts = counts.unionByName(per_pos.agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if((F.col("e") != 1) | (F.col("s") != 1) | differs).alias("failures")))
    return counts.agg(F.lit("tokens_in_place").alias("check"), F.sum("checked").alias("checked"),
                      F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"))


def encoded_store_validation(spark: SparkSession, root: str) -> DataFrame:
    """Builds the stored token stream of web_docs and checks it end to end."""
    store = _store(spark, root, "token-stream")
    docs = tables.web_docs(spark, root)
    store.run(docs)
    source = docs.where(F.col("content").isNotNull()).select(*DOC_KEYS).dropDuplicates(DOC_KEYS)
    return validate_token_stream(source, store.documents(), store.tokens(),
                                 store.manifest_table(), EOS_ID)


def shard_token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: documents, tokens, and its start in the whole stream."""
    docs = encoded_documents(spark, root)
    per_shard = docs.groupBy("shard").agg(F.count(F.lit(1)).alias("documents"),
                                          F.sum("n_tokens").cast("long").alias("tokens"))
    # One row per shard: the running sum runs over a short table.
    return prefix_sum(per_shard, "tokens", ["shard"], [F.lit(0)], "start_offset")


def document_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Documents with ids after EOS and their stream start_offset, without a store."""
    once = f"{job_folder(spark, 'encoded')}/documents"
    encoded_documents(spark, root, ["doc_id"], with_ids=True).write.parquet(once)
    docs = spark.read.parquet(once)
    return prefix_sum(docs, "n_tokens", DOC_KEYS,
                      [F.col("shard"), key_range_bucket("row_in_shard")], "start_offset")


def write_offset_ordered_files(docs: DataFrame, folder: str,
                               rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes rows ordered by start_offset in files of at most ``rows_per_file`` rows.

    Range partitioning gives each task a contiguous offset range, rows are
    sorted inside it, and the file limit splits a range into consecutive
    files, so file order is offset order. ``docs`` is checkpointed to the
    shared folder first: the count and the range sampling then read the
    stored rows instead of encoding the corpus again each.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.checkpoint()
    n = docs.count()
    parts = max(1, -(-n // rows_per_file))
    (docs.repartitionByRange(parts, "start_offset").sortWithinPartitions("start_offset")
     .write.option("maxRecordsPerFile", rows_per_file).mode("overwrite").parquet(folder))


def write_token_files(spark: SparkSession, root: str,
                      rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Writes documents with offsets and ids as bounded, ordered files; returns them read back."""
    folder = job_folder(spark, "token-files")
    docs = document_offsets(spark, root).select("doc_id", "shard", "row_in_shard",
                                                "start_offset", "input_ids")
    write_offset_ordered_files(docs, folder, rows_per_file)
    return spark.read.parquet(folder)


#: Hash buckets of the upserted document table; a merge rewrites only the
#: buckets its new rows touch.
UPSERT_BUCKETS = 64


class EncodedDocTable:
    """A table of encoded documents, one row per doc_id, kept current by merges.

    Rows are stored in ``bucket=`` folders by a hash of doc_id. A merge takes
    the latest version per doc_id among the new rows (a partial ``max`` of the
    keys, so a document with many versions costs no skew), drops those not
    newer than the stored version, fetches and encodes the text of the rest
    only, and replaces the buckets they fall in. The result does
    not depend on the order or batching of merges.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer,
                 eos_id: int | None = EOS_ID, buckets: int = UPSERT_BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tokenizer = tokenizer
        self.eos_id = eos_id
        self.buckets = buckets
        self._version = 0

    @property
    def path(self) -> str:
        return f"{self.folder}/table"

    def _bucket(self):
        return F.pmod(F.xxhash64("doc_id"), F.lit(self.buckets)).cast("int")

    def merge(self, updates: DataFrame) -> None:
        eos = require_eos(self.eos_id)
        version = ["written_at", "shard", "row_in_shard"]
        newer = (updates.groupBy("doc_id").agg(F.max(F.struct(*version)).alias("v"))
                 .withColumn("bucket", self._bucket()))
        current = None
        if path_exists(self.spark, self.path):
            current = self.spark.read.parquet(self.path)
            stored = current.select("doc_id", F.struct(*version).alias("stored"))
            newer = (newer.join(stored, "doc_id", "left")
                     .where(F.col("stored").isNull() | (F.col("v") > F.col("stored"))))
        self._version += 1
        staging = f"{self.folder}/staging-{self._version}"
        newer.select("doc_id", "v.*", "bucket").write.mode("overwrite").parquet(f"{staging}/newer")
        newer = self.spark.read.parquet(f"{staging}/newer")
        touched = sorted(r.bucket for r in newer.select("bucket").distinct().collect())
        if not touched:
            return
        keys = ["doc_id", "shard", "row_in_shard", "written_at", "bucket"]
        encoded = (updates.join(newer, ["doc_id", *version])
                   .select(*keys, self.tokenizer.encode("content").alias("_ids"))
                   .select(*keys, eos_terminated("_ids", eos).alias("input_ids"))
                   .dropDuplicates(["doc_id"]))
        if current is not None:
            kept = (current.where(F.col("bucket").isin(touched))
                    .join(newer.select("doc_id"), "doc_id", "left_anti"))
            encoded = kept.select(*encoded.columns).unionByName(encoded)
        # Stage the new buckets first: the table cannot be read and replaced
        # by the same job.
        encoded.write.mode("overwrite").parquet(f"{staging}/rows")
        rows = self.spark.read.parquet(f"{staging}/rows")
        files = 1 + rows.count() // (ROWS_PER_FILE * len(touched))
        (rows.repartition("bucket", F.pmod(F.hash("doc_id"), F.lit(files))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(
            "doc_id", "shard", "row_in_shard", "written_at", "input_ids")


def upsert_encoded_docs(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Merges web_docs into an encoded-document table in several batches, then
    merges the first batch again; returns the table (one row per doc_id).

    The batches split the rows by a hash of their position, so versions of a
    document arrive in different batches and out of order.
    """
    table = EncodedDocTable(spark, job_folder(spark, "encoded-docs"),
                            pretrained_tokenizer(spark, root))
    docs = tables.web_docs(spark, root)
    part = F.pmod(F.xxhash64("shard", "row_in_shard"), F.lit(batches))
    for b in range(batches):
        table.merge(docs.where(part == b))
    table.merge(docs.where(part == 0))
    return table.read()
