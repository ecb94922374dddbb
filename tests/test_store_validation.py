"""End-to-end checks of a stored token stream, on clean and corrupted stores."""

from pyspark.sql import functions as F

from textloom.plans import token_store

EOS = 0
DOCS = "shard int, doc_id long, row_in_shard long, start_offset long, n_tokens int, " \
       "input_ids array<int>"


def store_tables(spark, docs):
    """Source keys, docs, tokens and manifest of a store holding ``docs`` as given."""
    tokens = [(start + i, doc_id, i, t) for _, doc_id, _, start, _, ids in docs
              for i, t in enumerate(ids)]
    shards = {}
    for shard, _, _, start, n, _ in docs:
        d, t, s = shards.get(shard, (0, 0, start))
        shards[shard] = (d + 1, t + n, min(s, start))
    return (spark.createDataFrame([(d[0], d[2]) for d in docs], "shard int, row_in_shard long"),
            spark.createDataFrame(docs, DOCS),
            spark.createDataFrame(tokens, "global_pos long, doc_id long, pos int, token_id int"),
            spark.createDataFrame([(k, *v) for k, v in shards.items()],
                                  "shard int, documents long, tokens long, start_offset long"))


def clean_docs():
    # Two shards; document 3 has a single token (just EOS).
    return [(0, 1, 0, 0, 3, [5, 6, EOS]), (0, 2, 1, 3, 2, [7, EOS]),
            (1, 3, 0, 5, 1, [EOS]), (1, 4, 1, 6, 4, [8, 8, 9, EOS])]


def failures(frame):
    return {r.check: r.failures for r in frame.collect()}


def test_clean_store_passes(spark):
    got = token_store.validate_token_stream(*store_tables(spark, clean_docs()), EOS)
    rows = {r.check: (r.checked, r.failures) for r in got.collect()}
    assert rows == {"documents_stored_once": (4, 0), "offsets_contiguous": (4, 0),
                    "eos_at_document_end": (4, 0), "tokens_in_place": (10, 0),
                    "manifest_totals": (2, 0)}


def test_lost_and_changed_tokens(spark):
    source, docs, tokens, manifest = store_tables(spark, clean_docs())
    lost = tokens.where(F.col("global_pos") != 4)
    assert failures(token_store.validate_token_stream(source, docs, lost, manifest, EOS)) \
        ["tokens_in_place"] == 1
    changed = tokens.withColumn("token_id", F.when(F.col("global_pos") == 7, 99)
                                .otherwise(F.col("token_id")))
    assert failures(token_store.validate_token_stream(source, docs, changed, manifest, EOS)) \
        ["tokens_in_place"] == 1
    repeated = tokens.unionByName(tokens.where(F.col("global_pos") == 2))
    assert failures(token_store.validate_token_stream(source, docs, repeated, manifest, EOS)) \
        ["tokens_in_place"] == 1


def test_missing_eos_and_offset_gap(spark):
    docs = clean_docs()
    docs[1] = (0, 2, 1, 3, 2, [7, 4])
    got = failures(token_store.validate_token_stream(*store_tables(spark, docs), EOS))
    assert got["eos_at_document_end"] == 1 and got["offsets_contiguous"] == 0
    docs = clean_docs()
    docs[3] = (1, 4, 1, 7, 4, [8, 8, 9, EOS])
    got = failures(token_store.validate_token_stream(*store_tables(spark, docs), EOS))
    assert got["offsets_contiguous"] == 1 and got["eos_at_document_end"] == 0


def test_missing_and_repeated_documents(spark):
    source, docs, tokens, manifest = store_tables(spark, clean_docs())
    more = source.unionByName(spark.createDataFrame([(1, 9)], "shard int, row_in_shard long"))
    got = failures(token_store.validate_token_stream(more, docs, tokens, manifest, EOS))
    assert got["documents_stored_once"] == 1 and sum(got.values()) == 1
    twice = docs.unionByName(docs.where(F.col("doc_id") == 4))
    got = failures(token_store.validate_token_stream(source, twice, tokens, manifest, EOS))
    assert got["documents_stored_once"] == 1
    assert got["offsets_contiguous"] == 1
    assert got["tokens_in_place"] == 4
    assert got["manifest_totals"] == 1


def test_real_store_passes(spark, sf0001):
    got = token_store.encoded_store_validation(spark, sf0001).collect()
    assert {r.check for r in got} == {"documents_stored_once", "offsets_contiguous",
                                      "eos_at_document_end", "tokens_in_place",
                                      "manifest_totals"}
    assert all(r.failures == 0 and r.checked > 0 for r in got)


def test_whole_ranges_are_compared_by_checksum(spark):
    """A stream over several ranges of positions, one token of which is wrong."""
    ids = [[i % 7 + 1] * 999 + [EOS] for i in range(100)]
    docs = [(0, i, i, 1000 * i, 1000, x) for i, x in enumerate(ids)]
    source, docs, tokens, manifest = store_tables(spark, docs)
    moved = []
    for wrong in (-1, 70_000):
        found = tokens.withColumn("token_id", F.when(F.col("global_pos") == wrong, 99)
                                  .otherwise(F.col("token_id")))
        got = token_store.validate_token_stream(source, docs, found, manifest, EOS)
        row = got.where("check = 'tokens_in_place'").first()
        assert (row.checked, row.failures) == (100_000, int(wrong >= 0))
        moved.append("global_pos" in got._jdf.queryExecution().optimizedPlan().toString())
    assert moved == [False, True]
