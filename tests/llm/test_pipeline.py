"""The corpus pipeline on a small made-up corpus."""

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    def text(seed, size=60):
        return " ".join(f"w{chr(97 + (seed * k * k + k) % 26)}{(seed + k) % 50}" for k in range(size))

    item = " ".join(f"question{k}" for k in range(30))
    near = text(5, 200)
    rows = [(i, text(i), "en", f"s{i % 3}", 1) for i in range(100, 160)] + [
        (1, "123 !!", "en", "s0", 1), (2, None, None, None, None), (3, text(3), "en", "s1", 1),
        (4, text(3), "en", "s1", 1), (5, near, "en", "s1", 1), (6, near + " end", "en", "s1", 1),
        (7, f"some start {item} some end", "en", "s2", 1)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r.doc_id for r in docs.collect()}
    assert left == {*range(100, 160), 4, 5}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= left
