"""Text files to documents and one token stream, against plain Python."""

import re

import pytest

from textloom.functions.text import BLANK_PATTERN
from textloom.functions.tokenizer import codec_for
from textloom.plans.documents import EOS_ID, pretrained_tokenizer
from textloom.plans.text_files import text_corpus_to_token_stream, text_files_to_token_stream
from textloom.sources import datasets, tables


def with_splits(spark, size, job):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        return job()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def plain_documents(files, codec):
    """file, first_line, last_line, ids of every run of non-blank lines."""
    found = []
    for file, lines in sorted(files.items()):
        run = []
        for number, line in enumerate([*lines, ""], 1):
            if not re.match(BLANK_PATTERN, line):
                run.append((number, line))
            elif run:
                ids = codec.encode("\n".join(text for _, text in run))
                found.append((file, run[0][0], run[-1][0], ids if ids[-1:] == [EOS_ID] else [*ids, EOS_ID]))
                run = []
    return found


def check(spark, result, folder, documents):
    start, rows, stream = 0, [], []
    for file, first, last, ids in documents:
        rows.append((file, first, last, start, len(ids)))
        start += len(ids)
        stream += ids
    assert sorted(tuple(r) for r in result.collect()) == rows
    stored = spark.read.parquet(f"{folder}/tokens").orderBy("global_pos").collect()
    assert [(r.global_pos, r.token_id) for r in stored] == list(enumerate(stream))


@pytest.mark.parametrize("size", ["8k", "128m"])
def test_documents_cross_file_splits(spark, sf0001, tmp_path, size):
    files = {"a": ["first\r", "\r", "two\rstill two", "", "", "☃", "x <|endoftext|>"],
             "é b%": [" ", "one"] * 3 + ["　"], "c": ["long line " * 3000] * 4 + [""] + ["z"] * 9000,
             "d": ["ends here<|endoftext|>", "☃ ", "\x1f"], "e": ["", ""]}
    lines = spark.createDataFrame([(f, n, t) for f, texts in files.items()
                                   for n, t in enumerate(texts, 1)], "file string, line_no long, text string")
    datasets.write_text_files(lines.repartition(3), f"{tmp_path}/texts")
    tok = pretrained_tokenizer(spark, sf0001)

    def job():
        read = datasets.read_text_files(spark, f"{tmp_path}/texts", in_folders=True)
        assert sorted(map(tuple, read.collect())) == sorted(map(tuple, lines.collect()))
        result = text_files_to_token_stream(spark, f"{tmp_path}/texts", tok, EOS_ID, str(tmp_path), True)
        check(spark, result, tmp_path, plain_documents(files, codec_for(tok.broadcast())))

    with_splits(spark, size, job)


def test_corpus_becomes_one_stream(spark, folder, tmp_path):
    files = {}
    for row in tables.corpus_lines(spark, folder).orderBy("file", "line_no").collect():
        files.setdefault(row.file, []).append(row.text)
    codec = codec_for(pretrained_tokenizer(spark, folder).broadcast())
    result = with_splits(spark, "8k", lambda: text_corpus_to_token_stream(spark, folder, str(tmp_path)))
    assert [r[0] for r in result.dtypes] == ["file", "first_line", "last_line", "start_offset", "n_tokens"]
    check(spark, result, tmp_path, plain_documents(files, codec))
