"""Byte-pair token ids equal those of a public tokenizer library, and decode to the text."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lexlink.llm import byte_pairs, queries

SEED = random.Random(7)
# Odd texts made up for the test.
TEXTS = [None, "", " ", "\n\n  \t x", "aaaaaaa" * 41, "-" * 1000, "haha " * 30, "don't WE'LL they'd", "<|endoftext|>",
         "naïve Ünicode 東京都は日本の首都です 🙂🙂🙂   x", "a\x00b\x7f\u0085c", "१२३ 456789 ½",
         "".join(SEED.choice("abcdehilnorst") for _ in range(5000)),
         "".join(chr(SEED.randrange(32, 0x2fff)) for _ in range(3000)), "same text", "same text"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("step_rows", [byte_pairs.STEP_ROWS, 20_000])
def test_ids_equal_the_library_s_and_decode_to_the_text(spark, vocabulary, monkeypatch, step_rows):
    monkeypatch.setattr(byte_pairs, "STEP_ROWS", step_rows)  # few rows: long words take several queries
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary,
                                special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n long, text string").repartition(3)
    encode, decode = byte_pairs.encoder(vocabulary), byte_pairs.decoder(vocabulary)
    rows = docs.withColumn("ids", encode("text")).withColumn("back", decode("ids")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        if row.text is None:
            assert row.ids is None and row.back is None
        else:
            assert np.frombuffer(row.ids, byte_pairs.ID).tolist() == library.encode_ordinary(row.text), row.text[:40]
            assert bytes(row.back).decode() == row.text


def test_a_small_vocabulary_merges_lowest_ids_first(spark):
    # "bc" has a lower id than "ab", so "abc" is a + bc, and "aaa" is aa + a.
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"aa": 258}
    docs = spark.createDataFrame([("abcab",), ("aaa",), ("aabc",)], "text string")
    got = {r.text: np.frombuffer(r.ids, byte_pairs.ID).tolist()
           for r in docs.select("text", byte_pairs.encoder(ranks)("text").alias("ids")).collect()}
    assert got == {"abcab": [97, 256, 257], "aaa": [258, 97], "aabc": [258, 256]}


def test_null_and_empty_texts_of_documents_have_no_tokens(spark, scratch):
    rows = [(1, None, "x"), (2, "", "x"), (3, "one two", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.token_ids(spark, scratch).orderBy("doc_id").collect()
    assert [r.n_tokens > 0 for r in got] == [False, False, True]
    assert got[0][1:] == got[1][1:]
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.token_ids(spark, f"{scratch}/none").where(F.lit(True)).count() == 0
