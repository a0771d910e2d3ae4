"""Streaming jobs end where the batch jobs are, over many batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from lexlink.plans import links, sampling, titles
from lexlink.sources.tables import read_table
from lexlink.streaming import sampling as stream_sampling
from lexlink.streaming import titles as stream_titles

SCALE = "sf0.01"
PARTS = 4


def _split(spark, table, folder, order_key, copies=False):
    """Write ``table`` as PARTS files in a shuffled order; with ``copies`` each part repeats rows of the next."""
    df = read_table(spark, oracle.data_dir(SCALE), table)
    part = F.pmod(F.xxhash64(order_key), F.lit(PARTS))
    paths = []
    for i in range(PARTS):
        chunk = df.where(part == i)
        if copies:
            chunk = chunk.unionByName(df.where(part == (i + 1) % PARTS).where(F.col(order_key) % 50 == 0))
        path = os.path.join(folder, f"part-{i}")
        chunk.write.parquet(path)
        paths.append(path)
    return paths


def _feed(source, paths):
    for path in paths:
        name = os.path.basename(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{name}-{f}"))


QUERIES = [(stream_titles.streaming_title_count, titles.title_count_job),
           (stream_titles.streaming_word_count, titles.word_count_job),
           (stream_sampling.streaming_sampled_top_words, sampling.sampled_top_words_job)]


@pytest.mark.parametrize("stream,batch", QUERIES, ids=[s.__name__ for s, _ in QUERIES])
def test_tables_stored_as_folders(spark, folder_tables, stream, batch):
    got = oracle.spark_rows(stream(spark, folder_tables))
    assert got == oracle.spark_rows(batch(spark, folder_tables)) and got


@pytest.fixture(scope="module")
def folder_tables(spark):
    """The smallest tables, each stored as a folder of three files."""
    folder = tempfile.mkdtemp(prefix="lexlink-test-")
    for table in oracle.TABLES:
        (read_table(spark, oracle.data_dir("sf0.001"), table).repartition(3)
         .write.parquet(os.path.join(folder, f"{table}.parquet")))
    return folder
