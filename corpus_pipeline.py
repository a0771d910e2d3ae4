"""From raw documents to training sequences, one stage after another.

``run`` applies the stages to the ``documents`` table: toxic texts go, equal
texts are kept once, of near duplicates the smallest id stays, texts that hold
benchmark passages go, and what is left is packed into training sequences. Each
stage writes its rows as Parquet below the shared checkpoint folder, and the
next one reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm import queries
from lexlink.llm.columns import stored, word_count
from lexlink.llm.decontaminate import drop_contaminated
from lexlink.llm.exact_dedup import drop_exact_duplicates
from lexlink.llm.packing import pack_sequences
from lexlink.llm.simhash import drop_near_duplicates
from lexlink.llm.toxicity import drop_toxic
from lexlink.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the model of the labelled texts judges toxic."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in training sequences, counted in words."""
    return pack_sequences(docs, word_count(F.col("text")))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("benchmark text", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences made of the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
