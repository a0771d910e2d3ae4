"""The text operators applied to a folder of tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm import (byte_pairs, decontaminate, exact_dedup, html_text, license_scan, packing, repeated_text as
                         repeated_text_removal, simhash, toxicity, url_rules, warc)
from lexlink.llm.columns import word_count
from lexlink.session import checkpoint_root
from lexlink.sources.tables import read_table

# Hosts and paths whose pages are allowed or blocked; the longest fitting rule decides.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the equal document that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of each document, and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir))
            .select("doc_id", "toxicity.severity", "toxicity.toxic"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.OrdinalModel:
    """Fit on the labelled documents; how severe a toxic one is follows from its text."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit(read_table(spark, tables_dir, "documents"), labels)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item."""
    found = decontaminate.find_benchmark_text(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                              read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", F.size("found.hit").cast("long").alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.size("found.hit") > 0).alias("contaminated"),
                        F.size("found.near").cast("long").alias("n_near_items"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier in the corpus."""
    return repeated_text_removal.remove_repeated_text(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_records(index, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each page as plain text."""
    pages = read_table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, counted in words, placed in training sequences of several lengths."""
    return packing.pack_sequences(read_table(spark, tables_dir, "documents"), word_count(F.col("text")))


def token_ids(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Size and digests of each document's byte-pair token ids, and of the text decoded from them.

    ``vocabulary`` is the path of a rank file; by default the multilingual one in ``TOKENIZER_DIR``.
    """
    ranks = byte_pairs.read_vocabulary(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (docs.select("doc_id", byte_pairs.round_trip(ranks)("text").alias("tokens")).select("doc_id", "tokens.*")
            .select("doc_id", (F.length("ids") / byte_pairs.ID.itemsize).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
