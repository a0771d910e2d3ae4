"""Wrong input raises, round limits raise, and no group is cut short or left in one task."""

import os

import pytest
from pyspark.sql import functions as F

from lexlink.operators import graph, sketches
from lexlink.operators.stats import integer_statistics
from lexlink.plans import links, titles


def test_variance_of_many_counts_is_truncated(spark):
    # The squares add up to one less than the number of counts, which must not round up to 1.
    counts = spark.range(4_000_000).select(F.when(F.col("id") == 0, 0).otherwise(1).alias("cnt"))
    got = {r.stat: r.value for r in integer_statistics(counts).collect()}
    assert (got["Mean"], got["Sum"], got["Var"]) == (0, 3_999_999, 0)


def test_graph_jobs_converge_or_raise(spark):
    edges = spark.range(20).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(21).select(F.col("id").alias("page_id"))
    with pytest.raises(RuntimeError, match="converged"):
        graph.pagerank(nodes, edges, max_rounds=1)
    with pytest.raises(RuntimeError, match="converged"):
        graph.connected_components(nodes, edges, max_rounds=1)
    assert {r.component for r in graph.connected_components(nodes, edges).collect()} == {0}


def test_splitting_a_hub_does_not_change_its_scores(spark):
    star = [(0, i) for i in range(1, 40)] + [(i, 0) for i in range(1, 40, 2)] + [(3, 4), (3, 4)]
    edges = spark.createDataFrame(star, "src bigint, dst bigint")
    nodes = spark.range(40).select(F.col("id").alias("page_id"))
    whole = {r.page_id: r.score for r in graph.pagerank(nodes, edges, tolerance=1e-3).collect()}
    split = {r.page_id: r.score for r in graph.pagerank(nodes, edges, tolerance=1e-3, links_per_split=5).collect()}
    assert split == pytest.approx(whole) and sum(whole.values()) == pytest.approx(1)


def test_frequent_values_of_one_bucket_are_all_reported(spark):
    rows = spark.range(900_000).select((F.col("id") % 900).alias("word"))
    got = sketches.heavy_hitters(rows, "word", buckets=1).collect()
    assert sorted(r.word for r in got) == list(range(900))
    assert all(abs(r.est - 1000) <= 100 for r in got)
