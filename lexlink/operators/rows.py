"""Small helpers for one-row summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_single_rows(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Merge one-row aggregates with disjoint integer columns into one row.

    Each frame is turned into ``(name, value)`` pairs, the pairs are unioned and
    folded back into columns, so no cross join is needed.
    """
    pairs = [f.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("k"), F.col(c).cast("bigint").alias("v")) for c in f.columns))).alias("kv"))
        .select("kv.k", "kv.v") for f in frames]
    stacked = reduce(DataFrame.unionByName, pairs)
    return stacked.groupBy().agg(*(F.max(F.when(F.col("k") == c, F.col("v"))).alias(c) for c in columns))
