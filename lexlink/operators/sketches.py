"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Each estimate is one aggregate over fixed-size sketches merged across tasks,
so nothing proportional to the number of distinct values is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch (HyperLogLog++ with 2^16 registers).
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the registers of a stored distinct-count sketch; its relative standard error is 0.8%.
STORED_SKETCH_LG = 14
DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row: ``out`` DOUBLE, the estimated number of distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(F.col(col), rsd=DISTINCT_RSD).cast("double").alias(out))


def approx_quantiles(df: DataFrame, col: str, quantiles=DEFAULT_QUANTILES,
                     out: str = "cnt") -> DataFrame:
    """``q, out``: one value of ``col`` per quantile, within 1/10,000 of n in rank."""
    qs = [float(q) for q in quantiles]
    est = df.agg(F.percentile_approx(F.col(col), F.array(*(F.lit(q) for q in qs)),
                                     QUANTILE_ACCURACY).alias("_v"))
    return (est.where(F.col("_v").isNotNull())
            .select(F.explode(F.arrays_zip(F.array(*(F.lit(q) for q in qs)).alias("q"),
                                           F.col("_v").alias("v"))).alias("z"))
            .select(F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("bigint").alias(out)))


def heavy_hitters(df: DataFrame, col: str, report_share: float = 0.001, drop_share: float = 0.0005,
                  buckets: int = 64, tracked: int = 65_536, out: str = "est") -> DataFrame:
    """Values of ``col`` holding at least ``report_share`` of all rows, with their estimated counts.

    One pass over ``df``: values are hashed into ``buckets`` groups and each
    group keeps a frequent-items sketch of at most ``tracked`` counters per task,
    merged by parallel tasks. An estimate is off by a few ``tracked``-ths of its
    group's rows. Values estimated at the midpoint of the two shares or more
    are reported, so none under ``drop_share`` is. Each group passes on as many
    values as can reach the midpoint at all, so none is lost to a full group.
    """
    cut = (report_share + drop_share) / 2.0
    most = int(1.0 / cut) + 1
    bucket = F.pmod(F.hash(F.col(col)), F.lit(int(buckets)))
    per_group = (df.where(F.col(col).isNotNull())
                 .groupBy(bucket.alias("_b"))
                 .agg(F.expr(f"approx_top_k(`{col}`, {most}, {int(max(tracked, most))})").alias("_top"),
                      F.count(F.lit(1)).alias("_rows")))
    # One row per bucket, so the window over all of them is small.
    return (per_group.withColumn("_total", F.sum("_rows").over(Window.partitionBy()))
            .select(F.explode("_top").alias("_item"), "_total")
            .where(F.col("_item.count") >= F.col("_total") * F.lit(cut))
            .select(F.col("_item.item").alias(col), F.col("_item.count").cast("double").alias(out)))


def daily_distinct(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``day, key, sketch``: what is needed to estimate the distinct ``value`` of a key over any range of days.

    A sketch is a few bytes for few values and at most some kilobytes.
    """
    return rows.groupBy("day", key).agg(F.hll_sketch_agg(value, STORED_SKETCH_LG).alias("sketch"))


def distinct_over_days(sketches: DataFrame, key: str, last_day, spans: dict[str, int]) -> DataFrame:
    """The estimated number of distinct values per key in the last days up to ``last_day``.

    ``spans`` names each column and its number of days. Keys without a value in the
    longest span are left out; days before it are not read.
    """
    since = {name: F.date_sub(F.lit(last_day), days) for name, days in spans.items()}
    recent = sketches.where((F.col("day") > F.date_sub(F.lit(last_day), max(spans.values())))
                            & (F.col("day") <= F.lit(last_day)))
    merged = recent.groupBy(key).agg(*(F.hll_union_agg(F.when(F.col("day") > day, F.col("sketch"))).alias(name)
                                       for name, day in since.items()))
    return merged.select(key, *(F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("double").alias(name)
                                for name in spans))
