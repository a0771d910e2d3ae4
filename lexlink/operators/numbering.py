"""Consecutive row numbers over a total order, computed without a global window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned and sorted on the order, each
partition counts its rows, and every row adds the counts of the partitions
before it. The partition assignment is pinned with a reliable checkpoint, so a
recomputed task after a lost executor yields the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlink.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[str | Column], name: str = "position",
                start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ``order``; ties get distinct numbers."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    columns = df.columns
    tagged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so the offsets table is bounded by ``parts``.
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(*columns, (F.col("_offset") + local + F.lit(start)).alias(name)))


def key_stats(df: DataFrame, key: str) -> tuple[int, int, int]:
    """``(min, max, count)`` of an integer key in one aggregate; ``(0, -1, 0)`` when empty."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not row["n"]:
        return 0, -1, 0
    return int(row["lo"]), int(row["hi"]), int(row["n"])
