"""Integer statistics of a small set of counts (the counts of a top-N cut)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output order of the statistics rows.
STAT_NAMES = ("Mean", "Sum", "Min", "Max", "Var")


def integer_statistics(counts: DataFrame, group: list[str] | None = None,
                       cnt: str = "cnt") -> DataFrame:
    """``*group, stat, value`` with Mean, Sum, Min, Max and Var in exact integers.

    For n counts: Mean = Sum div n and Var = sum((c - Mean)^2) div n, taken
    around the truncated Mean. Squares are summed as DECIMAL(38, 0), so counts
    above 2^31 do not overflow; a Var beyond 64 bits raises instead of wrapping. An empty input gives no rows. Intended for
    bounded sets such as the rows of a top-N cut: one window per group.
    """
    group = group or []
    part = ", ".join(f"`{g}`" for g in group)
    over = f"over (partition by {part})" if group else "over ()"
    with_mean = (counts.select(*group, F.col(cnt).cast("bigint").alias("_c"))
                 .withColumn("_mean", F.expr(f"sum(_c) {over} div count(_c) {over}")))
    dev = (F.col("_c") - F.col("_mean")).cast("decimal(38,0)")
    agg = with_mean.groupBy(*group).agg(
        F.first("_mean").alias("Mean"),
        F.sum("_c").alias("Sum"),
        F.min("_c").alias("Min"),
        F.max("_c").alias("Max"),
        F.sum(dev * dev).alias("_sq"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0).withColumn("Var", F.expr("cast(_sq div _n as bigint)"))
    pairs = ", ".join(f"'{s}', `{s}`" for s in STAT_NAMES)
    return agg.select(*group, F.expr(f"stack({len(STAT_NAMES)}, {pairs}) as (stat, value)"))


def stat_order(col: str = "stat") -> F.Column:
    """Sort key putting statistics rows in the order Mean, Sum, Min, Max, Var."""
    return F.array_position(F.array(*(F.lit(s) for s in STAT_NAMES)), F.col(col))
