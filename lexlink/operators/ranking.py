"""Top-N selection and full frequency orderings.

Two tie rules exist: the top-N cut keeps the N greatest ``(cnt, key)`` pairs,
so among equal counts the *greater* key wins, and lists them ascending; the
frequency ranking orders by count descending with the *smaller* key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlink.operators.numbering import number_rows


def top_n(counts: DataFrame, key: str, n: int = 10, cnt: str = "cnt") -> DataFrame:
    """The ``n`` greatest ``(cnt, key)`` rows, ascending; ``n <= 0`` gives no rows.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task
    keeps its own best ``n`` and one task merges them.
    """
    n = max(0, int(n))
    best = counts.orderBy(F.desc(cnt), F.desc(key)).limit(n)
    return best.orderBy(cnt, key)


def top_n_per_group(counts: DataFrame, group: list[str], key: str, n: int,
                    cnt: str = "cnt") -> DataFrame:
    """The ``n`` greatest ``(cnt, key)`` rows of each group.

    The ``row_number() <= n`` filter becomes a ``WindowGroupLimit`` that already
    keeps at most ``n`` rows per group inside each task before the shuffle, so a
    huge group never reaches one task whole.
    """
    n = max(0, int(n))
    w = Window.partitionBy(*group).orderBy(F.desc(cnt), F.desc(key))
    return (counts.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def first_by_frequency_per_group(counts: DataFrame, group: list[str], key: str, n: int,
                                 cnt: str = "cnt", position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group by ``cnt`` descending, then ``key`` ascending, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(F.desc(cnt), F.asc(key))
    return (counts.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= max(0, int(n))))


def sort_by_frequency(counts: DataFrame, key: str = "word", cnt: str = "cnt") -> DataFrame:
    """Every row with ``position`` 1, 2, ... by ``cnt`` descending, then ``key`` ascending."""
    return number_rows(counts, [F.desc(cnt), F.asc(key)], "position", start=1)


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows in key order (a distributed range sort)."""
    return df.orderBy(*keys)
