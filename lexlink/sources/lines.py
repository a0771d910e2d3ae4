"""Line-oriented files: plain text in, unquoted tab-separated text out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators.numbering import number_rows
from lexlink.operators.ranking import sort_by_key


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``text``) per line of a file or folder; LF, CR and CRLF end lines."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_indexed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines numbered from 0 in file order: ``line_no BIGINT, text STRING``.

    Files are taken in path order and lines in byte order within a file. Each
    input split is numbered on its own and shifted by the number of lines in
    the splits before it, so no single task sees the whole corpus.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("text"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    return (number_rows(raw, ["_file", "_block", "_seq"], "line_no")
            .select("line_no", "text"))


def write_key_values(df: DataFrame, path: str, key: str | Column, value: str | Column,
                     order: list[str | Column] | None = None, single_file: bool = False) -> None:
    """Write unquoted ``key<TAB>value`` lines.

    With ``order`` the lines are sorted: ``single_file`` writes one ordered
    file (for small ranked results); otherwise a distributed sort writes part
    files whose name order is the line order.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    lines = df.select(F.concat_ws("\t", key_col.cast("string"), value_col.cast("string")).alias("value"),
                      *(order or []))
    _write_lines(lines, path, order, single_file)


def write_keys(df: DataFrame, path: str, key: str | Column,
               order: list[str | Column] | None = None, single_file: bool = False) -> None:
    """Write one key per line."""
    key_col = F.col(key) if isinstance(key, str) else key
    lines = df.select(key_col.cast("string").alias("value"), *(order or []))
    _write_lines(lines, path, order, single_file)


def _write_lines(lines: DataFrame, path: str, order, single_file: bool) -> None:
    if order:
        if single_file:
            lines = lines.repartition(1).sortWithinPartitions(*order)
        else:
            lines = sort_by_key(lines, *order)
    elif single_file:
        lines = lines.repartition(1)
    lines.select("value").write.text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a typed result table as Parquet to a new folder."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_side_list(spark: SparkSession, path: str, dtype: str = "string") -> DataFrame:
    """One ``value`` per line of a small side file (stop words, league ids), not trimmed.

    ``dtype`` other than ``string`` casts strictly; lines that do not cast are dropped.
    """
    values = spark.read.text(path)
    if dtype != "string":
        values = values.select(F.col("value").try_cast(dtype).alias("value")).where(F.col("value").isNotNull())
    return values
