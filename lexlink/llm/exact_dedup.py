"""Exact duplicates: frequent texts leave map-side, the rest meet in a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlink.llm.columns import stored

# A text that fills more than this share of all rows, or about this many rows, counts as frequent.
SUPPORT = 0.001
SUPPORT_ROWS = 1_000_000
LEAST_SUPPORT = 0.0001  # the smallest share that Spark's sketch takes


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per row of ``docs``.

    Texts are equal if identical; of equal texts the row with the largest id
    stays. Spark's frequent-item sketch (Misra-Gries counters) names every
    digest above ``support`` of the rows, at most ``1 / support`` of them.
    These are counted exactly and their winners are broadcast, so the rows of a
    huge group are settled where they are read. The other digests are grouped
    by an ordinary shuffle.

    A null text counts as empty. Rows without an id are never dropped, and
    rows that repeat the winning id all stay. Other columns are ignored.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"),
                              F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256")),
                  "digests")
    support = max(LEAST_SUPPORT, min(support, SUPPORT_ROWS / max(1, rows.count())))
    winner = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    frequent = (rows.stat.freqItems(["text_sha256"], support)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    winners = (rows.join(F.broadcast(frequent), "text_sha256")
               .groupBy("text_sha256").agg(*winner).where("group_size > 1"))
    split = rows.join(F.broadcast(winners), "text_sha256", "left")
    rest = split.where("group_size is null").select("doc_id", "text_sha256")
    settled = split.where("group_size is not null").unionByName(
        rest.join(rest.groupBy("text_sha256").agg(*winner), "text_sha256"))
    return settled.select("doc_id", "keep_id", "group_size",
                          F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
                          "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; columns are unchanged."""
    # By id and text, because another text may have the same id.
    dropped = (exact_duplicates(docs, id_col, text_col).where("not kept")
               .select("doc_id", "text_sha256").distinct())
    return (docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"),
                        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))
            .join(dropped, ["doc_id", "text_sha256"], "left_anti").select("doc.*"))
