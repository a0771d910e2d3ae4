"""Jobs that answer sample requests (``sample_requests``) over the title corpus.

Each distinct user (trimmed, lower-cased key) gets 10,000 repeatable draws of
title lines; their words are split at digits and punctuation, trimmed,
lower-cased and filtered by the stop list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators import sampling as S
from lexlink.operators import text
from lexlink.plans import duck
from lexlink.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    lines = read_table(spark, tables_dir, "title_lines").select("line_no", "text")
    users = S.sample_users(read_table(spark, tables_dir, "sample_requests"))
    return lines, users


def seeded_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_key, draw, position, line_no``: the 10,000 draws of every user."""
    lines, users = _inputs(spark, tables_dir)
    return S.draws_with_lines(users, lines)


SEEDED_DRAWS_SQL = f"WITH {duck.SAMPLE_CTE} SELECT user_key, draw, position, line_no FROM drawn"


def sampled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_key, line_no, text, weight``: every drawn line with its number of draws."""
    lines, users = _inputs(spark, tables_dir)
    return S.sample_lines(S.draws_with_lines(users, lines), lines)


SAMPLED_LINES_SQL = f"WITH {duck.SAMPLE_CTE} SELECT user_key, line_no, text, weight FROM sampled"


def sampled_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_key, word, cnt``: weighted word counts of each user's sample."""
    lines, users = _inputs(spark, tables_dir)
    sampled = S.sample_lines(S.draws_with_lines(users, lines), lines)
    return S.sampled_word_count(sampled, read_table(spark, tables_dir, "stop_words"))


SAMPLED_WORD_COUNT_SQL = f"WITH {duck.SAMPLE_CTE} SELECT user_key, word, cnt FROM sample_counts"


def sampled_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_key, position, word, cnt``: each user's 20 most frequent sampled words."""
    return S.sampled_top_words(sampled_word_count(spark, tables_dir))


SAMPLED_TOP_WORDS_SQL = f"WITH {duck.SAMPLE_CTE} SELECT user_key, position, word, cnt FROM sample_top"


def run_sampled_top_words_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write each user's words, one per line in position order, in one folder per user."""
    top = sampled_top_words_job(spark, tables_dir)
    (top.orderBy("user_key", "position").select("user_key", F.col("word").alias("value"))
     .write.partitionBy("user_key").text(out_dir))


def sampled_vs_full_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_key, sample_words, overlap``: how many sample top words are corpus top words."""
    lines, users = _inputs(spark, tables_dir)
    stops = read_table(spark, tables_dir, "stop_words")
    corpus = (text.sample_words(lines, stops).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
              .orderBy(F.desc("cnt"), F.asc("word")).limit(S.TOP_WORDS).select(F.col("word").alias("_top")))
    sampled = S.sample_lines(S.draws_with_lines(users, lines), lines)
    tops = S.sampled_top_words(S.sampled_word_count(sampled, stops))
    # The corpus list has at most 20 rows.
    marked = tops.join(F.broadcast(corpus), tops["word"] == corpus["_top"], "left")
    per_user = marked.groupBy("user_key").agg(F.count(F.lit(1)).cast("int").alias("sample_words"),
                                              F.count("_top").cast("int").alias("overlap"))
    return (users.join(per_user, "user_key", "left")
            .select("user_key", F.coalesce("sample_words", F.lit(0)).alias("sample_words"),
                    F.coalesce("overlap", F.lit(0)).alias("overlap")))


SAMPLED_VS_FULL_TOP_WORDS_SQL = (
    f"WITH {duck.SAMPLE_CTE}, corpus_words AS (SELECT word FROM (SELECT {duck.normalize('piece')} AS word FROM "
    f"(SELECT unnest(regexp_extract_all(text, {duck.ALPHA_TOKEN_RE})) AS piece FROM title_lines)) "
    "WHERE length(word) > 0 AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)), "
    "corpus_top AS (SELECT word FROM corpus_words GROUP BY word ORDER BY count(*) DESC, word ASC LIMIT 20) "
    "SELECT u.user_key, count(t.word)::INT AS sample_words, count(c.word)::INT AS overlap FROM users u "
    "LEFT JOIN sample_top t USING (user_key) LEFT JOIN corpus_top c ON c.word = t.word GROUP BY u.user_key")


