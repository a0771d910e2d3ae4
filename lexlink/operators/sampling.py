"""Repeatable per-user samples of an indexed corpus.

Draw ``i`` of user ``u`` is the position ``int(sha1(u + ':' + i)[:15], 16) mod P``
among the ``P`` lines ordered by ``line_no``. Every draw is a pure function of
the key, so the sample does not depend on partitioning or on which task
computes it, and users are drawn in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlink.functions.text import normalize_word
from lexlink.operators import ranking, text
from lexlink.operators.joins import is_small
from lexlink.operators.numbering import key_stats, number_rows

DRAWS = 10_000
TOP_WORDS = 20


def normalize_user_key(col: Column) -> Column:
    """Trimmed, lower-cased user key; NULL when nothing is left."""
    key = normalize_word(col)
    return F.when(F.length(key) > 0, key)


def sample_users(requests: DataFrame, col: str = "user_key") -> DataFrame:
    """Distinct normalised users of the requests; null and blank keys are skipped."""
    return (requests.select(normalize_user_key(F.col(col)).alias("user_key"))
            .where(F.col("user_key").isNotNull()).distinct())


def seeded_draws(users: DataFrame, population: int, draws: int = DRAWS, chunk: int = 1000) -> DataFrame:
    """``user_key, draw, position``: ``draws`` hashed positions in ``[0, population)`` per user.

    Each user's draws are cut into chunks of ``chunk``; the few chunk rows are
    spread over the cluster before they expand into draws, so the hashing runs
    in parallel even when there are only a handful of users.
    """
    if population <= 0:
        raise ValueError("cannot draw from an empty corpus")
    chunks = -(-draws // chunk)
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    spread = (users.select("user_key", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_chunk"))
              .repartition(parallelism, "user_key", "_chunk"))
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(first + F.lit(chunk - 1), F.lit(draws - 1))
    seeded = spread.select("user_key", F.explode(F.sequence(first, last)).alias("draw"))
    digest = F.sha1(F.concat(F.col("user_key"), F.lit(":"), F.col("draw").cast("string")))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return seeded.select("user_key", F.col("draw").cast("int").alias("draw"),
                         F.pmod(value, F.lit(population)).alias("position"))


def line_positions(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """``line_no, position``: 0-based rank of every line by its unique ``line_no``.

    The ranks are worked out once, when this is called, however often the result is used.
    """
    return number_rows(lines.select(order), [order], "position")


def draws_with_lines(users: DataFrame, lines: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``user_key, draw, position, line_no`` for every draw of every user.

    When the line numbers are exactly 0 .. P-1 a position is its line number
    and no join is needed.
    """
    lo, hi, population = key_stats(lines, "line_no")
    drawn = seeded_draws(users, population, draws)
    if lo == 0 and hi == population - 1:
        return drawn.select("user_key", "draw", "position", F.col("position").alias("line_no"))
    return locate_draws(drawn, line_positions(lines))


def locate_draws(drawn: DataFrame, positions: DataFrame) -> DataFrame:
    """``user_key, draw, position, line_no``: the line at the position of each draw.

    Spark takes the draws for as small as the list of users they come from and
    would send all of them to every task, so both sides are shuffled.
    """
    return drawn.join(positions.hint("merge"), "position").select("user_key", "draw", "position", "line_no")


def sample_lines(drawn: DataFrame, lines: DataFrame) -> DataFrame:
    """``user_key, line_no, text, weight``: each drawn line once, weighted by its draws.

    If the draws are few, their line numbers filter the corpus where it is read,
    so only drawn lines are shuffled. The weights are never sent to every task,
    however small Spark takes them for.
    """
    if is_small(drawn):
        ids = drawn.select("line_no").distinct()
        lines = lines.join(F.broadcast(ids), "line_no", "left_semi")
    weights = drawn.groupBy("user_key", "line_no").agg(F.count(F.lit(1)).alias("weight"))
    return weights.join(lines.select("line_no", "text").hint("merge"), "line_no").select(
        "user_key", "line_no", "text", "weight")


def sampled_word_count(sampled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``user_key, word, cnt``: sample words, a line drawn k times counting k times.

    Only drawn lines are tokenised.
    """
    words = text.sample_words(sampled, stop_words, keep=["user_key", "weight"])
    return words.groupBy("user_key", "word").agg(F.sum("weight").cast("bigint").alias("cnt"))


def sampled_top_words(counts: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """``user_key, position, word, cnt``: each user's first ``n`` words by count, then word."""
    return ranking.first_by_frequency_per_group(counts, ["user_key"], "word", n).select(
        "user_key", "position", "word", "cnt")
