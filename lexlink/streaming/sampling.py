"""Answering sample requests as they arrive.

Users are de-duplicated by a streaming ``dropDuplicates`` on the normalised
key, so each user is answered once, also across restarts. The line positions
of the corpus are numbered once, before the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexlink.operators import sampling as S
from lexlink.sources.tables import read_table
from lexlink.streaming.changelog import ChangedRows, start_updates, state_paths
from lexlink.streaming.runner import await_all, new_state_dir
from lexlink.streaming.sources import stream_table

ANSWER_SCHEMA = "user_key string, position int, word string, cnt bigint"


def _answers(state_dir: str) -> ChangedRows:
    return ChangedRows(state_paths(state_dir, "sample_answers")[1], ANSWER_SCHEMA, ["user_key", "position"])


def start_sampled_top_words(requests: DataFrame, lines: DataFrame, stop_words: DataFrame, state_dir: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Answer each new user of ``requests`` (a stream) with their 20 most frequent sampled words."""
    lines = lines.select("line_no", "text")
    positions = S.line_positions(lines)
    population = positions.count()
    users = (requests.select(S.normalize_user_key(F.col("user_key")).alias("user_key"))
             .where(F.col("user_key").isNotNull()).dropDuplicates(["user_key"]))
    answers = _answers(state_dir)

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Each use of the batch would otherwise run the stateful de-duplication again.
        batch = batch.persist()
        drawn = S.locate_draws(S.seeded_draws(batch, population), positions)
        sampled = S.sample_lines(drawn, lines)
        answers.append(S.sampled_top_words(S.sampled_word_count(sampled, stop_words)), batch_id)
        batch.unpersist()

    return start_updates(users, [answers], state_paths(state_dir, "sample_answers")[0], trigger, answer)


def sampled_top_words_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _answers(state_dir).current(spark)


def streaming_sampled_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    state_dir = new_state_dir(spark, "sampled_top_words")
    query = start_sampled_top_words(stream_table(spark, tables_dir, "sample_requests"),
                                    read_table(spark, tables_dir, "title_lines"),
                                    read_table(spark, tables_dir, "stop_words"), state_dir)
    await_all([query])
    return sampled_top_words_table(spark, state_dir)
