"""Streaming word counts of title lines.

The running counts live in the state store of a streaming aggregation; each
micro-batch writes the words whose counts changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexlink.operators import text
from lexlink.sources.tables import read_table
from lexlink.streaming.changelog import ChangedRows, start_updates, state_paths
from lexlink.streaming.runner import await_all, new_state_dir
from lexlink.streaming.sources import stream_table

COUNT_SCHEMA = "word string, cnt bigint"


def _counts(state_dir: str, name: str) -> ChangedRows:
    return ChangedRows(state_paths(state_dir, name)[1], COUNT_SCHEMA, ["word"])


def _start_counts(counts: DataFrame, state_dir: str, name: str, trigger: dict | None) -> StreamingQuery:
    return start_updates(counts, [_counts(state_dir, name)], state_paths(state_dir, name)[0], trigger)


def start_title_count(lines: DataFrame, stop_words: DataFrame, state_dir: str,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep ``word, cnt`` of title words current while ``lines`` (a stream) arrives."""
    return [_start_counts(text.title_count(lines, stop_words), state_dir, "title_count", trigger)]


def title_count_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _counts(state_dir, "title_count").current(spark)


def start_word_count(lines: DataFrame, state_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep ``word, cnt`` of raw whitespace tokens current while ``lines`` (a stream) arrives."""
    return [_start_counts(text.word_count(lines), state_dir, "word_count", trigger)]


def word_count_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _counts(state_dir, "word_count").current(spark)


def streaming_title_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``title_lines`` through the title count and return the final table."""
    state_dir = new_state_dir(spark, "title_count")
    lines = stream_table(spark, tables_dir, "title_lines").select("text")
    await_all(start_title_count(lines, read_table(spark, tables_dir, "stop_words"), state_dir))
    return title_count_table(spark, state_dir)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``title_lines`` through the raw token count and return the final table."""
    state_dir = new_state_dir(spark, "word_count")
    await_all(start_word_count(stream_table(spark, tables_dir, "title_lines").select("text"), state_dir))
    return word_count_table(spark, state_dir)
