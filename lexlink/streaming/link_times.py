"""Streaming jobs on when links and fetches happened, for feeds whose lines may be days late.

``start_dated_lines`` appends every well-formed line once and notes what counted
as late when it arrived. Hours and answered links are worked out from that table
by streams of their own, which look only at recent lines. Late ones, which such a stream
could not count any more, are added when the result is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexlink.plans import duck
from lexlink.sources.links import parse_adjacency
from lexlink.streaming.changelog import BATCH, ChangedRows, start_updates, state_paths
from lexlink.streaming.runner import await_all, new_state_dir, start_file_sink
from lexlink.streaming.sources import stream_table

# Lines up to three days late still count at once. Spark compares whole milliseconds.
LATENESS = "3 days 1 millisecond"
DATED_SCHEMA = "line_id bigint, fetched_at timestamp, src bigint, dsts array<bigint>, late_before timestamp"
HOURLY_SCHEMA = "hour timestamp, page_id bigint, cnt bigint"
ANSWER_SCHEMA = "line_id bigint, src bigint, dst bigint, answer_line_id bigint, answered_at timestamp"
SILENCE_SCHEMA = "page_id bigint, silent_since timestamp, silent boolean"

SILENCE = 7 * 24 * 3_600_000_000  # microseconds
STAMPING_GROUPS = 256
# Groups in which pages are watched. Each wakes for all of its pages at once.
WATCHED_GROUPS = 2048
A_DAY = timedelta(hours=24)


def _with_clock(link_lines: DataFrame, delay: str) -> DataFrame:
    """Each line once, with a column ``clock`` that moves the stream's time on but never makes a line late.

    Spark drops rows whose watermark column is behind the watermark. Here every line
    first comes twice, with its time and without one, and only the latter stays.
    """
    clock = F.explode(F.array("fetched_at", F.lit(None).cast("timestamp"))).alias("clock")
    return (link_lines.select("line_id", "fetched_at", "line", clock).withWatermark("clock", delay)
            .where("clock IS NULL").dropDuplicates(["line_id"]))


# --- lines with their lateness ------------------------------------------------------------

def _stamp(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    for lines in batches:
        yield lines[["line_id", "micros", "line"]].assign(late_before=state.getCurrentWatermarkMs() * 1000)


def start_dated_lines(link_lines: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each well-formed line once, with ``late_before``: older lines were late when it arrived."""
    lines = _with_clock(link_lines, LATENESS).select(
        F.pmod(F.xxhash64("line_id"), F.lit(STAMPING_GROUPS)).alias("part"), "line_id",
        F.unix_micros("fetched_at").alias("micros"), "line", "clock")
    stamped = lines.groupBy("part").applyInPandasWithState(
        _stamp, "line_id bigint, micros bigint, line string, late_before bigint", "unused int", "append",
        GroupStateTimeout.NoTimeout)
    dated = stamped.select("line_id", F.timestamp_micros("micros").alias("fetched_at"), "line",
                           F.timestamp_micros("late_before").alias("late_before"))
    good = parse_adjacency(dated).where("status = 'good'")
    checkpoint, path = state_paths(state_dir, "dated_lines")
    return start_file_sink(good.select("line_id", "fetched_at", "src", "dsts", "late_before"), path, checkpoint, trigger)


def dated_lines_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(DATED_SCHEMA).parquet(state_paths(state_dir, "dated_lines")[1])


def _stream_dated_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.readStream.schema(DATED_SCHEMA).parquet(state_paths(state_dir, "dated_lines")[1])


# --- links per hour -----------------------------------------------------------------------

def _hour() -> Column:
    return F.window("fetched_at", "1 hour")["start"]


def _too_late() -> Column:
    """Whether a line's hour had closed when the line arrived, by the rule that Spark drops rows by."""
    return F.window("fetched_at", "1 hour")["end"] <= F.col("late_before")


def _closed_hours(state_dir: str) -> ChangedRows:
    return ChangedRows(state_paths(state_dir, "hourly_links")[1], HOURLY_SCHEMA, ["hour", "page_id"])


def start_hourly_link_counts(spark: SparkSession, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the inbound links of an hour once it closes: when a line over three days younger has come.

    Reads the lines that ``start_dated_lines`` appends. The state store holds one row for
    each open hour, and closing removes it. The links of a closed hour are then counted
    where its lines are stored: all that were on time are there, as the line that closed
    the hour makes any later one too late.
    """
    on_time = _stream_dated_lines(spark, state_dir).where(~_too_late()).withWatermark("fetched_at", LATENESS)
    # Lines without links move the time on too, so they are dropped only after it is read.
    hours = (on_time.select("fetched_at", F.explode_outer(F.slice("dsts", 1, 1)).alias("any_page"))
             .where("any_page IS NOT NULL").groupBy(F.window("fetched_at", "1 hour").alias("span")).count())
    table = _closed_hours(state_dir)

    def count(closed: DataFrame, batch_id: int) -> None:
        # At most one for each hour of the feed.
        starts = [r[0] for r in closed.select(F.unix_micros("span.start")).collect()]
        if starts:
            lines = dated_lines_table(spark, state_dir).where(
                (F.col("fetched_at") >= F.timestamp_micros(F.lit(min(starts))))
                & (F.col("fetched_at") < F.timestamp_micros(F.lit(max(starts))) + timedelta(hours=1)) & ~_too_late())
            counts = (lines.select(_hour().alias("hour"), "dsts").where(F.unix_micros("hour").isin(starts))
                      .select("hour", F.explode("dsts").alias("page_id"))
                      .groupBy("hour", "page_id").agg(F.count(F.lit(1)).alias("cnt")))
            table.append(counts, batch_id)

    return start_updates(hours.select("span"), [table], state_paths(state_dir, "hourly_links")[0], trigger, count,
                         mode="append")


def closed_hours_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """``hour, page_id, cnt`` as written when each hour closed."""
    return _closed_hours(state_dir).current(spark)


def hourly_link_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """``hour, page_id, cnt``: closed hours, what came too late for them, and the open hours so far."""
    closed = _closed_hours(state_dir).all_rows(spark)
    # One row for each hour of the feed.
    written = F.broadcast(closed.select("hour").distinct().withColumn("written", F.lit(True)))
    lines = dated_lines_table(spark, state_dir).select(_hour().alias("hour"), _too_late().alias("late"), "dsts")
    other = (lines.join(written, "hour", "left").where("late OR written IS NULL")
             .select("hour", F.explode("dsts").alias("page_id"), F.lit(0).cast("long").alias("cnt"), F.lit(1).alias("more")))
    # After a restart an hour may have been written twice, with the same counts.
    return (closed.select("hour", "page_id", "cnt", F.lit(0).alias("more")).unionByName(other)
            .groupBy("hour", "page_id").agg((F.max("cnt") + F.sum("more")).alias("cnt")))


def hourly_link_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour, page_id, cnt``: inbound links of each page from lines fetched in each UTC hour."""
    state_dir = new_state_dir(spark, "hourly_links")
    await_all([start_dated_lines(stream_table(spark, tables_dir, "link_lines"), state_dir)])
    await_all([start_hourly_link_counts(spark, state_dir)])
    return hourly_link_counts_table(spark, state_dir)


HOURLY_LINK_COUNTS_SQL = (f"WITH {duck.LINKS_CTE} SELECT date_trunc('hour', fetched_at) AS hour, dst AS page_id, "
                          "count(*)::BIGINT AS cnt FROM edges GROUP BY ALL")


# --- links that are returned --------------------------------------------------------------

def _answers(lines: DataFrame) -> DataFrame:
    """``line_id, src, dst, answer_line_id, answered_at``: the first answer to each link among ``lines``.

    Only answers for which the link or its answer is ``new`` are returned. All links between
    two pages pass once in order of time, so that many fetches of both give no pairs of each
    with each.
    """
    links = (lines.select("line_id", "src", F.explode(F.array_distinct("dsts")).alias("dst"), "fetched_at", "new")
             .where("src <> dst")
             .select(F.least("src", "dst").alias("page_a"), F.greatest("src", "dst").alias("page_b"),
                     (F.col("src") < F.col("dst")).alias("forward"), "fetched_at", "line_id", "new"))
    # From the latest link back to all of the same time.
    from_then_on = Window.partitionBy("page_a", "page_b").orderBy(F.desc("fetched_at"))
    link = F.struct("fetched_at", "line_id", "new")
    first = links.select("*", F.min(F.when(F.col("forward"), link)).over(from_then_on).alias("there"),
                         F.min(F.when(~F.col("forward"), link)).over(from_then_on).alias("back"))
    return (first.withColumn("answer", F.when(F.col("forward"), F.col("back")).otherwise(F.col("there")))
            .where((F.col("answer.fetched_at") <= F.col("fetched_at") + A_DAY) & (F.col("new") | F.col("answer.new")))
            .select("line_id", F.when(F.col("forward"), F.col("page_a")).otherwise(F.col("page_b")).alias("src"),
                    F.when(F.col("forward"), F.col("page_b")).otherwise(F.col("page_a")).alias("dst"),
                    F.col("answer.line_id").alias("answer_line_id"), F.col("answer.fetched_at").alias("answered_at")))


def _with_partners(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``new`` lines, and those of ``stored`` that were fetched within a day of any of them."""
    ends = new.agg(F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
    first, last = (F.timestamp_micros(F.lit(end)) for end in ends)
    near = stored.where(F.col("fetched_at").between(first - A_DAY, last + A_DAY))
    return (new.withColumn("new", F.lit(True))
            .unionByName(near.join(new.select("line_id"), "line_id", "left_anti").withColumn("new", F.lit(False))))


def _answer_rows(state_dir: str) -> ChangedRows:
    return ChangedRows(state_paths(state_dir, "answered_links")[1], ANSWER_SCHEMA, ["line_id", "dst"])


def start_answered_links(spark: SparkSession, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each answer to a link as soon as both lines are there, whichever comes first.

    Reads the lines that ``start_dated_lines`` appends. New lines meet only those stored
    ones that can be their partners. As lines on time are at most three days old, these are
    the lines of the last four days.
    """
    def on_time(lines: DataFrame) -> DataFrame:
        return lines.where("fetched_at > late_before").select("line_id", "fetched_at", "src", "dsts")

    table = _answer_rows(state_dir)

    def answer(new: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            lines = new.withColumn("new", F.lit(True))
        elif new.isEmpty():
            return
        else:
            lines = _with_partners(new, on_time(dated_lines_table(spark, state_dir)))
        table.append(_answers(lines), batch_id)

    return start_updates(on_time(_stream_dated_lines(spark, state_dir)), [table],
                         state_paths(state_dir, "answered_links")[0], trigger, answer)


def answered_links_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """``line_id, src, dst, answer_line_id``: the first answer of each answered link, late lines included."""
    found = _answer_rows(state_dir).all_rows(spark).drop(BATCH)
    lines = dated_lines_table(spark, state_dir)
    late = lines.where("fetched_at <= late_before").drop("late_before")
    if not late.isEmpty():
        found = found.unionByName(_answers(_with_partners(late, lines.drop("late_before"))))
    return (found.groupBy("line_id", "src", "dst")
            .agg(F.min_by("answer_line_id", F.struct("answered_at", "answer_line_id")).alias("answer_line_id")))


def answered_links_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, src, dst, answer_line_id``: links that their target page returned within a day."""
    state_dir = new_state_dir(spark, "answered_links")
    await_all([start_dated_lines(stream_table(spark, tables_dir, "link_lines"), state_dir)])
    await_all([start_answered_links(spark, state_dir)])
    return answered_links_table(spark, state_dir)


ANSWERED_LINKS_SQL = (
    f"WITH {duck.LINKS_CTE}, listed AS (SELECT DISTINCT line_id, src, dst, fetched_at FROM edges WHERE src <> dst) "
    "SELECT a.line_id, a.src, a.dst, arg_min(b.line_id, (b.fetched_at, b.line_id)) AS answer_line_id FROM listed a "
    "JOIN listed b ON a.src = b.dst AND a.dst = b.src AND b.fetched_at >= a.fetched_at "
    "AND b.fetched_at <= a.fetched_at + INTERVAL 24 HOURS GROUP BY a.line_id, a.src, a.dst")


# --- pages that fall silent ---------------------------------------------------------------

def _add_fetches(points: np.ndarray, fetches: np.ndarray) -> np.ndarray:
    """Add ``fetches`` (rows of page and time) to the ``points`` of their pages.

    The points of a page are its first and last fetch and both ends of every silence
    between two fetches. The third column tells whether the page was fetched all the time
    from a point to its next one (1) or not (0); fetches in between need not be remembered.
    """
    added = np.column_stack([fetches, np.full(len(fetches), -1)])
    rows = np.concatenate([points, added])
    rows = rows[np.lexsort((-rows[:, 2], rows[:, 1], rows[:, 0]))]  # a known point before new fetches at its time
    rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])]
    # A new fetch matters only where its page was not fetched all the time.
    known = np.maximum.accumulate(np.where(rows[:, 2] >= 0, np.arange(len(rows)), 0))
    covered = (rows[:, 2] < 0) & (rows[known, 2] == 1) & (rows[known, 0] == rows[:, 0])
    rows = rows[~covered]
    same_page = np.concatenate([rows[1:, 0] == rows[:-1, 0], [False]])
    short = np.concatenate([np.diff(rows[:, 1]) < SILENCE, [False]])
    busy = same_page & ((rows[:, 2] == 1) | short)
    rows[:, 2] = busy
    return rows[~(busy & np.concatenate([[False], busy[:-1]]))]


def _silent(points: np.ndarray, now: int) -> np.ndarray:
    """Which points begin a silence of seven days by the time ``now`` (milliseconds)."""
    last = np.concatenate([points[1:, 0] != points[:-1, 0], [True]])
    return np.where(last, (points[:, 1] + SILENCE) // 1000 <= now, points[:, 2] == 0)


def _watch_pages(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report the silences of a group of pages that began or were withdrawn since the last time."""
    stored, before = state.get if state.exists else (b"", 0)
    points = np.frombuffer(stored, dtype=np.int64).reshape(-1, 3)
    reported = points[_silent(points, before), :2] if len(points) else points[:, :2]
    for fetches in batches:
        if len(fetches):
            points = _add_fetches(points, fetches[["src", "micros"]].drop_duplicates().to_numpy(dtype=np.int64))
    now = state.getCurrentWatermarkMs()
    silent = _silent(points, now)
    state.update((points.tobytes(), now))
    last = np.concatenate([points[1:, 0] != points[:-1, 0], [True]])
    due = points[last & ~silent, 1]
    if len(due):
        state.setTimeoutTimestamp(int(due.min() + SILENCE) // 1000 - 1)  # a timer rings once its time is exceeded
    both = pd.DataFrame(np.concatenate([reported, points[silent, :2]]), columns=["page_id", "micros"])
    both["silent"] = np.arange(len(both)) >= len(reported)
    yield both.drop_duplicates(["page_id", "micros"], keep=False)


def _silences(state_dir: str) -> ChangedRows:
    return ChangedRows(state_paths(state_dir, "silent_pages")[1], SILENCE_SCHEMA, ["page_id", "silent_since"])


def start_silent_pages(link_lines: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Report each page once it has not been fetched for seven days of the feed's time.

    Pages are watched in groups, with one timer for the page of a group that is due next,
    so the page itself need not send a line. Late lines withdraw the silences that they
    disprove.
    """
    lines = parse_adjacency(_with_clock(link_lines, "0 seconds"))
    fetches = lines.where("status = 'good'").select(
        F.pmod(F.xxhash64("src"), F.lit(WATCHED_GROUPS)).alias("part"), "src",
        F.unix_micros("fetched_at").alias("micros"), "clock")
    changes = fetches.groupBy("part").applyInPandasWithState(
        _watch_pages, "page_id bigint, micros bigint, silent boolean", "points binary, now bigint",
        "update", GroupStateTimeout.EventTimeTimeout)
    rows = changes.select("page_id", F.timestamp_micros("micros").alias("silent_since"), "silent")
    return start_updates(rows, [_silences(state_dir)], state_paths(state_dir, "silent_pages")[0], trigger)


def silent_pages_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """``page_id, silent_since`` of every silence that no later line has disproved."""
    return _silences(state_dir).current(spark).where("silent").select("page_id", "silent_since")


def silent_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, silent_since``: when pages fell silent for seven days or more."""
    state_dir = new_state_dir(spark, "silent_pages")
    await_all([start_silent_pages(stream_table(spark, tables_dir, "link_lines"), state_dir)])
    return silent_pages_table(spark, state_dir)


SILENT_PAGES_SQL = (
    f"WITH {duck.LINKS_CTE}, fetches AS (SELECT DISTINCT src, fetched_at FROM good), "
    "steps AS (SELECT src, fetched_at, coalesce(lead(fetched_at) OVER (PARTITION BY src ORDER BY fetched_at), "
    "(SELECT max(fetched_at) FROM link_lines)) AS until FROM fetches) "
    "SELECT src AS page_id, fetched_at AS silent_since FROM steps WHERE until - fetched_at >= INTERVAL 7 DAYS")
