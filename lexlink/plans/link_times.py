"""Jobs on how the link graph and its crawl develop over time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.functions.dates import utc_date
from lexlink.operators import links as L
from lexlink.operators import sketches, timeline
from lexlink.plans import duck, links
from lexlink.session import checkpoint_root
from lexlink.sources import leagues
from lexlink.sources.lines import write_table
from lexlink.sources.tables import read_table

LINKER_SPANS = {"linkers_1d": 1, "linkers_7d": 7, "linkers_28d": 28}

_DAY = "CAST(timezone('UTC', fetched_at) AS DATE)"


def target_age_at_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, dst, copy_line_id, age_seconds``: how old the copy of a target was when a link to it was fetched."""
    return timeline.target_ages(links.parse_link_lines(spark, tables_dir))


TARGET_AGE_AT_LINK_SQL = (
    f"WITH {duck.LINKS_CTE}, listed AS (SELECT DISTINCT line_id, dst, fetched_at FROM edges), "
    # Of fetches at the same time only the last can be the copy.
    "copies AS (SELECT src, fetched_at, max(line_id) AS line_id FROM good GROUP BY src, fetched_at) "
    "SELECT l.line_id, l.dst, c.line_id AS copy_line_id, "
    "((epoch_us(l.fetched_at) - epoch_us(c.fetched_at)) // 1000000)::BIGINT AS age_seconds "
    "FROM listed l ASOF LEFT JOIN copies c ON c.src = l.dst AND c.fetched_at <= l.fetched_at")


def mutual_link_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_a, page_b, mutual_from, mutual_to``: from when to when two pages linked to each other."""
    return timeline.mutual_periods(links.link_history_job(spark, tables_dir))


MUTUAL_LINK_PERIODS_SQL = (
    f"WITH history AS ({links.LINK_HISTORY_SQL}) "
    "SELECT a.src AS page_a, a.dst AS page_b, greatest(a.valid_from, b.valid_from) AS mutual_from, "
    "least(a.valid_to, b.valid_to) AS mutual_to FROM history a JOIN history b ON a.src = b.dst AND a.dst = b.src "
    "WHERE a.src < a.dst AND greatest(a.valid_from, b.valid_from) "
    "< coalesce(least(a.valid_to, b.valid_to), TIMESTAMPTZ 'infinity')")


def crawl_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, started_at, ended_at, fetches``: when and how heavily each page was crawled."""
    return timeline.fetch_sessions(links.parse_link_lines(spark, tables_dir))


CRAWL_SESSIONS_SQL = (
    f"WITH {duck.LINKS_CTE}, steps AS (SELECT src, fetched_at, line_id, "
    "coalesce(fetched_at - lag(fetched_at) OVER w >= INTERVAL 1 HOUR, true)::INT AS starts FROM good "
    "WINDOW w AS (PARTITION BY src ORDER BY fetched_at, line_id)), numbered AS (SELECT *, sum(starts) OVER "
    "(PARTITION BY src ORDER BY fetched_at, line_id ROWS UNBOUNDED PRECEDING) AS session FROM steps) "
    "SELECT src AS page_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*)::BIGINT AS fetches "
    "FROM numbered GROUP BY src, session")


def trending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, page_id, recent, before``: pages that gained more links in seven days than in the seven before."""
    day = utc_date(F.col("fetched_at"))
    days = links.parse_link_lines(spark, tables_dir).agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    return timeline.trending_pages(links.daily_link_count(spark, tables_dir), F.lit(days["first"]).cast("date"),
                                   F.lit(days["last"]).cast("date"))


TRENDING_PAGES_SQL = (
    f"WITH {duck.LINKS_CTE}, daily AS (SELECT {_DAY} AS day, dst AS page_id, count(*) AS cnt FROM edges GROUP BY ALL), "
    f"span AS (SELECT min({_DAY}) AS first_day, max({_DAY}) AS last_day FROM good), "
    "days AS (SELECT unnest(generate_series(first_day + 13, last_day, INTERVAL 1 DAY))::DATE AS day FROM span), "
    "sums AS (SELECT d.day, page_id, coalesce(sum(cnt) FILTER (c.day > d.day - 7), 0)::BIGINT AS recent, "
    "coalesce(sum(cnt) FILTER (c.day <= d.day - 7), 0)::BIGINT AS before FROM days d "
    "JOIN daily c ON c.day BETWEEN d.day - 13 AND d.day GROUP BY ALL) "
    "SELECT day, page_id, recent, before FROM sums WHERE recent > before")


def league_link_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``league, day, links, pages``: inbound links of league members by league, by day, by both and in total."""
    members = leagues.league_members(read_table(spark, tables_dir, "league_entries"))
    return L.league_cube(links.daily_link_count(spark, tables_dir), members)


LEAGUE_LINK_CUBE_SQL = (
    f"WITH {duck.LINKS_CTE}, {duck.LEAGUE_CTE} SELECT league, {_DAY} AS day, count(*)::BIGINT AS links, "
    "count(DISTINCT dst)::BIGINT AS pages FROM edges JOIN members ON dst = page_id "
    "GROUP BY CUBE (league, day) HAVING count(*) > 0")


def write_linker_sketches(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one small summary per day and page of who links to it, in one folder per day.

    Lines without targets leave a summary without a page, which shows that the day was covered.
    """
    lines = links.parse_link_lines(spark, tables_dir)
    linkers = lines.select(utc_date(F.col("fetched_at")).alias("day"), "src", F.explode_outer("dsts").alias("page_id"))
    write_table(sketches.daily_distinct(linkers, "page_id", "src"), out_dir, partition_by=["day"])


def distinct_linkers(spark: SparkSession, sketches_dir: str, spans: dict[str, int], last_day=None) -> DataFrame:
    """Estimated distinct pages linking to each page in the last days up to ``last_day``, from the summaries alone.

    ``spans`` names each column and its number of days; ``last_day`` defaults to the latest day covered.
    """
    summaries = spark.read.schema("page_id bigint, sketch binary, day date").parquet(sketches_dir)
    last_day = last_day or summaries.agg(F.max("day")).first()[0]
    return sketches.distinct_over_days(summaries.where("page_id IS NOT NULL"), "page_id",
                                       F.lit(last_day).cast("date"), spans)


def daily_linker_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, linkers_1d, linkers_7d, linkers_28d``: distinct linking pages, estimated from daily summaries."""
    folder = f"{checkpoint_root(spark)}/linker-sketches-{uuid.uuid4().hex}"
    write_linker_sketches(spark, tables_dir, folder)
    return distinct_linkers(spark, folder, LINKER_SPANS)
