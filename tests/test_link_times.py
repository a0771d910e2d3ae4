"""Jobs over time: reference SQL on whole tables, hand-worked rows, and keys that hold most rows."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import oracle
from conftest import write_tables
from lexlink.operators import timeline
from lexlink.plans import link_times

CASES = [
    (link_times.target_age_at_link, link_times.TARGET_AGE_AT_LINK_SQL),
    (link_times.mutual_link_periods, link_times.MUTUAL_LINK_PERIODS_SQL),
    (link_times.crawl_sessions, link_times.CRAWL_SESSIONS_SQL),
    (link_times.trending_pages, link_times.TRENDING_PAGES_SQL),
    (link_times.league_link_cube, link_times.LEAGUE_LINK_CUBE_SQL),
]
START = datetime(2024, 5, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = oracle.data_dir(scale)
    got, want = oracle.spark_rows(query(spark, folder)), oracle.duck_rows(oracle.duck_connection(folder), sql)
    assert got == want and want, oracle.diff(got, want)


def _feed(spark, folder, lines):
    """A link feed of (hours after START, text), numbered from 1."""
    rows = [(i, START + timedelta(hours=at), text) for i, (at, text) in enumerate(lines, 1)]
    return write_tables(spark, folder, link_lines=(rows, "line_id bigint, fetched_at timestamp, line string"))


def _hours(moment):
    return None if moment is None else (moment.astimezone(timezone.utc) - START).total_seconds() / 3600


def test_age_of_targets(spark, scratch):
    _feed(spark, scratch, [(0, "1: 2 2 1"), (5, "2:"), (5, "3: 2"), (5, "2: 3"), (6, "1: 2 3"), (7, "x: 2"), (1, "3: 1")])
    got = {tuple(r) for r in link_times.target_age_at_link(spark, scratch).collect()}
    assert got == {(1, 2, None, None), (1, 1, 1, 0), (3, 2, 4, 0), (4, 3, 3, 0), (5, 2, 4, 3600), (5, 3, 3, 3600),
                   (7, 1, 1, 3600)}


def test_mutual_periods_of_links_that_come_and_go(spark, scratch):
    _feed(spark, scratch, [(0, "1: 2"), (1, "2: 1"), (3, "1: 5"), (4, "1: 2"), (6, "2:"), (6, "2: 1"), (8, "2: 7"),
                           (8, "7: 2"), (9, "3: 3"), (9, "4: 9"), (10, "4:"), (10, "9: 4")])
    got = {(r[0], r[1], _hours(r[2]), _hours(r[3])) for r in link_times.mutual_link_periods(spark, scratch).collect()}
    # The link back vanished and returned within one moment at hour 6; 4 and 9 only touch.
    assert got == {(1, 2, 1, 3), (1, 2, 4, 6), (1, 2, 6, 8), (2, 7, 8, None)}


def test_a_gap_of_one_hour_starts_a_session(spark, scratch):
    _feed(spark, scratch, [(0.5, "1: 2"), (1.25, "1:"), (2.2, "1: 3"), (3.2, "1: 3"), (3.2, "1: 3"), (9, "2:"), (1, "2: x")])
    got = {(r[0], _hours(r[1]), _hours(r[2]), r[3]) for r in link_times.crawl_sessions(spark, scratch).collect()}
    assert got == {(1, 0.5, 2.2, 3), (1, 3.2, 3.2, 2), (2, 9, 9, 1)}


def test_trends_reach_over_days_without_links(spark, scratch):
    _feed(spark, scratch, [(0, "9:"), (24 * 3, "1: 5 5"), (24 * 12, "1: 5 5 5 6"), (24 * 16, "9:")])
    got = {((r[0] - START.date()).days, *r[1:]) for r in link_times.trending_pages(spark, scratch).collect()}
    assert got == ({(d, 5, 3, 2) for d in (13, 14, 15, 16)} | {(d, 6, 1, 0) for d in (13, 14, 15, 16)})


def test_league_cube_counts_pages_once_and_links_per_league(spark, scratch):
    _feed(spark, scratch, [(0, "1: 5 5 6"), (30, "1: 5 8")])
    entries = [("a", "5"), ("a", " 5"), ("a", "6"), ("b", "5"), ("b", "x")]
    write_tables(spark, scratch, league_entries=(entries, "league string, member string"))
    got = {(r[0], r[1] and (r[1] - START.date()).days, *r[2:]) for r in link_times.league_link_cube(spark, scratch).collect()}
    assert got == {("a", 0, 3, 2), ("a", 1, 1, 1), ("b", 0, 2, 1), ("b", 1, 1, 1), ("a", None, 4, 2), ("b", None, 3, 1),
                   (None, 0, 5, 2), (None, 1, 2, 1), (None, None, 7, 2)}


def test_merged_days_estimate_distinct_linkers(spark, scratch):
    lines = [(24 * (n % 10), f"{n % 3000}: 1 2") for n in range(9000)] + [(24 * 9, "7: 3 3"), (24 * 9, "7: 3"), (0, "8: 4")]
    _feed(spark, scratch, lines)
    got = {r[0]: r[1:] for r in link_times.daily_linker_sketches(spark, scratch).collect()}
    assert got.keys() == {1, 2, 3, 4}
    assert got[1] == pytest.approx((300, 2100, 3000), rel=0.05)  # a page links again after 3000 lines, on the same day
    assert got[3] == (1, 1, 1) and got[4] == (0, 0, 1)
    last = link_times.distinct_linkers(spark, _summaries(spark, scratch), {"n": 2}, (START + timedelta(days=1)).date())
    assert {r[0]: round(r[1], -2) for r in last.collect()} == {1: 600, 2: 600, 4: 0}


def _summaries(spark, folder):
    link_times.write_linker_sketches(spark, folder, f"{folder}/summaries")
    return f"{folder}/summaries"


@pytest.mark.parametrize("query", [link_times.target_age_at_link, link_times.mutual_link_periods,
                                   link_times.crawl_sessions, link_times.trending_pages,
                                   link_times.daily_linker_sketches])
def test_a_feed_without_lines_gives_no_rows(spark, scratch, query):
    write_tables(spark, scratch, link_lines=([(1, START, "no link line")],
                                             "line_id bigint, fetched_at timestamp, line string"))
    assert query(spark, scratch).count() == 0


def test_trending_pages_have_no_row_for_each_day_of_a_span(spark):
    daily = spark.sql("SELECT DATE'2026-01-20' AS day, 1L AS page_id, 2L AS cnt")
    first, last = F.lit("2026-01-01").cast("date"), F.lit("2026-01-31").cast("date")
    found = timeline.trending_pages(daily, first, last)
    assert "posexplode" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(date(2026, 1, day), 1, 2, 0) for day in range(20, 27)]


def test_periods_of_two_pages_are_shuffled_once(spark):
    at = [datetime(2024, 5, day, tzinfo=timezone.utc) for day in range(1, 6)]
    history = spark.createDataFrame([(1, 2, at[0], at[3]), (2, 1, at[1], at[2]), (2, 1, at[2], None), (1, 2, at[4], None)],
                                    "src bigint, dst bigint, valid_from timestamp, valid_to timestamp")
    periods = timeline.mutual_periods(history)
    assert {tuple(r) for r in periods.select("page_a", "page_b", F.dayofmonth("mutual_from"), F.dayofmonth("mutual_to")).collect()} == {
        (1, 2, 2, 3), (1, 2, 3, 4), (1, 2, 5, None)}
    assert periods._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert periods._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
