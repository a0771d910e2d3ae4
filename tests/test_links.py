"""Link parsing, in-degrees, orphans and league ranks on hand-built feeds."""

from datetime import datetime

import pytest

from conftest import write_tables
from lexlink.plans import links
from lexlink.sources.links import classify_link_lines

FEED = ["1: 2 3 3", "2: 3  4", "3: 4 9", "5: 5", "6: 2", "7:"]
LEAGUE = ["1", "2", "3", "3", "4", "9", "42"]
LINK_SCHEMA = "line_id bigint, fetched_at timestamp, line string"


def _feed_rows(lines, copies=()):
    rows = [(i, datetime(2026, 10, 1 + i % 3, 12), line) for i, line in enumerate(lines)]
    return rows + [rows[i] for i in copies]


@pytest.fixture
def tables(spark, scratch):
    return write_tables(
        spark, scratch,
        link_lines=(_feed_rows(FEED, copies=[0, 0, 3]), LINK_SCHEMA),
        league_entries=([("main", m) for m in LEAGUE] + [("other", " 0005\r"), ("other", "tbd"),
                                                         ("other", None)], "league string, member string"),
        title_lines=([(0, 1, "Page one"), (1, 1, "Page one again"), (2, 3, "Three"), (3, None, "none")],
                     "line_no bigint, page_id bigint, text string"))


def _map(df, key="page_id", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


def test_in_degrees(spark, tables):
    assert _map(links.link_count(spark, tables)) == {2: 2, 3: 3, 4: 2, 5: 1, 9: 1}
    assert _map(links.link_count_all_pages(spark, tables)) == {1: 0, 2: 2, 3: 3, 4: 2, 5: 1, 6: 0, 7: 0, 9: 1}
    assert sorted(r.page_id for r in links.orphan_pages_job(spark, tables).collect()) == [1, 6, 7]
    assert _map(links.dangling_targets(spark, tables)) == {4: 2, 9: 1}


def test_top_links_greater_id_wins_ties(spark, tables):
    top = links.top_popular_links_job(spark, tables, n=2).collect()
    assert [(r.page_id, r.cnt) for r in top] == [(4, 2), (3, 3)]


def test_league_ranks_omit_unlinked_members(spark, tables):
    counts = {(r.league, r.page_id): r.cnt for r in links.league_link_count(spark, tables).collect()}
    assert counts == {("main", 2): 2, ("main", 3): 3, ("main", 4): 2, ("main", 9): 1, ("other", 5): 1}
    ranks = {(r.league, r.page_id): r.rank for r in links.popularity_league_job(spark, tables).collect()}
    assert ranks == {("main", 9): 0, ("main", 2): 1, ("main", 4): 1, ("main", 3): 3, ("other", 5): 0}


def test_league_lists_and_audit(spark, tables):
    members = {(r.league, r.page_id): r.entries for r in links.load_league_lists(spark, tables).collect()}
    assert members[("main", 3)] == 2 and members[("other", 5)] == 1 and len(members) == 7
    audit = {(r.league, r.member): (r.rows, r.page_id, r.status)
             for r in links.league_membership_audit(spark, tables).collect()}
    assert audit[("main", "1")] == (1, 1, "unlinked")
    assert audit[("main", "3")] == (2, 3, "ranked")
    assert audit[("other", "tbd")] == (1, None, "unusable")
    assert audit[("other", None)] == (1, None, "unusable")


def test_summary_and_graph_views(spark, tables):
    row = links.link_graph_summary(spark, tables).first().asDict()
    assert row == {"rows": 9, "lines": 6, "blank_lines": 0, "malformed_lines": 0, "good_lines": 6,
                   "empty_lines": 1, "sources": 6, "edges": 9, "distinct_edges": 8, "self_links": 1,
                   "targets": 5, "pages": 8, "orphans": 3, "dangling": 2}
    assert _map(links.repeated_link_deliveries(spark, tables), "line_id", "copies") == {0: 3, 3: 2}
    assert [(r.src, r.dst, r.cnt, r.lines) for r in links.repeated_links(spark, tables).collect()] == [(1, 3, 2, 1)]
    assert _map(links.self_linked_pages(spark, tables)) == {5: 1}
    assert links.reciprocal_link_pairs(spark, tables).count() == 0
    sources = {r.page_id: (r.links, r.sources) for r in links.linking_source_count(spark, tables).collect()}
    assert sources[3] == (3, 2)
    out = {r.page_id: (r.lines, r.cnt) for r in links.out_link_count(spark, tables).collect()}
    assert out == {1: (1, 3), 2: (1, 2), 3: (1, 2), 5: (1, 1), 6: (1, 1), 7: (1, 0)}


def test_titles_of_pages(spark, tables):
    orphans = sorted((r.page_id, r.line_no) for r in links.orphan_page_titles(spark, tables).collect())
    assert orphans == [(1, 0), (1, 1), (6, None), (7, None)]
    top = sorted((r.page_id, r.cnt, r.line_no) for r in links.top_popular_links_with_titles(spark, tables).collect())
    assert top == [(2, 2, None), (3, 3, 2), (4, 2, None), (5, 1, None), (9, 1, None)]


def test_daily_counts_use_utc_days(spark, tables):
    daily = links.daily_link_count(spark, tables)
    assert sum(r.cnt for r in daily.collect()) == 9
    assert {str(r.day) for r in daily.collect()} <= {"2026-10-01", "2026-10-02", "2026-10-03"}


@pytest.mark.parametrize("line,status,src,dsts", [
    ("7: ", "good", 7, []),
    ("7:", "good", 7, []),
    ("   ", None, None, None),
    ("\t\x0b", None, None, None),
    (None, None, None, None),
    ("7", "malformed", None, None),
    ("7: x", "malformed", None, None),
    ("7: 1 2: 3", "good", 7, [1, 2]),
    (" 007 : 0042\t5  \r", "good", 7, [42, 5]),
    ("+7: -1", "good", 7, [-1]),
    ("9223372036854775808: 1", "malformed", None, None),
    ("1: 9223372036854775807", "good", 1, [9223372036854775807]),
    ("1: 99999999999999999999", "malformed", None, None),
    ("page42: 1", "malformed", None, None),
    ("7: 3.0", "malformed", None, None),
    ("7: #12 1", "malformed", None, None),
    ("7: 12a4", "malformed", None, None),
    ("7: 1-2", "malformed", None, None),
    ("7: +-1 4", "malformed", None, None),
    ("7: - 4", "malformed", None, None),
    ("7: " + " ".join(str(i) for i in range(6000)), "good", 7, list(range(6000))),
])
def test_parse_rules(spark, line, status, src, dsts):
    df = spark.createDataFrame([(1, datetime(2026, 10, 1), line)], LINK_SCHEMA)
    row = classify_link_lines(df).first()
    if status is None:
        assert row.status == "blank"
    else:
        assert (row.status, row.src, row.dsts) == (status, src, dsts)


def test_single_league_operators(spark, tables):
    from lexlink.operators import links as L
    from lexlink.sources.links import adjacency
    edges = L.explode_links(adjacency(classify_link_lines(spark.read.parquet(f"{tables}/link_lines.parquet"))))
    league = spark.createDataFrame([(int(m),) for m in LEAGUE], "page_id bigint")
    assert _map(L.league_link_count(edges, league)) == {2: 2, 3: 3, 4: 2, 9: 1}
    assert [(r.page_id, r.rank) for r in L.popularity_league(edges, league).collect()] == [(9, 0), (2, 1), (4, 1), (3, 3)]
    assert [(r.page_id, r.cnt) for r in L.top_popular_links(edges, 2).collect()] == [(4, 2), (3, 3)]


def test_side_list_reader(spark, scratch):
    import os
    from lexlink.sources.lines import read_side_list
    path = os.path.join(scratch, "league.txt")
    with open(path, "w") as f:
        f.write("1\n2\n3\n3\nx\n42")
    assert sorted(r.value for r in read_side_list(spark, path, "bigint").collect()) == [1, 2, 3, 3, 42]
    assert [r.value for r in read_side_list(spark, path).collect()][-1] == "42"


def test_ties_share_a_rank_and_leave_a_gap(spark):
    from lexlink.operators import links as L
    rows = [("a", p, c) for p, c in enumerate([1, 2, 2, 3, 5, 5, 5, 9])] + [("b", 100, 4), ("b", 101, 4)]
    counts = spark.createDataFrame(rows, "league string, page_id bigint, cnt bigint")
    ranks = {(r.league, r.page_id): r.rank for r in L.rank_within_groups(counts).collect()}
    assert [ranks[("a", p)] for p in range(8)] == [0, 1, 1, 3, 4, 4, 4, 7]
    assert ranks[("b", 100)] == ranks[("b", 101)] == 0
