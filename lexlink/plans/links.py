"""Jobs over the link feed (``link_lines``) and the league lists (``league_entries``).

Every job reads the feed through ``classify_link_lines``: each ``line_id`` once,
blank lines skipped, malformed lines quarantined, good lines parsed into a
source and its ordered targets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.functions.dates import utc_date
from lexlink.operators import links as L
from lexlink.operators import ranking, sketches
from lexlink.operators.rows import combine_single_rows
from lexlink.plans import duck
from lexlink.sources import leagues
from lexlink.sources.lines import write_key_values, write_keys, write_table
from lexlink.sources.links import BLANK, GOOD, MALFORMED, adjacency, classify_link_lines, link_quarantine
from lexlink.sources.tables import read_table

TOP_LINKS_N = 5


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_link_lines(read_table(spark, tables_dir, "link_lines"))


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency(_classified(spark, tables_dir))


def _edges(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return L.explode_links(_adjacency(spark, tables_dir), keep=keep)


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leagues.league_members(read_table(spark, tables_dir, "league_entries"))


# --- parsing ----------------------------------------------------------------------------

def parse_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, fetched_at, src, dsts``: one row per well-formed line."""
    return _adjacency(spark, tables_dir)


PARSE_LINK_LINES_SQL = f"WITH {duck.LINKS_CTE} SELECT line_id, fetched_at, src, dsts FROM good"


def run_parse_link_lines(spark: SparkSession, tables_dir: str, adjacency_dir: str,
                         quarantine_dir: str) -> None:
    """Write the adjacency table and the quarantine to new folders."""
    classified = _classified(spark, tables_dir)
    write_table(adjacency(classified), adjacency_dir)
    write_table(link_quarantine(classified), quarantine_dir)


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, seq, src, dst, fetched_at``: one row per link."""
    edges = L.explode_links(_adjacency(spark, tables_dir), keep=["line_id", "fetched_at"],
                            with_position=True)
    return edges.select("line_id", "seq", "src", "dst", "fetched_at")


LINK_EDGES_SQL = f"WITH {duck.LINKS_CTE} SELECT line_id, seq, src, dst, fetched_at FROM edges"


def run_link_edges(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(link_edges(spark, tables_dir), out_dir)


def repeated_link_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, copies`` for lines delivered more than once."""
    return (read_table(spark, tables_dir, "link_lines").groupBy("line_id")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


REPEATED_LINK_DELIVERIES_SQL = ("SELECT line_id, count(*)::BIGINT AS copies FROM link_lines "
                                "GROUP BY line_id HAVING count(*) > 1")


def link_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, first_line, valid_from, valid_to, fetches``: one row per period in which a link existed."""
    return L.link_history(_adjacency(spark, tables_dir))


LINK_HISTORY_SQL = (
    f"WITH {duck.LINKS_CTE}, fetches AS (SELECT src, dsts, line_id, fetched_at, row_number() OVER w AS n, "
    "lead(fetched_at) OVER w AS next_at FROM good WINDOW w AS (PARTITION BY src ORDER BY fetched_at, line_id)), "
    "found AS (SELECT src, unnest(list_distinct(dsts)) AS dst, n, line_id, fetched_at, next_at FROM fetches), "
    "runs AS (SELECT *, n - row_number() OVER (PARTITION BY src, dst ORDER BY n) AS run FROM found) "
    "SELECT src, dst, arg_min(line_id, n) AS first_line, min(fetched_at) AS valid_from, "
    "CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS valid_to, count(*)::BIGINT AS fetches "
    "FROM runs GROUP BY src, dst, run")


def run_link_history_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(link_history_job(spark, tables_dir), out_dir)


# --- in-degrees -------------------------------------------------------------------------

def link_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, cnt``: in-degree of every linked page."""
    return L.link_count(_edges(spark, tables_dir))


LINK_COUNT_SQL = f"WITH {duck.LINKS_CTE} SELECT dst AS page_id, count(*)::BIGINT AS cnt FROM edges GROUP BY dst"


def link_count_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, cnt`` for all sources and targets, zeros included."""
    return L.link_count_all_pages(_adjacency(spark, tables_dir))


LINK_COUNT_ALL_PAGES_SQL = f"WITH {duck.LINKS_CTE} SELECT page_id, cnt FROM pages"


def orphan_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id`` of pages with a line of their own that nothing links to."""
    return L.orphan_pages(_adjacency(spark, tables_dir))


ORPHAN_PAGES_SQL = f"WITH {duck.LINKS_CTE} SELECT page_id FROM pages WHERE has_line = 1 AND cnt = 0"


def run_orphan_pages_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one page id per line, ascending across part files in name order."""
    write_keys(orphan_pages_job(spark, tables_dir), out_dir, "page_id", order=["page_id"])


def dangling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, cnt`` of linked pages with no well-formed line of their own."""
    return L.dangling_targets(_adjacency(spark, tables_dir))


DANGLING_TARGETS_SQL = f"WITH {duck.LINKS_CTE} SELECT page_id, cnt FROM pages WHERE has_line = 0"


def top_popular_links_job(spark: SparkSession, tables_dir: str, n: int = TOP_LINKS_N) -> DataFrame:
    """``page_id, cnt``: the ``n`` greatest ``(cnt, page_id)`` pairs, ascending."""
    return ranking.top_n(link_count(spark, tables_dir), "page_id", n)


TOP_POPULAR_LINKS_SQL = (f"WITH {duck.LINKS_CTE} SELECT dst AS page_id, count(*)::BIGINT AS cnt FROM edges "
                         f"GROUP BY dst ORDER BY cnt DESC, page_id DESC LIMIT {TOP_LINKS_N}")


def run_top_popular_links_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_key_values(top_popular_links_job(spark, tables_dir), out_dir, "page_id", "cnt",
                     order=["cnt", "page_id"], single_file=True)


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cnt, pages``: how many pages have each in-degree, zero included."""
    return (link_count_all_pages(spark, tables_dir).groupBy("cnt")
            .agg(F.count(F.lit(1)).alias("pages")))


IN_DEGREE_HISTOGRAM_SQL = (f"WITH {duck.LINKS_CTE} SELECT cnt, count(*)::BIGINT AS pages FROM pages "
                           "GROUP BY cnt")


def out_link_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, lines, cnt``: good lines and listed targets of every source page."""
    return (_adjacency(spark, tables_dir).groupBy(F.col("src").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.size("dsts")).cast("bigint").alias("cnt")))


OUT_LINK_COUNT_SQL = (f"WITH {duck.LINKS_CTE} SELECT src AS page_id, count(*)::BIGINT AS lines, "
                      "sum(len(dsts))::BIGINT AS cnt FROM good GROUP BY src")


def linking_source_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, links, sources``: inbound edges and distinct linking pages."""
    pairs = _edges(spark, tables_dir).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(F.col("dst").alias("page_id")).agg(
        F.sum("_n").cast("bigint").alias("links"), F.count(F.lit(1)).alias("sources"))


LINKING_SOURCE_COUNT_SQL = (f"WITH {duck.LINKS_CTE} SELECT dst AS page_id, count(*)::BIGINT AS links, "
                            "count(DISTINCT src)::BIGINT AS sources FROM edges GROUP BY dst")


def self_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, cnt``: pages linking to themselves and how often."""
    edges = _edges(spark, tables_dir)
    return (edges.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("cnt")))


SELF_LINKED_PAGES_SQL = (f"WITH {duck.LINKS_CTE} SELECT src AS page_id, count(*)::BIGINT AS cnt FROM edges "
                         "WHERE src = dst GROUP BY src")


def repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, cnt, lines`` for links occurring at least twice."""
    # In sorted order a target that differs from the one before it is new to its line.
    in_order = _adjacency(spark, tables_dir).select("src", F.array_sort("dsts").alias("dsts"))
    marked = F.transform("dsts", lambda dst, i: F.struct(
        dst.alias("dst"), (~dst.eqNullSafe(F.get("dsts", i - 1))).cast("int").alias("_new")))
    return (in_order.select("src", F.inline(marked)).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum("_new").alias("lines"))
            .where(F.col("cnt") >= 2))


REPEATED_LINKS_SQL = (f"WITH {duck.LINKS_CTE} SELECT src, dst, count(*)::BIGINT AS cnt, "
                      "count(DISTINCT line_id)::BIGINT AS lines FROM edges GROUP BY src, dst HAVING count(*) >= 2")


def reciprocal_link_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_a, page_b, a_to_b, b_to_a`` for pages a < b that link to each other."""
    pairs = (_edges(spark, tables_dir).where(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("n").alias("a_to_b"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("n").alias("b_to_a"))
    return forward.join(backward, ["page_a", "page_b"])


RECIPROCAL_LINK_PAIRS_SQL = (
    f"WITH {duck.LINKS_CTE}, p AS (SELECT src, dst, count(*)::BIGINT AS n FROM edges WHERE src <> dst "
    "GROUP BY src, dst) SELECT a.src AS page_a, a.dst AS page_b, a.n AS a_to_b, b.n AS b_to_a "
    "FROM p a JOIN p b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst")


def daily_link_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, page_id, cnt``: inbound edges per page from lines fetched on each UTC day."""
    edges = _edges(spark, tables_dir, keep=["fetched_at"])
    return (edges.groupBy(utc_date(F.col("fetched_at")).alias("day"), F.col("dst").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("cnt")))


_DAILY_CTE = ("daily AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, dst AS page_id, "
              "count(*)::BIGINT AS cnt FROM edges GROUP BY 1, 2)")
DAILY_LINK_COUNT_SQL = f"WITH {duck.LINKS_CTE}, {_DAILY_CTE} SELECT day, page_id, cnt FROM daily"


def top_popular_links_per_day(spark: SparkSession, tables_dir: str, n: int = TOP_LINKS_N) -> DataFrame:
    """``day, page_id, cnt``: the five most linked pages of each fetch day."""
    return ranking.top_n_per_group(daily_link_count(spark, tables_dir), ["day"], "page_id", n)


TOP_POPULAR_LINKS_PER_DAY_SQL = (
    f"WITH {duck.LINKS_CTE}, {_DAILY_CTE} SELECT day, page_id, cnt FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY day ORDER BY cnt DESC, page_id DESC) AS rn FROM daily) WHERE rn <= {TOP_LINKS_N}")


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of feed and graph totals: deliveries, bad lines, edges, pages, orphans, ...

    The parsed lines feed four aggregates; they are cached while the single
    result row is computed, so the feed is parsed once, and released after.
    """
    raw = read_table(spark, tables_dir, "link_lines")
    classified = _classified(spark, tables_dir).select("status", "src", "dsts").persist(StorageLevel.MEMORY_AND_DISK)
    adj = classified.where(F.col("status") == GOOD)
    edges = L.explode_links(adj)
    pages = L.page_table(adj)
    status = F.col("status")
    good = status == GOOD
    frames = [
        raw.agg(F.count(F.lit(1)).alias("rows")),
        # Edge and self-link totals are summed per line from the target lists, without an explode.
        classified.agg(F.count(F.lit(1)).alias("lines"),
                       F.count_if(status == BLANK).alias("blank_lines"),
                       F.count_if(status == MALFORMED).alias("malformed_lines"),
                       F.count_if(good).alias("good_lines"),
                       F.count_if(good & (F.size("dsts") == 0)).alias("empty_lines"),
                       F.coalesce(F.sum(F.when(good, F.size("dsts"))), F.lit(0)).alias("edges"),
                       F.coalesce(F.sum(F.when(good, F.size(F.filter("dsts", lambda d: d == F.col("src"))))),
                                  F.lit(0)).alias("self_links")),
        edges.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("distinct_edges")),
        pages.agg(F.count_if("has_line").alias("sources"),
                  F.count_if(F.col("cnt") > 0).alias("targets"),
                  F.count(F.lit(1)).alias("pages"),
                  F.count_if(F.col("has_line") & (F.col("cnt") == 0)).alias("orphans"),
                  F.count_if(~F.col("has_line")).alias("dangling")),
    ]
    cols = ["rows", "lines", "blank_lines", "malformed_lines", "good_lines", "empty_lines", "sources",
            "edges", "distinct_edges", "self_links", "targets", "pages", "orphans", "dangling"]
    try:
        row = combine_single_rows(frames, cols).first()
    finally:
        classified.unpersist()
    return spark.createDataFrame([tuple(row)], ", ".join(f"{c} bigint" for c in cols))


LINK_GRAPH_SUMMARY_SQL = (
    f"WITH {duck.LINKS_CTE} SELECT "
    "(SELECT count(*) FROM link_lines)::BIGINT AS rows, "
    "(SELECT count(*) FROM classified)::BIGINT AS lines, "
    "(SELECT count(*) FROM classified WHERE status = 'blank')::BIGINT AS blank_lines, "
    "(SELECT count(*) FROM classified WHERE status = 'malformed')::BIGINT AS malformed_lines, "
    "(SELECT count(*) FROM good)::BIGINT AS good_lines, "
    "(SELECT count(*) FROM good WHERE len(dsts) = 0)::BIGINT AS empty_lines, "
    "(SELECT count(DISTINCT src) FROM good)::BIGINT AS sources, "
    "(SELECT count(*) FROM edges)::BIGINT AS edges, "
    "(SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges))::BIGINT AS distinct_edges, "
    "(SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_links, "
    "(SELECT count(DISTINCT dst) FROM edges)::BIGINT AS targets, "
    "(SELECT count(*) FROM pages)::BIGINT AS pages, "
    "(SELECT count(*) FROM pages WHERE has_line = 1 AND cnt = 0)::BIGINT AS orphans, "
    "(SELECT count(*) FROM pages WHERE has_line = 0)::BIGINT AS dangling")


# --- leagues ------------------------------------------------------------------------------

def load_league_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``league, page_id, entries``: distinct numeric members per league."""
    return _members(spark, tables_dir)


LOAD_LEAGUE_LISTS_SQL = f"WITH {duck.LEAGUE_CTE} SELECT league, page_id, entries FROM members"


def run_load_league_lists(spark: SparkSession, tables_dir: str, members_dir: str, unusable_dir: str) -> None:
    entries = read_table(spark, tables_dir, "league_entries")
    write_table(leagues.league_members(entries), members_dir)
    write_table(leagues.unusable_league_entries(entries), unusable_dir)


def league_link_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``league, page_id, cnt`` for members with at least one inbound edge."""
    return L.member_link_count(_edges(spark, tables_dir), _members(spark, tables_dir))


_LEAGUE_COUNTS_CTE = ("league_counts AS (SELECT m.league, m.page_id, count(*)::BIGINT AS cnt FROM members m "
                      "JOIN edges e ON e.dst = m.page_id GROUP BY m.league, m.page_id)")
LEAGUE_LINK_COUNT_SQL = (f"WITH {duck.LINKS_CTE}, {duck.LEAGUE_CTE}, {_LEAGUE_COUNTS_CTE} "
                         "SELECT league, page_id, cnt FROM league_counts")


def popularity_league_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``league, page_id, rank``: members ranked from 0 (least linked) by inbound edges."""
    return _ranked(spark, tables_dir).select("league", "page_id", "rank")


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rank_within_groups(league_link_count(spark, tables_dir))


POPULARITY_LEAGUE_SQL = (f"WITH {duck.LINKS_CTE}, {duck.LEAGUE_CTE}, {_LEAGUE_COUNTS_CTE} "
                         "SELECT league, page_id, (rank() OVER (PARTITION BY league ORDER BY cnt) - 1)::BIGINT "
                         "AS rank FROM league_counts")


def run_popularity_league_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``page<TAB>rank`` lines in one folder per league, ascending by ``(cnt, page_id)``."""
    ranked = _ranked(spark, tables_dir)
    lines = ranked.select("league", F.concat_ws("\t", F.col("page_id").cast("string"),
                                                F.col("rank").cast("string")).alias("value"),
                          "cnt", "page_id")
    (lines.orderBy("league", "cnt", "page_id").select("league", "value")
     .write.partitionBy("league").text(out_dir))


def malformed_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, line``: lines of the feed that name no source or an unreadable target, as delivered."""
    return link_quarantine(_classified(spark, tables_dir)).select("line_id", "line")


def unusable_league_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``league, member, entries``: list entries that name no page, as typed, and how often each occurs."""
    entries = leagues.classify_league_entries(read_table(spark, tables_dir, "league_entries"))
    return (entries.where(F.col("page_id").isNull()).groupBy("league", "member")
            .agg(F.count(F.lit(1)).alias("entries")))


def league_membership_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``league, member, rows, page_id, status`` for every distinct raw entry."""
    entries = leagues.classify_league_entries(read_table(spark, tables_dir, "league_entries"))
    pairs = entries.groupBy("league", "member").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.first("page_id").alias("page_id"))
    # A hub is one row before the join.
    linked = _edges(spark, tables_dir).select(F.col("dst").alias("_linked")).distinct()
    audited = pairs.join(linked, pairs["page_id"] == linked["_linked"], "left")
    status = (F.when(F.col("page_id").isNull(), F.lit("unusable"))
              .when(F.col("_linked").isNull(), F.lit("unlinked")).otherwise(F.lit("ranked")))
    return audited.select("league", "member", "rows", "page_id", status.alias("status"))


LEAGUE_MEMBERSHIP_AUDIT_SQL = (
    f"WITH {duck.LINKS_CTE}, {duck.LEAGUE_CTE}, "
    "pairs AS (SELECT league, member, count(*)::BIGINT AS rows, any_value(page_id) AS page_id "
    "FROM league_parsed GROUP BY league, member), linked AS (SELECT DISTINCT dst FROM edges) "
    "SELECT league, member, rows, page_id, CASE WHEN page_id IS NULL THEN 'unusable' "
    "WHEN page_id NOT IN (SELECT dst FROM linked) THEN 'unlinked' ELSE 'ranked' END AS status FROM pairs")


# --- titles of pages ----------------------------------------------------------------------

def orphan_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, line_no, text``: orphans with their title lines (NULLs if none)."""
    orphans = orphan_pages_job(spark, tables_dir)
    titles = (read_table(spark, tables_dir, "title_lines").where(F.col("page_id").isNotNull())
              .select("page_id", "line_no", "text"))
    return orphans.join(titles, "page_id", "left")


ORPHAN_PAGE_TITLES_SQL = (
    f"WITH {duck.LINKS_CTE} SELECT o.page_id, t.line_no, t.text FROM "
    "(SELECT page_id FROM pages WHERE has_line = 1 AND cnt = 0) o LEFT JOIN title_lines t ON t.page_id = o.page_id")


def top_popular_links_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, cnt, line_no, text``: the five most linked pages with their titles.

    The five chosen pages are broadcast into the scan of the title lines, so
    the titles are never shuffled.
    """
    top = top_popular_links_job(spark, tables_dir)
    titles = read_table(spark, tables_dir, "title_lines").select("page_id", "line_no", "text")
    matched = titles.join(F.broadcast(top.select("page_id")), "page_id")
    return top.join(matched, "page_id", "left").select("page_id", "cnt", "line_no", "text")


TOP_POPULAR_LINKS_WITH_TITLES_SQL = (
    f"WITH {duck.LINKS_CTE}, top AS (SELECT dst AS page_id, count(*)::BIGINT AS cnt FROM edges GROUP BY dst "
    f"ORDER BY cnt DESC, page_id DESC LIMIT {TOP_LINKS_N}) SELECT top.page_id, top.cnt, t.line_no, t.text "
    "FROM top LEFT JOIN title_lines t ON t.page_id = top.page_id")


# --- estimates ----------------------------------------------------------------------------

def approx_distinct_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``linked_pages``, the estimated number of distinct link targets."""
    return sketches.approx_distinct(_edges(spark, tables_dir), "dst", "linked_pages")


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``q, cnt``: quantiles of the in-degree over all pages, zeros included."""
    return sketches.approx_quantiles(link_count_all_pages(spark, tables_dir), "cnt")


def approx_top_popular_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, est``: pages receiving at least 0.1% of all links, with in-degrees."""
    hitters = sketches.heavy_hitters(_edges(spark, tables_dir), "dst")
    return hitters.select(F.col("dst").alias("page_id"), "est")
