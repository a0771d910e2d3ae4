"""Link-graph operators: edges, in-degrees, orphans and league rankings.

The graph is a multigraph: repeated targets and self-links are edges and are
never removed before counting. In-degrees are ``groupBy`` counts whose partial
aggregation folds hub pages inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlink.operators.joins import is_small
from lexlink.operators.numbering import number_rows
from lexlink.operators.ranking import top_n

# A set of league member ids is shipped to every task only up to this many ids.
MEMBER_BROADCAST_ROWS = 2_000_000
# Successive fetches that are compared in one task.
FETCHES_PER_BLOCK = 10_000


def explode_links(adj: DataFrame, keep: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """One row per listed target: ``*keep, src, dst`` (and ``seq`` from 0 if asked)."""
    keep = keep or []
    if with_position:
        return (adj.select(*keep, "src", F.posexplode("dsts").alias("seq", "dst"))
                .withColumn("seq", F.col("seq").cast("int")))
    return adj.select(*keep, "src", F.explode("dsts").alias("dst"))


def link_count(edges: DataFrame) -> DataFrame:
    """``page_id, cnt``: in-degree of every page with at least one inbound edge."""
    return edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("cnt"))


def page_table(adj: DataFrame) -> DataFrame:
    """``page_id, has_line, cnt`` for every source of a line and every target.

    One explode of ``[src] + dsts`` per line marks the source and every target;
    one ``groupBy`` then yields in-degrees with zeros, orphans and dangling
    targets together.
    """
    # Position 0 of each list is the line's own source, later positions its targets.
    pages = F.concat(F.array(F.col("src")), F.col("dsts"))
    return (adj.select(F.posexplode(pages).alias("_pos", "page_id"))
            .groupBy("page_id")
            .agg((F.min("_pos") == 0).alias("has_line"),
                 F.count_if(F.col("_pos") > 0).cast("bigint").alias("cnt")))


def link_count_all_pages(adj: DataFrame) -> DataFrame:
    """``page_id, cnt`` for every page known to the feed, 0 for pages nothing links to."""
    return page_table(adj).select("page_id", "cnt")


def orphan_pages(adj: DataFrame) -> DataFrame:
    """``page_id`` of pages with a line of their own that no edge points at (self-links count)."""
    return page_table(adj).where(F.col("has_line") & (F.col("cnt") == 0)).select("page_id")


def dangling_targets(adj: DataFrame) -> DataFrame:
    """``page_id, cnt`` of linked pages without a well-formed line of their own."""
    return page_table(adj).where(~F.col("has_line")).select("page_id", "cnt")


def link_history(adj: DataFrame) -> DataFrame:
    """``src, dst, first_line, valid_from, valid_to, fetches``: from when to when each link existed.

    One row per link and unbroken run of fetches of ``src`` that list ``dst``.
    ``valid_to`` is the time of the next fetch, null while the link exists.
    Fetches are numbered over all pages at once and each is compared with the one
    before and the one after it in blocks of even size, so no window holds all fetches of one page, however
    often it was fetched. A link that neither of them lists is a run of its own. Of
    longer runs only the first and the last fetch are shuffled, to find each other.
    """
    fetches = number_rows(adj.select("src", "fetched_at", "line_id", F.array_distinct("dsts").alias("dsts")),
                          ["src", "fetched_at", "line_id"], "fetch")
    none = F.array().cast("array<bigint>")

    def marked(dsts: Column, begins: bool, ends: bool) -> Column:
        return F.transform(dsts, lambda d: F.struct(
            d.alias("dst"), F.lit(begins).alias("begins"), F.lit(ends).alias("ends")))

    def block(fetch: Column) -> Column:
        return F.floor(fetch / F.lit(FETCHES_PER_BLOCK))

    # The first and the last fetch of a block are copied to the block next to them.
    nearby = Window.partitionBy("block").orderBy("fetch")
    last, following = (F.when(step("src").over(nearby) == F.col("src"), step(F.struct("fetched_at", "dsts")).over(nearby))
                       for step in (F.lag, F.lead))
    compared = (fetches.select("*", F.explode(F.sequence(block(F.col("fetch") - 1), block(F.col("fetch") + 1))).alias("block"))
                .select("*", last.alias("last"), following.alias("following")).where(F.col("block") == block(F.col("fetch")))
                .select("src", "fetch", "line_id", "fetched_at", F.col("following.fetched_at").alias("next_at"),
                        F.array_except("dsts", F.coalesce("last.dsts", none)).alias("begun"),
                        F.array_except("dsts", F.coalesce("following.dsts", none)).alias("ended")))
    ends = compared.select("src", "fetch", "line_id", "fetched_at", "next_at", F.inline(F.concat(
        marked(F.array_intersect("begun", "ended"), True, True), marked(F.array_except("begun", "ended"), True, False),
        marked(F.array_except("ended", "begun"), False, True))))
    single = ends.where("begins AND ends").select(
        "src", "dst", F.col("line_id").alias("first_line"), F.col("fetched_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"), F.lit(1).cast("bigint").alias("fetches"))
    # Beginnings and ends of one link take turns.
    in_order = Window.partitionBy("src", "dst").orderBy("fetch")
    longer = (ends.where("NOT (begins AND ends)")
              .select("src", "dst", "begins", F.col("line_id").alias("first_line"), F.col("fetched_at").alias("valid_from"),
                      F.lead("next_at").over(in_order).alias("valid_to"),
                      (F.lead("fetch").over(in_order) - F.col("fetch") + 1).alias("fetches"))
              .where("begins").drop("begins"))
    return single.unionByName(longer)


def member_link_count(edges: DataFrame, members: DataFrame) -> DataFrame:
    """``league, page_id, cnt`` for members with at least one inbound edge.

    A small member set is broadcast and filters the edges before counting. A
    large one is joined after the in-degrees are counted, when every page is a
    single row, so hub pages cause no skew in the join.
    """
    ids = members.select("page_id").distinct()
    if is_small(ids, MEMBER_BROADCAST_ROWS):
        hit = edges.join(F.broadcast(ids), edges["dst"] == ids["page_id"], "left_semi")
        counts = link_count(hit)
    else:
        counts = link_count(edges)
    return members.select("league", "page_id").join(counts, "page_id").select("league", "page_id", "cnt")


def league_links(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Edges that point at a page of ``league`` (``page_id``); a repeated id has no effect."""
    ids = league.select("page_id").where(F.col("page_id").isNotNull()).distinct()
    side = F.broadcast(ids) if is_small(ids, MEMBER_BROADCAST_ROWS) else ids
    return edges.join(side, edges["dst"] == side["page_id"], "left_semi")


def league_link_count(edges: DataFrame, league: DataFrame) -> DataFrame:
    """``page_id, cnt``: in-degree of the linked pages of one league list."""
    return link_count(league_links(edges, league))


def popularity_league(edges: DataFrame, league: DataFrame) -> DataFrame:
    """``page_id, rank`` for one league list, ordered by ``(cnt, page_id)``; unlinked pages are omitted."""
    counts = league_link_count(edges, league).withColumn("_league", F.lit(0))
    ranked = rank_within_groups(counts, "_league")
    return ranked.orderBy("cnt", "page_id").select("page_id", "rank")


def top_popular_links(edges: DataFrame, n: int = 10) -> DataFrame:
    """``page_id, cnt``: the ``n`` greatest ``(cnt, page_id)`` pairs, ascending."""
    return top_n(link_count(edges), "page_id", n)


def league_cube(daily: DataFrame, members: DataFrame) -> DataFrame:
    """``league, day, links, pages``: inbound links of members by league and day, by either, and in total.

    ``daily`` holds ``day, page_id, cnt``, so a hub is one row a day before it meets
    its leagues. A null league or day stands for all of them. A link to a member of
    several leagues counts in each; a page counts once per row.
    """
    return (daily.join(members.select("league", "page_id"), "page_id").cube("league", "day")
            .agg(F.sum("cnt").alias("links"), F.count_distinct("page_id").alias("pages")))


def rank_within_groups(counts: DataFrame, group: str = "league", cnt: str = "cnt") -> DataFrame:
    """Add ``rank``: the number of rows of the same group with a strictly smaller ``cnt``.

    Ties share a rank and leave a gap. The running sum runs over the histogram
    of distinct counts per group and is joined back, so a group holding a third
    of all rows never reaches one task whole.
    """
    hist = counts.groupBy(group, cnt).agg(F.count(F.lit(1)).alias("_same"))
    smaller = Window.partitionBy(group).orderBy(cnt).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(group, cnt, F.coalesce(F.sum("_same").over(smaller), F.lit(0))
                        .cast("bigint").alias("rank"))
    return counts.join(ranks, [group, cnt])
