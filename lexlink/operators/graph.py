"""Iterative graph algorithms on the link multigraph, one Spark job per round.

Each round is a join and an aggregation over DataFrames. Every round's result
is written with a reliable checkpoint, so the plan of the next round starts
from stored rows and a lost executor recomputes at most the current round.
Only scalars (a count, a sum, a maximum) reach the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlink.operators.joins import maybe_broadcast
from lexlink.session import checkpoint_root, free_finished_work

# A frontier up to this many pages is broadcast into the edge scan.
FRONTIER_BROADCAST_ROWS = 1_000_000
# Pages per partition of the PageRank tables.
NODES_PER_PARTITION = 50_000
# Distinct links of one source page that stay together.
LINKS_PER_SPLIT = 100_000
# The files of finished rounds are deleted this often.
FREE_EVERY = 4


class _Rounds:
    """Checkpoints the DataFrame of each round.

    A round's plan refers to the previous round more than once (a join and an
    aggregate of it), so without cutting the lineage every round the plan
    doubles in size per round. What finished rounds left on disk is deleted
    every few rounds.
    """

    def __init__(self, spark):
        checkpoint_root(spark)
        self.spark = spark
        self.kept = 0
        self.previous: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        # Cached first, so writing the checkpoint reads the rows computed for it.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        df = cached.checkpoint(eager=True)
        cached.unpersist()
        self.previous.append(df)
        if len(self.previous) > 2:
            self.previous.pop(0).unpersist()
        self.kept += 1
        if self.kept % FREE_EVERY == 0:
            free_finished_work(self.spark)
        return df

    def close(self) -> None:
        for df in self.previous[:-1]:
            df.unpersist()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-5,
             max_rounds: int = 1000, links_per_split: int = LINKS_PER_SPLIT) -> DataFrame:
    """``page_id, score`` by weighted PageRank; scores sum to 1.

    ``nodes`` holds ``page_id``; ``edges`` holds ``src, dst`` with one row per
    link, so repeated links weigh more. Pages without out-links spread their
    score evenly over all pages. Rounds stop when no score changes by more
    than ``tolerance`` relative to itself; the remaining error is then a few
    times ``tolerance``. If ``max_rounds`` pass before that, an error is raised.

    The links of a page with more than ``links_per_split`` of them are dealt
    over several partitions, each of which gets a copy of the page's score.
    """
    spark = nodes.sparkSession
    rounds = _Rounds(spark)
    weights = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_w"))
    out_weight = weights.groupBy("src").agg(
        F.sum("_w").alias("_out"), F.ceil(F.count(F.lit(1)) / links_per_split).cast("int").alias("_splits"))
    nodes = nodes.select("page_id").distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select("page_id", F.lit(0.0).alias("score"))
    # About NODES_PER_PARTITION pages each, and never fewer than the session runs at once.
    parts = max(spark.sparkContext.defaultParallelism, -(-n // NODES_PER_PARTITION))
    transitions = (weights.join(out_weight, "src")
                   .select("src", F.pmod(F.xxhash64("dst"), F.col("_splits")).cast("int").alias("_split"), "dst",
                           (F.col("_w") / F.col("_out")).alias("_p"))
                   .repartition(parts, "src", "_split")
                   .persist(StorageLevel.MEMORY_AND_DISK))
    node_table = (nodes
                  .join(out_weight.select(F.col("src").alias("page_id"), "_splits"), "page_id", "left")
                  .select("page_id", F.col("_splits").isNull().alias("_dangling"), "_splits")
                  .repartition(parts, "page_id")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    ranks = rounds.keep(node_table.select("page_id", "_dangling", "_splits", F.lit(1.0 / n).alias("score")))
    dangling_mass = ranks.where("_dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_rounds):
        # The links keep their layout; only scores and contributions are shuffled.
        scores = ranks.select(F.col("page_id").alias("src"), "score",
                              F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)).alias("_split"))
        contrib = (transitions.join(scores.hint("shuffle_hash"), ["src", "_split"])
                   .groupBy(F.col("dst").alias("page_id"))
                   .agg(F.sum(F.col("score") * F.col("_p")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib.hint("shuffle_hash"), "page_id", "left")
               .select("page_id", "_dangling", "_splits", F.col("score").alias("_old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")))
        new = rounds.keep(new)
        stats = new.agg(F.sum(F.when(F.col("_dangling"), F.col("score"))).alias("d"),
                        F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("delta")).first()
        dangling_mass = stats["d"] or 0.0
        ranks = new.select("page_id", "_dangling", "_splits", "score")
        if stats["delta"] is not None and stats["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds")
    rounds.close()
    transitions.unpersist()
    node_table.unpersist()
    return ranks.select("page_id", "score")


# The reached set is rebuilt from the per-round frontiers and collapsed this often.
COLLAPSE_EVERY = 8


def hop_distances(seeds: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``page_id, hops``: fewest forward links from any seed; seeds have 0.

    Breadth-first rounds: the frontier joins the links on their source and pages
    already reached are removed with an anti-join. The links are dealt by source
    once and cached, so only the frontier moves: a small one is broadcast, a
    large one shuffled to them. The links of a page with very many of them are
    dealt over several partitions. Each frontier is checkpointed; the reached set
    is the union of the stored frontiers, collapsed into one checkpoint every few
    rounds, so plans grow by one scan per round and never double.
    """
    spark = seeds.sparkSession
    checkpoint_root(spark)
    edges = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    # At most one row for LINKS_PER_SPLIT links.
    hubs = F.broadcast(edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / LINKS_PER_SPLIT).cast("int").alias("_splits"))
                       .where("_splits > 1").checkpoint(eager=True))
    split = F.pmod(F.xxhash64("dst"), F.coalesce("_splits", F.lit(1))).cast("int")
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    links = (edges.join(hubs, "src", "left").select("src", split.alias("_split"), "dst")
             .repartition(parts, "src", "_split").persist(StorageLevel.MEMORY_AND_DISK))
    links.count()
    edges.unpersist()
    frontier = seeds.select("page_id").distinct().checkpoint(eager=True)
    layers = [frontier.select("page_id", F.lit(0).alias("hops"))]
    size = frontier.count()
    hop = 0
    while size > 0 and (max_rounds is None or hop < max_rounds):
        hop += 1
        reached = reduce(DataFrame.unionByName, layers)
        front = frontier.select(F.col("page_id").alias("src"))
        if size <= FRONTIER_BROADCAST_ROWS:
            found = links.join(F.broadcast(front), "src", "left_semi")
        else:
            dealt = front.join(hubs, "src", "left").select(
                "src", F.explode(F.sequence(F.lit(0), F.coalesce("_splits", F.lit(1)) - 1)).alias("_split"))
            found = links.join(dealt.hint("shuffle_hash"), ["src", "_split"], "left_semi")
        frontier = (found.select(F.col("dst").alias("page_id")).distinct()
                    .join(reached.select("page_id"), "page_id", "left_anti")
                    .checkpoint(eager=True))
        size = frontier.count()
        layers.append(frontier.select("page_id", F.lit(hop).alias("hops")))
        if len(layers) > COLLAPSE_EVERY:
            layers = [reduce(DataFrame.unionByName, layers).checkpoint(eager=True)]
            free_finished_work(spark)
    links.unpersist()
    return reduce(DataFrame.unionByName, layers).select("page_id", F.col("hops").cast("int").alias("hops"))


def _symmetric(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _star_labels(edges: DataFrame, max_rounds: int) -> DataFrame:
    """``u, label``: the smallest id of the component of each page with a link to another page.

    Alternates the large-star and small-star rounds of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014), which converge in
    O(log^2 n) rounds. After each pair of rounds every page takes the smallest
    id among itself and its neighbours; the result is final once no edge joins
    two different labels.

    The smallest neighbours are written before each join. Both sides of the
    join are then plain shuffles, and Spark splits the many rows of a hub.
    """
    rounds = _Rounds(edges.sparkSession)
    sym = rounds.keep(_symmetric(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    for _ in range(max_rounds):
        # Large star: link every larger neighbour of u to the smallest id around u.
        low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint(eager=True)
        large = (sym.join(low, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("a"), F.col("m").alias("b")))
        sym = rounds.keep(_symmetric(large))
        # Small star: link u and its smaller neighbours to the smallest of them.
        smaller = sym.where(F.col("v") < F.col("u"))
        low = smaller.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
        small = (smaller.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))))
        sym = rounds.keep(_symmetric(small))
        labels = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")).checkpoint(eager=True)
        mismatched = (sym.join(labels.select("u", F.col("label").alias("lu")), "u")
                      .join(labels.select(F.col("u").alias("v"), F.col("label").alias("lv")), "v")
                      .where(F.col("lu") != F.col("lv")))
        if mismatched.limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"Connected components have not converged after {max_rounds} rounds")
    rounds.close()
    return labels


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``page_id, component``: the smallest page id of each undirected component.

    A few links of each page already join most pages, so the rounds first run
    over two links a page: to its smallest and its largest neighbour. All links
    are then read once more for those between two of the groups found, and the
    groups are joined by further rounds over these. Pages without links to
    other pages label themselves. If ``max_rounds`` pass before either is done,
    an error is raised.
    """
    links = edges.select("src", "dst").where("src <> dst").persist(StorageLevel.MEMORY_AND_DISK)
    ends = F.inline(F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")),
                            F.struct(F.col("dst").alias("u"), F.col("src").alias("v"))))
    few = (links.select(ends).groupBy("u").agg(F.array(F.min("v"), F.max("v")).alias("vs"))
           .select(F.col("u").alias("src"), F.explode("vs").alias("dst")))
    labels = _star_labels(few, max_rounds)
    largest = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label").first()
    if largest:
        # Links inside the largest group need no look at their groups.
        others = maybe_broadcast(labels.where(F.col("label") != largest["label"]))
        between = (links.join(others.select(F.col("u").alias("src"), F.col("label").alias("a")), "src", "left")
                   .join(others.select(F.col("u").alias("dst"), F.col("label").alias("b")), "dst", "left")
                   .where("NOT a <=> b")
                   .select(F.coalesce("a", F.lit(largest["label"])).alias("src"),
                           F.coalesce("b", F.lit(largest["label"])).alias("dst")).distinct().checkpoint(eager=True))
        if not between.isEmpty():
            joined = _star_labels(between, max_rounds).select(F.col("u").alias("label"), F.col("label").alias("lower"))
            labels = labels.join(joined, "label", "left").select("u", F.coalesce("lower", "label").alias("label"))
    links.unpersist()
    result = (nodes.select("page_id").distinct()
              .join(labels.select(F.col("u").alias("page_id"), "label"), "page_id", "left"))
    return result.select("page_id", F.coalesce("label", F.col("page_id")).alias("component"))


def _lowest_reaching(links: DataFrame, colours: DataFrame) -> DataFrame:
    """``page_id, colour``: the lowest starting colour among a page and all pages with a path to it."""
    rounds = _Rounds(links.sparkSession)
    colours = rounds.keep(colours.select("page_id", "colour", F.lit(True).alias("changed")))
    while not colours.where("changed").isEmpty():
        offers = (links.join(colours.where("changed").select(F.col("page_id").alias("src"), "colour"), "src")
                  .groupBy(F.col("dst").alias("page_id")).agg(F.min("colour").alias("offer")))
        colours = rounds.keep(colours.join(offers, "page_id", "left").select(
            "page_id", F.least("colour", "offer").alias("colour"),
            F.coalesce(F.col("offer") < F.col("colour"), F.lit(False)).alias("changed")))
    rounds.close()
    return colours.select("page_id", "colour")


def _reached_around(start: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``page_id`` of the pages that ``start`` leads to, and of those that lead to it; both include it."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return hop_distances(start, edges).select("page_id"), hop_distances(start, back).select("page_id")


def _busiest_group(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, int] | None:
    """The group of the page with most links in and out, what it leads to, what leads to it, and how
    many pages outside it could still be in a group; None without a page that has both."""
    ends = F.inline(F.array(F.struct(F.col("src").alias("page_id"), F.lit(1).alias("leaving"), F.lit(0).alias("coming")),
                            F.struct(F.col("dst").alias("page_id"), F.lit(0).alias("leaving"), F.lit(1).alias("coming"))))
    both = (edges.where("src <> dst").select(ends).groupBy("page_id")
            .agg(F.least(F.sum("leaving"), F.sum("coming")).alias("n")).where("n > 0").checkpoint(eager=True))
    start = both.orderBy(F.desc("n"), "page_id").select("page_id").limit(1)
    if start.isEmpty():
        return None
    after, before = _reached_around(start, edges)
    group = after.join(before, "page_id", "left_semi").checkpoint(eager=True)
    return group, after, before, both.join(group, "page_id", "left_anti").count()


def largest_strong_group(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``page_id`` of the most pages that all reach each other by directed paths.

    Among groups of equal size the one with the smallest id is taken; without
    any cycle between pages that is the smallest page alone. The group around the
    page with most links in both directions is looked at first. Unless too few
    pages are left for a larger one, all groups are found by colouring (Orzan, "On
    Distributed Verification and Verified Distribution", 2004): every page
    takes the lowest random colour that reaches it, and the pages that lead back
    to the colour's own page form a group. Groups found are removed and the rest
    is coloured anew, until too few pages are left for a larger group.
    """
    busiest = _busiest_group(edges)
    if busiest and busiest[3] < busiest[0].count() > 1:
        return busiest[0]
    return _largest_by_colour(nodes, edges)


def _largest_by_colour(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The result of ``largest_strong_group``, by colouring alone."""
    checkpoint_root(nodes.sparkSession)
    links = edges.select("src", "dst").where("src != dst").distinct().checkpoint()
    smallest = nodes.agg(F.min("page_id")).first()[0]
    best, size = nodes.where(F.col("page_id") == F.lit(smallest)).select("page_id").distinct(), 1
    attempt = 0
    while True:
        pages = links.select(F.col("src").alias("page_id")).distinct()
        # Only a page with links in both directions can be in a group with others.
        if pages.join(links.select(F.col("dst").alias("page_id")), "page_id", "left_semi").count() < max(size, 2):
            return best
        attempt += 1
        # The hash of a single whole number is unique, so no two pages start with one colour.
        own = F.xxhash64(F.col("page_id").bitwiseXOR(F.lit(attempt)))
        pages = pages.union(links.select("dst")).distinct()
        colours = _lowest_reaching(links, pages.select("page_id", own.alias("colour")))
        inside = (links.join(colours.select(F.col("page_id").alias("src"), F.col("colour").alias("a")), "src")
                  .join(colours.select(F.col("page_id").alias("dst"), F.col("colour").alias("b")), "dst")
                  .where("a = b").select("src", "dst").checkpoint())
        roots = colours.where(F.col("colour") == own).select("page_id")
        found = (hop_distances(roots, inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                 .join(colours, "page_id").select("page_id", "colour").checkpoint())
        top = (found.groupBy("colour").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first"))
               .orderBy(F.desc("n"), "first").first())
        if (top["n"], -top["first"]) > (size, -smallest):
            best, size, smallest = found.where(F.col("colour") == top["colour"]).select("page_id"), top["n"], top["first"]
        links = (inside.join(found.select(F.col("page_id").alias("src")), "src", "left_anti")
                 .join(found.select(F.col("page_id").alias("dst")), "dst", "left_anti").select("src", "dst").checkpoint())


def bow_tie(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``page_id, part``: ``core``, ``in``, ``out``, ``tendril`` or ``island``.

    The core is the largest group of pages that reach each other. ``in`` leads
    to it and ``out`` is led to; a tendril is joined to it only if directions are
    ignored, an island not at all.
    """
    nodes = nodes.select("page_id").distinct()
    if nodes.isEmpty():
        return nodes.select("page_id", F.lit("core").alias("part"))
    edges = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    busiest = _busiest_group(edges)
    if busiest and busiest[3] < busiest[0].count() > 1:
        core, after, before, _ = busiest
    else:
        core = _largest_by_colour(nodes, edges).checkpoint(eager=True)
        after, before = _reached_around(core, edges)
    joined = connected_components(nodes, edges)
    edges.unpersist()
    label = joined.join(core, "page_id", "left_semi").first()["component"]
    part = (F.when(F.col("core"), "core").when(F.col("before"), "in").when(F.col("after"), "out")
            .when(F.col("component") == F.lit(label), "tendril")
            .otherwise("island"))
    for name, pages in (("core", core), ("after", after), ("before", before)):
        joined = joined.join(pages.withColumn(name, F.lit(True)), "page_id", "left")
    return joined.select("page_id", part.alias("part"))


__all__ = ["pagerank", "hop_distances", "connected_components", "largest_strong_group", "bow_tie"]
