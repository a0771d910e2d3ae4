"""What was last known at a moment: joins by time over one sorted pass.

Pairing every row of one side with all earlier rows of the other grows with the
square of a busy key. Here both sides are put in one order instead, and each row
takes over the last value before it. The order is cut into even ranges, so a key
with a third of all rows spreads over many tasks; each range starts with the last
value of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlink.session import checkpoint_root

HOUR = 3_600_000_000  # microseconds


def carry_forward(df: DataFrame, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``values``, the last non-null value up to and including each row in ``order``.

    The values of all keys follow each other, so a value should tell which key it belongs to.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Fixed once, so that a task run again after a lost executor finds the same ranges.
    ranged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
              .select("*", *(value.alias(name) for name, value in values.items())))
    places = F.struct(*order)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ends = (ranged.groupBy("_range").agg(*(F.max_by(name, F.when(F.col(name).isNotNull(), places)).alias(name)
                                           for name in values))
            .select("_range", *(F.last(name, ignorenulls=True).over(before).alias(f"_{name}") for name in values)))
    here = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(ends), "_range")
            .select(*df.columns, *(F.coalesce(F.last(name, ignorenulls=True).over(here), F.col(f"_{name}")).alias(name)
                                   for name in values)))


def target_ages(adj: DataFrame) -> DataFrame:
    """``line_id, dst, copy_line_id, age_seconds``: the latest copy of each target when a link to it was fetched.

    A fetch at the same time counts as a copy, with age 0. Both columns are null if
    the target had not been fetched by then. Repeated targets of a line give one row.
    """
    fetches = adj.select(F.col("src").alias("page"), "fetched_at", F.lit(0).alias("is_link"), "line_id")
    links = adj.select(F.explode(F.array_distinct("dsts")).alias("page"), "fetched_at", F.lit(1).alias("is_link"),
                       "line_id")
    copy = F.when(F.col("is_link") == 0, F.struct("page", "fetched_at", "line_id"))
    known = carry_forward(fetches.unionByName(links), ["page", "fetched_at", "is_link", "line_id"], {"copy": copy})
    fetched = F.when(F.col("copy.page") == F.col("page"), F.col("copy"))
    age = F.floor((F.unix_micros("fetched_at") - F.unix_micros(fetched["fetched_at"])) / 1_000_000)
    return (known.where("is_link = 1")
            .select("line_id", F.col("page").alias("dst"), fetched["line_id"].alias("copy_line_id"),
                    age.alias("age_seconds")))


def mutual_periods(history: DataFrame) -> DataFrame:
    """``page_a, page_b, mutual_from, mutual_to``: when two pages linked to each other at the same time.

    ``history`` holds the periods of each link, as ``link_history`` gives them. Those
    of one link never overlap, so a period can share its start only with the latest
    period of the opposite link that began by then. Periods that only touch share nothing.
    The periods of two pages are shuffled once and passed in order of time.
    """
    periods = (history.where("src <> dst AND (valid_to IS NULL OR valid_to > valid_from)")
               .select(F.least("src", "dst").alias("page_a"), F.greatest("src", "dst").alias("page_b"),
                       "valid_from", (F.col("src") < F.col("dst")).alias("forward"), "valid_to"))
    so_far = (Window.partitionBy("page_a", "page_b").orderBy("valid_from", "forward")
              .rowsBetween(Window.unboundedPreceding, 0))
    period = F.struct("valid_to")

    def latest(which: Column) -> Column:
        return F.last(F.when(which, period), ignorenulls=True).over(so_far)

    known = periods.select("*", latest(F.col("forward")).alias("there"), latest(~F.col("forward")).alias("back"))
    return (known.withColumn("other", F.when(F.col("forward"), F.col("back")).otherwise(F.col("there")))
            .where("other IS NOT NULL AND (other.valid_to IS NULL OR other.valid_to > valid_from)")
            .select("page_a", "page_b", F.col("valid_from").alias("mutual_from"),
                    F.least("valid_to", "other.valid_to").alias("mutual_to")))


def fetch_sessions(adj: DataFrame) -> DataFrame:
    """``page_id, started_at, ended_at, fetches``: runs of fetches of a page with less than an hour between them.

    Fetches within one clock hour always belong together, so they are added up
    before the shuffle. What is left of a page is at most one row an hour.
    """
    hour = F.floor(F.unix_micros("fetched_at") / HOUR)
    hours = (adj.groupBy(F.col("src").alias("page_id"), hour.alias("hour"))
             .agg(F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"),
                  F.count(F.lit(1)).alias("fetches")))
    in_order = Window.partitionBy("page_id").orderBy("hour")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (hours.withColumn("starts", F.coalesce(gap >= HOUR, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("starts").over(in_order)).groupBy("page_id", "session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("fetches").alias("fetches")).drop("session"))


def trending_pages(daily: DataFrame, first_day: Column, last_day: Column, span: int = 7) -> DataFrame:
    """``day, page_id, recent, before``: pages that gained more links in ``span`` days than in those before.

    ``daily`` holds ``day, page_id, cnt``, from ``first_day`` to ``last_day``. A count
    enters the recent sum on its day, moves to the earlier one ``span`` days later
    and leaves it after as many again. Between such changes the sums stay the same,
    so days get rows of their own only where the page is trending. A page has at most
    three changes for each day of the history.
    """
    cnt, none = F.col("cnt"), F.lit(0)
    changes = F.inline(F.array(*(
        F.struct(F.date_add("day", days).alias("day"), recent.alias("recent"), before.alias("before"))
        for days, recent, before in ((0, cnt, none), (span, -cnt, cnt), (2 * span, none, -cnt)))))
    so_far = Window.partitionBy("page_id").orderBy("day")
    sums = (daily.repartition("page_id").select("page_id", changes).groupBy("page_id", "day")
            .agg(F.sum("recent").alias("recent"), F.sum("before").alias("before"))
            .select("page_id", "day", F.lead("day").over(so_far).alias("until"),
                    F.sum("recent").over(so_far).alias("recent"), F.sum("before").over(so_far).alias("before"))
            .where("recent > before"))
    return (sums.select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "page_id", "recent", "before")
            .where((F.col("day") <= last_day) & (F.col("day") >= F.date_add(first_day, 2 * span - 1))))
