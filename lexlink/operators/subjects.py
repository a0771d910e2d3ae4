"""What pages are about, by the words of their titles, and which words belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlink.functions.text import TITLE_TOKEN, normalize_word
from lexlink.operators.graph import connected_components
from lexlink.operators.joins import maybe_broadcast
from lexlink.operators.ranking import top_n_per_group
from lexlink.operators.text import remove_stopwords, title_words
from lexlink.session import checkpoint_root

SUGGESTIONS = 3
# Longest run of words that is looked up whole when names are searched in other names.
NAME_KEY_WORDS = 16
# Log-likelihood ratio that chance exceeds once in a thousand pairs (chi-squared, one degree of freedom).
PHRASE_SCORE = 10.83


def _log_likelihood(seen: Column, row: Column, column: Column, n: float) -> Column:
    """Dunning's log-likelihood ratio of a two-by-two table, given one cell, its row's and column's totals and all."""
    # All four cells differ from what chance gives by the same number. Its share of a large cell is tiny, so
    # log1p keeps digits that the logarithm of a ratio near 1 would lose.
    excess = seen - row * column / n

    def part(cell: Column, r: Column, c: Column, by: Column) -> Column:
        return F.when(cell > 0, cell * F.log1p(by * n / (r * c))).otherwise(0.0)

    return 2 * (part(seen, row, column, excess) + part(row - seen, row, n - column, -excess)
                + part(column - seen, n - row, column, -excess) + part(n - row - column + seen, n - row, n - column, excess))


def page_words(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``page_id, word``: each non-stop word of a page's titles once; lines without a page are skipped."""
    return title_words(lines.where(F.col("page_id").isNotNull()), stop_words, keep=["page_id"]).distinct()


def word_popularity(words: DataFrame, counts: DataFrame) -> DataFrame:
    """``word, pages, links``: pages that have the word, and the inbound links of these pages."""
    return (words.join(counts, "page_id", "left").groupBy("word")
            .agg(F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("links")))


def link_suggestions(words: DataFrame, pages: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """``page_id, position, suggested_page, word``: up to ``n`` popular pages that could link to an orphan.

    The subject of an orphan is the rarest of its words that another page has
    (the smaller word on ties). ``pages`` holds ``page_id, has_line, cnt``. Each
    word keeps only its ``n + 1`` most linked pages, one more because the orphan
    may be among them, so orphans and candidates are never paired in full.
    """
    checkpoint_root(words.sparkSession)
    linked = (words.where("word != ''").join(pages, "page_id", "left")
              .select("word", "page_id", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"),
                      F.coalesce(F.col("has_line") & (F.col("cnt") == 0), F.lit(False)).alias("orphan"))
              .checkpoint())
    best = (top_n_per_group(linked.select("word", "page_id", "cnt"), ["word"], "page_id", n + 1).groupBy("word")
            .agg(F.sort_array(F.collect_list(F.struct("cnt", "page_id")), asc=False).alias("best")))
    # Written first, so that Spark can split the rows of a frequent word in the next join.
    subjects = (linked.groupBy("word").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
                .join(best, "word").checkpoint())
    chosen = (linked.where("orphan").select("page_id", "word").join(subjects, "word")
              .groupBy("page_id").agg(F.min(F.struct("pages", "word", "best")).alias("subject")))
    others = F.slice(F.filter("subject.best", lambda p: p["page_id"] != F.col("page_id")), 1, n)
    return (chosen.select("page_id", F.posexplode(others).alias("at", "page"), "subject.word")
            .select("page_id", (F.col("at") + 1).cast("int").alias("position"),
                    F.col("page.page_id").alias("suggested_page"), "word"))


def word_pairs(lines: DataFrame, stop_words: DataFrame, col: str = "text") -> DataFrame:
    """``first_word, second_word`` for every two neighbouring title words; a stop word keeps its neighbours apart."""
    words = F.transform(F.regexp_extract_all(F.col(col), F.lit(TITLE_TOKEN), 0), normalize_word)
    pairs = (lines.select(words.alias("words"))
             .select(F.inline(F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct(
                 a.alias("first_word"), b.alias("second_word")))))
             .where("first_word != '' and second_word != ''"))
    return remove_stopwords(remove_stopwords(pairs, stop_words, "first_word"), stop_words, "second_word")


def phrases(pairs: DataFrame, least_score: float = PHRASE_SCORE) -> DataFrame:
    """``first_word, second_word, cnt, score``: pairs that are more frequent than chance would have it.

    ``score`` is Dunning's log-likelihood ratio of the two-by-two table of
    pairs with and without each word in its place. The totals per word are
    written before the joins, so that Spark can split the pairs of a frequent word.
    """
    checkpoint_root(pairs.sparkSession)
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    firsts = counts.groupBy("first_word").agg(F.sum("cnt").alias("a")).checkpoint()
    seconds = counts.groupBy("second_word").agg(F.sum("cnt").alias("b")).checkpoint()
    n = float(firsts.agg(F.sum("a")).first()[0] or 0)
    cnt, a, b = (F.col(c).cast("double") for c in ("cnt", "a", "b"))
    score = _log_likelihood(cnt, a, b, n)
    return (counts.join(firsts, "first_word").join(seconds, "second_word").where(cnt * n > a * b)
            .select("first_word", "second_word", "cnt", score.alias("score"))
            .where(F.col("score") > least_score))


def distinctive_words(counts: DataFrame, other: DataFrame, least_score: float = PHRASE_SCORE) -> DataFrame:
    """``word, cnt, saved_cnt, score``: words clearly more frequent in ``counts`` than in ``other`` (both ``word, cnt``)."""
    both = (counts.select("word", "cnt", F.lit(0).cast("bigint").alias("saved_cnt"))
            .unionByName(other.select("word", F.lit(0).cast("bigint").alias("cnt"), F.greatest("cnt", F.lit(0)).alias("saved_cnt")))
            .groupBy("word").agg(F.sum("cnt").alias("cnt"), F.sum("saved_cnt").alias("saved_cnt")))
    sums = both.agg(F.coalesce(F.sum("cnt"), F.lit(0)), F.coalesce(F.sum("saved_cnt"), F.lit(0))).first()
    total, n = F.lit(float(sums[0])), float(sums[0] + sums[1])
    cnt, column = F.col("cnt").cast("double"), (F.col("cnt") + F.col("saved_cnt")).cast("double")
    return (both.where(cnt * n > total * column).withColumn("score", _log_likelihood(cnt, total, column, n))
            .where(F.col("score") > least_score))


def page_names(lines: DataFrame) -> DataFrame:
    """``page_id, name``: the words of each title of a page, as a list; titles without words are left out."""
    words = F.filter(F.transform(F.regexp_extract_all(F.col("text"), F.lit(TITLE_TOKEN), 0), normalize_word),
                     lambda w: w != "")
    return (lines.where(F.col("page_id").isNotNull()).select("page_id", words.alias("name"))
            .where(F.size("name") > 0).distinct())


def duplicate_pages(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``page_id, keep_page, links``: pages that share a name, directly or over others, and which of them to keep.

    The most linked page stays, of equals the greater id; ``links`` are those of all
    pages of the group. Each page is tied to the smallest one with its name, so a
    name that many pages share gives as many ties, not pairs.
    """
    checkpoint_root(names.sparkSession)
    # Written first, so that Spark can split the rows of a frequent name in the join.
    shared = (names.groupBy("name").agg(F.min("page_id").alias("src"), F.max("page_id").alias("most"))
              .where("src < most").select("name", "src").checkpoint())
    ties = names.join(shared, "name").select("src", F.col("page_id").alias("dst")).checkpoint()
    groups = (connected_components(ties.select(F.col("dst").alias("page_id")), ties).join(counts, "page_id", "left")
              .withColumn("cnt", F.coalesce("cnt", F.lit(0)).cast("bigint")).checkpoint())
    kept = (groups.groupBy("component").agg(F.max(F.struct("cnt", "page_id"))["page_id"].alias("keep_page"),
                                            F.sum("cnt").alias("links")).checkpoint())
    return groups.join(kept, "component").where("page_id != keep_page").select("page_id", "keep_page", "links")


def unlinked_mentions(names: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, mentioned_page``: pages whose name holds another page's whole name, without a link to it.

    ``links`` holds ``src, dsts``, a list of targets per row. Names of one word, or
    of several pages, belong to no page. Every shorter run of up to
    ``NAME_KEY_WORDS`` words of a name is looked up among the names that belong to a
    page, by a digest, so that names do not travel with each of their runs. Longer
    names are found by their first words and then compared whole. Only the links
    of pages that mention others are taken out of their lists.
    """
    def digest(words: Column) -> Column:
        return F.unhex(F.md5(F.array_join(words, " ")))  # words hold no spaces

    def run_keys(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: digest(F.slice("name", i, n)))

    checkpoint_root(names.sparkSession)
    size = F.size("name")
    owned = (names.where(size > 1).groupBy("name").agg(F.min("page_id").alias("mentioned_page"),
                                                       F.max("page_id").alias("other"))
             .where("mentioned_page = other"))
    # Spark would take the runs for as small as their names and send them to every task.
    runs = F.flatten(F.transform(F.sequence(F.lit(2), F.least(size - 1, F.lit(NAME_KEY_WORDS))), run_keys))
    short = (names.where(size > 2).select("page_id", F.explode(runs).alias("key"))
             .join(owned.where(size <= NAME_KEY_WORDS).select("mentioned_page", digest(F.col("name")).alias("key"))
                   .hint("merge"), "key"))
    holders = names.where(size > NAME_KEY_WORDS + 1).select("page_id", "name", digest(F.col("name")).alias("name_key"))
    long = (holders.select("page_id", "name_key", size.alias("size"), F.posexplode(run_keys(F.lit(NAME_KEY_WORDS))).alias("at", "key"))
            .join(owned.where(size > NAME_KEY_WORDS)
                  .select("mentioned_page", size.alias("words"), digest(F.slice("name", 1, NAME_KEY_WORDS)).alias("key"),
                          digest(F.col("name")).alias("mention_key")).hint("merge"), "key")
            .where("at + words <= size AND words < size AND page_id != mentioned_page")
            .join(holders, ["page_id", "name_key"])
            .where(digest(F.slice("name", F.col("at") + 1, F.col("words"))) == F.col("mention_key")))
    pairs = (short.where("page_id != mentioned_page").select("page_id", "mentioned_page")
             .unionByName(long.select("page_id", "mentioned_page")).distinct().checkpoint())
    sources = maybe_broadcast(pairs.select(F.col("page_id").alias("src")).distinct())
    known = (links.join(sources, "src", "left_semi")
             .select(F.col("src").alias("page_id"), F.explode("dsts").alias("mentioned_page")))
    return pairs.join(known, ["page_id", "mentioned_page"], "left_anti")
