"""Jobs that relate title words to each other and to the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators import links as L
from lexlink.operators import subjects as S
from lexlink.operators.text import remove_stopwords
from lexlink.plans import duck, saved_counts, titles
from lexlink.plans.links import _adjacency, link_count
from lexlink.sources.lines import write_table
from lexlink.sources.tables import read_table


def _page_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.page_words(read_table(spark, tables_dir, "title_lines"), read_table(spark, tables_dir, "stop_words"))


_PAGE_WORDS_CTE = (f"{duck.TITLE_WORDS_CTE}, page_words AS (SELECT DISTINCT page_id, word FROM kept "
                   "JOIN title_lines USING (line_no) WHERE page_id IS NOT NULL)")


def word_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, pages, links``: which title words attract links."""
    return S.word_popularity(_page_words(spark, tables_dir), link_count(spark, tables_dir))


WORD_POPULARITY_SQL = (
    f"WITH {duck.LINKS_CTE}, {_PAGE_WORDS_CTE} SELECT word, count(*)::BIGINT AS pages, "
    "coalesce(sum(cnt), 0)::BIGINT AS links FROM page_words LEFT JOIN pages USING (page_id) GROUP BY word")


def run_word_popularity_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(word_popularity_job(spark, tables_dir), out_dir)


def orphan_link_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, position, suggested_page, word``: popular pages on an orphan's subject that could link to it."""
    return S.link_suggestions(_page_words(spark, tables_dir), L.page_table(_adjacency(spark, tables_dir)))


ORPHAN_LINK_SUGGESTIONS_SQL = (
    f"WITH {duck.LINKS_CTE}, {_PAGE_WORDS_CTE}, "
    "sizes AS (SELECT word, count(*) AS n FROM page_words WHERE word != '' GROUP BY word HAVING count(*) > 1), "
    "subject AS (SELECT page_id, word FROM page_words JOIN sizes USING (word) JOIN pages USING (page_id) "
    "WHERE has_line = 1 AND cnt = 0 QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY n, word) = 1), "
    "ranked AS (SELECT s.page_id, w.page_id AS suggested_page, s.word, row_number() OVER (PARTITION BY s.page_id "
    "ORDER BY coalesce(p.cnt, 0) DESC, w.page_id DESC) AS position FROM subject s JOIN page_words w "
    "ON w.word = s.word AND w.page_id != s.page_id LEFT JOIN pages p ON p.page_id = w.page_id) "
    f"SELECT page_id, position::INT AS position, suggested_page, word FROM ranked WHERE position <= {S.SUGGESTIONS}")


def run_orphan_link_suggestions_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(orphan_link_suggestions_job(spark, tables_dir), out_dir)


def title_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``first_word, second_word, cnt, score``: neighbouring title words that belong together."""
    return S.phrases(S.word_pairs(read_table(spark, tables_dir, "title_lines"),
                                  read_table(spark, tables_dir, "stop_words")))


TITLE_PHRASES_SQL = (
    f"WITH {duck.TITLE_WORDS_CTE}, pairs AS (SELECT a.word AS first_word, b.word AS second_word, "
    "count(*)::DOUBLE AS o FROM kept a JOIN kept b ON a.line_no = b.line_no AND b.seq = a.seq + 1 "
    "WHERE a.word != '' AND b.word != '' GROUP BY ALL), "
    "t AS (SELECT *, sum(o) OVER (PARTITION BY first_word) AS r, sum(o) OVER (PARTITION BY second_word) AS c, "
    "sum(o) OVER () AS n FROM pairs), "
    "cells AS (SELECT first_word, second_word, o, r * c / n AS e, unnest([o, r - o, c - o, n - r - c + o]) AS seen, "
    "unnest([r * c / n, r * (n - c) / n, (n - r) * c / n, (n - r) * (n - c) / n]) AS expected FROM t) "
    "SELECT first_word, second_word, any_value(o)::BIGINT AS cnt, "
    "2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS score FROM cells WHERE o > e "
    f"GROUP BY first_word, second_word HAVING score > {S.PHRASE_SCORE}")


def run_title_phrases_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(title_phrases_job(spark, tables_dir), out_dir)


def distinctive_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt, saved_cnt, score``: words that set this title corpus apart from those of earlier saved runs."""
    saved = remove_stopwords(saved_counts.merge_saved_word_counts(spark, tables_dir),
                             read_table(spark, tables_dir, "stop_words"))
    return S.distinctive_words(titles.title_count_job(spark, tables_dir), saved)


DISTINCTIVE_WORDS_SQL = (
    f"WITH {duck.TITLE_WORDS_CTE}, {duck.COUNTS_CTE}, earlier AS (SELECT key AS word, greatest(sum(cnt), 0) AS cnt FROM saved "
    "WHERE kind = 'word' AND key NOT IN (SELECT word FROM stops) GROUP BY key), "
    "both_ AS (SELECT word, coalesce(t.cnt, 0)::DOUBLE AS a, coalesce(e.cnt, 0)::DOUBLE AS b "
    "FROM title_counts t FULL JOIN earlier e USING (word)), "
    "sums AS (SELECT *, sum(a) OVER () AS t, sum(b) OVER () AS s FROM both_), "
    "cells AS (SELECT word, a, b, unnest([a, b, t - a, s - b]) AS seen, unnest([t * (a + b), s * (a + b), "
    "t * (t + s - a - b), s * (t + s - a - b)]) / (t + s) AS expected FROM sums WHERE a > t * (a + b) / (t + s)) "
    "SELECT word, any_value(a)::BIGINT AS cnt, any_value(b)::BIGINT AS saved_cnt, "
    "2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS score FROM cells "
    f"GROUP BY word HAVING score > {S.PHRASE_SCORE}")


def run_distinctive_words_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(distinctive_words_job(spark, tables_dir), out_dir)


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.page_names(read_table(spark, tables_dir, "title_lines"))


_NAMES_CTE = ("names AS (SELECT DISTINCT page_id, name FROM (SELECT line_no, list(word ORDER BY seq) AS name "
              "FROM title_words WHERE word != '' GROUP BY line_no) JOIN title_lines USING (line_no) "
              "WHERE page_id IS NOT NULL)")


def duplicate_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, keep_page, links``: pages whose titles differ only in case and punctuation, and which one to keep."""
    return S.duplicate_pages(_names(spark, tables_dir), link_count(spark, tables_dir))


DUPLICATE_PAGES_SQL = (
    f"WITH RECURSIVE {duck.TITLE_WORDS_CTE}, {duck.LINKS_CTE}, {_NAMES_CTE}, "
    "pairs AS (SELECT DISTINCT a.page_id AS a, b.page_id AS b FROM names a JOIN names b USING (name) WHERE a.page_id != b.page_id), "
    "reach AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a), "
    "grouped AS (SELECT a AS page_id, least(a, min(b)) AS component FROM reach GROUP BY a), "
    "linked AS (SELECT g.page_id, component, coalesce(cnt, 0) AS cnt FROM grouped g LEFT JOIN pages p ON p.page_id = g.page_id), "
    "chosen AS (SELECT component, arg_max(page_id, (cnt, page_id)) AS keep_page, sum(cnt)::BIGINT AS links "
    "FROM linked GROUP BY component) "
    "SELECT page_id, keep_page, links FROM linked JOIN chosen USING (component) WHERE page_id != keep_page")


def run_duplicate_pages_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(duplicate_pages_job(spark, tables_dir), out_dir)


def unlinked_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, mentioned_page``: pages that name another page in their title but do not link to it."""
    return S.unlinked_mentions(_names(spark, tables_dir), _adjacency(spark, tables_dir).select("src", "dsts"))


UNLINKED_MENTIONS_SQL = (
    f"WITH {duck.TITLE_WORDS_CTE}, {duck.LINKS_CTE}, {_NAMES_CTE}, "
    "owned AS (SELECT name, min(page_id) AS page_id FROM names WHERE len(name) > 1 GROUP BY name HAVING min(page_id) = max(page_id)), "
    "sizes AS (SELECT DISTINCT len(name) AS n FROM owned), "
    "runs AS (SELECT page_id, n, unnest(list_transform(range(1, len(name) - n + 2), lambda i: name[i:i + n - 1])) AS name "
    "FROM names JOIN sizes ON n < len(name)) "
    "SELECT DISTINCT r.page_id, o.page_id AS mentioned_page FROM runs r JOIN owned o USING (name) "
    "WHERE r.page_id != o.page_id AND NOT EXISTS (SELECT 1 FROM edges WHERE src = r.page_id AND dst = o.page_id)")


def run_unlinked_mentions_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(unlinked_mentions_job(spark, tables_dir), out_dir)
