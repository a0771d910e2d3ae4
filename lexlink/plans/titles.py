"""Jobs over the title corpus (``title_lines``) and its stop list (``stop_words``).

Title words are the delimited tokens of each line, trimmed and lower-cased,
with exact stop-list entries removed; see ``lexlink.operators.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators import ranking, sketches, text
from lexlink.operators.joins import maybe_broadcast
from lexlink.operators.rows import combine_single_rows
from lexlink.operators.stats import integer_statistics, stat_order
from lexlink.plans import duck
from lexlink.sources.lines import write_key_values, write_table
from lexlink.sources.stopwords import distinct_stop_words
from lexlink.sources.tables import read_table

TOP_TITLES_N = 5
TOP_CASED_N = 10
LONG_LINE_CHARS = 1000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_lines")


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


# --- word counts -----------------------------------------------------------------

def title_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: occurrences of each normalised non-stop title word."""
    return text.title_count(_lines(spark, tables_dir).select("text"), _stops(spark, tables_dir))


TITLE_COUNT_SQL = f"WITH {duck.TITLE_WORDS_CTE} SELECT word, cnt FROM title_counts"


def run_title_count_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``word<TAB>count`` lines to a new folder."""
    write_key_values(title_count_job(spark, tables_dir), out_dir, "word", "cnt")


def top_titles_job(spark: SparkSession, tables_dir: str, n: int = TOP_TITLES_N) -> DataFrame:
    """``word, cnt``: the ``n`` greatest ``(cnt, word)`` pairs, ascending."""
    return ranking.top_n(title_count_job(spark, tables_dir), "word", n)


TOP_TITLES_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT word, cnt FROM title_counts "
                  f"ORDER BY cnt DESC, word DESC LIMIT {TOP_TITLES_N}")


def run_top_titles_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one file of ``word<TAB>count`` lines ascending by ``(cnt, word)``."""
    write_key_values(top_titles_job(spark, tables_dir), out_dir, "word", "cnt",
                     order=["cnt", "word"], single_file=True)


def top_title_statistics_job(spark: SparkSession, tables_dir: str, n: int = TOP_TITLES_N) -> DataFrame:
    """``stat, value``: Mean, Sum, Min, Max and Var of the top-``n`` title counts."""
    return integer_statistics(top_titles_job(spark, tables_dir, n))


TOP_TITLE_STATISTICS_SQL = (
    f"WITH {duck.TITLE_WORDS_CTE}, "
    f"top AS (SELECT cnt FROM title_counts ORDER BY cnt DESC, word DESC LIMIT {TOP_TITLES_N}), "
    "agg AS (SELECT sum(cnt)::BIGINT AS s, count(*)::BIGINT AS n, min(cnt) AS mn, max(cnt) AS mx FROM top), "
    "m AS (SELECT s, n, mn, mx, s // n AS mean FROM agg WHERE n > 0), "
    "v AS (SELECT (sum((top.cnt - m.mean)::HUGEINT * (top.cnt - m.mean)::HUGEINT) // max(m.n))::BIGINT AS var "
    "FROM top, m) "
    "SELECT 'Mean' AS stat, mean AS value FROM m UNION ALL SELECT 'Sum', s FROM m "
    "UNION ALL SELECT 'Min', mn FROM m UNION ALL SELECT 'Max', mx FROM m "
    "UNION ALL SELECT 'Var', var FROM v, m"
)


def run_top_title_statistics_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``stat<TAB>value`` lines in the order Mean, Sum, Min, Max, Var."""
    stats = top_title_statistics_job(spark, tables_dir).withColumn("_o", stat_order())
    write_key_values(stats, out_dir, "stat", "value", order=["_o"], single_file=True)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` over raw whitespace tokens, case and punctuation kept."""
    return text.word_count(_lines(spark, tables_dir).select("text"))


WORD_COUNT_SQL = (f"SELECT token AS word, count(*)::BIGINT AS cnt FROM (SELECT "
                  f"unnest(regexp_extract_all(text, {duck.WHITESPACE_TOKEN_RE})) AS token "
                  "FROM title_lines WHERE text IS NOT NULL) GROUP BY token")


def run_word_count_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_key_values(word_count_job(spark, tables_dir), out_dir, "word", "cnt")


def cased_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` over title tokens with case kept, common words dropped."""
    return text.cased_word_count(_lines(spark, tables_dir).select("text"))


_SHORT_LIST_SQL = "('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')"
_CASED_CTE = (f"cased AS (SELECT token AS word, count(*)::BIGINT AS cnt FROM (SELECT "
              f"unnest(regexp_extract_all(text, {duck.TITLE_TOKEN_RE})) AS token FROM title_lines "
              f"WHERE text IS NOT NULL) WHERE {duck.normalize('token')} NOT IN {_SHORT_LIST_SQL} "
              "GROUP BY token)")
CASED_WORD_COUNT_SQL = f"WITH {_CASED_CTE} SELECT word, cnt FROM cased"


def top_cased_words_job(spark: SparkSession, tables_dir: str, n: int = TOP_CASED_N) -> DataFrame:
    """``word, cnt``: the ten greatest case-preserving ``(cnt, word)`` pairs, ascending."""
    return ranking.top_n(cased_word_count(spark, tables_dir), "word", n)


TOP_CASED_WORDS_SQL = (f"WITH {_CASED_CTE} SELECT word, cnt FROM cased "
                       f"ORDER BY cnt DESC, word DESC LIMIT {TOP_CASED_N}")


def run_top_cased_words_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_key_values(top_cased_words_job(spark, tables_dir), out_dir, "word", "cnt",
                     order=["cnt", "word"], single_file=True)


def sort_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, word, cnt`` for every word: count descending, then word ascending."""
    ranked = ranking.sort_by_frequency(title_count_job(spark, tables_dir))
    return ranked.select("position", "word", "cnt")


SORT_BY_FREQUENCY_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT row_number() OVER "
                         "(ORDER BY cnt DESC, word ASC)::BIGINT AS position, word, cnt FROM title_counts")


def run_sort_by_frequency(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``word<TAB>count`` lines in position order (part files in name order)."""
    write_key_values(sort_by_frequency(spark, tables_dir), out_dir, "word", "cnt",
                     order=["position"])


# --- token stream and line-level views ---------------------------------------------

def title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_no, seq, token, word, stopped``: one row per token occurrence."""
    tokens = text.tokenize_delimited(_lines(spark, tables_dir), "text", keep=["line_no"],
                                     with_position=True)
    words = text.normalize_tokens(tokens)
    flagged = text.flag_stopwords(words, _stops(spark, tables_dir))
    return flagged.select("line_no", "seq", "token", "word", "stopped")


TITLE_TOKENS_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT line_no, seq::INT AS seq, token, word, "
                    "word IN (SELECT word FROM stops) AS stopped FROM title_words")


def run_title_tokens(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(title_tokens(spark, tables_dir), out_dir)


def stop_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, hits``: word occurrences each distinct stop-list entry removes."""
    stops = distinct_stop_words(_stops(spark, tables_dir))
    words = text.title_words(_lines(spark, tables_dir).select("text"), None)
    small = maybe_broadcast(stops.select(F.col("word").alias("_stop")), text.STOP_LIST_BROADCAST_ROWS)
    hits = (words.join(small, words["word"] == small["_stop"])
            .groupBy("_stop").agg(F.count(F.lit(1)).alias("hits")))
    return (stops.join(hits, stops["word"] == hits["_stop"], "left")
            .select("word", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


STOP_WORD_HITS_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT s.word, count(w.word)::BIGINT AS hits "
                      "FROM stops s LEFT JOIN title_words w ON w.word = s.word GROUP BY s.word")


def title_token_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, null_lines, tokens, stopped, kept, empty_words, distinct_words."""
    lines = _lines(spark, tables_dir)
    per_line = lines.agg(F.count(F.lit(1)).alias("lines"),
                         F.count_if(F.col("text").isNull()).alias("null_lines"))
    words = text.normalize_tokens(text.tokenize_delimited(lines, "text"))
    flagged = text.flag_stopwords(words, _stops(spark, tables_dir))
    # One pass over the tokens: the distinct count ignores the NULLs given to stop words.
    per_token = flagged.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if("stopped").alias("stopped"),
        F.count_if(~F.col("stopped")).alias("kept"),
        F.count_if(~F.col("stopped") & (F.col("word") == "")).alias("empty_words"),
        F.count_distinct(F.when(~F.col("stopped"), F.col("word"))).alias("distinct_words"))
    cols = ["lines", "null_lines", "tokens", "stopped", "kept", "empty_words", "distinct_words"]
    return combine_single_rows([per_line, per_token], cols)


TITLE_TOKEN_SUMMARY_SQL = (
    f"WITH {duck.TITLE_WORDS_CTE} SELECT "
    "(SELECT count(*) FROM title_lines)::BIGINT AS lines, "
    "(SELECT count(*) FROM title_lines WHERE text IS NULL)::BIGINT AS null_lines, "
    "(SELECT count(*) FROM title_words)::BIGINT AS tokens, "
    "(SELECT count(*) FROM title_words WHERE word IN (SELECT word FROM stops))::BIGINT AS stopped, "
    "(SELECT count(*) FROM kept)::BIGINT AS kept, "
    "(SELECT count(*) FROM kept WHERE word = '')::BIGINT AS empty_words, "
    "(SELECT count(*) FROM title_counts)::BIGINT AS distinct_words"
)


def word_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt, lines``: occurrences and distinct lines of each kept word."""
    words = text.title_words(_lines(spark, tables_dir), _stops(spark, tables_dir), keep=["line_no"])
    per_line = words.groupBy("word", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("word").agg(F.sum("_n").alias("cnt"), F.count(F.lit(1)).alias("lines"))


WORD_LINE_FREQUENCY_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT word, count(*)::BIGINT AS cnt, "
                           "count(DISTINCT line_no)::BIGINT AS lines FROM kept GROUP BY word")


def word_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, lines, line_nos``: the ascending distinct lines holding each kept word.

    Duplicate (word, line) pairs are removed by a partially aggregated
    ``groupBy`` before the per-word lists are built.
    """
    words = text.title_words(_lines(spark, tables_dir), _stops(spark, tables_dir), keep=["line_no"])
    pairs = words.select("word", "line_no").distinct()
    index = pairs.groupBy("word").agg(F.array_sort(F.collect_list("line_no")).alias("line_nos"))
    return index.select("word", F.size("line_nos").cast("bigint").alias("lines"), "line_nos")


WORD_LINE_INDEX_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT word, count(DISTINCT line_no)::BIGINT AS lines, "
                       "list_sort(list(DISTINCT line_no)) AS line_nos FROM kept GROUP BY word")


def run_word_line_index(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(word_line_index(spark, tables_dir), out_dir)


def word_line_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, line_no, cnt``: how often each kept word stands in each line.

    The inverted index with one row per word and line, so that a word found in
    a third of all lines is many rows and never one long list.
    """
    words = text.title_words(_lines(spark, tables_dir), _stops(spark, tables_dir), keep=["line_no"])
    return words.groupBy("word", "line_no").agg(F.count(F.lit(1)).alias("cnt"))


WORD_LINE_POSTINGS_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT word, line_no, count(*)::BIGINT AS cnt "
                          "FROM kept GROUP BY word, line_no")


def run_word_line_postings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(word_line_postings(spark, tables_dir), out_dir)


def case_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, variants, cnt`` for words spelled in at least two ways of capitalisation."""
    tokens = text.normalize_tokens(text.tokenize_delimited(_lines(spark, tables_dir).select("text")))
    spellings = tokens.groupBy("word", "token").agg(F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy("word")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("cnt"))
            .where(F.col("variants") >= 2))


CASE_VARIANT_COUNTS_SQL = (f"WITH {duck.TITLE_WORDS_CTE} SELECT word, count(DISTINCT token)::BIGINT AS variants, "
                           "count(*)::BIGINT AS cnt FROM title_words GROUP BY word "
                           "HAVING count(DISTINCT token) >= 2")


def validate_title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_no, reason`` for every problem a title line has; clean lines give no rows."""
    lines = _lines(spark, tables_dir).select("line_no", "text")
    t = F.col("text")
    blank = (F.length(t) > 0) & t.rlike("\\A[ \\t\\n\\x0B\\f\\r]*\\z")
    checks = {
        "null": t.isNull(),
        "empty": t == "",
        "blank": blank,
        "padded": ~blank & t.rlike("\\A[ \\t]|[ \\t]\\z"),
        "carriage_return": F.instr(t, "\r") > 0,
        "line_break": F.instr(t, "\n") > 0,
        "control": t.rlike("[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"),
        "long": F.length(t) > LONG_LINE_CHARS,
    }
    flagged = lines.select("line_no", F.explode(F.array_compact(F.array(*(
        F.when(cond, F.lit(name)) for name, cond in checks.items())))).alias("reason"))
    return flagged.unionByName(text.repeated_lines(lines.where(F.length(t) > 0))
                               .select("line_no", F.lit("repeated").alias("reason")))


VALIDATE_TITLE_LINES_SQL = r"""
SELECT line_no, 'null' AS reason FROM title_lines WHERE text IS NULL
UNION ALL SELECT line_no, 'empty' FROM title_lines WHERE text = ''
UNION ALL SELECT line_no, 'blank' FROM title_lines WHERE length(text) > 0 AND regexp_full_match(text, '[ \t\n\x0B\f\r]*')
UNION ALL SELECT line_no, 'padded' FROM title_lines WHERE length(text) > 0
    AND NOT regexp_full_match(text, '[ \t\n\x0B\f\r]*') AND regexp_matches(text, '^[ \t]|[ \t]$')
UNION ALL SELECT line_no, 'carriage_return' FROM title_lines WHERE strpos(text, chr(13)) > 0
UNION ALL SELECT line_no, 'line_break' FROM title_lines WHERE strpos(text, chr(10)) > 0
UNION ALL SELECT line_no, 'control' FROM title_lines WHERE regexp_matches(text, '[\x00-\x08\x0B\x0C\x0E-\x1F]')
UNION ALL SELECT line_no, 'long' FROM title_lines WHERE length(text) > 1000
UNION ALL SELECT line_no, 'repeated' FROM title_lines WHERE length(text) > 0
    AND text IN (SELECT text FROM title_lines WHERE length(text) > 0 GROUP BY text HAVING count(*) > 1)
"""


def run_validate_title_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_table(validate_title_lines(spark, tables_dir), out_dir)


# --- estimates -------------------------------------------------------------------------

def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``distinct_words``, the estimated number of distinct kept words."""
    words = text.title_words(_lines(spark, tables_dir).select("text"), _stops(spark, tables_dir))
    return sketches.approx_distinct(words, "word", "distinct_words")


def approx_word_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``q, cnt``: quantiles 0.5, 0.9, 0.99 and 0.999 of the word frequencies."""
    return sketches.approx_quantiles(title_count_job(spark, tables_dir), "cnt")


def approx_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, est``: words holding at least 0.1% of all kept occurrences, with counts."""
    words = text.title_words(_lines(spark, tables_dir).select("text"), _stops(spark, tables_dir))
    return sketches.heavy_hitters(words, "word")
