"""Tokenisers, normalisation, stop-word removal and word counts.

Every operator takes a DataFrame and the name of its text column and returns
a new DataFrame, so they chain with ``df.transform``. Tokens are produced by
``regexp_extract_all`` and ``explode`` inside the JVM; NULL text gives no
tokens. Counting is a ``groupBy``, whose partial aggregation absorbs frequent
words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlink.functions.text import (
    ALPHA_SPLIT_TOKEN, TITLE_DELIMITERS, WHITESPACE_TOKEN, delimiter_token_pattern,
    normalize_word,
)
from lexlink.operators.joins import maybe_broadcast
from lexlink.operators.ranking import top_n
from lexlink.operators.stats import integer_statistics
from lexlink.session import checkpoint_root
from lexlink.sources.stopwords import SHORT_STOP_WORDS, distinct_stop_words

# A stop list is shipped to every task only below this many distinct entries.
STOP_LIST_BROADCAST_ROWS = 1_000_000
# A text that more rows than this repeat is looked up where they are read.
FREQUENT_LINES = 1_000_000


def _tokens(df: DataFrame, col: str, pattern: str, out: str, keep: list[str],
            with_position: bool) -> DataFrame:
    matches = F.regexp_extract_all(F.col(col), F.lit(pattern), 0)
    if with_position:
        return df.select(*keep, F.posexplode(matches).alias("seq", out)).withColumn(
            "seq", F.col("seq").cast("int"))
    return df.select(*keep, F.explode(matches).alias(out))


def tokenize_whitespace(df: DataFrame, col: str = "text", out: str = "token",
                        keep: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """Runs of characters other than space, tab, LF, CR and FF; case and punctuation kept."""
    return _tokens(df, col, WHITESPACE_TOKEN, out, keep or [], with_position)


def tokenize_delimited(df: DataFrame, col: str = "text", delimiters: str = TITLE_DELIMITERS,
                       out: str = "token", keep: list[str] | None = None,
                       with_position: bool = False) -> DataFrame:
    """Maximal runs of characters outside ``delimiters`` (plus space, tab, LF and CR)."""
    return _tokens(df, col, delimiter_token_pattern(delimiters), out, keep or [], with_position)


def tokenize_regex(df: DataFrame, col: str = "text", token_pattern: str = ALPHA_SPLIT_TOKEN,
                   out: str = "token", keep: list[str] | None = None,
                   with_position: bool = False) -> DataFrame:
    """Pieces between separators; the default cuts at digits and most punctuation too."""
    return _tokens(df, col, token_pattern, out, keep or [], with_position)


def normalize_tokens(df: DataFrame, col: str = "token", out: str = "word") -> DataFrame:
    """Add ``out``: the token trimmed of characters up to U+0020, then lower-cased."""
    return df.withColumn(out, normalize_word(F.col(col)))


def drop_empty_tokens(df: DataFrame, col: str = "word") -> DataFrame:
    """Drop zero-length words."""
    return df.where(F.length(F.col(col)) > 0)


def remove_stopwords(df: DataFrame, stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` equals a stop-list entry exactly (case and spaces count)."""
    stops = maybe_broadcast(distinct_stop_words(stop_words), STOP_LIST_BROADCAST_ROWS)
    return df.join(stops, df[col] == stops["word"], "left_anti")


def flag_stopwords(df: DataFrame, stop_words: DataFrame, col: str = "word",
                   out: str = "stopped") -> DataFrame:
    """Add boolean ``out``: whether ``col`` equals a stop-list entry."""
    stops = maybe_broadcast(
        distinct_stop_words(stop_words).select(F.col("word").alias("_stop")), STOP_LIST_BROADCAST_ROWS)
    return (df.join(stops, df[col] == stops["_stop"], "left")
            .withColumn(out, F.col("_stop").isNotNull()).drop("_stop"))


def remove_stopwords_keep_case(df: DataFrame, col: str = "token",
                               stop_words=SHORT_STOP_WORDS) -> DataFrame:
    """Drop tokens whose normalised form is in a short fixed list; the token itself is kept."""
    return df.where(~normalize_word(F.col(col)).isin(list(stop_words)))


def count_by(df: DataFrame, col: str, out: str = "word") -> DataFrame:
    """``out, cnt``: occurrences of each distinct value of ``col``."""
    return df.groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias("cnt"))


def title_words(lines: DataFrame, stop_words: DataFrame | None, col: str = "text",
                delimiters: str = TITLE_DELIMITERS, keep: list[str] | None = None) -> DataFrame:
    """Normalised title words of every line; stop words removed when a list is given.

    A token of only control characters becomes the empty word and is kept.
    """
    words = (tokenize_delimited(lines, col, delimiters, keep=keep)
             .select(*(keep or []), normalize_word(F.col("token")).alias("word")))
    return remove_stopwords(words, stop_words) if stop_words is not None else words


def word_count(lines: DataFrame, col: str = "text") -> DataFrame:
    """``word, cnt`` over raw whitespace tokens, kept exactly as written."""
    return count_by(tokenize_whitespace(lines, col), "token")


def title_count(lines: DataFrame, stop_words: DataFrame, col: str = "text",
                delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """``word, cnt`` over normalised non-stop title words; occurrences, not lines."""
    return count_by(title_words(lines, stop_words, col, delimiters), "word")


def cased_word_count(lines: DataFrame, col: str = "text", stop_words=SHORT_STOP_WORDS,
                     delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """``word, cnt`` over title tokens with case kept, after dropping a short list of common words."""
    tokens = remove_stopwords_keep_case(tokenize_delimited(lines, col, delimiters), "token", stop_words)
    return count_by(tokens, "token")


def sample_words(lines: DataFrame, stop_words: DataFrame, col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Alpha-split pieces, trimmed and lower-cased; empty pieces and stop words dropped."""
    pieces = (tokenize_regex(lines, col, keep=keep)
              .select(*(keep or []), normalize_word(F.col("token")).alias("word")))
    return remove_stopwords(drop_empty_tokens(pieces), stop_words)


def repeated_lines(lines: DataFrame, frequent: int = FREQUENT_LINES) -> DataFrame:
    """The rows of ``lines`` (with ``text``) whose text another row has too.

    Texts of more than ``frequent`` rows are at most one in ``frequent`` rows. They
    are broadcast, so their many rows stay where they are; the rest are shuffled.
    """
    checkpoint_root(lines.sparkSession)
    repeated = lines.groupBy("text").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").checkpoint()
    common = repeated.where(F.col("_n") > frequent).select("text", F.lit(True).alias("_common"))
    marked = lines.join(maybe_broadcast(common), "text", "left")
    rest = marked.where("_common IS NULL").join(repeated.where(F.col("_n") <= frequent), "text", "left_semi")
    return marked.where("_common").unionByName(rest).select(*lines.columns)


def top_titles(lines: DataFrame, stop_words: DataFrame, col: str = "text", n: int = 10,
               delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """``word, cnt``: the ``n`` greatest ``(cnt, word)`` title-word pairs, ascending."""
    return top_n(title_count(lines, stop_words, col, delimiters), "word", n)


def top_cased_words(lines: DataFrame, col: str = "text", n: int = 10, stop_words=SHORT_STOP_WORDS,
                    delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """``word, cnt``: the ``n`` greatest case-preserving ``(cnt, word)`` pairs, ascending."""
    return top_n(cased_word_count(lines, col, stop_words, delimiters), "word", n)


def top_title_statistics(lines: DataFrame, stop_words: DataFrame, col: str = "text", n: int = 10,
                         delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """``stat, value``: Mean, Sum, Min, Max and Var of the top-``n`` title-word counts."""
    return integer_statistics(top_titles(lines, stop_words, col, n, delimiters))
