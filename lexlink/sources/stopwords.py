"""Stop-word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The default English stop list of the title jobs: 127 lower-case words, in
# their stored order (the same words as the first 127 of Spark's English list).
DEFAULT_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now",
)

# The fixed list of common words dropped by the case-preserving count: the, a,
# an, and, of, to, in, am, is, are, at, not.
SHORT_STOP_WORDS = ("the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not")


def stop_word_frame(spark: SparkSession, words=DEFAULT_STOP_WORDS) -> DataFrame:
    """A one-column ``word`` DataFrame from a Python list of stop words."""
    return spark.createDataFrame([(w,) for w in words], "word string")


def distinct_stop_words(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct non-null entries of a stop list, used exactly as stored."""
    return (stop_words.select(F.col(column).alias("word"))
            .where(F.col("word").isNotNull()).distinct())
