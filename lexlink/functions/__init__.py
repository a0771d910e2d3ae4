"""Column expressions shared by the readers and operators."""

from lexlink.functions.text import (
    ALPHA_SPLIT_TOKEN, LINK_SPACE, TITLE_DELIMITERS, TITLE_TOKEN, TRIM_CHARS,
    WHITESPACE_TOKEN, delimiter_token_pattern, java_trim, normalize_word,
)
from lexlink.functions.numbers import strict_bigint, INTEGER_PATTERN

__all__ = [
    "ALPHA_SPLIT_TOKEN", "LINK_SPACE", "TITLE_DELIMITERS", "TITLE_TOKEN", "TRIM_CHARS",
    "WHITESPACE_TOKEN", "delimiter_token_pattern", "java_trim", "normalize_word",
    "strict_bigint", "INTEGER_PATTERN",
]
