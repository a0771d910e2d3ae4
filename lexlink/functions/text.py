"""Token patterns and word normalisation.

Three tokenisers exist on purpose; they cut text differently:

* whitespace tokens: runs of anything but space, tab, LF, CR and FF;
* delimited tokens (title words): runs of anything but space, tab, LF, CR and
  the punctuation set below;
* alpha-split pieces (sampled words): the text is cut at space, tab, LF, CR,
  every character from ``!`` to ``;`` (digits and most punctuation), ``?``,
  ``@``, ``[``, ``]``, ``_``, ``{`` and ``}``.

All patterns are Java regular expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title-word delimiters besides white space: the 17 punctuation characters
# , ; . ? ! - : @ [ ] ( ) { } _ * /
TITLE_DELIMITERS = ",;.?!-:@[](){}_*/"

WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
ALPHA_SPLIT_TOKEN = r"[^ \t\n\r!-;?@\[\]_{}]+"

# White space of the link feed: space, tab, LF, VT, FF and CR.
LINK_SPACE = " \t\n\x0b\x0c\r"

# Characters removed from both ends of a token: everything up to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def delimiter_token_pattern(delimiters: str = TITLE_DELIMITERS) -> str:
    """Pattern matching maximal runs of characters outside the delimiter set.

    Space, tab, LF and CR are always delimiters, because one table cell may
    hold several lines. Every user-supplied character is escaped.
    """
    chars = sorted(set(delimiters) - set(" \t\n\r"))
    escaped = "".join(c if c.isalnum() else "\\" + c for c in chars)
    return "[^ \\t\\n\\r" + escaped + "]+"


TITLE_TOKEN = delimiter_token_pattern()


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def normalize_word(col: Column) -> Column:
    """Trim, then lower-case with Unicode full case mapping (final sigma, dotted I)."""
    return F.lower(java_trim(col))
