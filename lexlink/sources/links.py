"""The link feed: ``SRC: DST DST ...`` adjacency lines.

A line is *blank* (null or only white space: skipped), *malformed* (no colon,
a source or a target that is no 64-bit integer: quarantined) or *good*. Targets
are the text between the first and the second colon; anything after a second
colon is ignored. Repeated targets and self-links are kept in line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.functions.numbers import INTEGER_PATTERN
from lexlink.functions.text import LINK_SPACE

_PIECE = "[^ \\t\\n\\x0B\\f\\r]+"
# A character that can never appear in a well-formed target list. The list is
# checked with this single character class plus a checked cast of every piece,
# because a repeated regex group recurses once per target in Java and lines
# may hold thousands of targets.
_NOT_TARGET_CHAR = "[^ \\t\\n\\x0B\\f\\r0-9+-]"

BLANK, MALFORMED, GOOD = "blank", "malformed", "good"


def parse_adjacency(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Add ``status``, ``reason``, ``src`` and ``dsts`` parsed from column ``line``.

    The work is staged in separate projections so that each regular
    expression runs once per line; every step is a JVM expression.
    """
    keep = keep if keep is not None else df.columns
    parts = df.select(*keep, F.split(F.col(line), ":", 3).alias("_parts"))
    pieces = parts.select(
        *keep,
        (F.col(line).isNull() | (F.length(F.btrim(F.col(line), F.lit(LINK_SPACE))) == 0)).alias("_blank"),
        (F.size("_parts") >= 2).alias("_colon"),
        F.btrim(F.get(F.col("_parts"), 0), F.lit(LINK_SPACE)).alias("_src"),
        F.get(F.col("_parts"), 1).alias("_seg"))
    typed = pieces.select(
        *keep, "_blank", "_colon",
        F.when(F.col("_src").rlike(INTEGER_PATTERN), F.col("_src").try_cast("bigint")).alias("_src"),
        F.when(~F.col("_seg").rlike(_NOT_TARGET_CHAR),
               F.regexp_extract_all(F.col("_seg"), F.lit(_PIECE), 0).try_cast("array<bigint>")).alias("_dsts"))
    targets_ok = F.col("_dsts").isNotNull() & (F.size("_dsts") == F.size(F.array_compact("_dsts")))
    reason = (F.when(F.col("_blank"), F.lit(None).cast("string"))
              .when(~F.col("_colon"), F.lit("no_colon"))
              .when(F.col("_src").isNull(), F.lit("bad_source"))
              .when(~targets_ok, F.lit("bad_target")))
    flagged = typed.select(*keep, "_blank", "_src", "_dsts", reason.alias("reason"))
    status = (F.when(F.col("_blank"), F.lit(BLANK))
              .when(F.col("reason").isNotNull(), F.lit(MALFORMED)).otherwise(F.lit(GOOD)))
    good = F.col("reason").isNull() & ~F.col("_blank")
    # Emitting the parsed fields through a one-row generator keeps later filters
    # (on status, or the non-empty check Spark infers before an explode) above
    # this point; pushed further down they would repeat the parsing per filter.
    parsed = F.struct(status.alias("status"), F.col("reason"), F.when(good, F.col("_src")).alias("src"),
                      F.when(good, F.col("_dsts")).alias("dsts"))
    return flagged.select(*keep, F.inline(F.array(parsed)))


def classify_link_lines(link_lines: DataFrame) -> DataFrame:
    """Each delivered line once, parsed.

    Output: ``line_id, fetched_at, line, status, reason, src, dsts``. Copies of a
    line share its ``line_id`` and are identical, so one copy is kept. The lines
    are shuffled once on ``line_id``, which spreads evenly, and the parsing runs
    in the shuffle's parallel tasks. With the text among the keys Spark finds
    copies by hashing; as a value it would have the text sorted before and after
    the shuffle. On a stream only ``line_id`` is compared, so that the state
    store keeps ids and no text, and a copy arriving in a later batch is dropped too.
    """
    lines = link_lines.select("line_id", "fetched_at", "line")
    if lines.isStreaming:
        return parse_adjacency(lines.dropDuplicates(["line_id"]))
    return parse_adjacency(lines.repartition("line_id").dropDuplicates(["line_id", "line"]))


def adjacency(classified: DataFrame) -> DataFrame:
    """Well-formed lines: ``line_id, fetched_at, src, dsts``."""
    return (classified.where(F.col("status") == GOOD)
            .select("line_id", "fetched_at", "src", "dsts"))


def link_quarantine(classified: DataFrame) -> DataFrame:
    """Malformed lines with their raw text and the first rule they break."""
    return (classified.where(F.col("status") == MALFORMED)
            .select("line_id", "fetched_at", "line", "reason"))


def read_adjacency(spark: SparkSession, path: str, on_malformed: str = "raise") -> DataFrame:
    """Read adjacency text files into ``src, dsts``; blank lines are skipped.

    ``on_malformed`` is ``raise`` (fail the job naming the line) or ``drop``.
    """
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    parsed = parse_adjacency(raw).where(F.col("status") != BLANK)
    if on_malformed == "raise":
        # A filter is evaluated whatever columns later steps use.
        error = F.raise_error(F.concat(F.lit("malformed adjacency line: "), F.col("line")))
        parsed = parsed.where(F.when(F.col("status") == GOOD, True).otherwise(error.cast("boolean")))
    elif on_malformed == "drop":
        parsed = parsed.where(F.col("status") == GOOD)
    else:
        raise ValueError("on_malformed must be 'raise' or 'drop'")
    return parsed.select("src", "dsts")
