"""Training sequences of several permitted lengths, filled by best fit."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlink.llm.columns import stored

# Permitted sequence lengths, the fixed cost of a sequence in the same unit, and the length from which
# attention, whose cost grows with the square of the length, costs more than everything else.
CAPACITIES = (512, 1024, 2048, 4096)
OVERHEAD = 32
ATTENTION = 16_384
# Pieces that one task packs together.
GROUP_PIECES = 50_000

BINS = ("doc_id string, piece int, start long, length long, bin_id string, position long, "
        "bin_length long, capacity long")


def sequence_cost(size: int, overhead: int = OVERHEAD) -> float:
    """What training on one sequence of ``size`` costs, full or not."""
    return overhead + size + size * size / ATTENTION


def _filling(gap: int, waiting: list[int], end: int) -> int:
    """How much of ``gap`` the longest that fit of ``waiting[:end]`` (ascending) would fill, one after another."""
    filled = 0
    while end and gap >= waiting[0]:
        end = bisect_right(waiting, gap, 0, end) - 1
        if end < 0:
            break
        filled += waiting[end]
        gap -= waiting[end]
    return filled


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES,
         overhead: int = OVERHEAD) -> tuple[list[int], list[int], list[int], list[int]]:
    """Bin and position of each length, and the contents and capacity of each bin.

    Takes the longest first. Each goes to the open bin that it fills best. If none
    has room, a bin opens: each permitted size is filled on trial with what is left
    to pack, and the one that costs least per unit of its contents is taken. So long
    pieces get long bins, whose gaps take short pieces, and short pieces that no gap
    needs get short bins. In the end every bin shrinks to the smallest capacity that
    holds its contents. Lengths must not exceed the largest capacity; the order of
    equal lengths is kept.
    """
    sizes = sorted(capacities)
    waiting = sorted(lengths)
    room: list[tuple[int, int]] = []  # (free space, bin), sorted
    used: list[int] = []
    bins, positions = [0] * len(lengths), [0] * len(lengths)
    for packed, i in enumerate(sorted(range(len(lengths)), key=lambda i: -lengths[i]), 1):
        need = lengths[i]
        at = bisect_left(room, (need, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            b = len(used)
            used.append(0)
            free = min((s for s in sizes if s >= need), key=lambda s: (
                sequence_cost(s, overhead) / (need + _filling(s - need, waiting, len(waiting) - packed)), s))
        bins[i], positions[i] = b, used[b]
        used[b] += need
        if free > need:
            insort(room, (free - need, b))
    return bins, positions, used, [next(s for s in sizes if s >= u) for u in used]


def pack_sequences(docs: DataFrame, length: Column, id_col: str = "doc_id", capacities: tuple[int, ...] = CAPACITIES,
                   overhead: int = OVERHEAD, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece of a document: where it lies in which training sequence.

    ``doc_id, piece, start, length`` name a part of a document in the unit of
    ``length`` (words, tokens); ``bin_id, position`` its place; ``bin_length,
    capacity`` the filled and the permitted length of that sequence. A document
    longer than the largest capacity is cut into pieces of that capacity and a
    rest; all of it is packed.

    Pieces are dealt by hash into groups of about ``group_pieces`` that are packed side by side,
    so a task never holds more and each group leaves at most a few sequences
    half empty. Documents of null length or length 0 have nothing to pack and no row;
    repeated rows are packed each time. Other columns are ignored.
    """
    largest = max(capacities)
    # Written first, so that each text is measured once, whatever later steps need its length for.
    lengths = stored(docs.select(F.col(id_col).alias("doc_id"), length.cast("long").alias("total")), "lengths")
    pieces = (lengths.where("total > 0")
              .select("doc_id", "total", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1,
                                                                 F.lit(largest).cast("long"))).alias("piece", "start"))
              .select("doc_id", "piece", "start", F.least(F.col("total") - F.col("start"), F.lit(largest))
                      .cast("long").alias("length")))
    groups = max(1, -(-pieces.count() // group_pieces))
    id_type = dict(pieces.dtypes)["doc_id"]

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        bins, positions, used, capacity = pack(rows["length"].tolist(), capacities, overhead)
        return rows[["doc_id", "piece", "start", "length"]].assign(
            bin_id=[f"{key[0]}-{b}" for b in bins], position=positions, bin_length=[used[b] for b in bins],
            capacity=[capacity[b] for b in bins])

    # Ids travel as text, because pandas turns whole numbers with nulls into fractions.
    return (pieces.withColumns({"doc_id": F.col("doc_id").cast("string"), "group": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))})
            .groupBy("group").applyInPandas(fill, BINS).withColumn("doc_id", F.col("doc_id").cast(id_type)))
