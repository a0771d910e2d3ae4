"""Near duplicates by SimHash fingerprints that meet at the code words of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlink.llm.columns import stored
from lexlink.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# The fingerprint is cut into blocks of (first bit, bits).
BLOCKS = ((0, 21), (21, 21), (42, 22))
# Bits of each block that the [15, 11] Hamming code covers with radius 1; the rest stand as they are.
CODE_BITS = 15
# Fingerprints of either role that one comparison takes.
CELL = 2_000
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text`` after lower-casing A-Z; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[shingle_words - 1:].tolist() or [len(joined)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[i:], ends[i:i + SHINGLES_AT_ONCE], strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of each text as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).astype(np.int64))

    return of(text)


def _anchors(value: Column, bits: int, reach: int) -> Column:
    """The anchors within ``reach`` bits of a block's value, as structs of ``anchor`` and ``home``.

    The syndrome of the code bits tells which changes lead to a code word.
    ``home`` marks the anchor within the covering radius.
    """
    syndromes: list[list[tuple[int, bool]]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(reach + 1):
        for places in combinations(range(bits), weight):
            syndrome = 0
            for p in places:
                syndrome ^= p + 1 if p < CODE_BITS else 0
            change = sum(1 << p for p in places)
            syndromes[syndrome].append((change, change == (1 << syndrome) >> 1))
    masks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1) for k in range(4)]
    syndrome = sum((F.bit_count(value.bitwiseAND(m)) % 2 * (1 << k) for k, m in enumerate(masks)), F.lit(1))
    changes = F.array(*[F.array(*[F.struct(F.lit(c).alias("anchor"), F.lit(h).alias("home")) for c, h in s])
                        for s in syndromes])
    return F.transform(F.element_at(changes, syndrome.cast("int")), lambda c: F.struct(
        value.bitwiseXOR(c["anchor"]).alias("anchor"), c["home"].alias("home")))


def _links(distance: int):
    """A column function from the fingerprints at an anchor to links that join all that are close."""

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def link(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for homes, visitors in batches:
            yield pd.Series([joining_links(h, v, distance) for h, v in zip(homes, visitors, strict=True)])

    return link


def joining_links(homes: np.ndarray, visitors: np.ndarray, distance: int) -> list[dict[str, int]]:
    """Links between close fingerprints that connect what all close pairs connect.

    At most about as many links as fingerprints, however many pairs are close.
    """
    # Unsigned, because negative numbers would have the bits of their absolute value counted.
    close = np.bitwise_count((homes[:, None] ^ visitors[None, :]).view(np.uint64)) <= distance
    if np.count_nonzero(close) <= len(homes):
        close &= homes[:, None] != visitors[None, :]
        if not close.any():
            return []
    group = np.full(len(visitors), -1)
    links = []
    for i in np.flatnonzero(close.any(axis=1)):
        near = np.flatnonzero(close[i])
        groups = group[near]
        old, first = np.unique(groups, return_index=True)
        chosen = np.concatenate([near[groups < 0], near[first[old >= 0]]])
        links += [{"src": int(homes[i]), "dst": int(visitors[v])} for v in chosen if homes[i] != visitors[v]]
        group[np.isin(group, old[old >= 0])] = i
        group[near] = i
    return links


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``src, dst``: links that connect distinct ``fingerprint`` values within ``distance`` bits.

    Two close fingerprints differ in at most ``distance // 3`` bits of one of
    three blocks. Each block has its anchors: the words of a covering code.
    Every fingerprint goes to all anchors within the covering radius plus that
    difference, so it also comes to the nearest anchor of any close partner,
    where the two are compared in full. An anchor with more than ``CELL``
    fingerprints is dealt over several tasks, each pairing two parts of it.
    """
    reach = 1 + distance // len(BLOCKS)
    unsigned = F.col("fingerprint")
    spots = [prints.select("fingerprint", F.inline(_anchors(
        F.shiftrightunsigned(unsigned, first).bitwiseAND((1 << bits) - 1), bits, reach)))
        .withColumn("anchor", F.col("anchor") * len(BLOCKS) + k) for k, (first, bits) in enumerate(BLOCKS)]
    spots = spots[0].unionByName(spots[1]).unionByName(spots[2])
    crowded = (spots.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL)
               .select("anchor", F.ceil(F.col("n") / CELL).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (spots.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("anchor", "fingerprint", F.explode(F.concat(
                 F.when(F.col("home"), F.transform(every, lambda j: F.struct(own.alias("i"), j.alias("j"), F.lit(True).alias("home"))))
                 .otherwise(F.array().cast("array<struct<i:int,j:int,home:boolean>>")),
                 F.transform(every, lambda i: F.struct(i.alias("i"), own.alias("j"), F.lit(False).alias("home")))))
                 .alias("at")))
    cells = (dealt.groupBy("anchor", "at.i", "at.j")
             .agg(F.collect_list(F.when(F.col("at.home"), F.col("fingerprint"))).alias("homes"),
                  F.collect_list(F.when(~F.col("at.home"), F.col("fingerprint"))).alias("visitors"))
             .where((F.size("homes") > 0) & (F.size("visitors") > 1)))
    return cells.select(F.inline(_links(distance)("homes", "visitors"))).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per row of ``docs``.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that a text reaches over links. Equal
    fingerprints are compared once. Null texts and texts without words have
    fingerprint zero and are linked like others; null ids are ignored when the
    smallest is taken. Other columns are ignored.
    """
    return (_grouped(docs, id_col, text_col, shingle_words, distance)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS,
             distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id``: one row per row of ``docs``."""
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                              fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(fingerprint_links(prints.select("fingerprint"), distance), "fingerprint-links")
    ends = links.select(F.col("src").alias("page_id")).union(links.select("dst")).distinct()
    linked = (connected_components(ends, links).withColumnRenamed("page_id", "fingerprint")
              .join(prints, "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    # Written first, so that Spark can split the rows of a frequent fingerprint in the last join.
    groups = stored(prints.join(linked.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint", "left")
                    .select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id")), "groups")
    return rows.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates; columns are unchanged."""
    # By id and text, because another text may have the same id.
    dropped = (_grouped(docs, id_col, text_col).where("doc_id != component_id").select("doc_id", "text_hash").distinct())
    return (docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
            .join(dropped, ["doc_id", "text_hash"], "left_anti").select("doc.*"))
