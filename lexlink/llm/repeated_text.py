"""Passages that repeat across or within documents, found by doubling the length compared."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexlink.llm.columns import stored

# Words of a passage that counts as repeated; half of it is compared first.
WINDOW = 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = {f: np.ones(1, np.uint64) for f in (_FACTOR, _INVERSE)}


def _power(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2^64."""
    if len(_powers[factor]) < n:
        steps = np.full(2 * n, factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps)
    return _powers[factor][:n]


class WordSequence:
    """The white-space separated words of a text, with a hash for any run of them."""

    def __init__(self, text: str | None):
        self.words = text.encode("utf-8", "replace").split() if text else []
        own = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * _power(_FACTOR, len(own)))])

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of words ``first`` to ``end`` (exclusive), the same wherever they stand."""
        x = (self.sums[end] - self.sums[first]) * _power(_INVERSE, len(self.sums))[first]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))

    def runs(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of consecutive windows that share their mark, as ``mark, first window, last window``.

        The mark of a window is the half window inside it with the smallest
        hash, so equal windows have equal marks wherever they stand.
        """
        half = window // 2
        n = len(self.words) - window + 1
        if n < 1:
            return (np.array([], np.int64),) * 3
        at = np.arange(n + window - half)
        choices = np.lib.stride_tricks.sliding_window_view(self.hashes(at, at + half), window - half + 1)
        marks = np.arange(n) + choices.argmin(axis=1)
        first = np.flatnonzero(np.diff(marks, prepend=-1))
        return marks[first], first, np.append(first[1:], n) - 1


def _half_windows(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, keys, starts = [], [], []
            for doc, text in zip(rows["doc_id"], rows["text"], strict=True):
                words = WordSequence(text)
                mark, first, _ = words.runs(window)
                ids.append(np.full(len(mark), doc))
                keys.append(words.hashes(mark, mark + window // 2).view(np.int64))
                starts.append(first.astype(np.int32))
            yield pd.DataFrame({"half": np.concatenate(keys), "doc_id": np.concatenate(ids),
                                "start": np.concatenate(starts)})

    return find


def _whole_windows(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, text, starts in zip(rows["doc_id"], rows["text"], rows["starts"], strict=True):
                words = WordSequence(text)
                mark, first, last = (x[np.isin(words.runs(window)[1], starts)] for x in words.runs(window))
                if not len(mark):
                    continue
                every = np.arange(len(words.words) - window + 1)
                windows = words.hashes(every, every + window).view(np.int64)
                out.append(pd.DataFrame({
                    "half": words.hashes(mark, mark + window // 2).view(np.int64),
                    "run": words.hashes(first, last + window).view(np.int64), "doc_id": doc,
                    "start": first.astype(np.int32),
                    "windows": [windows[a:b + 1] for a, b in zip(first.tolist(), last.tolist(), strict=True)]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return find


CUT = StructType().add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")


def _cut(text: str | None, ranges: list | None) -> tuple[int, int, str]:
    words = text.encode("utf-8", "replace").split() if text else []
    kept = np.ones(len(words), bool)
    for r in ranges if ranges is not None else ():
        kept[r["start"]:r["end"]] = False
    rest = b" ".join(w for w, k in zip(words, kept.tolist(), strict=True) if k) if not kept.all() else b" ".join(words)
    return len(words), int(len(words) - kept.sum()), hashlib.sha256(rest).hexdigest()


@F.pandas_udf(CUT)
def _whole(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_cut(t, None) for t in texts], columns=["n_words", "n_removed", "kept_sha256"])


@F.pandas_udf(CUT)
def _without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_cut(t, r) if r is not None else (None, None, None) for t, r in
                         zip(texts, ranges, strict=True)], columns=["n_words", "n_removed", "kept_sha256"])


def _occurrences(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``repeat``: whether the same ``keys`` start earlier (smaller id, then smaller start)."""
    first = stored(rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "start")).alias("earliest")), "first-places")
    return (rows.join(first, keys)
            .withColumn("repeat", F.struct("doc_id", "start") != F.col("earliest")).drop("earliest"))


def repeated_ranges(screened: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, end``: word ranges covered by windows that also start earlier.

    ``screened`` holds ``doc_id, text`` and ``starts``, the runs of windows
    whose half window repeats. A run that occurs earlier as a whole is settled
    at once. The windows of the others are compared one by one, each run's
    first occurrence standing for all.
    """
    runs = stored(screened.where("starts is not null").select("doc_id", "text", "starts").mapInPandas(
        _whole_windows(window), "half long, run long, doc_id long, start int, windows array<long>"), "window-runs")
    judged = stored(_occurrences(runs, ["half", "run"]), "judged-runs")
    contested = (judged.where("not repeat").groupBy("half").agg(F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("half"))
    singles = stored(judged.where("not repeat").join(contested, "half", "left_semi")
                     .select("half", "doc_id", F.col("start").alias("first"), F.posexplode("windows").alias("i", "hash"))
                     .select("half", "hash", "doc_id", (F.col("first") + F.col("i")).alias("start")), "windows")
    whole = judged.where("repeat").select("doc_id", "start",
                                          (F.col("start") + F.size("windows") - 1 + window).alias("end"))
    return whole.unionByName(_occurrences(singles, ["half", "hash"]).where("repeat")
                             .select("doc_id", "start", (F.col("start") + window).alias("end")))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: what is left of each text without its repeats.

    Words are separated by ASCII white space. A word goes if some ``window`` words around it also start earlier,
    in a document with a smaller id or before in the same one. ``kept_sha256`` is the digest of
    the other words, joined by one space.

    Half windows are compared first: one for each window, chosen by its own
    content. Only where a half window repeats are whole windows, twice as long,
    compared; when no half window repeats the search ends there. Counts are
    added up before the shuffle, so a passage found in a third of all
    documents is one row per task.

    Null and empty texts have no words. Ids must be whole numbers. Rows without
    an id are left whole and are never an earlier place; rows that share an id are cut at
    the same word positions. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    halves = docs.where("doc_id is not null").mapInPandas(_half_windows(window), "half long, doc_id long, start int")
    again = stored(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"), "repeated-halves")
    starts = halves.join(again, "half", "left_semi").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    screened = stored(docs.join(starts, "doc_id", "left")
                      .select("doc_id", F.when(F.col("starts").isNotNull(), F.col("text")).alias("text"), "starts",
                              _whole("text").alias("whole")), "screened-texts")
    ranges = (repeated_ranges(screened, window).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    cut = screened.select("doc_id", "text", "whole").join(ranges, "doc_id", "left")
    return (cut.select("doc_id", F.when(F.col("ranges").isNull(), F.col("whole"))
                       .otherwise(_without("text", "ranges")).alias("left"))
            .select("doc_id", "left.*"))
