"""Benchmark passages in training text, found with a positional inverted index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of lower-cased UTF-8 text: digits, letters and every byte beyond ASCII.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words per phrase, and how far a word may stand from its place in a near match.
PHRASE_WORDS = 10
SLOP = 2
# Benchmark words searched in one pass, and training words indexed at once in a task.
BLOCK_WORDS = 1_000_000
INDEX_WORDS = 1_000_000
# Places of rare words followed up at once.
PLACES = 2_000_000

FOUND = "n_words long, hit array<int>, items array<string>, near array<string>"


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` after lower-casing A-Z."""
    return WORD_BYTES.findall(text.encode("utf-8", "replace").lower()) if text else []


class Phrases:
    """The phrases of some benchmark items: every run of ``size`` words, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int = PHRASE_WORDS):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words]
            for i in range(max(len(ids) - size, 0) + 1 if ids else 0):
                owners.setdefault(tuple(ids[i:i + size]), set()).add(item)
        self.items = [sorted(x) for x in owners.values()]
        self.sizes = np.array([len(p) for p in owners], np.int64)
        self.words = np.full((len(owners), size), -1, np.int64)
        for i, phrase in enumerate(owners):
            self.words[i, :len(phrase)] = phrase


class Postings:
    """Positions of benchmark terms in some documents, as one sorted list of (term, position).

    Documents are set apart by ``gap`` positions, so no phrase spans two of them.
    """

    def __init__(self, docs: list[list[bytes]], terms: dict[bytes, int], gap: int):
        sizes = np.array([len(d) for d in docs], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes + gap)]) + gap
        self.span = int(self.starts[-1]) + gap
        ids = np.fromiter((terms.get(w, -1) for d in docs for w in d), np.int64, int(sizes.sum()))
        at = np.arange(len(ids)) + np.repeat(self.starts[:-1] - np.cumsum(sizes) + sizes, sizes)
        self.keys = np.sort(ids[ids >= 0] * self.span + at[ids >= 0])
        self.first = np.searchsorted(self.keys, np.arange(len(terms) + 1) * self.span)

    def distance(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How far the nearest posting of each term is from the place it should have."""
        wanted = term * self.span + place
        i = np.searchsorted(self.keys, wanted)
        after = np.abs(self.keys[np.minimum(i, len(self.keys) - 1)] - wanted)
        return np.minimum(after, np.abs(wanted - self.keys[np.maximum(i - 1, 0)]))

    def search(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(phrase, start, exact)`` of all matches: the rarest term's places, cut down term by term."""
        counts = np.append(np.diff(self.first), np.iinfo(np.int64).max)  # the last stands for padding
        rarest = np.argsort(counts[phrases.words], axis=1, kind="stable")
        lead = phrases.words[np.arange(len(phrases.words)), rarest[:, 0]] if len(phrases.words) else []
        live = np.flatnonzero(counts[lead] > 0) if len(self.keys) else np.array([], np.int64)
        cuts = np.searchsorted(np.cumsum(counts[lead][live]), np.arange(PLACES, counts[lead][live].sum(), PLACES)) \
            if len(live) else []
        for part in np.split(live, cuts):
            if not len(part):
                continue
            n = counts[lead[part]]
            phrase = np.repeat(part, n)
            posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[lead[part]], n)
            start = self.keys[posting] % self.span - rarest[phrase, 0]
            exact = np.ones(len(phrase), bool)
            for k in range(1, phrases.words.shape[1]):
                offset = rarest[phrase, k]
                term = phrases.words[phrase, offset]
                away = np.where(term < 0, 0, self.distance(term, start + offset))
                keep = away <= slop
                phrase, start, exact = phrase[keep], start[keep], (exact & (away == 0))[keep]
            yield phrase, start, exact


def _match(docs: list[list[bytes]], phrases: Phrases, slop: int) -> list[tuple]:
    gap = phrases.words.shape[1] + slop + 1
    index = Postings(docs, phrases.terms, gap)
    covered = np.zeros(index.span + 1, np.int64)
    items: list[set[str]] = [set() for _ in docs]
    near: list[set[str]] = [set() for _ in docs]
    for phrase, start, exact in index.search(phrases, slop):
        np.add.at(covered, start[exact], 1)
        np.add.at(covered, start[exact] + phrases.sizes[phrase[exact]], -1)
        doc = np.searchsorted(index.starts, start + phrases.sizes[phrase] // 2, "right") - 1
        for d, p, e in set(zip(doc.tolist(), phrase.tolist(), exact.tolist(), strict=True)):
            if 0 <= d < len(docs):
                (items if e else near)[d].update(phrases.items[p])
    hit = np.cumsum(covered) > 0
    return [(len(d), np.flatnonzero(hit[s:s + len(d)]).astype(np.int32), sorted(i), sorted(n - i))
            for d, s, i, n in zip(docs, index.starts[:-1].tolist(), items, near, strict=True)]


def _matcher(phrases: Phrases, slop: int):
    """A column function from text to the words hit and the items found."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out, docs, held = [], [], 0
            for text in texts:
                docs.append(split_words(text))
                held += len(docs[-1])
                if held > INDEX_WORDS:
                    out += _match(docs, phrases, slop)
                    docs, held = [], 0
            out += _match(docs, phrases, slop) if docs else []
            yield pd.DataFrame(out, columns=["n_words", "hit", "items", "near"])

    return find


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[Phrases]:
    """The benchmark in pieces of about ``BLOCK_WORDS`` words, at least one."""
    items, held = [], 0
    for item, text in (benchmark.select(F.col(item_col).cast("string"), text_col).dropna().toLocalIterator()):
        items.append((item, split_words(text)))
        held += len(items[-1][1])
        if held > BLOCK_WORDS:
            yield Phrases(items, size)
            items, held = [], 0
    yield Phrases(items, size)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", phrase_words: int = PHRASE_WORDS,
                        slop: int = SLOP) -> DataFrame:
    """``docs`` with a column ``found`` on the benchmark phrases in each text.

    ``found`` is a struct of ``n_words``; ``hit``, the positions of words inside
    an exact phrase; ``items``, the benchmark items with such a phrase; and
    ``near``, further items with a phrase whose words all stand within ``slop``
    words of their places. A phrase is ``phrase_words`` consecutive words of an item, or a
    whole shorter item.

    The index is sharded by document: each task lists the positions of
    benchmark terms in its own texts and answers all phrases from it, starting
    at each phrase's rarest term and intersecting the lists of the others,
    shifted by their offsets. Text is neither shuffled nor written. The benchmark is the query
    set: it reaches the tasks in blocks of bounded size.

    Null and empty texts have no words and no hits; benchmark rows with a null
    field are ignored; repeated rows are judged alike. A column of ``docs``
    named ``found`` is replaced.
    """
    parts = [_matcher(block, slop)(F.col(text_col))
             for block in _blocks(benchmark, item_col, item_text_col, phrase_words)]
    if len(parts) == 1:
        return docs.withColumn("found", parts[0])
    names = [f"_found_{i}" for i in range(len(parts))]

    def union(field: str):
        return F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)[field] for n in names]))))

    return (docs.select(F.struct(*[c for c in docs.columns if c != "found"]).alias("doc"),
                        *(part.alias(name) for name, part in zip(names, parts, strict=True)))
            .select("doc.*", F.struct(F.col(names[0])["n_words"].alias("n_words"), union("hit").alias("hit"),
                                      union("items").alias("items"),
                                      F.array_except(union("near"), union("items")).alias("near")).alias("found")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that hold an exact benchmark phrase; columns are unchanged."""
    plain = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    return (find_benchmark_text(plain, benchmark).where(F.size("found.hit") == 0)
            .select("doc.*"))
