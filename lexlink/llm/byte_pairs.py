"""Byte-level byte-pair encoding of texts into token ids, and back.

A text is cut into words by a split pattern. A word that is a token as a whole
gets its id; any other starts as one token per byte, and neighbours that
together form a token are merged, lowest id first and from the left, until no
two neighbours form one. Each task encodes the distinct words of its texts: a
recursive DuckDB query holds one row per word and token position, joins
neighbours to the table of merges and contracts each word's lowest pair in every
step. Decoding joins ids to the bytes of their tokens and puts them together in
order. Only the vocabulary is sent to the tasks; its size does not depend on the texts.

Besides the lowest pair, a step contracts every other pair whose tokens no lower
merge can reach any more, and all places of a repeated pair. The result is that of
one merge at a time if every token is what its own bytes are merged to, as in any
vocabulary that comes from counting pairs.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions, then letters, digits and other signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ID = np.dtype("<u4")
SLICE = 500  # texts that are converted at once
# Bytes of words that one query encodes, and rows that its steps may add up to.
WORD_BYTES = 200_000
STEP_ROWS = 10_000_000
# Encoded words that a task remembers before it starts afresh.
KNOWN_WORDS = 500_000

# A token spans the bytes from ``pos`` to ``fin``; words lie apart, so a token's neighbour starts where it ends.
MERGE_WORDS_SQL = """
WITH RECURSIVE steps AS (
    SELECT word, pos, fin, token, 0 AS step FROM words
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT a.word, a.pos, a.fin AS middle, b.fin, a.token = b.token AS twin, merged, takes_second, takes_first
        FROM steps a JOIN steps b ON a.fin = b.pos JOIN merges ON a.token = first_id AND b.token = second_id
        WHERE a.step < $steps
    ), lowest AS MATERIALIZED (
        SELECT word, min(merged) AS lowest FROM pairs GROUP BY word HAVING lowest IS NOT NULL
    ), twins AS (  -- places of a lowest pair such as (a, a), numbered within each run a a a ...
        SELECT pos, row_number() OVER (PARTITION BY word, run ORDER BY pos) AS n
        FROM (SELECT word, pos, pos - (middle - pos) * row_number() OVER (PARTITION BY word ORDER BY pos) AS run
              FROM pairs JOIN lowest USING (word) WHERE twin AND merged = lowest)
    ), hits AS MATERIALIZED (
        SELECT pair.pos, pair.middle, pair.word, pair.fin, pair.merged
        FROM pairs pair JOIN lowest USING (word)
        LEFT JOIN pairs before ON before.middle = pair.pos LEFT JOIN pairs after ON after.pos = pair.middle
        ANTI JOIN (SELECT pos FROM twins WHERE n % 2 = 0) AS overlapping ON overlapping.pos = pair.pos
        WHERE pair.merged = lowest OR (pair.merged < coalesce(before.takes_second, pair.merged + 1)
                                       AND pair.merged <= coalesce(after.takes_first, pair.merged))
    )
    SELECT word, pos, fin, merged, (SELECT any_value(step) FROM steps) + 1 FROM hits
    UNION ALL
    SELECT word, pos, fin, token, step + 1 FROM steps SEMI JOIN lowest USING (word)
    ANTI JOIN (SELECT pos FROM hits UNION ALL SELECT middle FROM hits) AS merging USING (pos)
    WHERE step < $steps)
)
SELECT word, pos, fin, token, step = $steps AS unfinished
FROM steps SEMI JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) AS last USING (word, step)
ORDER BY pos
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token ids by the tokens' bytes, from lines of a base64 token, a space and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _database(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect(config={"threads": 1})
    con.register("given", table)
    con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
    return con


def _merges(vocabulary: dict[bytes, int]) -> pa.Table:
    """For two neighbours: the token they form, and the lowest tokens that would part them.

    ``takes_second`` is the lowest token of something that ends with the first neighbour, and the second;
    ``takes_first`` that of the first neighbour, and something that begins with the second.
    """
    rows: dict[tuple[int, int], list[int | None]] = {}

    def note(first: bytes, second: bytes, column: int, token: int) -> None:
        if first in vocabulary and second in vocabulary:
            row = rows.setdefault((vocabulary[first], vocabulary[second]), [None, None, None])
            row[column] = token if row[column] is None else min(row[column], token)

    for token, rank in vocabulary.items():
        for cut in range(1, len(token)):
            first, second = token[:cut], token[cut:]
            if first in vocabulary and second in vocabulary:
                note(first, second, 0, rank)
                for i in range(len(first)):
                    note(first[i:], second, 1, rank)
                for i in range(1, len(second) + 1):
                    note(first, second[:i], 2, rank)
    names = ("first_id", "second_id", "merged", "takes_second", "takes_first")
    columns = zip(*((*pair, *row) for pair, row in rows.items())) if rows else [[]] * len(names)
    return pa.table({name: pa.array(column, pa.int32()) for name, column in zip(names, columns)})


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class _Encoder:
    """Encodes texts in one task and remembers the words seen."""

    def __init__(self, vocabulary: dict[bytes, int], merges: pa.Table, pattern: str):
        self.vocabulary = vocabulary
        self.byte_ids = np.array([vocabulary[bytes([b])] for b in range(256)], np.int32)
        self.con = _database("merges", merges)
        self.split = regex.compile(pattern).findall
        self.numbers, self.ids = _Numbers(), []  # of each word: its number, and at that place its token ids

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self.numbers) > KNOWN_WORDS:
            self.numbers, self.ids = _Numbers(), []
        # Four bytes a word, because the words of all texts at once would take many times the texts' size.
        cut = [np.fromiter(map(self.numbers.__getitem__, self.split(t.as_py())), np.int32) if t.is_valid else None
               for t in texts]
        self._learn(islice(self.numbers, len(self.ids), None))
        return pa.array([None if words is None else b"".join(map(self.ids.__getitem__, words.tolist()))
                         for words in cut], pa.binary())

    def _learn(self, words: Iterable[str]) -> None:
        waiting, size = [], 0
        for number, word in enumerate(words, len(self.ids)):
            data = word.encode()
            whole = self.vocabulary.get(data)
            self.ids.append(b"" if whole is None else whole.to_bytes(ID.itemsize, "little"))
            if whole is None:
                waiting.append((number, data))
                size += len(data)
            if size > WORD_BYTES:
                self._merge(waiting)
                waiting, size = [], 0
        if waiting:
            self._merge(waiting)

    def _merge(self, words: list[tuple[int, bytes]]) -> None:
        lengths = np.array([len(data) for _, data in words])
        word = np.repeat(np.arange(len(words)), lengths)
        pos = np.arange(len(word)) + word  # one free place after each word
        token = self.byte_ids[np.frombuffer(b"".join(data for _, data in words), np.uint8)]
        rows = {"word": word.astype(np.int32), "pos": pos, "fin": pos + 1, "token": token}
        while len(rows["word"]):  # one pass, but for very long words
            self.con.register("words", pa.table(rows))
            steps = max(1, STEP_ROWS // len(rows["word"]))
            done = self.con.execute(MERGE_WORDS_SQL, {"steps": steps}).fetchnumpy()
            unfinished = np.asarray(done.pop("unfinished"))
            rows = {name: np.asarray(column)[unfinished] for name, column in done.items()}
            word, ids = done["word"][~unfinished], done["token"][~unfinished].astype(ID).tobytes()
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            ends = np.append(starts[1:], len(word))
            for number, start, end in zip(word[starts].tolist(), (starts * ID.itemsize).tolist(),
                                          (ends * ID.itemsize).tolist()):
                self.ids[words[number][0]] = ids[start:end]


class _Decoder:
    """Puts texts together from token ids in one task."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.con = _database("vocabulary", pa.table({"id": pa.array(vocabulary.values(), pa.int32()),
                                                     "hex": [token.hex() for token in vocabulary]}))

    def decode(self, ids: pa.Array) -> pa.Array:
        ids = ids.to_pylist()
        lengths = np.array([len(i or b"") // ID.itemsize for i in ids], np.int64)
        tokens = np.frombuffer(b"".join(i or b"" for i in ids), ID)
        self.con.register("tokens", pa.table({"text": np.repeat(np.arange(len(ids), dtype=np.int32), lengths),
                                              "pos": np.arange(len(tokens)), "id": tokens.astype(np.int32)}))
        found = dict(self.con.execute(DECODE_SQL).fetchall())
        return pa.array([None if i is None else found.get(n, b"") for n, i in enumerate(ids)], pa.binary())


def _by_slices(convert: Callable[[pa.Array], pa.Array], batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Convert a few texts at a time, so that only the results of a whole batch are held."""
    for batch in batches:
        yield pa.concat_arrays([convert(batch[i:i + SLICE]) for i in range(0, max(1, len(batch)), SLICE)])


def encoder(vocabulary: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function from texts to their token ids, as little-endian unsigned 32-bit integers in one binary.

    An empty text has no ids and a null stays null. Strings that name special tokens are ordinary text.
    """
    merges = _merges(vocabulary)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _by_slices(_Encoder(vocabulary, merges, pattern).encode, batches)

    return encode


def decoder(vocabulary: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function from token ids, as ``encoder`` gives them, to the bytes of the text; null stays null.

    Ids that the vocabulary lacks stand for nothing.
    """
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _by_slices(_Decoder(vocabulary).decode, batches)

    return decode


def round_trip(vocabulary: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function from texts to ``ids`` and the bytes ``decoded`` from them, in one pass.

    The results are those of ``encoder`` and ``decoder``; a task needs one Python process instead of two.
    """
    merges = _merges(vocabulary)

    @F.arrow_udf("ids binary, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = _Encoder(vocabulary, merges, pattern).encode, _Decoder(vocabulary).decode

        def both(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return _by_slices(both, batches)

    return encode_and_decode
