"""The tree of all beginnings that conversations share, to see what a prompt cache could save.

A node is a distinct sequence of first turns. Conversations are sharded by range
of their turns, so that those with a common beginning lie together. Each task puts
the turn ids of its shard in a padded matrix, one row per conversation and one
column per depth, and sorts the rows. Where a row differs from the one before it
in any column so far, a node starts; reducing the rows between starts gives every
node of that depth. Very long conversations continue in further matrices of their
own. Only the beginnings of a shard's first and last row can occur in other shards
too. These few nodes are put together from their parts in all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlink.llm.columns import stored, word_count

SHARD_TURNS = 250_000  # turns and conversations of one shard, about
CELLS = 2_000_000  # turn ids in one matrix
LISTED = 1_000  # conversation ids in one piece of text

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ("shard int, node long, parent long, depth long, conv_id long, parent_conv_id long, "
        + ", ".join(f"{c} long" for c in _COUNTS) + ", ends_sha256 string, "
        # of nodes that other shards may hold too
        "key binary, parent_key binary, bare boolean, words long, ends array<string>")
EDGE_SUMS = "key binary, n_children long, n_leaves long, saved_tokens long"
NOBODY = hashlib.sha256(b"").hexdigest()


def turn_key(role: Column, text: Column) -> Column:
    """What tells a turn from others: a digest of role and text, and its number of words; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(F.unhex(F.left(F.sha2(content, 256), F.lit(32))).alias("id"), word_count(text).alias("words"))


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: the keys of each conversation's turns in order of ``turn``, null first.

    Turns with the same number are ordered by their keys. Only keys are shuffled, no texts.
    """
    turns = rows.select("conv_id", F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("turns"))


def _listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


class _Shard:
    """Nodes of one shard, found depth by depth; node 0 is the root."""

    def __init__(self, conv: np.ndarray, first: np.ndarray, length: np.ndarray, ids: np.ndarray, words: np.ndarray):
        self.ids, self.words = ids, words
        columns = ("parent", "depth", "conv_id", "n_convs", "words", "turn")
        self.nodes = {c: [np.array([v])] for c, v in zip(columns, (-1, 0, conv.min(), len(conv), 0, -1))}
        self.count = 1
        self.enders: dict[int, np.ndarray] = {}
        self._note_enders(np.sort(conv[length == 0]), np.zeros((length == 0).sum(), np.int64))
        depth, node = 0, np.zeros(len(conv), np.int64)
        going = length > 0
        while going.any():
            rows = [a[going] for a in (conv, first, length, node)]
            width = int(min(max(1, CELLS // len(rows[0])), rows[2].max() - depth))
            conv, first, length, node = self._sweep(*rows, depth, width)
            depth += width
            going = length > depth
        self.nodes = {c: np.concatenate(parts) for c, parts in self.nodes.items()}

    def _note_enders(self, conv: np.ndarray, node: np.ndarray) -> None:
        """Keep the conversations that end at a node; they come sorted by node and id."""
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]][:len(node)])
        self.enders.update(zip(node[starts].tolist(), np.split(conv, starts[1:])))

    def _sweep(self, conv, first, length, node, depth, width):
        """Add the nodes of ``width`` depths below ``depth``; return the rows in order, each with its last node."""
        at = first[:, None] + depth + np.arange(width)
        inside = depth + np.arange(width) < length[:, None]
        matrix = np.where(inside[..., None], self.ids[np.where(inside, at, 0)], 0)
        keys = matrix.reshape(len(conv), -1)
        order = np.lexsort((conv, *keys.T[::-1], node))
        conv, first, length, node, matrix = (a[order] for a in (conv, first, length, node, matrix))
        changed = np.empty((len(conv), width), bool)
        changed[0] = True
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        changed[1:, 0] |= node[1:] != node[:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        for column in range(width):
            here = np.flatnonzero(length > depth + column)
            if not len(here):
                break
            starts = np.flatnonzero(changed[here, column])
            turn = first[here[starts]] + depth + column
            found = {"parent": node[here[starts]], "depth": np.full(len(starts), depth + column + 1),
                     "conv_id": np.minimum.reduceat(conv[here], starts), "words": self.words[turn], "turn": turn,
                     "n_convs": np.add.reduceat(np.ones(len(here), np.int64), starts)}
            for name, values in found.items():
                self.nodes[name].append(values)
            node[here] = self.count + np.cumsum(changed[here, column]) - 1
            self.count += len(starts)
            ended = here[length[here] == depth + column + 1]
            self._note_enders(conv[ended], node[ended])
        return conv, first, length, node

    def _edge_keys(self) -> dict[int, bytes]:
        """Nodes that the shards before and after may hold too, each with a key of its turns."""
        parent, turn = self.nodes["parent"], self.nodes["turn"]
        level = np.searchsorted(self.nodes["depth"], np.arange(self.nodes["depth"][-1] + 2))
        keys = {0: hashlib.sha256(b"").digest()}
        low = high = 0  # the nodes of the first and the last row
        for start, end in zip(level[1:], level[2:]):
            below = parent[start:end]
            if low is not None:
                n = start + np.searchsorted(below, low)
                low = int(n) if low not in self.enders and n < end and parent[n] == low else None
            if high is not None:
                n = start + np.searchsorted(below, high, side="right") - 1
                high = int(n) if n >= start and parent[n] == high else None
            for n in {low, high} - {None}:
                keys[n] = hashlib.sha256(keys[int(parent[n])] + self.ids[turn[n]].tobytes()).digest()
        return keys

    def table(self, shard: int) -> pa.Table:
        """All nodes. Those with a key hold only what their other nodes below add up to."""
        parent, depth, conv = self.nodes["parent"], self.nodes["depth"], self.nodes["conv_id"]
        edges = self._edge_keys()
        edge = np.zeros(self.count, bool)
        edge[list(edges)] = True
        bare = np.bincount(parent[1:], minlength=self.count) == 0
        inner = np.flatnonzero(~edge)
        children = np.bincount(parent[inner], minlength=self.count)
        leaves = (bare & ~edge).astype(np.int64)
        saved = np.where(edge, 0, (self.nodes["n_convs"] - 1) * self.nodes["words"])
        for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1)[::-1]:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
        digests = [NOBODY] * self.count
        for n, ending in self.enders.items():
            digests[n] = hashlib.sha256(_listed(ending).encode()).hexdigest()
        above = np.maximum(parent, 0)
        keys: list[bytes | None] = [None] * self.count
        parent_keys, edge_ends = keys.copy(), [None] * self.count
        for n, key in edges.items():
            keys[n], parent_keys[n] = key, edges.get(int(parent[n]))
            ending = self.enders.get(n, conv[:0])
            edge_ends[n] = [_listed(ending[i:i + LISTED]) for i in range(0, len(ending), LISTED)]
        return pa.table({
            "shard": pa.array(np.full(self.count, shard, np.int32)), "node": np.arange(self.count), "parent": parent,
            "depth": depth, "conv_id": conv, "parent_conv_id": pa.array(conv[above], mask=edge[above]),
            "n_convs": self.nodes["n_convs"], "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends_sha256": digests, "key": pa.array(keys, pa.binary()), "parent_key": pa.array(parent_keys, pa.binary()),
            "bare": bare, "words": self.nodes["words"], "ends": pa.array(edge_ends, pa.list_(pa.string()))})


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if len(b)]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    turns = table["turns"].combine_chunks()
    length = turns.value_lengths().to_numpy().astype(np.int64)
    keys = turns.flatten()
    ids = np.frombuffer(b"".join(keys.field("id").to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)
    shard = _Shard(table["conv_id"].to_numpy(), np.cumsum(length) - length, length, ids,
                   keys.field("words").to_numpy(zero_copy_only=False))
    yield from shard.table(TaskContext.get().partitionId()).to_batches(10_000)


def _edge_sums(part: pd.DataFrame) -> pd.DataFrame:
    """What the edge nodes of one shard add to the counts of those above them; each node counts in one shard only."""
    part = part.sort_values("node").reset_index(drop=True)
    above = part["node"].searchsorted(part["parent"])
    own = part["home"] == part["shard"]
    children = part["n_children"].to_numpy(copy=True)
    leaves = (part["n_leaves"] + (own & part["leaf"])).to_numpy(copy=True)
    saved = (part["saved_tokens"] + own * part["saved_here"]).to_numpy(copy=True)
    for n in range(len(part) - 1, 0, -1):
        children[above[n]] += own[n]
        leaves[above[n]] += leaves[n]
        saved[above[n]] += saved[n]
    return pd.DataFrame({"key": part["key"], "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of all its texts, joined by commas, which come in order; holds one batch at a time."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if key == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield pa.record_batch({"key": [current], "ends_sha256": [digest.hexdigest()]})
                current, digest = key, hashlib.sha256()
            digest.update(ends.encode())
    if current is not None:
        yield pa.record_batch({"key": [current], "ends_sha256": [digest.hexdigest()]})


def _join_edges(edges: DataFrame) -> DataFrame:
    """One row per node that several shards may hold, put together from its parts."""
    whole = (edges.groupBy("key")
             .agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
                  F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("shard").alias("home"),
                  F.bool_and("bare").alias("leaf"), F.first("words").alias("words"))
             .withColumn("saved_here", (F.col("n_convs") - 1) * F.col("words")))
    parts = (edges.select("key", "shard", "node", "parent", "n_children", "n_leaves", "saved_tokens")
             .join(whole.select("key", "home", "leaf", "saved_here"), "key"))
    sums = (parts.groupBy("shard").applyInPandas(_edge_sums, EDGE_SUMS)
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in _COUNTS[1:])))
    # Shards are in order, so a node's parts are too.
    ends = (edges.select("key", "shard", F.posexplode("ends").alias("piece", "ends"))
            .repartition("key").sortWithinPartitions("key", "shard", "piece")
            .mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.drop("home", "leaf", "words", "saved_here").join(sums, "key").join(ends, "key", "left")
            .join(parents, "parent_key", "left").fillna(NOBODY, "ends_sha256"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """One row per node: a distinct sequence of first turns of ``conversations`` (``conv_id, turns``).

    ``turns`` are keys as ``gather_turns`` gives them; a conversation without turns
    belongs to the root only. ``conv_id`` is a node's smallest member, which with
    ``depth`` names it; ``parent_conv_id`` is that of the node above, null for the
    root. ``n_convs`` counts members, ``n_children`` nodes right below, ``n_leaves``
    the ends of the tree from here on. ``saved_tokens`` are the words that need no
    second reading if every shared beginning from here on is read once.
    ``ends_sha256`` is the digest of the members that end here. Other columns have no
    effect. No conversations give no nodes, not even a root.
    """
    spark = conversations.sparkSession
    rows = stored(conversations.select("conv_id", "turns"), "conversations")
    size = rows.agg(F.coalesce(F.sum(F.size("turns") + 1), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_TURNS))
    # With the id in the order, equal conversations spread over several shards.
    nodes = stored(rows.repartitionByRange(shards, "turns", "conv_id").mapInArrow(_shard_nodes, NODE), "beginnings")
    edges = nodes.where("key IS NOT NULL")
    joined = stored(_join_edges(edges), "shared-beginnings")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    # Nodes right below an edge node learn its smallest member, shard by shard.
    above = (edges.select("shard", F.col("node").alias("parent"), "key")
             .join(joined.select("key", F.col("conv_id").alias("above")), "key").drop("key"))
    inner = (nodes.where("key IS NULL").join(above, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")))
    return inner.select(*columns).unionByName(joined.select(*columns))
