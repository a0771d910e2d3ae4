"""A Merkle tree over the records of a dataset, with a proof for each record.

Every group of records (say, a language) is a tree of its own: its records'
digests are leaves in a fixed order, and every eight neighbours become the digest
of one parent until one node remains. The groups' top nodes likewise become the
root. Whoever knows the root can check one record with its proof alone.

Nodes are worked through in the order of their labels, which number them level
by level. A node sends its digest to its parent by a priority queue ordered by
label, so the parent finds its children's digests next to each other when its
turn comes; on the way back each node sends its children the part of the proof
that they share. A task holds the queue for one block of neighbouring leaves.
Between blocks, the queue is a table that Spark sorts by label, so no task and no
heap ever holds more than one block, whatever the size of a tree.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexlink.llm.columns import stored
from lexlink.operators.numbering import number_rows

FAN_OUT = 8
LEVELS = 4  # levels of one block
BLOCK = FAN_OUT ** LEVELS

# ``nodes`` is the size of the node's level in its tree.
NODE = "tree long, pos long, nodes long, digest string"
PROOF = "tree long, pos long, proof string, subroot string"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and its ``proof``; any other than the known root reveals a change."""
    steps = F.when(F.length(proof) > 0, F.split(proof, ",")).otherwise(F.array().cast("array<string>"))
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("*"), digest), 256))


def _sweep_up(digests: list[str], nodes: int) -> list[list[str]]:
    """Digests level by level, from ``digests`` to the top of the block or of the tree.

    ``nodes`` is the size of the whole tree's level that ``digests`` are part of.
    """
    queue = [((0, n), 0, digest) for n, digest in enumerate(digests)]
    levels: list[list[str]] = []
    while queue:
        level, n = label = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        if n == 0:
            levels.append([])
        digest = hashlib.sha256("".join(received).encode()).hexdigest() if level else received[0]
        levels[level].append(digest)
        if level < LEVELS and nodes > FAN_OUT ** level:
            heapq.heappush(queue, ((level + 1, n // FAN_OUT), n % FAN_OUT, digest))
    return levels


def _sweep_down(levels: list[list[str]], shared: str) -> list[str]:
    """The proof of each node of the lowest level; ``shared`` is that of the top node."""
    proofs = []
    queue = [((1 - len(levels), 0), shared)]  # labels count down from the top
    while queue:
        (level, n), proof = heapq.heappop(queue)
        if level == 0:
            proofs.append(proof)
            continue
        first = -n * FAN_OUT
        children = levels[-level - 1][first:first + FAN_OUT]
        for i in range(len(children)):
            step = "".join(children[:i]) + "*" + "".join(children[i + 1:])
            heapq.heappush(queue, ((level + 1, -first - i), f"{step},{proof}" if proof else step))
    return proofs[::-1]


def _block_top(block: pa.Table) -> pa.Table:
    block = block.sort_by("pos")
    pos, nodes = block["pos"][0].as_py(), block["nodes"][0].as_py()
    top = _sweep_up(block["digest"].to_pylist(), nodes)[-1][0]
    return pa.table({"tree": block["tree"][:1], "pos": [pos // BLOCK], "nodes": [-(-nodes // BLOCK)], "digest": [top]})


def _block_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("pos")
    levels = _sweep_up(block["digest"].to_pylist(), block["nodes"][0].as_py())
    proofs = _sweep_down(levels, above["proof"][0].as_py())
    return (block.drop_columns(["nodes", "digest", "block"])
            .append_column("proof", pa.array(proofs))
            .append_column("subroot", pa.repeat(above["subroot"][0], len(block))))


def _levels_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, at least once, until each tree has one node left."""
    tables = [nodes]
    while len(tables) == 1 or not tables[-1].where("nodes > 1").isEmpty():
        blocks = tables[-1].select("tree", "pos", "nodes", "digest", "block").groupBy("tree", "block")
        tables.append(_with_block(stored(blocks.applyInArrow(_block_top, NODE), "merkle-nodes")))
    return tables


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK))


def _proofs_below(tables: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Hand the proofs of the last table's nodes down to those of the first."""
    for table in tables[-2::-1]:
        kept = StructType([f for f in table.schema if f.name not in ("nodes", "digest", "block")])
        schema = StructType(kept.fields + proofs.schema.fields[-2:])
        proofs = (table.groupBy("tree", "block").cogroup(proofs.groupBy("tree", "pos"))
                  .applyInArrow(_block_proofs, schema))
    return proofs


def _leaves(records: DataFrame, group: str, order: str, leaf: str) -> tuple[DataFrame, DataFrame]:
    """Every record as a leaf with its place in its group's tree, and the number of each group's tree."""
    spark = records.sparkSession
    keys = [F.col("row")[c] for c in (group, order, leaf)]
    # Stored first, because Spark reads the rows twice to find even ranges.
    rows = stored(records.select(F.struct(*records.columns).alias("row")), "merkle-records")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                     .select("row", keys[0].alias("name"), F.spark_partition_id().alias("part"),
                             F.monotonically_increasing_id().alias("at")), "merkle-leaves")
    # One row per group and part: a large group is spread over many of them.
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (ordered.groupBy("name", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
             .select("name", "part", (F.col("first") - F.coalesce(F.sum("size").over(earlier), F.lit(0))).alias("zero"),
                     F.sum("size").over(Window.partitionBy("name")).alias("nodes")))
    trees = number_rows(spans.select("name").distinct(), ["name"], "tree")
    spans = (spans.join(trees.withColumnRenamed("name", "tree_name"), F.col("name").eqNullSafe(F.col("tree_name")))
             .select(F.col("name").alias("span_name"), F.col("part").alias("span_part"), "zero", "nodes", "tree"))
    placed = ordered.join(spans, (F.col("part") == F.col("span_part")) & F.col("name").eqNullSafe(F.col("span_name")))
    return _with_block(placed.select("row", "tree", (F.col("at") - F.col("zero")).alias("pos"), "nodes",
                                     keys[2].alias("digest"))), trees


def prove_records(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (its group's top node), ``root`` and ``proof`` to every record.

    ``leaf`` names the column with the record's digest, ``group`` that of its tree
    and ``order`` that of its place there. Groups are ordered by name, null first.
    Records that repeat a place are ordered by digest; equal ones are leaves of their
    own. A proof has one step for each level from the leaf to the root: the digests
    of a node's siblings, with ``*`` where its own belongs. No records give no rows.
    Columns named like the new ones are replaced.
    """
    records = records.drop("subroot", "root", "proof")
    leaves, trees = _leaves(records, group, order, leaf)
    lower = _levels_above(leaves)
    tops = lower[-1]
    upper = _levels_above(_with_block(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                                  F.lit(trees.count()).alias("nodes"), "digest")))
    top = upper[-1].select("digest").first()
    if top is None:
        return records.select("*", *(F.lit("").alias(name) for name in ("subroot", "root", "proof")))
    start = records.sparkSession.createDataFrame([(0, 0, "", "")], PROOF)
    above = _proofs_below(upper, start).select(F.col("pos").alias("tree"), "proof")
    proofs = _proofs_below(lower, tops.join(above, "tree").select("tree", "pos", "proof",
                                                                  F.col("digest").alias("subroot")))
    return proofs.select("row.*", "subroot", F.lit(top["digest"]).alias("root"), "proof")
