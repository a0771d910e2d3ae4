"""Merkle trees and proofs against a plain tree over the same records."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lexlink.llm import merkle


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(*values):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The top of a tree and, for each leaf, its siblings on the way there."""
    ways = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, p in zip(ways, places):
            first = p - p % 8
            way.append((nodes[first:p], nodes[p + 1:first + 8]))
        nodes = [_h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], ways


def expected_proofs(docs, found):
    """Rows of (id, leaf, subroot, root, digest of the proof, root that the record as found leads to).

    ``docs`` are (doc_id, text, lang, source, n_chars); ``found`` gives a document's text as it was found.
    """
    groups = defaultdict(list)
    for d in docs:
        groups[d[2]].append((d[0], _record(d[0], d[3], d[2], d[4], d[1]), _record(d[0], d[3], d[2], d[4], found(d))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _tree([leaf for _, leaf, _ in sorted(groups[n])]) for n in names}
    root, upper = _tree([trees[n][0] for n in names])
    out = []
    for name, above in zip(names, upper):
        for (i, leaf, folded), way in zip(sorted(groups[name]), trees[name][1]):
            for before, after in way + above:
                folded = _h(*before, folded, *after)
            siblings = [d for before, after in way + above for d in before + after]
            out.append((i, leaf, trees[name][0], root, _h(*siblings), folded))
    return sorted(out)


def made_up_documents():
    names = ["en"] * 600 + ["de"] * 64 + ["fr"] * 65 + ["É"] * 9 + [None] * 7 + [""] + [f"x{i}" for i in range(12)]
    docs = [(i, random.Random(i).choice(["Ab c", "none", "", None, "Ünï A" * 50]), lang, None if i % 9 else "web", i % 5)
            for i, lang in enumerate(names)]
    docs += [docs[3], docs[3], (5, "another text with this id", "en", "web", 1)]
    random.Random(1).shuffle(docs)
    return docs


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("levels", [1, 2, merkle.LEVELS])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** levels)
    docs = made_up_documents()
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    # A corruption made up for the test: one text in five ends early.
    cut = F.when(F.col("doc_id") % 5 == 0, F.left("text", F.lit(2))).otherwise(F.col("text"))
    records = spark.createDataFrame(docs, DOCUMENT).repartition(5).select(
        "*", merkle.record_digest(*fields, F.col("text")).alias("leaf"), merkle.record_digest(*fields, cut).alias("found"))
    proved = merkle.prove_records(records, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", "*,", ""), 256),
        merkle.fold_proof(F.col("found"), F.col("proof")))
    got = sorted(map(tuple, proved.collect()))
    assert got == expected_proofs(docs, lambda d: d[1][:2] if d[1] and d[0] % 5 == 0 else d[1])
    assert 0 < sum(row[3] != row[5] for row in got) < len(docs) / 5


@pytest.mark.parametrize("n", [0, 1])
def test_tables_of_no_and_one_record(spark, n):
    records = (spark.range(n).select("id", F.lit("x").alias("lang"), F.lit("7").alias("proof"), F.lit(1).alias("tree"))
               .withColumn("leaf", merkle.record_digest(F.col("id"))))
    proved = merkle.prove_records(records, "lang", "id")
    assert proved.columns == ["id", "lang", "tree", "leaf", "subroot", "root", "proof"]
    assert [(r.root == r.leaf, r.proof) for r in proved.collect()] == [(True, "")] * n
