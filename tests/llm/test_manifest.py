"""Table manifests against a plain version that builds every tree and every changed tree whole."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skyrank.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes, place):
    """Top of a tree, and the siblings of one leaf up to it."""
    siblings = []
    while len(nodes) > 1:
        run = place // 3 * 3
        siblings += [node for i, node in enumerate(nodes[run:run + 3], run) if i != place]
        nodes, place = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], place // 3
    return nodes[0], siblings


def expected(rows):
    """rows: (doc_id, source, text, new text), all different."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        trees.setdefault(row[1], []).append(row)
    leaves = {name: [leaf_of(row[:3]) for row in tree] for name, tree in trees.items()}
    tops = [grow(nodes, 0)[0] for nodes in leaves.values()]
    found = {}
    for at, (name, tree) in enumerate(trees.items()):
        for place, row in enumerate(tree):
            top, inside = grow(leaves[name], place)
            root, above = grow(tops, at)
            changed = list(leaves[name])
            changed[place] = leaf_of((row[0], row[1], row[3]))
            new_root = grow([*tops[:at], grow(changed, place)[0], *tops[at + 1:]], at)[0]
            found[row[0]] = (leaves[name][place], top, root, digest(*inside, *above), new_root, new_root == root)
    return found


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_every_row_has_its_proof_and_its_changed_root(spark, levels):
    rnd = random.Random(3)
    names = ["web"] * 50 + [None, "é", "z", "Z", "", "one"] + ["news"] * 13
    # made-up texts, some missing, some changed
    rows = [(i, name, rnd.choice([None, "", "a\nb", "é\n\n", "same"])) for i, name in enumerate(names)]
    rows = [(*row, row[2] and row[2].replace("\n", "")) for row in rows] + [(None, "web", "x", "y")]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place string")
    got = manifest.table_manifest(docs, "doc_id", "source", manifest.leaf_digest([F.col(c) for c in FIELDS]),
                                  manifest.leaf_digest([F.col("doc_id"), F.col("source"), F.col("place")]), levels)
    got = got.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")), "current_root", "verified").collect()
    assert len(got) == len(rows)
    assert {row[0]: tuple(row[1:]) for row in got} == expected(rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 5, "doc_id long, source string, text string")
    leaf = manifest.leaf_digest([F.col(c) for c in FIELDS])
    got = manifest.table_manifest(docs, "doc_id", "source", leaf).collect()
    node = leaf_of((1, "a", "x"))
    assert {(r.root, r.current_root, r.verified) for r in got} == {(grow([node] * 5, 0)[0],) * 2 + (True,)} and len(got) == 5
    assert manifest.table_manifest(docs.limit(0), "doc_id", "source", leaf).collect() == []
