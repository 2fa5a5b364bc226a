"""Manifests against a plain loop over sorted rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs, manifest


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """The root, and for each leaf its siblings as (left, right) per level."""
    places, level, proofs = list(range(len(digests))), digests, [[] for _ in digests]
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for leaf, place in enumerate(places):
            run, inside = runs[place // 16], place % 16
            proofs[leaf].append(("".join(run[:inside]), "".join(run[inside + 1 :])))
        places, level = [place // 16 for place in places], [_digest("".join(run)) for run in runs]
    return level[0], proofs


def plain_manifest(rows):
    """doc_id, leaf, subroot, root, digest of all siblings, folded root and verdict of rows like documents."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], _leaf(*row), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf, _ in sorted(groups[s], key=lambda r: r[:2])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    result = []
    for s, rest in zip(order, above, strict=True):
        for (doc_id, leaf, row), proof in zip(sorted(groups[s], key=lambda r: r[:2]), trees[s][1], strict=True):
            digest = leaf
            if zlib.crc32(str(doc_id).encode()) % 5 == 0 and row[4] is not None:
                digest = _leaf(*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            for left, right in proof + rest:
                digest = _digest(left + digest + right)
            beside = _digest("".join(left + right for left, right in proof + rest))
            result.append((doc_id, leaf, trees[s][0], root, beside, digest, digest == root))
    return sorted(result)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree int, digest string"


def _documents(sizes):
    """Invented rows with nulls, empty texts and repeated rows."""
    pick = random.Random(12)
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += pick.randrange(1, 4)
            text = pick.choice([None, "", "é:-1", "small", "Capital Letters", "ÄÖ"])
            rows.append((doc_id, source, pick.choice(["en", None]), pick.choice([None, doc_id]), text))
    return rows + rows[:1]


@pytest.mark.parametrize(
    "sizes",
    [{"only": 0}, {None: 4}, {None: 300, "": 1, "a": 16, "ä": 4100, "z": 33}, {f"s{i}": 1 for i in range(4100)}],
    ids=["row", "group", "large group", "many groups"],
)
def test_manifest_matches_plain_trees(spark, tmp_folder, sizes):
    rows = _documents(sizes) or [(1, "only", None, None, "Alone")]
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)
    docs.repartition(5).write.parquet(f"{tmp_folder}/documents.parquet")
    found = jobs.manifest_job(spark, tmp_folder).collect()
    assert sorted(tuple(r) for r in found) == plain_manifest(rows)


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.prove(docs, F.lit("x")).isEmpty()


def test_witness_grows_with_its_siblings():
    tree = manifest.Tree(2)
    leaves = [tree.append(_digest(str(i))) for i in range(17)]
    assert [len(leaf.witness()) for leaf in (leaves[0], leaves[16])] == [1, 0]
    tree.close()
    assert [len(leaf.witness()) for leaf in (leaves[0], leaves[16])] == [2, 2]
