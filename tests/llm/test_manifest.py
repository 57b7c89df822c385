"""The dataset manifest against a tree built by hand, for odd records and group sizes."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quillgrid.llm.manifest import dataset_manifest

SCHEMA = "id long, part string, text string, copy string, root string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_roots_and_proofs(spark, fanout):
    # Made-up records: groups of 1 to 11, a null group, null, empty and long texts, a repeated row.
    rows = [(i, part, text, text, "x") for part, size in (("é", 11), ("b", 4), ("", 1), (None, 3))
            for i, text in zip(range(size), ["one\n", None, "", "ü" * 50_000, *"abcdefg"])]
    rows.append(rows[0])
    rows[2] = (*rows[2][:3], "changed", "x")
    got = dataset_manifest(spark.createDataFrame(rows, SCHEMA), ["id", "part", "text"], "part", "id", fanout,
                           copy={"text": "copy"}).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r[:3])
    subroots = {part: tree([record(*r) for r in sorted(rs, key=lambda r: r[0])], fanout) for part, rs in groups.items()}
    root = tree([subroots[part] for part in (None, "", "b", "é")], fanout)
    assert sorted((r.id, r.leaf, r.subroot, r.root) for r in got) == sorted((r[0], record(*r[:3]), subroots[r[1]], root) for r in rows)
    assert [r.leaf for r in got if not r.verified] == [record(*rows[2][:3])]
    for r in got:  # every proof leads from the leaf to the root
        node = r.leaf
        for step in r.proof:
            node = sha(step.before, node, step.after)
        assert node == root


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dataset_manifest(empty, ["text"], "part", "id").count() == 0
    one = dataset_manifest(empty.union(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)), ["id", "text"], "part", "id")
    row = one.first()
    assert row.leaf == row.subroot == row.root == record(None, None) and row.proof == []
