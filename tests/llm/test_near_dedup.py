"""Near-duplicate documents against all pairs of their shingle sets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from quillgrid.llm.components import connected_components
from quillgrid.llm.near_dedup import joining_links, near_duplicates, overlapping_sets


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """Smallest reachable id of each id, by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            union = len(sets[i] | sets[j])
            if i < j and union and 100 * len(sets[i] & sets[j]) >= 75 * union:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def variants():
    """Made-up texts: chains of edits, copies in other case and spacing, short, empty and long texts."""
    r = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  TWO"), (6, "one two three"), (7, "été Été"),
            (8, "ÉTÉ été"), (9, "same " * 3000), (10, "same " * 40)]
    for start in range(100, 600, 100):
        text = r.choices(words, k=120)
        for i in range(start, start + 25):
            rows.append((i, " ".join(text)))
            text = list(text)
            for _ in range(r.choice([0, 1, 2, 3])):
                text[r.randrange(len(text))] = r.choice(words)
    r.shuffle(rows)
    return rows


def test_components_match_all_pairs(spark):
    rows = variants()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("other")).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_large_group_in_small_blocks(spark, monkeypatch):
    # Made-up copies of one text, each with its own changes: some are linked, others just miss the threshold.
    r = random.Random(6)
    text = [f"w{r.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(160):
        words = list(text)
        for _ in range(r.choice([1, 2, 3, 4, 5, 6, 8])):
            words[r.randrange(150)] = f"new{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr("quillgrid.llm.near_dedup.BLOCK", 16)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in got.collect()} == brute_force(rows)


def test_few_links_join_all_that_is_alike():
    sets = [np.arange(i // 50 * 1000, i // 50 * 1000 + 100) for i in range(200)]  # four groups of 50 equal sets
    links = joining_links(sets, np.arange(200), overlapping_sets)
    assert len(links) == 196
    assert all(a // 50 == b // 50 for a, b in links)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, None)],
                                 "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (None, 0, None, False), (None, 2, 1, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [2, 40])
def test_chain_is_one_component(spark, n):
    edges = spark.range(n).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = {tuple(r) for r in connected_components(edges).collect()}
    assert got == {(i, 0) for i in range(1, n + 1)}
