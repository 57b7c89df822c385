"""Hard negatives against all scores, with odd vectors and repeated ids."""

from __future__ import annotations

import numpy as np

from quillgrid.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def all_scores(rows, positives=5, negatives=10):
    valid = [(i, np.floor(256 * np.array([*v] + [0] * (70 - len(v)), float)).astype(int), label) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for a, (i, v, label) in enumerate(valid):
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other == label) for b, (j, w, other) in enumerate(valid) if a != b)
        for p, pid, _ in [s for s in scored if s[2]][:positives]:
            band = [(n, nid) for n, nid, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p]
            for rank, (n, nid) in enumerate(band[:negatives]):
                yield i, pid, rank + 1, nid, -p, -n


def test_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 16)
    monkeypatch.setattr(H, "BLOCK", 50)
    some = np.random.default_rng(5)
    centres = some.normal(size=(4, 70))
    rows = [(i, (centres[i % 4] + some.normal(size=70)).astype(np.float32).tolist(), i % 4, "x") for i in range(300)]
    # Made-up odd rows: shorter, empty, null and non-finite vectors, no label, repeated rows.
    rows += [(300, [1.0, 2.0], 1, "x"), (310, [], 2, "x"), (320, None, 1, "x"), (330, [float("nan")], 1, "x"),
             (340, [1.0, None], 1, "x"), (350, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), rows[20], rows[41]]
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == sorted(all_scores(rows))


def test_no_vectors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0


def test_intervals_hold_the_scores():
    some = np.random.default_rng(1)
    q, v = some.normal(size=(40, 70)) * 300, some.normal(size=(500, 70)) * 300
    v[0] = 0
    codec = H.Codec(70)
    low, high = codec.interval(codec.planes(q), *codec.encode(v))
    scores = q @ v.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high - low)[:, 1:].mean() < 1.6 * np.linalg.norm(q, axis=1).mean() * np.linalg.norm(v[1:], axis=1).mean()
