"""The line field against sums over all labellings, and its scores on held-out made-up texts."""

from __future__ import annotations

import itertools

import numpy as np

from quillgrid.llm import line_quality as Q


def test_odds_equal_the_sum_over_all_labellings():
    some = np.random.default_rng(3)
    lines = np.array([4, 1, 6])
    e, (bad, good) = some.normal(size=11), (0.7, -0.4)
    got = Q.sigmoid(sum(Q.Chains(lines).odds(e, bad, good)))
    want = []
    for start, n in zip(np.cumsum(lines) - lines, lines):
        total, hit = 0.0, np.zeros(n)
        for y in itertools.product((0, 1), repeat=int(n)):
            pairs = sum(good if a and b else bad if not a and not b else 0 for a, b in zip(y, y[1:]))
            weight = np.exp(np.dot(y, e[start:start + n]) + pairs)
            total, hit = total + weight, hit + weight * np.array(y)
        want.extend(hit / total)
    np.testing.assert_allclose(got, want)


def text(some, junk: bool, lines: int) -> str:
    """Made-up prose, or menus and shouting."""
    words = lambda n: ["".join(some.choice(list("abcdefghij"), some.integers(2, 9))) for _ in range(n)]
    prose = lambda: " ".join(words(12)).capitalize() + "."
    noise = lambda: " | ".join(words(9)) if some.random() < 0.5 else "!! ".join(words(9)).upper() + "!!"
    return "\n".join(noise() if junk and i else prose() for i in range(lines))


def test_scores_of_held_out_texts(spark):
    some = np.random.default_rng(11)
    rows = [(i, text(some, i % 3 == 0, int(some.integers(2, 9))), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, "", "x"), (302, text(some, False, 4000), "x"), (303, text(some, True, 4000), "x"), rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), None) for i in range(200)] + [(250, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, text int")
    got = Q.score_quality(docs, Q.labelled_lines(docs, labels), keep=["doc_id"]).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    score = got.drop_duplicates("doc_id").set_index("doc_id").score
    right = [(score[i] >= 0.5) == (i % 3 != 0) for i in [*range(200, 300)]]
    assert np.mean(right) > 0.95
    assert score[302] > 0.9 > 0.1 > score[303]
    # Every text is scored alike whichever texts stand beside it.
    alone = Q.score_quality(docs.where("doc_id = 7"), Q.labelled_lines(docs, labels), keep=["doc_id"]).first()
    assert abs(alone.score - score[7]) < 1e-9


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert Q.score_quality(docs, Q.labelled_lines(docs, none)).first().score == 0.5
    assert Q.score_quality(docs.limit(0), Q.labelled_lines(docs, none)).count() == 0
