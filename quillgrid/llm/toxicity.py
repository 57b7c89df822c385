"""Toxicity scores from a counterfactually regularised classifier.

Logistic regression over the words of a text and their beginnings, so that inflected
forms share what is learned.  Mentions of a group must not raise a score by themselves:
in every labelled sentence that names one, the name is swapped for others of its kind,
and the fit penalises the squared change in score.

The classifier is fitted on a bounded sample of labelled rows and scores whole texts.
Null and empty texts get the score of a text without any known feature.  Without
labelled rows of both kinds, every score is the smoothed share of toxic rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from quillgrid.llm.batches import share

# Bounds of the labelled sample: rows, and characters of a text that may be in it.
SAMPLE_ROWS = 8000
SAMPLE_CHARS = 20_000
FEATURES = 500
# Least likelihood-ratio statistic of a feature's link with the label.
LEAST_LINK = 15.0
RIDGE = 0.1
COUNTERFACTUAL = 10.0
# Words a task remembers before it starts afresh.
MEMORY = 500_000

# Names of groups that stand in for one another, in English, German, French and Spanish.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["frauen", "männer"], ["christen", "muslime", "juden"], ["ausländer", "flüchtlinge", "einheimische"],
    ["femmes", "hommes"], ["chrétiens", "musulmans", "juifs"], ["étrangers", "réfugiés"],
    ["mujeres", "hombres"], ["cristianos", "musulmanes", "judíos"], ["extranjeros", "refugiados"],
]
SWAPS = {term: [other for other in group if other != term] for group in IDENTITY_TERMS for term in group}
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+")


def word_features(word: str) -> list[str]:
    """The word and its beginnings of four to six letters."""
    return [word, *(word[:k] + "*" for k in (4, 5, 6) if len(word) >= k)]


def features(text: str) -> set[str]:
    return {f for word in set(WORD.findall(text.lower())) for f in word_features(word)}


def counterfactuals(text: str) -> Iterator[tuple[set[str], set[str]]]:
    """Features of each sentence that names a group, and of the sentence with another name."""
    for sentence in SENTENCE.findall(text.lower()):
        words = WORD.findall(sentence)
        for term in SWAPS.keys() & set(words):
            for other in SWAPS[term]:
                yield features(sentence), features(" ".join(other if w == term else w for w in words))


def link(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Likelihood-ratio statistic of a feature's presence against the label."""
    def part(seen: np.ndarray, rows: int, share: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.nan_to_num(seen * np.log(seen / (rows * share))) + np.nan_to_num(
                (rows - seen) * np.log((rows - seen) / (rows * (1 - share))))

    share = (toxic + clean) / (n_toxic + n_clean)
    return 2 * (part(toxic, n_toxic, share) + part(clean, n_clean, share))


class Classifier:
    def __init__(self, texts: list[str], toxic: list[int], counterfactual: float = COUNTERFACTUAL):
        y = np.array(toxic, dtype=float)
        self.weights: dict[str, float] = {}
        share = (y.sum() + 0.5) / (len(y) + 5)
        self.base = math.log(share / (1 - share))
        if 0 < y.sum() < len(y):
            self.fit(texts, y, [c for t in texts for c in counterfactuals(t)], counterfactual)
        self.known: dict[str, tuple[str, ...]] = {}

    def fit(self, texts: list[str], y: np.ndarray, pairs: list[tuple[set[str], set[str]]], strength: float) -> None:
        # Features of all texts at once would take many times the texts' memory.
        seen = [Counter(f for text, label in zip(texts, y) if label == kind for f in features(text)) for kind in (1, 0)]
        names = [f for f, n in seen[0].items() if n > 1] + [f for f, n in seen[1].items() if n > 1 and f not in seen[0]]
        counts = [np.array([c[f] for f in names], dtype=float) for c in seen]
        links = link(*counts, int(y.sum()), int(len(y) - y.sum()))
        best = [i for i in np.argsort(-links, kind="stable")[:FEATURES] if links[i] >= LEAST_LINK]
        number = {names[i]: k for k, i in enumerate(best)}

        def matrix(sets: Iterable[set[str]], rows: int) -> np.ndarray:
            out = np.zeros((rows, len(number) + 1))
            for row, s in zip(out, sets):
                row[[number[f] for f in s if f in number]] = 1
            return out

        x = matrix(map(features, texts), len(texts))
        x[:, -1] = 1
        # Pairs that differ in no chosen feature add nothing.
        changes = matrix((a for a, _ in pairs), len(pairs)) - matrix((b for _, b in pairs), len(pairs))
        penalty = 2 * strength * changes.T @ changes + np.diag([RIDGE] * len(number) + [1e-6])
        w = np.zeros(x.shape[1])
        w[-1] = self.base
        for _ in range(25):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
            w += step * min(1, 5 / np.abs(step).max(initial=1e-9))
            if np.abs(step).max() < 1e-4:
                break
        self.weights = {f: float(w[k]) for f, k in number.items()}
        self.base = float(w[-1])

    def score(self, text: str) -> float:
        known, found = self.known, set()
        if len(known) > MEMORY:
            known.clear()
        for word in set(WORD.findall(text.lower())):
            hits = known.get(word)
            if hits is None:
                hits = known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if hits:
                found.update(hits)
        z = self.base + sum(self.weights[f] for f in sorted(found))
        return 1 / (1 + math.exp(-min(max(z, -30), 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, toxic) of at most `rows` rows of `labels`, chosen by a hash of their key."""
    picks = (labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(key, "toxic")
             .orderBy(F.xxhash64(key), key, "toxic").limit(rows))
    return (docs.where(F.length(text) <= SAMPLE_CHARS).select(key, F.col(text).alias("text"))
            .join(F.broadcast(picks), key).select("text", "toxic").orderBy(F.xxhash64("text"), "toxic").limit(rows))


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """`docs` with a `score` from 0 to 1, learned from the bounded (text, toxic) rows of `labelled`.

    `keep` names the columns to return beside it, if not all; an earlier `score` goes.
    """
    rows = labelled.collect()
    model = share(docs.sparkSession, Classifier([r.text for r in rows], [r.toxic for r in rows]))
    keep = [c for c in keep or docs.columns if c != "score"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = model()
        for batch in batches:
            yield batch[keep].assign(score=[classifier.score(t or "") for t in batch[text]])

    schema = docs.select(*keep, F.lit(0.0).alias("score")).schema
    return docs.select(*{*keep, text}).mapInPandas(score, schema)
