"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are coarse measures of the line and of
its two neighbours (length, capitals, digits, marks, words, repetitions), each cut into a few
levels with a weight of its own; adjoining lines tend to be of one kind.
Forward-backward gives every line's probability of being good, and a document's score is
their mean, weighted by the lines' lengths.

Only whole documents carry labels.  Lines first get the label of their document; then
lines of bad documents that the fitted field takes for good become good, since clean lines
also stand in bad documents, and the field is fitted once more.

The fit uses a bounded sample of labelled documents, of which only line levels reach the
driver.  Whole texts are scored.  A null or empty text is one empty line.  A document that
is labelled twice counts twice.  Without labelled rows of both kinds, every score is the
smoothed share of good rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from quillgrid.llm.batches import SpanHasher, blocks, code_points, share, sums

# Labelled documents that the field is fitted on at most.
SAMPLE_ROWS = 4000
# Levels of every measure, and the measures of a line.
LEVELS = 9
MEASURES = ["length", "letters", "capitals", "digits", "punctuation", "symbols", "doubled marks", "word length",
            "capital starts", "repeated words"]
RIDGE = 1.0
STEPS = 150

LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE = range(6)


def character_kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = {"Lu": UPPER, "Lt": UPPER, "L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION, "Z": SPACE, "C": SPACE}
    out = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for i in range(0x110000):
        category = unicodedata.category(chr(i))
        out[i] = kinds.get(category, kinds.get(category[0], SYMBOL))
    return out


def level(part: np.ndarray) -> np.ndarray:
    """Level of values from 0 to 1; each level covers values up to twice those of the one before."""
    return np.ceil(np.log2(1 + 255 * np.clip(part, 0, 1))).astype(np.uint8)


class LineMeasures:
    def __init__(self):
        self.kinds = character_kinds()
        self.hasher = SpanHasher()

    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines per text, and the length and levels of every line."""
        chars = code_points("\n".join(texts) + "\n")
        ends = np.flatnonzero(chars == 10)
        length = np.diff(ends, prepend=-1)
        kind = self.kinds[chars]
        before = np.concatenate(([SPACE], kind[:-1]))
        letter, mark = kind <= UPPER, (kind == PUNCTUATION) | (kind == SYMBOL)
        starts = (kind <= DIGIT) & (before > DIGIT)
        first, past = np.flatnonzero(starts), np.flatnonzero((kind > DIGIT) & (before <= DIGIT))
        words = self.hasher.hashes(chars, first, past)
        repeated = np.zeros(len(chars), dtype=bool)
        repeated[first[1:]] = words[1:] == words[:-1]
        count = lambda where: sums(where.astype(np.int64), length)
        size, letters, words = np.maximum(length - 1, 1), np.maximum(count(letter), 1), np.maximum(count(starts), 1)
        doubled = mark & (chars == np.concatenate(([0], chars[:-1])))
        shares = [np.log2(length) / 16, count(letter) / size, count(kind == UPPER) / letters, count(kind == DIGIT) / size,
                  count(kind == PUNCTUATION) / size, count(kind == SYMBOL) / size, count(doubled) / size,
                  count(letter) / words / 32, count(starts & (kind == UPPER)) / words, count(repeated) / words]
        lines = np.array([t.count("\n") + 1 for t in texts])
        return lines, length, np.stack([level(s) for s in shares], axis=1)


def with_neighbours(levels: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Column numbers of each line's own levels and those of the lines before and after it in its text."""
    n, m = levels.shape
    own = levels + np.arange(m) * LEVELS
    none = 3 * m * LEVELS  # the column that no weight belongs to
    out = np.full((n, 3 * m), none)
    out[:, :m] = own
    first = np.zeros(n, dtype=bool)
    first[np.cumsum(lines) - lines] = True
    inner = np.flatnonzero(~first)
    out[inner, m:2 * m] = own[inner - 1] + m * LEVELS
    out[inner - 1, 2 * m:] = own[inner] + 2 * m * LEVELS
    return out


class Chains:
    """Lines of many texts, stepped through side by side."""

    def __init__(self, lines: np.ndarray):
        order = np.argsort(-lines, kind="stable")
        starts = (np.cumsum(lines) - lines)[order]
        # steps[t]: the t-th line of every text that has one, longest texts first.
        going = len(lines) - np.searchsorted(np.sort(lines), np.arange(lines.max(initial=0)), side="right")
        self.steps = [starts[:g] + t for t, g in enumerate(going)]

    def odds(self, e: np.ndarray, bad: float, good: float) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of good against bad at each line: from it and the lines before, and from those after.

        `e` holds the lines' own log odds; `bad` and `good` reward two bad or two good lines in a row.
        """
        ahead, behind = e.copy(), np.zeros_like(e)
        for last, now in zip(self.steps, self.steps[1:]):
            a = ahead[last[:len(now)]]
            ahead[now] += np.logaddexp(0, a + good) - np.logaddexp(bad, a)
        for now, after in zip(self.steps[-2::-1], self.steps[:0:-1]):
            b = e[after] + behind[after]
            behind[now[:len(after)]] = np.logaddexp(0, b + good) - np.logaddexp(bad, b)
        return ahead, behind


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class LineField:
    """The fitted field."""

    def __init__(self, lines: np.ndarray, levels: np.ndarray, quality: np.ndarray):
        good = (quality.sum() + 0.5) / (len(quality) + 1)
        self.weights = np.zeros(3 * len(MEASURES) * LEVELS + 1)
        self.base, self.pair = float(np.log(good / (1 - good))), np.zeros(2)
        if 0 < quality.sum() < len(quality):
            columns, chains = with_neighbours(levels, lines), Chains(lines)
            labels = np.repeat(quality, lines).astype(float)
            # Texts of either kind weigh alike, whichever is rarer, and long texts no more than short ones.
            weight = np.repeat(np.where(quality == 1, 0.5 / quality.sum(), 0.5 / (1 - quality).sum()) / lines, lines)
            weight *= len(quality)
            self.fit(columns, chains, labels, weight)
            labels[sigmoid(sum(self.log_odds(columns, chains))) > 0.5] = 1
            self.fit(columns, chains, labels, weight)

    def log_odds(self, columns: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        return chains.odds(self.base + self.weights[columns].sum(axis=1), *self.pair)

    def fit(self, columns: np.ndarray, chains: Chains, labels: np.ndarray, weight: np.ndarray) -> None:
        """Gradient ascent (Adam) on the likelihood of the lines' labels."""
        before = np.concatenate([s[:len(n)] for s, n in zip(chains.steps, chains.steps[1:])] or [np.zeros(0, int)])
        after = np.concatenate(chains.steps[1:] or [np.zeros(0, int)])
        x = np.concatenate((self.weights, [self.base], self.pair))
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, STEPS + 1):
            self.weights, self.base, self.pair = x[:-3], x[-3], x[-2:]
            e = self.base + self.weights[columns].sum(axis=1)
            ahead, behind = chains.odds(e, *self.pair)
            miss = (labels - sigmoid(ahead + behind)) * weight
            # Probabilities of two bad and of two good lines in a row.
            a, b = ahead[before], e[after] + behind[after]
            joint = np.stack([np.full_like(a, self.pair[0]), a + b + self.pair[1], a, b])
            joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
            joint /= joint.sum(axis=0)
            both = np.stack([(1 - labels[before]) * (1 - labels[after]), labels[before] * labels[after]])
            slope = np.concatenate((
                np.bincount(columns.ravel(), np.repeat(miss, columns.shape[1]), len(self.weights)) - RIDGE * self.weights,
                [miss.sum()], ((both - joint[:2]) * weight[after]).sum(axis=1) - RIDGE * self.pair))
            slope[len(self.weights) - 1] = 0
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            x = x + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.base, self.pair = x[:-3], x[-3], x[-2:]

    def score(self, lines: np.ndarray, length: np.ndarray, levels: np.ndarray) -> np.ndarray:
        good = sigmoid(sum(self.log_odds(with_neighbours(levels, lines), Chains(lines))))
        return np.clip(sums(good * length, lines) / sums(length, lines), 0, 1)


def labelled_lines(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   rows: int = SAMPLE_ROWS) -> DataFrame:
    """(quality, lines, levels) of at most `rows` rows of `labels`, chosen by a hash of their key.

    `labels` holds the key and `quality`, 0 or 1; other values and null keys are left out.
    """
    picks = (labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull()).select(key, "quality")
             .orderBy(F.xxhash64(key), key, "quality").limit(rows))
    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(picks), key).select("quality", "text")

    shared = share(docs.sparkSession, LineMeasures())

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        measures = shared()
        for batch in batches:
            found = [measures.measure([t or ""]) for t in batch.text]
            yield pd.DataFrame({"quality": batch.quality, "lines": [int(f[0][0]) for f in found],
                                "levels": [f[2].tobytes() for f in found]})

    return texts.mapInPandas(measure, "quality int, lines long, levels binary").orderBy(F.xxhash64("levels"), "quality")


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with a `score` from 0 (bad) to 1 (good), learned from the bounded rows of `labelled_lines`.

    `keep` names the columns to return beside it, if not all; an earlier `score` goes.
    """
    rows = labelled.collect()
    levels = np.frombuffer(b"".join(r["levels"] for r in rows), dtype=np.uint8).reshape(-1, len(MEASURES))
    field = LineField(np.array([r["lines"] for r in rows], int), levels, np.array([r["quality"] for r in rows], int))
    model = share(docs.sparkSession, (field, LineMeasures()))
    keep = [c for c in keep or docs.columns if c != "score"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        field, measures = model()
        for batch in batches:
            texts = [t or "" for t in batch[text]]
            scores = [field.score(*measures.measure(texts[a:b])) for a, b in blocks(texts)]
            yield batch[keep].assign(score=np.concatenate(scores or [np.zeros(0)]))

    schema = docs.select(*keep, F.lit(0.0).alias("score")).schema
    return docs.select(*dict.fromkeys([*keep, text])).mapInPandas(score, schema)
