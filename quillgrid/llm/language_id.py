"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that also occur in a language's
reference text.  A text in that language needs few, long phrases; a foreign one
needs many short ones, so the language with the fewest phrases per character wins.

The longest matches come from one suffix automaton per language.  Its transition
table is completed: where no longer match exists, the transition starts a new
phrase and is marked so.  Reading a text is then one table lookup per character
and language, done for many stretches of text at once.  Phrases also end every
STRETCH characters, which costs all languages the same.

Defined results: a null text or one without letters is `und` with score 0; ties go
to the alphabetically first language; without any labelled row every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from quillgrid.llm.batches import blocks, code_points, share, sums

# Passages in a language's reference text, and characters of a passage.
PASSAGES = 64
PASSAGE_CHARS = 400
STRETCH = 128

# Symbols of the automata: 0 is any run of non-letters, 1 a letter unseen in the sample.
GAP, UNSEEN, FIRST = 0, 1, 2
NEW_PHRASE = np.int32(1 << 30)


def reference_texts(labelled: DataFrame, passages: int = PASSAGES, chars: int = PASSAGE_CHARS) -> dict[str, str]:
    """A bounded sample of passages from anywhere in the (text, lang) rows, as one reference text per language."""
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chars).cast("int"))
    cut = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.explode(F.transform(starts, lambda i: F.substring("text", i * chars + 1, F.lit(chars)))).alias("part"))
    rows = cut.where(F.col("part").rlike(r"\p{L}")).withColumn("pick", F.xxhash64("part"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "part"))
    texts: dict[str, list[str]] = {}
    for row in rows.withColumn("n", first).where(F.col("n") <= passages).orderBy("lang", "n").collect():
        texts.setdefault(row.lang, []).append(row.part)
    return {lang: "\n".join(parts) for lang, parts in texts.items()}


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Completed transition table (states x width) of a suffix automaton.

    Entry [s, c] is the next state; where the current phrase can't go on with c it is
    the state after c alone, plus NEW_PHRASE.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    restart = np.zeros(width, dtype=np.int32)
    for c, state in follow[0].items():
        restart[c] = state
    table = np.tile(restart + NEW_PHRASE, (len(follow), 1))
    for state, nexts in enumerate(follow):
        for c, to in nexts.items():
            table[state, c] = to
    table[0] = restart + NEW_PHRASE
    return table


class CrossParser:
    """Phrase counts of texts against the reference text of each language."""

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        lowered = {lang: texts[lang].lower() for lang in self.languages}
        letters = sorted({c for text in lowered.values() for c in text if c.isalpha()})
        number = {c: FIRST + i for i, c in enumerate(letters)}
        self.symbol = np.zeros(0x110000, dtype=np.uint16)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                self.symbol[i] = number.get(c.lower(), UNSEEN)
        width = FIRST + len(letters)
        self.tables = [suffix_automaton(self.symbols(code_points(lowered[lang]))[0].tolist(), width)
                       for lang in self.languages]

    def symbols(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols with runs of non-letters shortened to one, and which characters were kept."""
        s = self.symbol[points]
        keep = np.ones(len(s), dtype=bool)
        keep[1:] = (s[1:] != GAP) | (s[:-1] != GAP)
        return s[keep], keep

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases by text and language, symbols by text, letters by text."""
        lengths = np.array([len(t) for t in texts])
        s, keep = self.symbols(code_points("".join(texts)))
        kept = sums(keep, lengths)
        letters = sums(s != GAP, kept)
        # Each text is laid out in stretches of equal length; the last one is padded.
        per_text = -(-kept // STRETCH)
        first = np.cumsum(per_text) - per_text
        owner = np.repeat(np.arange(len(texts)), kept)
        within = np.arange(len(s)) - np.repeat(np.cumsum(kept) - kept, kept)
        grid = np.full((per_text.sum(), STRETCH), -1, dtype=np.int32)
        grid[first[owner] + within // STRETCH, within % STRETCH] = s
        used = (grid >= 0).sum(axis=1)
        order = np.argsort(-used, kind="stable")  # stretches that are still going on stay in front
        columns = np.ascontiguousarray(grid[order].T)
        going = np.searchsorted(-used[order], -np.arange(STRETCH), side="left")
        counts = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        for k, table in enumerate(self.tables):
            flat, width = table.ravel(), table.shape[1]
            state = np.zeros(len(grid), dtype=np.int32)
            found = np.zeros(len(grid), dtype=np.int32)
            for column, n in zip(columns, going):
                step = flat[state[:n] * width + column[:n]]
                found[:n] += step >> 30
                state[:n] = step & (NEW_PHRASE - 1)
            back = np.empty_like(found)
            back[order] = found
            counts[:, k] = sums(back, per_text)
        return counts, kept, letters

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        if not self.languages:
            return np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
        counts, kept, letters = self.phrases(texts)
        # A phrase costs the bits of a position in the reference text: a short one has fewer phrases to offer.
        bits = counts * np.log2([len(t) + 1 for t in self.tables])
        best = bits.argmin(axis=1)
        behind = bits - bits[np.arange(len(texts)), best][:, None]
        score = 1 / np.exp2(-np.clip(behind, 0, 60)).sum(axis=1)
        known = letters > 0
        return (np.where(known, np.array(self.languages, dtype=object)[best], "und"),
                np.where(known, score, 0.0))


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """`docs` with `lang_pred` and `score`, learned from the (text, lang) rows of `labelled`.

    `keep` names the columns to return beside them; earlier columns of the two names go.
    """
    model = share(docs.sparkSession, CrossParser(reference_texts(labelled)))
    keep = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = model()
        for batch in batches:
            texts = [t or "" for t in batch[text]]
            done = [parser.predict(texts[a:b]) for a, b in blocks(texts)]
            if done:
                yield batch[keep].assign(lang_pred=np.concatenate([d[0] for d in done]),
                                         score=np.concatenate([d[1] for d in done]))

    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*{*keep, text}).mapInPandas(predict, schema)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a held-out fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
