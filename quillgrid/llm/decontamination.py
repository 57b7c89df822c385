"""Benchmark passages in documents, found by random walks that edits rarely throw off.

A document holds an item if some passage of it is within an edit distance of 15 % of the
item's words.  Words are runs of letters and digits, compared without regard to case (A-Z).

1. A CGK random walk reads a window of words: at each step it notes the word it stands on and
   moves on or stays, by a random bit of that word and step.  Two windows that differ by few
   edits drift apart and meet again, so their notes agree at most steps: edit distance has
   become Hamming distance.
2. Four steps drawn at random from each walk make a key (bit sampling).  Windows have a quarter to
   half of the words of their item, and at most 64, since walks that have drifted far apart seldom
   meet again.  They begin at every word of an item, and at every quarter window in documents.
3. For each window size, as many walks are made as find 99.5 % of made-up passages that have all
   the edits allowed.
4. Every item met is compared in full, by edit distance, with the stretch of text around it.

An unchanged passage is missed only if no walk finds it, which is rarer still.  Of several passages
of one item in a text, the one with the fewest edits is reported, the first of them if they tie.
Null texts and items without words match nothing; texts are read whole, and what is found in one
does not depend on the others.  Items are sent to the tasks in blocks of bounded size; a task
holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from quillgrid.llm.batches import SpanHasher, blocks, mix, share

EDIT_SHARE = 0.15
TARGET_RECALL = 0.995
SAMPLED_STEPS = 4
LARGEST_WINDOW = 64
# Characters of benchmark items in one block.
ITEM_CHARS = 4 << 20


def word_bytes() -> np.ndarray:
    """What each byte counts as: 0 between words, letters A-Z in lower case."""
    plain = [b for b in range(256) if b >= 128 or chr(b).isalnum()]
    out = np.zeros(256, dtype=np.uint8)
    out[plain] = list(bytes(plain).lower())
    return out


class Words:
    def __init__(self):
        self.hasher, self.bytes = SpanHasher(), word_bytes()

    def hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts one after the other, and how many each text has."""
        parts = [t.encode() for t in texts]
        letters = self.bytes[np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)]
        inside = np.concatenate(([False], letters > 0, [False]))
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")
        return mix(self.hasher.hashes(letters, starts, ends)), np.bincount(owner, minlength=len(texts))


def most_edits(words: int) -> int:
    """Edits that a passage of an item of this many words may have."""
    return int(EDIT_SHARE * words)


def window_size(words: int) -> int:
    """Words in the windows of an item: a power of two, at most half the item if it may have edits."""
    return min(1 << ((words // 2 if most_edits(words) else words).bit_length() - 1), LARGEST_WINDOW)


def window_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, walk: int) -> np.ndarray:
    """For each window, the words that one random walk meets at its sampled steps, as a key.

    Windows begin at `starts`; a walk that reaches the end of its text stays on the last word.
    """
    random = np.random.default_rng((size, walk))
    steps = 2 * size  # in which a walk crosses the window on average
    sampled = set(random.choice(steps, min(SAMPLED_STEPS, steps), replace=False).tolist())
    coins = random.integers(0, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    at, last = starts.copy(), ends - 1
    keys = np.full(len(starts), size << 32 | walk, dtype=np.uint64)
    for step in range(max(sampled) + 1):
        met = words[at]
        if step in sampled:
            keys = mix(keys + met)
        at += (met * coins[step] >> np.uint64(63)).view(np.int64)
        np.minimum(at, last, out=at)
    return keys


def document_windows(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin in texts of so many words, and where the text of each ends."""
    ends = np.repeat(np.cumsum(counts), counts)
    places = np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.flatnonzero(places % max(size // 4, 1) == 0)
    return starts, ends[starts]


def altered(item: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The item with all the edits it may have: words replaced, left out or put in at random."""
    places = np.sort(random.choice(len(item), most_edits(len(item)), replace=False))
    kind = random.integers(0, 3, len(places))
    new = random.integers(0, 1 << 63, len(places), dtype=np.uint64)
    out = item.copy()
    out[places[kind == 0]] = new[kind == 0]
    change = np.ones(len(item), dtype=np.int64)
    change[places[kind == 1]], change[places[kind == 2]] = 0, 2
    out = np.repeat(out, change)
    out[(np.cumsum(change) - change)[places[kind == 2]]] = new[kind == 2]
    return out


@lru_cache(maxsize=None)
def walks_needed(size: int, trials: int = 400) -> int:
    """Walks by which TARGET_RECALL of made-up passages at the edit limit are found."""
    random = np.random.default_rng(size)
    lengths = [n for n in range(size, 4 * size) if window_size(n) == size]
    items = [random.integers(0, 1 << 63, lengths[i % len(lengths)], dtype=np.uint64) for i in range(trials)]
    texts = [np.concatenate([random.integers(0, 1 << 63, random.integers(0, size + 1), dtype=np.uint64), altered(item, random),
                             random.integers(0, 1 << 63, size, dtype=np.uint64)]) for item in items]
    sides = []
    for rows, windows in ((items, item_windows), (texts, document_windows)):
        counts = np.array([len(r) for r in rows])
        starts, ends = windows(counts, size)
        sides.append((np.concatenate(rows), starts, ends, np.searchsorted(np.cumsum(counts), starts, side="right")))
    found = np.zeros(trials, dtype=bool)
    walk = 0
    while found.mean() < TARGET_RECALL:
        left, right = (mix(window_keys(words, starts, ends, size, walk) + owner.astype(np.uint64))
                       for words, starts, ends, owner in sides)
        found[sides[0][3][np.isin(left, right)]] = True
        walk += 1
    return walk


def item_windows(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin in items of so many words, and where the item of each ends."""
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(ends)) + size <= ends)
    return starts, ends[starts]


def edits_by_end(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Edit distance of the item to the nearest stretch of `words` that ends before each place."""
    places = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for word in item:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(new - places) + places
    return row


def least_edits(item: np.ndarray, words: np.ndarray) -> int:
    """Edit distance of the item to the stretch of `words` nearest to it."""
    return int(edits_by_end(item, words).min())


class ItemIndex:
    """Keys of all windows of a block of items."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, counts = Words().hashes(texts) if texts else (np.zeros(0, np.uint64), np.zeros(0, int))
        ends = np.cumsum(counts)
        self.ids, self.items = ids, [words[e - n:e] for e, n in zip(ends, counts)]
        sizes = np.array([window_size(n) if n else 0 for n in counts.tolist()], dtype=np.int64)
        self.walks = {size: walks_needed(size) for size in sorted({*sizes.tolist()} - {0})}
        keys, places = [np.zeros(0, dtype=np.uint64)], [np.zeros((0, 2), dtype=np.int64)]
        for size, walks in self.walks.items():
            starts, stops = item_windows(counts, size)
            owner = np.searchsorted(ends, starts, side="right")
            mine = sizes[owner] == size
            starts, stops, owner = starts[mine], stops[mine], owner[mine]
            for walk in range(walks):
                keys.append(window_keys(words, starts, stops, size, walk))
                places.append(np.stack((owner, starts - (ends - counts)[owner]), axis=1))
        self.keys = np.concatenate(keys)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.places = self.keys[order], np.concatenate(places)[order]
        # One place in a table of 16 to 32 times as many tells most keys of documents apart.
        self.shift = np.uint64(60 - len(self.keys).bit_length())
        self.filter = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.filter[self.keys >> self.shift] = True

    def candidates(self, words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], set[int]]:
        """By text and item, the places where the item would begin by one of its windows."""
        ends = np.cumsum(counts)
        found: dict[tuple[int, int], set[int]] = {}
        for size, walks in self.walks.items():
            starts, stops = document_windows(counts, size)
            for walk in range(walks if len(starts) else 0):
                keys = window_keys(words, starts, stops, size, walk)
                hits = np.flatnonzero(self.filter[keys >> self.shift])
                low, high = (np.searchsorted(self.keys, keys[hits], side=side) for side in ("left", "right"))
                some = high > low
                at = starts[hits[some]]
                owner = np.searchsorted(ends, at, side="right")
                for begin, text, a, b in zip(*(x.tolist() for x in (at, owner, low[some], high[some]))):
                    for item, offset in self.places[a:b].tolist():
                        found.setdefault((text, item), set()).add(begin - offset)
        return found

    def matches(self, words: np.ndarray, counts: np.ndarray) -> list[dict[int, tuple[int, int]]]:
        """For each text, by item found: fewest edits and about which word the passage begins at."""
        ends = np.cumsum(counts)
        out: list[dict[int, tuple[int, int]]] = [{} for _ in counts]
        for (text, i), begins in sorted(self.candidates(words, counts).items()):
            item, first, last = self.items[i], int(ends[text] - counts[text]), int(ends[text])
            spare = most_edits(len(item))
            stretches: list[list[int]] = []
            for begin in sorted(begins):
                if stretches and begin - stretches[-1][-1] <= len(item) + 2 * spare:
                    stretches[-1].append(begin)
                else:
                    stretches.append([begin])
            for stretch in stretches:
                start = max(stretch[0] - spare, first)
                near = words[start:min(stretch[-1] + len(item) + spare, last)]
                if len(item) - sum(map(set(near.tolist()).__contains__, item.tolist())) > spare:
                    continue
                edits, begin = least_edits(item, near), stretch[0]
                if edits <= spare:
                    if len(stretch) > 1:
                        end = start + int(edits_by_end(item, near).argmin())
                        begin = min(stretch, key=lambda b: abs(b + len(item) - end))
                    out[text][i] = min(out[text].get(i, (edits, last)), (edits, max(begin - first, 0)))
        return out


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `leaks`: an array of (item_id, edits, word) for the items that each text holds.

    `word` is about where the passage begins, counted from 0.  `keep` names the columns to
    return beside it, if not all; an earlier `leaks` goes.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS) or 1
    shared = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        shared.append(share(spark, ItemIndex([r.id for r in rows], [r.text for r in rows])))
    keep = [c for c in keep or docs.columns if c != "leaks"]
    kind = f"array<struct<item_id:{benchmark.schema[item_id].dataType.simpleString()},edits:int,word:int>>"

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = lru_cache(maxsize=1)(lambda part: shared[part]())
        reader = Words()
        for batch in batches:
            texts = [t or "" for t in batch[text]]
            leaks: list[list[dict]] = [[] for _ in texts]
            for part in range(parts):
                index = held(part)
                for a, b in blocks(texts):
                    for row, new in zip(leaks[a:b], index.matches(*reader.hashes(texts[a:b]))):
                        row += [{"item_id": index.ids[i], "edits": e, "word": w} for i, (e, w) in new.items()]
            yield batch.assign(leaks=leaks)

    out = docs.select(*{*keep, text}, F.array().cast(kind).alias("leaks"))
    return out.mapInPandas(mark, out.schema).select(*keep, "leaks")
