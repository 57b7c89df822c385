"""Counting byte-level BPE tokens with compiled finite-state transducers.

Two deterministic transducers do the work:

* The **splitter** cuts a text into words (letters, numbers, other signs, white space,
  English contractions).  Its transitions emit 1 where a word starts.  A text is
  processed in chunks: each chunk yields a map from every possible entry state to its
  exit state, a parallel prefix scan composes these maps, and with the entry states
  known all chunks emit their word starts at once.
* The **merger** reads the bytes of a word and emits the change in the number of tokens
  with each byte.  Its state is the word's longest ending that a token could still go
  on from, with the last token at each cut of that ending.  Transitions are compiled
  from the merge rules when a word first needs them.

Counts equal those of the `tokenizers` library without added begin or end tokens.
Special tokens spelled out in a text count as one token each and split the text.
Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from quillgrid.llm.batches import SpanHasher, blocks, code_points, share, sums

# Entries a task keeps of word counts and of compiled transitions before it starts afresh.
MEMORY = 500_000
CHUNK = 64

# Input classes of the splitter. White space differs by what follows it: the last sign of a
# run before a word stands apart from the rest of the run, and a last blank joins the word.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANKS, JOINING, ALONE = range(8)
FRESH = 8  # added to the class of a text's first character: the state before it is forgotten
# States: between words, in a run of one kind, after a joining blank, in a contraction.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, JOINED, ONE_LEFT, TWO_LEFT = range(8)
CONTRACTION = re.compile("'(?:[stmd]|re|ve|ll)")


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """(next state, emitted word starts) by class * 8 + state."""
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SHORT: IN_OTHER, LONG: IN_OTHER}
    begin = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SHORT: ONE_LEFT, LONG: TWO_LEFT,
             BLANKS: IN_BLANKS, JOINING: JOINED, ALONE: START}
    to, emit = np.zeros((16, 8), dtype=np.uint8), np.zeros((16, 8), dtype=np.uint8)
    for cls, first in begin.items():
        to[cls + FRESH], emit[cls + FRESH] = first, 1
        for state in range(8):
            if state == TWO_LEFT:
                to[cls, state] = ONE_LEFT
            elif state == ONE_LEFT:
                to[cls, state] = START
            elif state == JOINED or run.get(cls) == state or (cls == BLANKS and state == IN_BLANKS):
                to[cls, state] = run.get(cls, first)
            else:
                to[cls, state], emit[cls, state] = first, 1
    return to.ravel(), emit.ravel()


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANKS for each code point."""
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    for i in range(0x110000):
        kind = unicodedata.category(chr(i))[0]
        if kind == "L":
            out[i] = LETTER
        elif kind == "N":
            out[i] = NUMBER
        elif kind == "Z" or 9 <= i <= 13 or i == 0x85:
            out[i] = BLANKS
    return out


class Splitter:
    def __init__(self, classes: np.ndarray):
        self.classes = classes
        self.to, self.emit = splitter()

    def word_starts(self, texts: list[str], joined: str) -> np.ndarray:
        """Start offsets of all words of the non-empty `texts` in their concatenation."""
        points = code_points(joined)
        cls = self.classes[points]
        firsts = np.cumsum([0] + [len(t) for t in texts[:-1]])
        blank = cls == BLANKS
        before_word = np.zeros(len(cls), dtype=bool)
        before_word[:-1] = blank[:-1] & ~blank[1:]
        before_word[firsts[1:] - 1] = False  # the run ends with its text
        cls[before_word] = np.where(points[before_word] == 32, JOINING, ALONE)
        for m in CONTRACTION.finditer(joined):
            cls[m.start()] = SHORT if m.end() - m.start() == 2 else LONG
        # A contraction can't reach into the next text.
        for back in (1, 2):
            ends = np.append(firsts[1:], len(cls)) - back
            ends = ends[ends >= 0]
            cut = ends[(cls[ends] == LONG) | ((cls[ends] == SHORT) & (back == 1))]
            cls[cut] = OTHER
        cls[firsts] += FRESH
        return np.flatnonzero(self.emitted(cls))

    def emitted(self, cls: np.ndarray) -> np.ndarray:
        n = -(-len(cls) // CHUNK)
        grid = np.full(n * CHUNK, LETTER, dtype=np.uint8)
        grid[:len(cls)] = cls
        columns = np.ascontiguousarray(grid.reshape(n, CHUNK).T).astype(np.uint16) * 8
        maps = np.tile(np.arange(8, dtype=np.uint8), (n, 1))  # entry state -> exit state, by chunk
        for column in columns:
            maps = self.to[column[:, None] + maps]
        step = 1
        while step < n:  # after each round a map covers twice as many chunks
            maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
            step *= 2
        state = np.zeros(n, dtype=np.uint8)
        state[1:] = maps[:-1, START]
        out = np.empty((CHUNK, n), dtype=np.uint8)
        for i, column in enumerate(columns):
            at = column + state
            out[i], state = self.emit[at], self.to[at]
        return out.T.ravel()[:len(cls)]


class Merger:
    """Token counts of words, from the byte transducer.

    Every token must be made by one merge rule, as vocabularies learned by merging have it.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.vocabulary = vocabulary
        self.openings = {t[:k] for t in vocabulary for k in range(len(t))}
        ids = [(vocabulary[a], vocabulary[b]) for a, b in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(ids)}
        self.made = {vocabulary[a + b]: (rank, *ids[rank]) for rank, (a, b) in enumerate(merges)}
        self.reset()

    def reset(self) -> None:
        # A state: the word's ending, then for each cut of it that a later token may start at:
        # the cut, the last token before it (-1 at the word's start), and how many tokens
        # more than at the ending's end the word has there.
        begin = (b"", 0, -1, 0)
        self.states, self.number = [begin], {begin: 0}
        self.steps: dict[int, int] = {}  # state * 256 + byte -> next state * 256 + change + 128

    def count(self, word: bytes) -> int:
        steps = self.steps
        state = count = 0
        for byte in word:
            step = steps.get(state | byte)
            if step is None:
                step = steps[state | byte] = self.compile(state >> 8, byte)
            count += (step & 255) - 128
            state = step & ~255
        if len(steps) > MEMORY:
            self.reset()
        return count

    def compile(self, state: int, byte: int) -> int:
        """The transition from `state` with `byte`: next state and change of the count."""
        ending, *cuts = self.states[state]
        ending += bytes((byte,))
        for i in range(0, len(cuts), 3):
            token = self.vocabulary.get(ending[cuts[i]:])
            if token is not None and self.adjoin(cuts[i + 1], token):
                break
        change = cuts[i + 2] + 1
        new, dropped = [], None
        for i in range(0, len(cuts), 3):
            if ending[cuts[i]:] in self.openings:
                dropped = cuts[i] if dropped is None else dropped
                new += (cuts[i] - dropped, cuts[i + 1], cuts[i + 2] - change)
        length = len(ending) - (len(ending) if dropped is None else dropped)
        new = (ending[len(ending) - length:], *new, length, token, 0)
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
        return self.number[new] << 8 | change + 128

    def adjoin(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undoes their merges from the last to the first.  The tokens at the seam must
        never have a rule that would have come before the merge undone last.
        """
        if left < 0:
            return True
        before = len(self.ranks)
        while self.ranks.get((left, right), before) >= before:
            made_left, made_right = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:  # equal rules apply from left to right, so the seam came first
                before, right = made_right[0] + 1, made_right[1]
            else:
                return True
        return False


def byte_letters() -> dict[str, int]:
    """The printable letters that tokenizer files write bytes as: printable Latin-1 stands for
    itself, the other bytes follow from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file defines them."""

    def __init__(self, definition: str, classes: np.ndarray):
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = [t["content"] for t in spec["added_tokens"]]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.merger = Merger({as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special},
                            [(as_bytes(a), as_bytes(b)) for a, b in merges])
        self.splitter = Splitter(classes)
        self.hasher = SpanHasher()
        self.known, self.tokens = np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        pieces, specials = [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            parts = self.special.split(text)
            specials[i] = len(parts) - 1
            pieces.append([p for p in parts if p])
        flat = [p for parts in pieces for p in parts]
        if not flat:
            return specials
        joined = "".join(flat)
        starts = self.splitter.word_starts(flat, joined)
        tokens = self.word_tokens(joined, starts)
        ends = np.cumsum([sum(map(len, parts)) for parts in pieces])
        words = np.diff(np.searchsorted(starts, ends), prepend=0)
        return specials + sums(tokens, words)

    def word_tokens(self, joined: str, starts: np.ndarray) -> np.ndarray:
        """Tokens of each word; a word met before is known by its 64-bit hash."""
        bounds = np.append(starts, len(joined))
        keys = self.hasher.hashes(code_points(joined), starts, bounds[1:])
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        tokens = self.tokens[at]
        new = np.flatnonzero(self.known[at] != keys)
        spans = zip(bounds[first[new]].tolist(), bounds[first[new] + 1].tolist())
        tokens[new] = [self.merger.count(joined[a:b].encode()) for a, b in spans]
        if len(self.known) > MEMORY:
            self.known, self.tokens = self.known[:1], self.tokens[:1]
        order = np.searchsorted(self.known, keys[new])
        self.known, self.tokens = np.insert(self.known, order, keys[new]), np.insert(self.tokens, order, tokens[new])
        return tokens[which]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """`docs` with `n_tokens`, or only the columns that `keep` names with it.

    The driver reads the file and the tasks get its contents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = share(docs.sparkSession, (f.read(), character_classes()))
    keep = [c for c in keep or docs.columns if c != "n_tokens"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(*model())
        for batch in batches:
            texts = [t or "" for t in batch[text]]
            done = [counter.count(texts[a:b]) for a, b in blocks(texts)]
            if done:
                yield batch[keep].assign(n_tokens=np.concatenate(done))

    schema = docs.select(*keep, F.lit(0).cast("long").alias("n_tokens")).schema
    return docs.select(*{*keep, text}).mapInPandas(count, schema)
