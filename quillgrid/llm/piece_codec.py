"""Encoding texts to SentencePiece BPE ids and decoding them, in vectorised merge rounds.

The distinct words of a batch lie in flat numpy arrays of symbols.  In each round every
word finds its lowest pair rank, merges that pair's occurrences from the left, and the
arrays are compacted, until no pair remains.

The library applies one merge at a time: lowest rank first, then leftmost.  Merging all
occurrences at once gives the same result unless a merged symbol could at once go on
with a neighbour at a still lower rank.  Words where that may happen merge only their
leftmost occurrence in that round.

Ids equal the `sentencepiece` library's without begin and end ids, for models that
normalise nothing, add a leading blank and fall back to bytes.  Null and empty texts have
no ids and decode to an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from quillgrid.llm.batches import share

BLANK = "▁"
WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
# Characters of the words that a task remembers before it starts afresh, and characters
# encoded in one set of rounds, unless a single word is longer.
MEMORY_CHARS = 1 << 21
ROUND_CHARS = 1 << 17
NO_PAIR = np.iinfo(np.int64).max


class PieceModel:
    """The pieces of a model file as lookup tables."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.vocab_size()
        pieces = [sp.id_to_piece(i) for i in range(n)]
        self.bytes_from = next(i for i in range(n) if sp.is_byte(i))
        text = {p: i for i, p in enumerate(pieces)
                if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        if any(BLANK in p.lstrip(BLANK) for p in text):
            raise ValueError("pieces that span words are not supported")
        by_score = {i: rank for rank, i in enumerate(sorted(text.values(), key=lambda i: (-sp.get_score(i), i)))}
        # Symbols are piece ids; a character without a piece is n + its code point and never merges.
        self.symbol = np.arange(n, n + 0x110000, dtype=np.int64)
        for p, i in text.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.size = n
        pairs = {}
        for p, i in text.items():
            for k in range(1, len(p)):
                left, right = self.part(text, p[:k]), self.part(text, p[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (by_score[i], i)
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.pairs.tolist()], dtype=np.int64)
        self.merged = np.array([pairs[k][1] for k in self.pairs.tolist()], dtype=np.int64)
        # What each id decodes to; control pieces to nothing.
        self.surface = [p.replace(BLANK, " ").encode() if p in text else b"" for p in pieces]
        for i in range(n):
            if sp.is_byte(i):
                self.surface[i] = bytes((int(pieces[i][1:-1], 16),))
            elif sp.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()

    def decode(self, ids: np.ndarray | None) -> str:
        text = b"".join([self.surface[i] for i in ids.tolist()]) if ids is not None else b""
        return text.removeprefix(b" ").decode("utf-8", "replace")

    def part(self, text: dict[str, int], p: str) -> int | None:
        return text.get(p, int(self.symbol[ord(p)]) if len(p) == 1 else None)

    def with_bytes(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece replaced by their byte pieces."""
        lacking = np.flatnonzero(symbols >= self.size)
        if not len(lacking):
            return symbols, word
        spelled = [chr(s - self.size).encode() for s in symbols[lacking].tolist()]
        times = np.ones(len(symbols), dtype=np.int64)
        times[lacking] = [len(b) for b in spelled]
        out = np.repeat(symbols, times)
        out[out >= self.size] = self.bytes_from + np.frombuffer(b"".join(spelled), dtype=np.uint8)
        return out, np.repeat(word, times)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and place of each pair; NO_PAIR where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_PAIR), at


def merge_words(model: PieceModel, words: list[str]) -> list[bytes]:
    """Piece ids of each word, as the bytes of 32-bit integers."""
    lengths = np.array([len(w) for w in words])
    symbols = model.symbol[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
    word = np.repeat(np.arange(len(words)), lengths)
    done_symbols, done_words = [], []
    while len(symbols):
        inside = np.append(word[1:] == word[:-1], False)
        right = np.append(symbols[1:], 0)
        rank, at = model.look_up(symbols, right)
        rank[~inside] = NO_PAIR
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        size = np.diff(np.append(first, len(word)))
        lowest = np.repeat(np.minimum.reduceat(rank, first), size)
        active = lowest < NO_PAIR
        done_symbols.append(symbols[~active])
        done_words.append(word[~active])
        chosen = leftmost(active & (rank == lowest))
        several = np.repeat(np.add.reduceat(chosen, first, dtype=np.int64) > 1, size)
        if several.any():
            part = np.flatnonzero(several)
            chosen[part] = safe(model, symbols[part], word[part], chosen[part], at[part], lowest[part])
        new = np.where(chosen, model.merged[at], symbols)
        keep = np.append(True, ~chosen[:-1])
        keep &= active
        symbols, word = new[keep], word[keep]
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    symbols, word = model.with_bytes(symbols[order], word[order])
    ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
    ids = symbols.astype(np.int32).tobytes()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def safe(model: PieceModel, symbols: np.ndarray, word: np.ndarray, chosen: np.ndarray,
         at: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """The chosen merges, but only the first of a word where merges could affect each other."""
    new = np.where(chosen, model.merged[at], symbols)
    # A merged symbol meets what follows it as it is now, and its neighbours after the round.
    ahead = model.look_up(new[:-2], symbols[2:])[0]
    risky = np.zeros(len(symbols), dtype=bool)
    risky[:-2] = chosen[:-2] & (word[:-2] == word[2:]) & (ahead < lowest[:-2])
    places = np.flatnonzero(np.append(True, ~chosen[:-1]))
    left, right = places[:-1], places[1:]
    risky[left] |= (model.look_up(new[left], new[right])[0] < lowest[left]) & (word[left] == word[right])
    picks = np.flatnonzero(chosen & np.isin(word, word[risky]))
    out = chosen.copy()
    out[picks[1:][word[picks[1:]] == word[picks[:-1]]]] = False
    return out


def leftmost(found: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row, the first, third, and so on."""
    at = np.arange(len(found))
    begin = np.maximum.accumulate(np.where(found & ~np.append(False, found[:-1]), at, 0))
    return found & ((at - begin) % 2 == 0)


class Encoder:
    def __init__(self, model: PieceModel):
        self.model, self.known, self.held = model, {}, 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if self.held > MEMORY_CHARS:
            self.known.clear()
            self.held = 0
        new = list({w for words in split for w in words}.difference(self.known))
        start = held = 0
        for i, w in enumerate(new, 1):
            held += len(w)
            if held >= ROUND_CHARS or i == len(new):
                self.known.update(zip(new[start:i], merge_words(self.model, new[start:i])))
                self.held += held
                start, held = i, 0
        known = self.known
        return [np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32) for words in split]


def piece_model(docs: DataFrame, model_file: str):
    """The model for the tasks; only the driver reads the file."""
    with open(model_file, "rb") as f:
        return share(docs.sparkSession, PieceModel(f.read()))


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None,
                  decode: bool = False) -> DataFrame:
    """`docs` with the column `ids`, an array of the text's piece ids.

    `keep` names the columns to return beside it, if not all.  With `decode` the same pass
    adds the column `decoded`, the text that the ids stand for.
    """
    shared = piece_model(docs, model_file)
    added = {"ids": F.array(F.lit(0))} | ({"decoded": F.lit("")} if decode else {})
    keep = [c for c in keep or docs.columns if c not in added]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared()
        encoder = Encoder(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                ids = encoder.encode([t or "" for t in part[text]])
                yield part[keep].assign(ids=ids, **({"decoded": [model.decode(i) for i in ids]} if decode else {}))

    schema = docs.select(*keep, *[c.alias(name) for name, c in added.items()]).schema
    return docs.select(*dict.fromkeys([*keep, text])).mapInPandas(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """`encoded` with the column `decoded`, the text that the ids stand for.

    Bytes that are no valid UTF-8 become replacement characters; null ids an empty text.
    """
    shared = piece_model(encoded, model_file)
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared()
        for batch in batches:
            yield batch.assign(decoded=[model.decode(row) for row in batch[ids]])

    return kept.mapInPandas(decode, kept.withColumn("decoded", F.lit("")).schema)
