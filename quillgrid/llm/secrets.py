"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

Three patterns find assignments to secret-like names, cloud access keys and hexadecimal
strings.  Beyond them, any run of at least 20 encoding characters is a candidate:

1. Its encoding (hexadecimal, base32, letters and digits in one case or
   both, base64) is inferred from its characters.
2. It must look random in that encoding: a chi-squared test of even use of the alphabet,
   a runs test and a serial-correlation test must all stay above their 1 % level.
3. It must not look like ordinary writing.  The likelihood ratio of random characters
   against the corpus's own character frequencies bounds the chance that ordinary text
   looks so.  Benjamini-Hochberg cut-offs over all candidates, one for each class of
   lengths, keep the expected share of false finds at 1 %.

Null and empty texts hold no secrets.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from quillgrid.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# The first that holds all characters of a candidate is taken, so small alphabets come first.
ENCODINGS = [DIGITS + "ABCDEF", UPPER + "234567", LOWER + "234567", UPPER + DIGITS, LOWER + DIGITS,
             UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"]
LEVEL = 0.01
FALSE_SHARE = 0.01
# Evidence is counted in steps of 1/4 nat up to this many, for cut-offs from a bounded table.
STEPS = 400
BINS = 8


def normal_tail(z: float) -> float:
    """Chance of a standard normal value at least this far from 0."""
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(places: np.ndarray, size: int) -> float:
    """p-value of the chi-squared test over eight equal parts of the alphabet."""
    expected = np.diff(np.ceil(np.arange(BINS + 1) * size / BINS)) / size * len(places)
    chi = float((((np.bincount(places * BINS // size, minlength=BINS) - expected) ** 2) / expected).sum())
    df = BINS - 1  # by the Wilson-Hilferty approximation
    z = ((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df))
    return math.erfc(z / math.sqrt(2)) / 2


def runs(places: np.ndarray, size: int) -> float:
    """p-value of the number of runs in the upper and lower half of the alphabet."""
    high = places >= size / 2
    n, k = len(high), int(high.sum())
    if k in (0, n):
        return 0.0
    mean = 2 * k * (n - k) / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    return normal_tail((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)


def serial_correlation(places: np.ndarray) -> float:
    """p-value of the correlation of neighbouring characters' places in the alphabet."""
    x = places - places.mean()
    return normal_tail(float((x[1:] * x[:-1]).sum() / max((x * x).sum(), 1e-9)) * math.sqrt(len(x)))


def evidence(found: str, ordinary: np.ndarray) -> float:
    """Log-likelihood ratio of random against ordinary characters; 0 if a test fails."""
    body = found.rstrip("=")
    alphabet = next((a for a in ENCODINGS if not set(body) - set(a)), None)
    if alphabet is None:
        return 0.0
    places = np.array([alphabet.index(c) for c in body])
    if min(uniformity(places, len(alphabet)), runs(places, len(alphabet)), serial_correlation(places)) < LEVEL:
        return 0.0
    # Writing in capitals only is as ordinary as in small letters.
    codes = np.frombuffer((body.lower() if body.isupper() else body).encode(), dtype=np.uint8)
    return max(float(-np.log(ordinary[codes]).sum() - len(body) * math.log(len(alphabet))), 0.0)


def character_shares(docs: DataFrame, text: str) -> np.ndarray:
    """Share of each ASCII character in all texts, smoothed."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for t in batch[text]:
                if t:
                    total += np.bincount(np.frombuffer(t.encode(), dtype=np.uint8), minlength=256)
        yield pd.DataFrame({"code": np.arange(256), "n": total})

    rows = docs.select(text).mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    total = np.ones(256)
    for r in rows:
        total[r.code] += r.n
    return total / total.sum()


def spans_in(text: str, ordinary: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, float]]]:
    """(start, kind, end) of the patterns' finds, and (start, end, evidence) of the other candidates."""
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_VALUE]
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base.sort()
    reach = np.maximum.accumulate([e for _, _, e in base]) if base else []
    starts = [s for s, _, _ in base]
    more = []
    for m in CANDIDATE.finditer(text):
        before = np.searchsorted(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue  # a pattern has found it
        more.append((m.start(), m.end(), evidence(m.group(), ordinary)))
    return base, more


def length_class(start: Column, end: Column) -> Column:
    """0 for up to 31 characters, 1 up to 63, and so on, 7 at most."""
    return F.least(F.floor(F.log2((end - start) / 16.0)), F.lit(7)).cast("int")


def cut_offs(found: DataFrame, false_share: float) -> dict[int, int]:
    """Least step of evidence to accept in each class of lengths.

    The p-value exp(-evidence) of the weakest accepted find is at most `false_share` times
    the accepted part of all candidates that passed the tests.
    """
    steps = found.select(F.explode("more").alias("m")).select(
        length_class(F.col("m.start"), F.col("m.end")).alias("size"),
        F.least(F.greatest(F.floor(F.col("m.evidence") * 4), F.lit(0)), F.lit(STEPS)).cast("int").alias("step"))
    counts: dict[int, np.ndarray] = {}
    for r in steps.groupBy("size", "step").count().collect():
        counts.setdefault(r["size"], np.zeros(STEPS + 1))[r["step"]] = r["count"]
    out = {}
    for size, n in counts.items():
        accepted = n[::-1].cumsum()[::-1]
        good = np.exp(-np.arange(STEPS + 1) / 4) * n.sum() <= false_share * accepted
        if good.any():
            out[size] = int(good.argmax())
    return out


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, secrets) of each row: an array of (start, kind, end) in order of place and kind.

    `kind` is a place in KINDS.
    """
    ordinary = docs.sparkSession.sparkContext.broadcast(character_shares(docs, text))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [spans_in(t or "", ordinary.value) for t in batch[text]]
            yield pd.DataFrame({
                "doc_id": batch[doc_id].array,
                "base": [[{"start": s, "kind": k, "end": e} for s, k, e in b] for b, _ in found],
                "more": [[{"start": s, "end": e, "evidence": v} for s, e, v in m] for _, m in found]})

    found = materialize(docs.select(*{doc_id, text}).mapInPandas(
        scan, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, base array<struct<start:int,kind:int,end:int>>, "
              "more array<struct<start:int,end:int,evidence:double>>"))
    least = cut_offs(found, false_share)
    limit = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else None
    random = F.transform(
        F.filter("more", lambda m: F.floor(m["evidence"] * 4) >= limit[length_class(m["start"], m["end"])])
        if least else F.slice("more", 1, 0),
        lambda m: F.struct(m["start"].alias("start"), F.lit(3).alias("kind"), m["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("base", random)).alias("secrets"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
