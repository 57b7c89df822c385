"""Near-duplicate documents by MinHash.

A document is the set of its distinct five-word shingles; two documents are linked if
their sets overlap by at least 75 % (Jaccard), and groups are the connected components.

1. Each document gets 128 minima under universal hash functions, 16 bits of each.  Four
   neighbouring minima form one of 32 band keys: documents at the threshold share none
   of them with a chance of 5 in a million.
2. Documents with equal sets are folded into the one with the smallest id.
3. Documents that share a band are candidates.  First all are compared with the smallest
   of their band, which joins large groups of copies without forming their pairs.
4. Bands that still hold several groups are settled in blocks of bounded size: a task gets two
   blocks of a band and compares those of different groups.  It returns only as many links as join
   what belongs together, never the pairs.
5. In both steps signatures discard candidates that are far from the threshold; the rest are
   confirmed on the full shingle sets.
6. Components come from alternating large-star and small-star steps.

Words are lower-cased (A-Z only) and separated by ASCII white space.  A text of fewer than
five words is one shingle.  Texts without words and null texts have an empty set and are
linked with nothing.  Rows that repeat a doc_id count as one document; a row without
doc_id has no component of its own and is not kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from quillgrid.llm.batches import SpanHasher, blocks, mix, sums
from quillgrid.llm.components import connected_components
from quillgrid.session import discard, materialize

WORDS = 5
THRESHOLD = 75  # per cent
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
# Documents at the threshold agree in 96 minima on average; under 66 is six deviations below.
LEAST_EQUAL = 66
# Documents of one band in a block, on average.
BLOCK = 256
# Hashes of ids that are broadcast at most.
SLOTS = 1 << 20


class Shingler:
    def __init__(self):
        self.hasher = SpanHasher()

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct shingle hashes of each text one after the other, and how many each has."""
        data = " ".join([*texts, ""]).encode().lower()
        lengths = np.array([len(t.encode()) + 1 for t in texts])
        points = np.frombuffer(data, dtype=np.uint8)
        inside = np.concatenate(([False], (points != 32) & ((points < 9) | (points > 13)), [False]))
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(~inside[1:] & inside[:-1])
        words = mix(self.hasher.hashes(points, starts, ends))
        owner = np.searchsorted(np.cumsum(lengths), starts, side="right")
        counts = np.bincount(owner, minlength=len(texts))
        # Texts with fewer words than a shingle are padded to one.
        short = np.flatnonzero((counts > 0) & (counts < WORDS))
        lack = np.repeat(short, WORDS - counts[short])
        words = np.insert(words, np.cumsum(counts)[lack], np.uint64(0))
        owner = np.insert(owner, np.cumsum(counts)[lack], lack)
        n = max(len(words) - WORDS + 1, 0)
        h = np.zeros(n, dtype=np.uint64)
        for k in range(WORDS):
            h = mix(h + words[k:k + n])
        whole = owner[:n] == owner[WORDS - 1:]
        h, owner = h[whole], owner[:n][whole]
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        for a, b in zip([0, *ends], ends):
            h[a:b].sort()
        first = np.ones(len(h), dtype=bool)
        first[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
        return h[first], np.bincount(owner[first], minlength=len(texts))


def hash_family() -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of the universal hash functions."""
    random = np.random.default_rng(7)
    return (random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 1 << 32, HASHES, dtype=np.uint32))


def signatures(h: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Band keys (texts x BANDS) of texts that all have shingles."""
    starts = np.cumsum(counts) - counts
    minima = np.empty((len(counts), HASHES), dtype=np.uint16)
    short = (h >> np.uint64(32)).astype(np.uint32)
    hashed = np.empty_like(short)
    for k, (times, plus) in enumerate(zip(*hash_family())):
        np.multiply(short, times, out=hashed)
        np.add(hashed, plus, out=hashed)
        minima[:, k] = np.minimum.reduceat(hashed, starts).astype(np.uint16)
    return minima.view(np.int64)


def sketch(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n_shingles, content, bands) of each row; `content` is equal for equal sets."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            texts = [t or "" for t in batch[text]]
            for a, b in blocks(texts):
                h, counts = shingler.shingles(texts[a:b])
                some = counts > 0
                content = np.array([f"{x:016x}{y:016x}" for x, y in zip(sums(mix(h), counts).tolist(),
                                                                        sums(mix(h + np.uint64(1)), counts).tolist())])
                found = iter(signatures(h, counts[some]) if some.any() else ())
                bands = [next(found) if s else None for s in some]
                yield pd.DataFrame({"doc_id": batch[doc_id].iloc[a:b].array, "n_shingles": counts,
                                    "content": np.where(some, content, None), "bands": bands})

    return docs.select(doc_id, text).mapInPandas(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_shingles long, content string, bands array<long>")


def equal_minima(left: str, right: str) -> Column:
    """In how many of the 16-bit minima two signatures agree."""
    def lanes(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        return sum(F.when(differ.bitwiseAND(0xFFFF << 16 * k if k < 3 else -(1 << 48)) == 0, 1).otherwise(0) for k in range(4))

    return F.aggregate(F.zip_with(left, right, lanes), F.lit(0), lambda total, n: total + n)


def texts_of(docs: DataFrame, ids: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text) of the documents with these ids; most others go before any text is shuffled."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).alias("slot")
    texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text")).select("*", slot)
    wanted = ids.toDF("id").distinct()
    likely = texts.join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
    return likely.join(wanted, "id", "left_semi").select(F.col("id").alias(doc_id), F.col("text").alias(text))


def confirm(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The (a, b) pairs whose full shingle sets overlap enough."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            sets: dict[str, np.ndarray] = {}
            good = []
            for left, right in zip(batch.text_a, batch.text_b):
                if len(sets) > 1000:
                    sets.clear()
                for t in (left, right):
                    if t not in sets:
                        sets[t] = shingler.shingles([t])[0]
                x, y = sets[left], sets[right]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * shared >= THRESHOLD * (len(x) + len(y) - shared))
            yield batch.loc[np.array(good, dtype=bool), ["a", "b"]]

    side = lambda x: texts_of(docs, pairs.select(x), doc_id, text).toDF(x, f"text_{x}")
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(run, pairs.select("a", "b").schema)


def equal_signatures(rows: list[np.ndarray], chosen: np.ndarray) -> Iterator[np.ndarray]:
    """For each chosen signature, which of all rows agree with it in enough minima."""
    minima = np.stack(rows).view(np.uint16)
    for i in chosen:
        yield (minima == minima[i]).sum(axis=1) >= LEAST_EQUAL


def overlapping_sets(rows: list[np.ndarray], chosen: np.ndarray) -> Iterator[np.ndarray]:
    """For each chosen set, which of all rows overlap with it enough."""
    sizes = np.array([len(r) for r in rows])
    ends = np.cumsum(sizes)
    tokens, numbers = np.unique(np.concatenate(rows), return_inverse=True)
    held = np.zeros(len(tokens), dtype=np.int32)
    for i in chosen:
        mine = numbers[ends[i] - sizes[i]:ends[i]]
        held[mine] = 1
        shared = np.add.reduceat(held[numbers], ends - sizes)
        held[mine] = 0
        yield 100 * shared >= THRESHOLD * (sizes + sizes[i] - shared)


def joining_links(rows: list[np.ndarray], groups: np.ndarray, alike: Callable) -> list[tuple[int, int]]:
    """Links between rows of different groups that are alike: no more than join all that are connected."""
    names, of, size = np.unique(groups, return_inverse=True, return_counts=True)
    if len(names) < 2:
        return []
    # One end of each link is outside the largest group.
    chosen = np.flatnonzero(of != size.argmax())
    part = np.arange(len(rows))
    links = []
    for i, good in zip(chosen.tolist(), alike(rows, chosen)):
        near = np.flatnonzero(good & (of != of[i]))
        for c in np.unique(part[near]):
            if c != part[i]:
                links.append((i, int(near[part[near] == c][0])))
                part[part == c] = part[i]
    return links


def compare_blocks(members: DataFrame, alike: Callable) -> DataFrame:
    """(band, key, a, b) links between documents of one band but different groups that are alike.

    `members` has band, key, x, g (its group), whether that is the `main` group of the band, and an
    array `data`, which `alike` compares.  Blocks of the main group, which may be very large, meet
    those of the others only.
    """
    number = lambda chosen: F.ceil(F.count_if(chosen) / BLOCK).cast("int")
    counts = members.groupBy("band", "key").agg(number(~F.col("main")).alias("apart"), number(F.col("main")).alias("together"))
    sized = members.join(counts, ["band", "key"]).withColumn("m", F.col("apart") + F.col("together"))
    spread = F.xxhash64("x")
    mine = F.when(F.col("main"), F.col("apart") + F.pmod(spread, F.col("together"))).otherwise(F.pmod(spread, F.col("apart"))).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("m") - 1),
                      lambda j: (F.col("m") == 1) | ((j != F.col("mine")) & (F.least("mine", j) < F.col("apart"))))
    dealt = (sized.withColumn("mine", mine)
             .withColumn("part", F.explode(F.transform(others, lambda j: F.least("mine", j) * F.col("m") + F.greatest("mine", j))))
             .select("band", "key", "part", "x", "g", "data"))
    block = ["band", "key", "part"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def settle(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            keys, data, x, g = rows[block].to_numpy(), rows.data.to_list(), rows.x.to_numpy(), rows.g.to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
            found = [(*keys[a, :2].tolist(), x[a + i], x[a + j]) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)])
                     for i, j in joining_links(data[a:b], g[a:b], alike)]
            yield pd.DataFrame(found, columns=["band", "key", "a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            # The last block of a batch may go on in the next one.
            same = (batch[block] == batch[block].iloc[-1]).all(axis=1).to_numpy()
            done = len(batch) - int(same[::-1].cumprod().sum())
            if held and (done or (held[-1][block].iloc[-1] != batch[block].iloc[0]).any()):
                yield from settle(pd.concat([*held, batch.iloc[:done]]))
                held = []
            elif done:
                yield from settle(batch.iloc[:done])
            held.append(batch.iloc[done:])
        if held:
            yield from settle(pd.concat(held))

    kind = members.schema["x"].dataType.simpleString()
    return dealt.repartition(*block).sortWithinPartitions(*block).mapInPandas(run, f"band int, key long, a {kind}, b {kind}")


def shingle_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(x, data): the shingle hashes of each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            yield pd.DataFrame({"x": batch[doc_id], "data": [shingler.shingles([t])[0].view(np.int64) for t in batch[text]]})

    return docs.select(doc_id, text).mapInPandas(run, f"x {docs.schema[doc_id].dataType.simpleString()}, data array<long>")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row of `docs`.

    component_id is the smallest doc_id of the group; only that document is kept.
    """
    sketches = materialize(sketch(docs, doc_id, text))
    classes = sketches.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("head"))
    heads = materialize(sketches.join(classes.select("content", F.col("head").alias("doc_id")), ["content", "doc_id"])
                        .groupBy("doc_id", "content").agg(F.first("bands").alias("bands")).select("doc_id", "bands"))
    banded = heads.select(F.col("doc_id").alias("x"), F.posexplode("bands").alias("band", "key"))
    lowest = banded.groupBy("band", "key").agg(F.min("x").alias("low"), F.count("x").alias("n")).where("n > 1")
    shared = materialize(banded.join(lowest, ["band", "key"]).select("band", "key", "x", "low"))

    signed = lambda x: heads.select(F.col("doc_id").alias(x), F.col("bands").alias(f"bands_{x}"))
    pairs = shared.where("x > low").select(F.col("x").alias("a"), F.col("low").alias("b")).distinct()
    near = materialize(pairs.join(signed("a"), "a").join(signed("b"), "b")
                       .where(equal_minima("bands_a", "bands_b") >= LEAST_EQUAL).select("a", "b"))
    links = materialize(confirm(near, docs, doc_id, text).distinct())
    groups = connected_components(links)
    # Bands with members outside their first one's group: pairs across groups are still open.
    grouped = shared.join(groups.withColumnRenamed("node", "x"), "x", "left").select(
        "band", "key", "x", "low", F.coalesce("component", "x").alias("g"))
    split = grouped.groupBy("band", "key").agg(F.min("g").alias("g1"), F.max("g").alias("g2"),
                                                 F.max(F.when(F.col("x") == F.col("low"), F.col("g"))).alias("g0")).where("g1 < g2")
    open_bands = materialize(grouped.join(split, ["band", "key"]).select("band", "key", "x", "g", (F.col("g") == F.col("g0")).alias("main")))
    possible = compare_blocks(open_bands.join(signed("x").withColumnRenamed("bands_x", "data"), "x"), equal_signatures)
    left = materialize(open_bands.join(possible.select("band", "key", F.explode(F.array("a", "b")).alias("x")).distinct(), ["band", "key", "x"]))
    discard(shared, heads, open_bands)
    sets = materialize(shingle_sets(texts_of(docs, left.select("x"), doc_id, text), doc_id, text))
    more = materialize(compare_blocks(left.join(sets, "x"), overlapping_sets).select("a", "b").distinct())
    merged = connected_components(groups.toDF("a", "b").unionByName(more))
    found = (sketches.join(classes, "content", "left")
             .join(merged.withColumnRenamed("node", "head"), "head", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "head", "doc_id").alias("component_id")))
    result = materialize(found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
    discard(sketches, near, links, left, sets, more)
    return result
