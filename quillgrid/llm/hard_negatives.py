"""Hard negatives for contrastive training, found through rotated one-bit codes.

An anchor's positives are the nearest other vectors of its label.  Hard negatives are the
nearest vectors of other labels that score within a band below the positive: near enough
to teach something, not so near that the label must be wrong.

Every vector is rotated at random and stored as one bit per direction, its length and its
alignment, the cosine between it and its code.  An anchor, quantised to a few bits per
direction, meets a code in a handful of population counts.  Their product, the alignment
and the Cauchy-Schwarz bound on what the code leaves out give an interval that surely
holds the score.  Only vectors whose interval reaches into a band, and the best found in
it so far, are scored, in integers.

Components are turned into integers, floor(scale * x).  Vectors without a label or an id,
null ones, and those that hold null or non-finite components take no part; a shorter
vector counts as ending in zeros.  Rows that share an id are rows of their own.  Ties go
to the smaller id.  Scores must stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from quillgrid.llm.batches import share
from quillgrid.llm.top_products import stack
from quillgrid.session import discard, materialize

SCALE = 256
# Anchors sent to the tasks at once, and vectors that they meet at once.
ANCHOR_BLOCK = 2048
BLOCK = 512
# Bits of an anchor's component.
PLANES = 6


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), dtype=bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class Codec:
    """Codes of vectors of one width."""

    def __init__(self, width: int):
        self.width = width
        self.rotation = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]

    def encode(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code, length and alignment of each vector."""
        turned = v @ self.rotation
        length = np.sqrt((turned * turned).sum(axis=1))
        align = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-12) / np.sqrt(self.width)
        return packed(turned > 0), length, np.minimum(align, 1)

    def planes(self, v: np.ndarray) -> dict[str, np.ndarray]:
        """Quantised anchors: bit planes, least component, step, sum, length, and the length of the rounding error."""
        turned = v @ self.rotation
        least = turned.min(axis=1)
        step = np.maximum((turned.max(axis=1) - least) / (2 ** PLANES - 1), 1e-12)
        level = np.rint((turned - least[:, None]) / step[:, None]).astype(np.int64)
        rough = least[:, None] + level * step[:, None]
        return {"bits": np.stack([packed(level >> b & 1 == 1) for b in range(PLANES)]), "least": least, "step": step,
                "sum": rough.sum(axis=1), "length": np.sqrt((rough * rough).sum(axis=1)),
                "error": np.sqrt(((turned - rough) ** 2).sum(axis=1))}

    def interval(self, anchors: dict[str, np.ndarray], code: np.ndarray, length: np.ndarray,
                 align: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible product of every anchor with every coded vector."""
        level = np.zeros((len(anchors["sum"]), len(code)), dtype=np.int64)
        for b, plane in enumerate(anchors["bits"]):
            for word in range(code.shape[1]):
                level += np.bitwise_count(plane[:, word, None] & code[:, word]).astype(np.int64) << b
        ones = np.bitwise_count(code).sum(axis=1)
        a = {name: x[:, None] for name, x in anchors.items() if name != "bits"}
        along = (2 * (a["least"] * ones + a["step"] * level) - a["sum"]) / np.sqrt(self.width)
        rest = np.sqrt(np.maximum(a["length"] ** 2 - along ** 2, 0)) * np.sqrt(1 - align ** 2) + a["error"]
        slack = 1e-9 * a["length"] + 1e-6  # for rounding
        return (along * align - rest - slack) * length, (along * align + rest + slack) * length


class BandSearch:
    """The k best vectors in each score band of each anchor, among those of its own label or of all others."""

    def __init__(self, codec: Codec, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.codec, self.k, self.same_label = codec, k, same_label
        self.rows, self.labels = anchors.row.to_numpy(), anchors.label.to_numpy()
        self.q = stack(anchors.v, codec.width)
        self.planes = codec.planes(self.q)
        self.low, self.high = low, high  # anchors x bands

    def run(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor", "band", "row", "vec_id", "score")})
        least = self.low.copy()
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                best = self.block(batch.iloc[start:start + BLOCK], best, least)
        yield best.assign(anchor=self.rows[best.anchor])

    def block(self, part: pd.DataFrame, best: pd.DataFrame, least: np.ndarray) -> pd.DataFrame:
        code = np.frombuffer(b"".join(part.code), dtype=np.uint64).reshape(len(part), -1)
        lowest, highest = self.codec.interval(self.planes, code, part.length.to_numpy(), part["align"].to_numpy())
        # What the widest of an anchor's bands may still take; each band is looked at below.
        hopeful = (highest >= least.min(axis=1, initial=np.inf)[:, None]) & (lowest <= self.high.max(axis=1, initial=-np.inf)[:, None])
        hopeful &= (self.labels[:, None] == part.label.to_numpy()) == self.same_label
        q, c = np.nonzero(hopeful)
        v, rows, ids = stack(part.v, self.codec.width).astype(np.int64), part.row.to_numpy(), part.vec_id.to_numpy()
        whole, score = self.q.astype(np.int64), np.empty(len(q), np.int64)
        for a in range(0, len(q), 1 << 16):
            score[a:a + (1 << 16)] = np.einsum("ij,ij->i", whole[q[a:a + (1 << 16)]], v[c[a:a + (1 << 16)]])
        found = [best]
        for band in range(self.low.shape[1]):
            good = np.flatnonzero((score >= least[q, band]) & (score <= self.high[q, band]) & (self.rows[q] != rows[c]))
            found.append(pd.DataFrame({"anchor": q[good], "band": band, "row": rows[c[good]], "vec_id": ids[c[good]],
                                       "score": score[good]}))
        both = pd.concat(found).sort_values(["anchor", "band", "score", "vec_id", "row"], ascending=[True, True, False, True, True])
        place = both.groupby(["anchor", "band"]).cumcount()
        full = both[place == self.k - 1]
        least[full.anchor, full.band] = np.maximum(least[full.anchor, full.band], full.score)
        return both[place < self.k]


def coded_vectors(vectors: DataFrame, codec: Codec) -> DataFrame:
    """`vectors` with their code, length and alignment, written."""
    model = share(vectors.sparkSession, codec)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = model()
        for batch in batches:
            code, length, align = codec.encode(stack(batch.v, codec.width))
            yield batch.assign(code=[c.tobytes() for c in code], length=length, align=align)

    return materialize(vectors.mapInPandas(encode, "row long, vec_id long, label long, v array<double>, code binary, length double, align double"))


def search(coded: DataFrame, bands: BandSearch) -> DataFrame:
    """(anchor, band, rank, row, vec_id, score) over all vectors."""
    model = share(coded.sparkSession, bands)
    found = coded.mapInPandas(lambda batches: model().run(batches), "anchor long, band int, row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= bands.k)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    `anchors` is a SQL condition on vec_id.  Negatives score from `low` to `high` percent of
    the positive's score.  Anchors go out in blocks; each block is done and let go before the next.
    """
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"), whole.alias("v"))
    codec = Codec(valid.agg(F.max(F.size("v"))).first()[0] or 1)
    coded = coded_vectors(valid, codec)
    asked = coded.where(anchors).select("row", "vec_id", "label", "v")
    blocks = -(-asked.count() // ANCHOR_BLOCK) or 1
    parts = []
    for b in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == b).toPandas()
        anywhere = np.full((len(some), 1), np.inf)
        near = search(coded, BandSearch(codec, some, -anywhere, anywhere, positives, True)).toPandas()
        # Bands of an anchor in the order of its positives; those it lacks are empty.
        place = pd.Series(np.arange(len(some)), index=some.row)
        least, most = np.full((len(some), positives), np.inf), np.full((len(some), positives), -np.inf)
        at = place[near.anchor].to_numpy(), near["rank"].to_numpy() - 1
        least[at], most[at] = -(-low * near.score.to_numpy() // 100), high * near.score.to_numpy() // 100
        pairs = near.assign(band=near["rank"] - 1, anchor_id=some.vec_id.to_numpy()[at[0]])[["anchor", "band", "anchor_id", "vec_id", "score"]]
        known = coded.sparkSession.createDataFrame(
            pairs, "anchor long, band int, anchor_id long, positive_id long, positive_score long")
        hard = search(coded, BandSearch(codec, some, least, most, negatives, False))
        parts.append(materialize(hard.join(F.broadcast(known), ["anchor", "band"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    discard(coded)
    return reduce(DataFrame.unionByName, parts)
