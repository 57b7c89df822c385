"""Exact top-k search by inner product over norm-sorted vectors.

Components are turned into integers, floor(scale * x), so scores are exact.  Vectors lie
in descending order of length in tasks of their own.  A task knows, from the longest
vectors of all, a score that each query's k-th best reaches at least, and works through
its vectors in blocks:

* Once the length of query and vector together can't reach that score, no later vector
  of the task can, and the query is done there (Cauchy-Schwarz).
* Vectors are rotated onto the singular directions of the data.  The product over the
  first directions plus the product of the remaining lengths bounds the full product; only
  pairs whose bound reaches the score are computed in full, as integers.

Queries go out in blocks of bounded size; every block is held against all vectors.

Vectors that are null or hold null or non-finite components take no part; a shorter vector,
or an empty one, counts as ending in zeros.  Rows that share an id are rows of their own.  Ties go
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
from quillgrid.session import discard, materialize

SCALE = 256
# Vectors in a block, queries sent to the tasks at once, and longest vectors for first scores.
BLOCK = 1024
QUERY_BLOCK = 8192
LONGEST = 2048
# Share of the data's energy that the first directions hold.
ENERGY = 0.8


def integer_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(row, vec_id, v, length) of the valid vectors; `row` tells rows with the same id apart."""
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & finite)
            .select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"), whole.alias("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))


def stack(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for at, row in zip(out, rows):
        at[:len(row)] = row
    return out


def directions(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Singular directions of the data, strongest first, and how many hold most of its energy."""
    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = stack(batch.v, width)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select("v").mapInPandas(gram, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for r in cells.collect():
        total[r.cell] = r.value
    energy, basis = np.linalg.eigh(total.reshape(width, width))
    share = np.cumsum(energy[::-1]) / max(energy.sum(), 1e-9)
    return basis[:, ::-1], min(int(np.searchsorted(share, ENERGY)) + 1, width)


class Search:
    """One block of queries against norm-sorted vectors."""

    def __init__(self, queries: pd.DataFrame, longest: pd.DataFrame, basis: np.ndarray, first: int, k: int):
        self.basis, self.first, self.k, self.width = basis, first, k, len(basis)
        self.rows, self.ids = queries.row.to_numpy(), queries.vec_id.to_numpy()
        self.q = stack(queries.v, self.width)
        self.lengths, self.turned, self.rest = self.rotate(self.q)
        # The k-th best of some vectors is a lower bound of the k-th best of all.
        scores = self.q @ stack(longest.v, self.width).T
        scores[self.rows[:, None] == longest.row.to_numpy()] = -np.inf
        self.least = np.full(len(self.q), -np.inf)
        if scores.shape[1] >= k:
            self.least = np.partition(scores, -k, axis=1)[:, -k]

    def rotate(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lengths, products with the first directions, and the lengths that remain."""
        turned = x @ self.basis[:, :self.first]
        squares = (x * x).sum(axis=1)
        return np.sqrt(squares), turned, np.sqrt(np.maximum(squares - (turned * turned).sum(axis=1), 0))

    def run(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})
        least = self.least.copy()
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                best = self.block(batch.iloc[start:start + BLOCK], best, least)
        yield pd.DataFrame({"query_row": self.rows[best["query"]], "query_id": self.ids[best["query"]],
                            "vec_id": best.vec_id, "score": best.score.astype(np.int64)})

    def block(self, part: pd.DataFrame, best: pd.DataFrame, least: np.ndarray) -> pd.DataFrame:
        v = stack(part.v, self.width)
        lengths, turned, rest = self.rotate(v)
        slack = 1e-9 * (1 + self.lengths * lengths.max())  # for rounding
        going = np.flatnonzero(self.lengths * lengths.max() + slack >= least)
        if not len(going):
            return best
        bound = self.turned[going] @ turned.T + self.rest[going, None] * rest
        q, c = np.nonzero(bound >= (least - slack)[going, None])
        q = going[q]
        scores = np.empty(len(q))
        for a in range(0, len(q), 1 << 16):
            scores[a:a + (1 << 16)] = np.einsum("ij,ij->i", self.q[q[a:a + (1 << 16)]], v[c[a:a + (1 << 16)]])
        good = (scores >= least[q]) & (self.rows[q] != part.row.to_numpy()[c])
        new = pd.DataFrame({"query": q[good], "vec_id": part.vec_id.to_numpy()[c[good]], "score": scores[good]})
        both = pd.concat([best, new]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        best = both[both.groupby("query").cumcount() < self.k]
        full = best[best.groupby("query").cumcount() == self.k - 1]
        least[full["query"]] = np.maximum(least[full["query"]], full.score)
        return best


def top_products(vectors: DataFrame, queries: str, k: int = 5, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each row that meets `queries`.

    `queries` is a SQL condition on vec_id.
    """
    spark = vectors.sparkSession
    whole = materialize(integer_vectors(vectors, vec_id, embedding))
    width = whole.agg(F.max(F.size("v"))).first()[0] or 1
    basis, first = directions(whole, width)
    ordered = materialize(whole.repartitionByRange(F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "vec_id"))
    longest = ordered.orderBy(F.desc("length"), "row").limit(LONGEST).select("row", "v").toPandas()
    asked = ordered.where(queries)
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    parts = []
    for b in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == b).select("row", "vec_id", "v").toPandas()
        search = share(spark, Search(some, longest, basis, first, k))
        parts.append(ordered.select("row", "vec_id", "v").mapInPandas(
            lambda batches, s=search: s().run(batches), "query_row long, query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    found = reduce(DataFrame.unionByName, parts).withColumn("rank", rank).where(F.col("rank") <= k)
    result = materialize(found.select("query_id", "rank", "vec_id", "score"))
    discard(whole, ordered)
    return result
