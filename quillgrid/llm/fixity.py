"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Every record is hashed.  A tree's leaves cover ranges of 64 KiB of an archive file, by the
records' offsets; each level above joins 16 ranges into one, and a range's digest is the
hash of the digests below it in order of offset.  The audit compares the roots of both
replicas and descends only into ranges whose digests differ, level by level, down to the
records.  Only leaf digests are computed from records; what moves between the replicas is
digests of differing ranges, not contents.

A null payload hashes like an empty one.  Rows without an archive name or offset can't be
placed and are reported as `unplaced`.  Repeated rows of a record count: a replica that
holds a record twice differs from one that holds it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from quillgrid.session import discard, materialize

LEAF_BYTES = 1 << 16
FAN_OUT = 16


def digest_of(children: Column) -> Column:
    """Hash of an array of (place, digest) in order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(children), lambda c: F.concat_ws(":", *(c[k] for k in ("at", "digest")))), ","), 256)


def record_digests(records: DataFrame, archive: str, offset: str, payload: str) -> DataFrame:
    """(archive, at, digest) for each placed record; copies of a row are counted into its digest."""
    plain = records.select(F.col(archive).alias("archive"), F.col(offset).cast("long").alias("at"),
                           F.sha2(F.coalesce(F.col(payload).cast("binary"), F.lit(b"")), 256).alias("digest"))
    return plain.groupBy("archive", "at", "digest").count().select(
        "archive", "at", F.when(F.col("count") > 1, F.concat("digest", F.lit("*"), "count")).otherwise(F.col("digest")).alias("digest"))


def merkle_levels(digests: DataFrame) -> list[DataFrame]:
    """Tables (archive, at, digest) from the records up to one root for each archive."""
    levels, span = [materialize(digests)], LEAF_BYTES
    while levels[-1].where("at > 0").limit(1).count() or len(levels) == 1:
        below = levels[-1].withColumn("range", F.floor(F.col("at") / span))
        levels.append(materialize(below.groupBy("archive", "range").agg(digest_of(F.collect_list(F.struct("at", "digest"))).alias("digest"))
                                  .withColumnRenamed("range", "at")))
        span = FAN_OUT
    return levels


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """(archive, at, digest, other) of places that the replicas don't share."""
    return (left.join(right.withColumnRenamed("digest", "other"), ["archive", "at"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("other"))))


def audit_replicas(primary: DataFrame, replica: DataFrame, archive: str = "archive", offset: str = "offset",
                   payload: str = "payload") -> DataFrame:
    """(archive, offset, state) of every place where the replicas differ.

    `state` is `changed`, `missing` (in the replica), `surplus` (only in the replica), or
    `unplaced` for rows of either that lack an archive name or offset.
    """
    placed = f"`{archive}` IS NOT NULL AND `{offset}` IS NOT NULL"
    trees = [merkle_levels(record_digests(t.where(placed), archive, offset, payload)) for t in (primary, replica)]
    height = max(map(len, trees))
    spans = [1, LEAF_BYTES, *[FAN_OUT] * height]
    # The lower tree's root stands for itself on the levels that only the other has.
    for tree in trees:
        while len(tree) < height:
            below = tree[-1]
            tree.append(materialize(below.select("archive", "at", digest_of(F.array(F.struct("at", "digest"))).alias("digest"))))
    wrong = None
    for level in reversed(range(height)):
        sides = [tree[level] for tree in trees]
        if wrong is not None:  # only what lies below a differing range
            ranges = wrong.select("archive", F.col("at").alias("range"))
            sides = [t.withColumn("range", F.floor(F.col("at") / spans[level + 1])).join(ranges, ["archive", "range"], "left_semi")
                     .drop("range") for t in sides]
        wrong, before = materialize(differing(*sides).select("archive", "at", F.col("digest").isNull().alias("surplus"),
                                                             F.col("other").isNull().alias("missing")).distinct()), wrong
        if before is not None:
            discard(before)
    state = F.when(F.col("surplus"), "surplus").when(F.col("missing"), "missing").otherwise("changed")
    unplaced = [t.where(f"NOT ({placed})").select(F.col(archive).alias("archive"), F.col(offset).cast("long").alias("offset"),
                                                 F.lit("unplaced").alias("state")) for t in (primary, replica)]
    out = wrong.groupBy("archive", "at").agg(F.min("surplus").alias("surplus"), F.min("missing").alias("missing"))
    result = materialize(out.select("archive", F.col("at").alias("offset"), state.alias("state"))
                         .unionByName(unplaced[0]).unionByName(unplaced[1]))
    discard(wrong, *trees[0], *trees[1])
    return result
