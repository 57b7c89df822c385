"""A dataset's Merkle manifest: one root for all records, and a proof for each.

The records of a group (say, a source) are the leaves of a tree in which every `fanout`
nodes in a row have one parent; the groups' roots, in order of the groups, are the leaves
of a tree above.  A parent row spreads its children over `fanout` columns by conditional
aggregates.  The columns joined together give its digest; joined without a child's own
column, they give that child's siblings.

A tree is built by one aggregation per level, each on a fraction of the rows before, and
proofs come down by one join per level on the parent's place, so no group is ever held by
one task.  Texts are read once, to hash them, and never shuffled.

Digests are SHA-256 in lower-case hex.  A null field counts as `-`, any other as its UTF-8
length, a colon and its value.  Records that share a group and a key stand in order of
their digests.  A null group comes first.  Without records there are no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from quillgrid.session import discard, materialize

FANOUT = 3


def digest(*parts: Column) -> Column:
    """Digest of texts joined together; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def field(column: str) -> Column:
    value = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def record_digest(columns: list[str]) -> Column:
    """Digest of a record's fields."""
    return digest(*[field(c) for c in columns])


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`nodes`, written, with `pos`, their place in their tree from 0, and `n`, the size of the tree.

    Ranges of the whole order are numbered apart and joined up by the rows before them, so
    a tree of any size is spread over many tasks.
    """
    ranges = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    whole = Window.partitionBy("tree")
    runs = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    # Written, so that the join deals rows by tree and range: by tree alone, a large tree would meet in one task.
    runs = materialize(runs.select("tree", "part", F.sum("rows").over(whole).alias("n"), (
        F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift")))
    placed = materialize(ranges.join(runs, ["tree", "part"]).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("pos"), "n"))
    discard(ranges, runs)
    return placed


def parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per run of `fanout` nodes, with the children's digests in columns; a lone node stays as it is."""
    slots = [f"c{i}" for i in range(fanout)]
    own = F.col("pos") % fanout
    spread = nodes.groupBy("tree", F.floor(F.col("pos") / fanout).alias("pos"), F.col("n").alias("below")).agg(
        *[F.max(F.when(own == i, F.col("digest"))).alias(c) for i, c in enumerate(slots)])
    up = F.when(F.col("below") == 1, F.col("c0")).otherwise(digest(*map(F.col, slots)))
    return spread.select("tree", "pos", F.ceil(F.col("below") / fanout).alias("n"), "below", *slots, up.alias("digest"))


def levels_of(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Levels of all trees from the leaves to the roots, each a written table."""
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 1
    while most > 1:
        levels.append(materialize(parents(levels[-1], fanout)))
        most = -(-most // fanout)
    return levels


def prove(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """The leaves with what `roots` holds for their tree, its `proof` extended down to the leaf.

    A proof lists, from the leaf up, the joined digests of the siblings before and after.
    """
    slots = [f"c{i}" for i in range(fanout)]
    own = F.col("pos") % fanout
    beside = lambda place: F.concat_ws("", *[F.when(place(own, i), F.col(c)) for i, c in enumerate(slots)])
    siblings = F.struct(beside(lambda own, i: own > i).alias("before"), beside(lambda own, i: own < i).alias("after"))
    proof = F.when(F.col("below") == 1, F.col("proof")).otherwise(F.concat(F.array(siblings), F.col("proof")))
    above = roots.withColumn("up", F.lit(0).cast("long"))
    for nodes, families in zip(levels[-2::-1], levels[:0:-1]):
        family = families.select("tree", F.col("pos").alias("up"), "below", *slots).join(above, ["tree", "up"])
        nodes = nodes if nodes is levels[0] else nodes.select("tree", "pos")
        found = nodes.withColumn("up", F.floor(F.col("pos") / fanout)).join(family, ["tree", "up"])
        above = found.withColumn("proof", proof).drop("up", "below", *slots)
        if nodes is not levels[0]:
            above = above.withColumnRenamed("pos", "up")
    return above if len(levels) > 1 else levels[0].join(roots, "tree")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest leads to by a proof."""
    return F.aggregate(proof, leaf, lambda h, s: digest(s["before"], h, s["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))


def dataset_manifest(docs: DataFrame, columns: list[str], group: str, key: str, fanout: int = FANOUT,
                     copy: dict[str, str] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof) of every record; `columns` are hashed, `subroot` is its group's root.

    `copy` audits a copy of the records against the manifest: it names, for each field that
    may differ, the column with the copy's value.  `folded_root` is then the root that the
    copy leads to by the original's proof, and `verified` tells whether it is the right one.
    """
    other = record_digest([copy.get(c, c) for c in columns]) if copy else F.lit(None).cast("string")
    leaves = docs.select(field(group).alias("tree"), F.col(group).cast("string").alias("name"), F.col(key).alias("key"),
                         record_digest(columns).alias("digest"), other.alias("copy"))
    levels = levels_of(numbered(leaves, ["key", "digest"]), fanout)
    groups = levels[-1].select("tree", "digest").join(levels[0].where("pos = 0").select("tree", "name"), "tree")
    upper = levels_of(numbered(groups.select(F.col("tree").alias("group"), F.lit("").alias("tree"), "name", "digest"),
                               ["name"]), fanout)
    no_siblings = F.array().cast("array<struct<before:string,after:string>>")
    tops = upper[-1].select("tree", F.col("digest").alias("root"), no_siblings.alias("proof"))
    subroots = materialize(prove(upper, tops, fanout).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"))
    proven = prove(levels, subroots, fanout)
    result = [F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof"]
    if copy:
        folded = fold(F.col("copy"), F.col("proof"))
        proven = proven.withColumn("folded_root", folded)
        result += ["folded_root", (F.col("folded_root") == F.col("root")).alias("verified")]
    return proven.select(*result)
