"""Finding workbooks with identical decoded content.

A workbook's content is the set of its distinct (sheet_idx, sheet_name,
row_idx, cells) rows, with trailing blank cells trimmed so padded and
unpadded rows compare equal.  Each row is hashed twice with independent
64-bit hashes; a workbook's fingerprint is (row count, sum of first hashes,
sum of second hashes), an order-independent digest of the row set with
about 128 bits.  Equal fingerprints group duplicates with one aggregation:
no pairs of workbooks are ever formed, and a group of any size is reduced
by partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions.text import trim_trailing_blanks
from quillgrid.plans.graph import connected_components
from quillgrid.session import materialize


def content_fingerprints(sheet_rows: DataFrame) -> DataFrame:
    cols = [F.col("sheet_idx"), F.col("sheet_name"), F.col("row_idx"), F.to_json(trim_trailing_blanks("cells"))]
    # Rows are hashed where they are read, so no cells are shuffled.
    rows = sheet_rows.select("path", "sheet_idx", "row_idx", *[F.xxhash64(F.lit(k), *cols).alias(k) for k in "ab"]).dropDuplicates(
        ["path", "sheet_idx", "row_idx"])
    s1, s2 = (F.sum(F.col(k).cast("decimal(38,0)")) for k in "ab")
    return rows.groupBy("path").agg(F.count("*").alias("n"), s1.alias("s1"), s2.alias("s2"))


def duplicate_workbooks(sheet_rows: DataFrame) -> DataFrame:
    fp = content_fingerprints(sheet_rows)
    groups = fp.groupBy("n", "s1", "s2").agg(F.min("path").alias("group_path"), F.count("*").alias("n_paths"))
    dup = groups.where(F.col("n_paths") > 1)
    return fp.join(dup, ["n", "s1", "s2"]).select("path", "group_path", "n_paths")


# ---- Near duplicates: pairs that share a rare row, exact verification, components ----

MIN_JACCARD = 0.8


def row_tokens(sheet_rows: DataFrame) -> DataFrame:
    """(path, token): one token for each row of a workbook, by its trimmed content.

    Equal rows of a workbook are told apart by their number, not by their place, so an
    inserted row or sheet changes no other token.
    """
    content = F.xxhash64(F.to_json(trim_trailing_blanks("cells")))
    rows = sheet_rows.select("path", "sheet_idx", "row_idx", content.alias("content")).dropDuplicates(["path", "sheet_idx", "row_idx"])
    equal = rows.groupBy("path", "content").agg(F.count("*").alias("n"))
    return equal.select("path", "content", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("nth")).select(
        "path", F.xxhash64("content", "nth").alias("token"))


def rare_tokens(tokens: DataFrame, min_jaccard: float) -> DataFrame:
    """(path, token) of each workbook's rarest tokens, so many that similar workbooks share one.

    Of two sets of tokens in one order, with at least ``min_jaccard`` in common, the first
    n - ceil(min_jaccard * n) + 1 of each always have a token in common.
    """
    counted = tokens.join(tokens.groupBy("token").agg(F.count("*").alias("uses")), "token")
    w = Window.partitionBy("path")
    ranked = counted.select("path", "token", "uses", F.count("*").over(w).alias("n"),
                            F.row_number().over(w.orderBy("uses", "token")).alias("rank"))
    # The small term keeps rounding from shortening the list.
    return ranked.where((F.col("uses") > 1) & (F.col("rank") <= F.col("n") - F.ceil(min_jaccard * F.col("n") - 1e-6) + 1)).select(
        "path", "token")


def similar_pairs(pairs: DataFrame, tokens: DataFrame, min_jaccard: float) -> DataFrame:
    """(src, dst, jaccard) of those pairs (src, dst) whose exact similarity reaches ``min_jaccard``."""
    sizes = tokens.groupBy("path").agg(F.count("*").alias("n"))
    sized = (pairs.join(sizes.select(F.col("path").alias("src"), F.col("n").alias("n_src")), "src")
             .join(sizes.select(F.col("path").alias("dst"), F.col("n").alias("n_dst")), "dst")
             .where(F.least("n_src", "n_dst") >= min_jaccard * F.greatest("n_src", "n_dst") - 1e-6))
    shared = (sized.join(tokens.withColumnRenamed("path", "src"), "src")
              .join(tokens.withColumnRenamed("path", "dst"), ["dst", "token"])
              .groupBy("src", "dst", "n_src", "n_dst").agg(F.count("*").alias("n")))
    jaccard = F.col("n") / (F.col("n_src") + F.col("n_dst") - F.col("n"))
    return shared.select("src", "dst", jaccard.alias("jaccard")).where(F.col("jaccard") >= min_jaccard)


def near_duplicate_workbooks(sheet_rows: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Groups of workbooks whose rows are nearly identical, with each one's similarity to the group's first path.

    Two workbooks are linked when the exact Jaccard similarity of their rows reaches
    ``min_jaccard``, and links are followed, so a workbook corrected several times stays in one
    group even if its last issue is less similar to the first.

    Equal workbooks are reduced to one.  Workbooks that share a rare row are compared with the
    smallest path among them first; after that, only those still in different groups are
    compared pair by pair.  No similar pair is missed.
    """
    every = materialize(row_tokens(sheet_rows))
    content = every.groupBy("path").agg(*[F.sum(F.xxhash64(F.lit(k), "token").cast("decimal(38,0)")).alias(k) for k in "ab"])
    copies = materialize(content.select("path", F.min("path").over(Window.partitionBy("a", "b")).alias("first")))
    tokens = materialize(every.join(copies.where("path = first").select("path"), "path"))
    rare = materialize(rare_tokens(tokens, min_jaccard))

    heads = rare.groupBy("token").agg(F.min("path").alias("dst"))
    stars = rare.join(heads, "token").where("path <> dst").select(F.col("path").alias("src"), "dst").distinct()
    links = materialize(similar_pairs(stars, tokens, min_jaccard).select("src", "dst"))
    grouped = rare.join(connected_components(links).withColumnRenamed("node", "path"), "path", "left").select(
        "path", "token", F.coalesce("component", "path").alias("component"))
    mixed = grouped.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    left = materialize(grouped.join(mixed.select("token"), "token"))
    across = left.alias("a").join(left.alias("b"), "token").where("a.path < b.path AND a.component <> b.component").select(
        F.col("a.path").alias("src"), F.col("b.path").alias("dst")).distinct()
    links = links.unionByName(similar_pairs(across, tokens, min_jaccard).select("src", "dst")).unionByName(
        copies.where("path <> first").select(F.col("path").alias("src"), F.col("first").alias("dst")))

    members = connected_components(links).select(F.col("node").alias("path"), F.col("component").alias("group_path"))
    first = members.select(F.col("path").alias("src"), F.col("group_path").alias("dst"))
    n = members.groupBy("group_path").agg(F.count("*").alias("n_paths"))
    return (members.join(similar_pairs(first, every, 0.0).select(F.col("src").alias("path"), "jaccard"), "path", "left")
            .join(n, "group_path").select("path", "group_path", F.coalesce("jaccard", F.lit(0.0)).alias("jaccard"), "n_paths"))
