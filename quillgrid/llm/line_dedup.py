"""Near-duplicate lines across documents, by an exact set-similarity join.

A line's tokens are its distinct five-word shingles, in lower case; a line of fewer
words is one token.  A line goes if an earlier one (in order of doc_id and place) shares at
least 75 % of their joint tokens.

1. Of equal lines, whatever their case, the first stays.  Only hashes and places are compared.
2. Tokens are ordered by rarity.  Two similar lines must share a token among the first
   quarter or so of either (prefix filter).  Most tokens occur in one line; only lines that
   share one are read again, with their text.
3. Two lines meet at a token if it can be the first that they share (positional filter) and
   their signatures, the parities of their tokens in 256 classes, differ little enough.
4. Each line is first compared with the earliest that shares a token, which settles large
   groups of copies without forming their pairs.  Only lines that this leaves standing meet
   the other lines before them.
5. Candidates are verified on all their tokens.

Lines without words stay.  Null and empty texts stay as they are; rows that repeat both
doc_id and text are one document and keep the same lines; rows without doc_id come last.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from quillgrid.llm.batches import unused
from quillgrid.session import discard, materialize

WORDS = 5
THRESHOLD = 75  # per cent
# Tokens are counted in so many buckets; what is frequent enough to matter stands out there.
BUCKETS = 1 << 16
RANK_BITS = 59


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"\s+"), "")


def shingle(words: Column, i: Column) -> Column:
    """Hash of the run of five words at `i`."""
    return F.xxhash64(*(F.get(words, i + k) for k in range(WORDS)))


def runs(words: Column) -> Column:
    """Where the runs of five words start; fewer words are one run."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))


def shingles(line: Column) -> Column:
    """Hashes of all runs of five words, or of all words if there are fewer."""
    return bind(words_of(line), lambda words: F.transform(runs(words), lambda i: shingle(words, i)))


def bucket(token: Column) -> Column:
    return token.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def rarity(lines: DataFrame) -> str:
    """One digit for each bucket of tokens, 0 for the rarest."""
    # Hashing rows instead of array elements takes a fraction of the time.
    each = lines.select(words_of(F.col("line")).alias("words")).select("words", F.explode(runs(F.col("words"))).alias("i"))
    buckets = each.select(bucket(shingle(F.col("words"), F.col("i"))).alias("bucket"))
    total = {r.bucket: r["count"] for r in buckets.groupBy("bucket").count().collect()}
    mean = max(sum(total.values()) / BUCKETS, 1)
    return "".join(str(min(round(log2(1 + total.get(b, 0) / mean)), 9)) for b in range(BUCKETS))


def prefixes(lines: DataFrame) -> DataFrame:
    """(token, id, n, pos) for the rarest tokens of each line, of which similar lines share one."""
    levels = F.split(F.lit(rarity(lines)), "").cast("array<long>")

    def rank(token: Column) -> Column:
        return F.shiftleft(F.get(levels, bucket(token)), RANK_BITS).bitwiseOR(F.shiftrightunsigned(token, 64 - RANK_BITS))

    ranked = lines.select("id", F.sort_array(F.array_distinct(F.transform(shingles(F.col("line")), rank))).alias("tokens"))
    n = F.size("tokens")
    rare = F.slice("tokens", 1, n - F.ceil(n * THRESHOLD / 100).cast("int") + 1)
    return ranked.select("id", n.alias("n"), F.posexplode(rare).alias("pos", "token"))


def signatures(texts: DataFrame) -> DataFrame:
    """(no, bits) of each line: four numbers whose bits are the parities of its tokens in 256 classes."""
    token = F.col("token")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(token, 2).bitwiseAND(F.lit(63)).cast("int"))
    parities = (F.bit_xor(F.when(token.bitwiseAND(F.lit(3)) == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"s{k}") for k in range(4))
    sets = texts.select("no", F.array_distinct(shingles(F.col("line"))).alias("tokens"))
    # No set is empty; explode would first filter by size, which computes the sets twice.
    tokens = sets.select("no", F.explode_outer("tokens").alias("token"))
    return tokens.groupBy("no").agg(*parities).select("no", F.struct(*(f"s{k}" for k in range(4))).alias("bits"))


def may_match(a: str, b: str) -> Column:
    """Whether lines that meet at a token can be similar, if it is the first that they share."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    # Each class of different parity holds a token that only one of the lines has.
    apart = sum(F.bit_count(F.col(f"{a}.bits.s{k}").bitwiseXOR(F.col(f"{b}.bits.s{k}"))) for k in range(4))
    return ((100 + THRESHOLD) * rest >= THRESHOLD * (n + m)) & ((100 + THRESHOLD) * apart <= (100 - THRESHOLD) * (n + m))


def similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids `later` of the (later, earlier) pairs of lines whose token sets overlap enough."""
    text = lines.select("no", "line")
    both = (pairs.distinct().join(text.withColumnsRenamed({"no": "later", "line": "a"}), "later")
            .join(text.withColumnsRenamed({"no": "earlier", "line": "b"}), "earlier"))
    sets = both.select("later", *(F.array_distinct(shingles(F.col(x))).alias(x) for x in "ab"))
    shared = F.size(F.array_intersect("a", "b"))
    return sets.where((100 + THRESHOLD) * shared >= THRESHOLD * (F.size("a") + F.size("b"))).select("later").distinct()


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, doc, mark, place, line) of all lines with words; lines that differ in case alone have the same id."""
    lines = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("mark"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64(F.lower("line")))


def places_of(lines: DataFrame) -> DataFrame:
    """(id, last, doc, mark, place, again) of all lines; `again` marks those that came before."""
    # A second hash makes a 128-bit key.
    keyed = lines.select("id", F.xxhash64(F.lit(1), F.lower("line")).alias("key"), F.col("doc").isNull().alias("last"), "doc", "mark", "place")
    order = Window.partitionBy("id", "key").orderBy("last", "doc", "mark", "place")
    return materialize(keyed.withColumn("again", F.rank().over(order) > 1).drop("key"))


def shared_tokens(lines: DataFrame) -> DataFrame:
    """The postings of `prefixes` whose token occurs in several lines."""
    token = Window.partitionBy("token")
    postings = prefixes(lines).select("*", F.min("id").over(token).alias("low"), F.max("id").over(token).alias("high"))
    return materialize(postings.where("low <> high").select("token", "id", "n", "pos").distinct())


def repeated_lines(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Ids of the lines that are similar to an earlier one but not equal."""
    shared = shared_tokens(lines)
    first = places.where("NOT again").join(shared.select("id").distinct(), "id", "left_semi")
    numbered = materialize(first.dropDuplicates(["id"]).orderBy("last", "doc", "mark", "place").select("id", F.monotonically_increasing_id().alias("no")))
    texts = materialize(lines.select("id", "line").join(numbered, "id").groupBy("no").agg(F.min("line").alias("line")))
    postings = materialize(shared.join(numbered, "id").join(signatures(texts), "no").select("token", F.struct("no", "n", "pos", "bits").alias("x")))
    lowest = postings.groupBy("token").agg(F.min("x").alias("low"), F.count("x").alias("lines"))
    met = postings.join(lowest, "token").where("x.no > low.no")
    gone = materialize(similar(met.where(may_match("x", "low")).select(F.col("x.no").alias("later"), F.col("low.no").alias("earlier")), texts))
    # Lines still standing meet the others before them.
    many = materialize(met.where("lines > 2").select("token", "x"))
    standing = many.join(gone, F.col("x.no") == F.col("later"), "left_anti")
    pairs = (standing.join(many.withColumnRenamed("x", "y"), "token").where("x.no > y.no").where(may_match("x", "y"))
             .select(F.col("x.no").alias("later"), F.col("y.no").alias("earlier")))
    every = gone.unionByName(similar(pairs, texts)).distinct()
    result = materialize(numbered.join(every, F.col("no") == F.col("later"), "left_semi").select("id"))
    discard(shared, numbered, texts, postings, gone, many)
    return result


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with later matches cut from `text`, and `n_lines` and `n_removed`.

    Both count lines with words; earlier columns of these names go.
    """
    doc, mark, out, done_text = (unused(name, docs.columns) for name in ("_doc", "_mark", "_out", "_cut"))
    lines = lines_of(docs, doc_id, text)
    places = places_of(lines)
    similar_ids = repeated_lines(lines, places).withColumn("similar", F.lit(True))
    gone = places.join(similar_ids, "id", "left").where("again OR similar")
    cuts = materialize(gone.groupBy(F.col("doc").alias(doc), F.col("mark").alias(mark)).agg(F.collect_set("place").alias(out)))
    discard(places)
    whole = docs.drop("n_lines", "n_removed")
    columns = whole.columns
    joined = whole.join(cuts, whole[doc_id].eqNullSafe(F.col(doc)) & (F.xxhash64(whole[text]) == F.col(mark)), "left").drop(doc, mark)

    def cut(lines: Column) -> Column:
        kept = F.filter(lines, lambda line, i: ~F.array_contains(F.col(out), i))
        return F.struct(F.when(F.col(out).isNull(), whole[text]).otherwise(F.array_join(kept, "\n")).alias("text"),
                        F.size(F.filter(lines, lambda line: line.rlike(r"\S"))).alias("n_lines"),
                        F.coalesce(F.array_size(out), F.lit(0)).alias("n_removed"))

    done = joined.withColumn(done_text, F.when(whole[text].isNotNull(), bind(F.split(whole[text], "\n"), cut)))
    return done.select(*(F.col(f"{done_text}.text").alias(c) if c == text else F.col(f"`{c}`") for c in columns),
                       *(F.coalesce(f"{done_text}.{n}", F.lit(0)).alias(n) for n in ("n_lines", "n_removed")))
