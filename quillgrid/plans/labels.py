"""Label alias groups: labels that name the same series across years.

Raw labels that fold to one key are one label already (case, accents, spacing and NFC/NFD
spelling vanish in the key).  Keys are then linked, within one subject and role (price
basis or flow), by either kind of evidence:

* **neighbours**: in one office, a label that was in every report up to some month gives
  way to one that is in every report from the next on, between the same neighbours.  One
  office is enough; both labels must last for two reports, since a shorter list of reports
  tells a renamed line from one that was dropped no better than chance.
* **spelling**: two keys are never in one report, and either differ by a single letter, or
  one begins or ends with the other and follows it in some office ("oto", "otovalinhkien").

Links are followed repeatedly (connected components), so a line renamed twice over the
years ends in one group.  Groups are per subject.  Similar spellings are found by equal
parts of keys, and neighbours by equal places, so no list is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions.text import first_path_segment, fold_key
from quillgrid.plans.graph import connected_components
from quillgrid.session import discard, materialize

LEAST_REPORTS = 2
# Shortest key that counts as part of another, and shortest keys that may differ by a letter.
LEAST_PART, LEAST_TYPO = 3, 6
LIST = ["subject", "role", "office_id"]


def positioned_labels(gdp: DataFrame, trade: DataFrame, investment: DataFrame) -> DataFrame:
    """(subject, office, path, report, role, row_no, label, label_key) of every extracted label."""
    cols = ["path", "report_year", "report_month", "row_no", "label"]
    parts = [gdp.select(F.lit("gdp").alias("subject"), F.col("price_basis").alias("role"), *cols),
             trade.select(F.lit("trade").alias("subject"), F.col("flow").alias("role"), *cols),
             investment.select(F.lit("investment").alias("subject"), F.lit("investment").alias("role"), *cols)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return out.withColumn("office_id", first_path_segment("path")).withColumn("label_key", fold_key("label"))


def list_entries(labels: DataFrame) -> DataFrame:
    """One row per key on an office's list: the number of the report, and the keys before and after it."""
    month = F.dense_rank().over(Window.partitionBy(*LIST).orderBy("rep"))
    reports = labels.select(*LIST, "rep").distinct().withColumn("report", month)
    rows = Window.partitionBy("path", "subject", "role").orderBy("row_no")
    near = {n: F.coalesce(f("label_key").over(rows), F.lit("")) for n, f in (("before", F.lag), ("after", F.lead))}
    placed = labels.select(*LIST, "rep", "path", "row_no", "label_key").distinct().withColumns(near)
    return placed.join(reports, [*LIST, "rep"])


def spans(entries: DataFrame) -> DataFrame:
    """First and last report of each key on an office's list, and whether it was on it throughout."""
    g = entries.groupBy(*LIST, "label_key").agg(F.min("report").alias("first"), F.max("report").alias("last"),
                                                F.count_distinct("report").alias("reports"))
    steady = (F.col("reports") == F.col("last") - F.col("first") + 1) & (F.col("reports") >= LEAST_REPORTS)
    return g.select(*LIST, "label_key", "first", "last", steady.alias("steady"))


def renamed_between_neighbours(entries: DataFrame, lasting: DataFrame) -> DataFrame:
    """(subject, a, b) where b takes a's place on an office's list; a place that two labels left or took tells nothing."""
    steady = entries.join(lasting.where("steady"), [*LIST, "label_key"])
    gone = steady.where("report = last").withColumn("report", F.col("report") + 1)
    come = steady.where("report = first")
    links = [gone.select(*LIST, "report", side, F.col("label_key").alias("a"))
             .join(come.select(*LIST, "report", side, F.col("label_key").alias("b")), [*LIST, "report", side]).drop(side)
             for side in ("before", "after")]
    only = lambda key: F.count("*").over(Window.partitionBy(*LIST, "report", key)) == 1
    return (links[0].unionByName(links[1]).distinct().withColumns({"one_a": only("a"), "one_b": only("b")})
            .where("one_a AND one_b").select("subject", "a", "b").distinct())


def similar_spellings(entries: DataFrame, lasting: DataFrame) -> DataFrame:
    """(subject, a, b) of keys that are spelt alike and replace each other."""
    keys = materialize(entries.select("subject", "role", "label_key").distinct())
    key, size = F.col("label_key"), F.length("label_key")

    def parts(least: int, most: Column, part) -> Column:
        return F.when(most >= least, F.transform(F.sequence(F.lit(least), most), part)).otherwise(F.array().cast("array<string>"))

    inside = F.concat(parts(LEAST_PART, size - 1, lambda n: F.left(key, n)), parts(LEAST_PART, size - 1, lambda n: F.right(key, n)))
    contained = keys.select("subject", "role", key.alias("b"), F.explode(F.array_distinct(inside)).alias("a")).join(
        keys.withColumnRenamed("label_key", "a"), ["subject", "role", "a"]).withColumn("typo", F.lit(False))
    # Keys at most one letter apart share themselves or a form with one letter left out.
    shorter = F.array_append(parts(1, size, lambda n: F.concat(F.left(key, n - 1), F.substring(key, n + 1, size))), key)
    forms = keys.where(size >= LEAST_TYPO).select("subject", "role", "label_key", F.explode(F.array_distinct(shorter)).alias("form"))
    apart = forms.withColumnRenamed("label_key", "a").join(forms.withColumnRenamed("label_key", "b"), ["subject", "role", "form"]).where(
        (F.col("a") < F.col("b")) & (F.levenshtein("a", "b") == 1)).select("subject", "role", "b", "a", F.lit(True).alias("typo"))
    pairs = materialize(contained.unionByName(apart).distinct())
    on_list = entries.select("subject", "role", "path", "label_key").distinct()
    together = (pairs.join(on_list.withColumnRenamed("label_key", "a"), ["subject", "role", "a"])
                .join(on_list.withColumnRenamed("label_key", "b"), ["subject", "role", "path", "b"]))
    apart = pairs.join(together.select("subject", "role", "a", "b").distinct(), ["subject", "role", "a", "b"], "left_anti")
    span = lambda x: lasting.select(*LIST, F.col("label_key").alias(x), F.col("first").alias(f"first_{x}"), F.col("last").alias(f"last_{x}"))
    follows = apart.where("NOT typo").join(span("a"), ["subject", "role", "a"]).join(span("b"), [*LIST, "b"]).where(
        "last_a < first_b OR last_b < first_a")
    found = materialize(apart.where("typo").select("subject", "a", "b").unionByName(follows.select("subject", "a", "b")).distinct())
    discard(keys, pairs)
    return found


def label_alias_groups(labels: DataFrame) -> DataFrame:
    """Every label key with the group it belongs to, its spellings and the reports that use it."""
    l = materialize(labels.withColumn("rep", F.col("report_year") * 100 + F.col("report_month")))
    entries = materialize(list_entries(l))
    lasting = materialize(spans(entries))
    links = renamed_between_neighbours(entries, lasting).unionByName(similar_spellings(entries, lasting))
    node = lambda s, k: F.concat_ws("\u0001", s, k)
    comp = connected_components(links.select(node("subject", "a").alias("src"), node("subject", "b").alias("dst")))
    catalog = l.groupBy("subject", "label_key").agg(
        F.array_sort(F.collect_set("label")).alias("spellings"), F.count("*").alias("n_rows"),
        F.min("rep").cast("int").alias("first_report"), F.max("rep").cast("int").alias("last_report"))
    catalog = catalog.withColumn("node", node("subject", "label_key"))
    out = catalog.join(comp, "node", "left").withColumn("component", F.coalesce("component", "node"))
    out = out.join(out.groupBy("component").agg(F.count("*").alias("n_keys")), "component")
    result = materialize(out.select("subject", "label_key", F.substring_index("component", "\u0001", -1).alias("group_key"),
                                    "n_keys", "spellings", "n_rows", "first_report", "last_report"))
    discard(l, entries, lasting)
    return result
