"""Learning which role a sheet plays from the sheets the rules place.

The location rules label some sheets: GDP (the name or title sheets an
extractor reads), trade (the chosen import and export sheets), investment
(the title-matched sheet) and other (every sheet no rule chose, in
workbooks where every role was found).  A multinomial naive Bayes model over
words of the accent-folded sheet name and of the sheet's first column-0
texts is trained on those labels, entirely with Spark aggregations: counts
per (role, word), then a join of each sheet's words with the log
probabilities and a sum per (sheet, role).

Workbooks are split by a hash of their path into training and held-out
parts; the held-out part measures accuracy on rule-labelled sheets, and
every sheet the rules did not place (in workbooks missing a role) gets a
predicted role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions.text import D_PLAIN, D_STROKE, fold_table
from quillgrid.session import materialize

ROLES = ("gdp", "trade", "investment", "other")
HOLDOUT_PERCENT = 20
SMOOTHING = 1.0


def words(col) -> F.Column:
    """Accent-free lower-case words of a text (letters only, at least two)."""
    src, dst = fold_table()
    plain = F.lower(F.translate(col, src + D_STROKE, dst + D_PLAIN))
    return F.filter(F.split(plain, "[^a-z]+"), lambda w: F.length(w) >= 2)


def sheet_features(frame: DataFrame) -> DataFrame:
    """Per sheet: its words (name plus all texts of its first column) and the role the rules give it."""
    f = frame
    title = F.get(F.col("cells"), 0).getField("text")
    sheets = f.groupBy("path", "sheet_idx").agg(
        F.min("sheet_name").alias("sheet_name"),
        F.collect_list(title).alias("_titles"),
        F.max("gdp_name_sheet_idx").alias("gdp_name"), F.max("gdp_current_sheet_idx").alias("cur"),
        F.max("gdp_constant_sheet_idx").alias("con"), F.max("import_sheet_idx").alias("imp"),
        F.max("export_sheet_idx").alias("exp"), F.max("investment_sheet_idx").alias("inv"),
        F.max("gdp_layout").alias("gdp_layout"), F.max("quarter").alias("quarter"),
    )
    s = F.col("sheet_idx")
    role = (F.when(F.col("gdp_name").eqNullSafe(s) | F.col("cur").eqNullSafe(s) | F.col("con").eqNullSafe(s), "gdp")
            .when(F.col("imp").eqNullSafe(s) | F.col("exp").eqNullSafe(s), "trade")
            .when(F.col("inv").eqNullSafe(s), "investment"))
    complete = (F.col("imp").isNotNull() & F.col("exp").isNotNull()
                & (F.col("quarter").isNull() | (F.col("inv").isNotNull()
                                                & (F.col("gdp_name").isNotNull() | F.col("cur").isNotNull()))))
    rule_role = F.when(role.isNotNull(), role).when(complete, "other")
    text = F.concat_ws(" ", F.col("sheet_name"), F.array_join("_titles", " "))
    return sheets.select("path", "sheet_idx", "sheet_name", rule_role.alias("rule_role"),
                         F.array_distinct(words(text)).alias("words"),
                         (F.pmod(F.xxhash64("path"), F.lit(100)) < HOLDOUT_PERCENT).alias("held_out"))


def train(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(role priors, per role and word log-likelihoods) from labelled training sheets."""
    tr = features.where(F.col("rule_role").isNotNull() & ~F.col("held_out"))
    priors = tr.groupBy("rule_role").agg(F.count("*").alias("n_sheets"))
    total = priors.agg(F.sum("n_sheets")).first()[0] or 1
    priors = priors.select(F.col("rule_role").alias("role"), F.log(F.col("n_sheets") / F.lit(total)).alias("prior"))
    tw = tr.select("rule_role", F.explode("words").alias("word"))
    counts = tw.groupBy("rule_role", "word").agg(F.count("*").alias("n"))
    vocab = counts.select("word").distinct().count() or 1
    per_role = tw.groupBy("rule_role").agg(F.count("*").alias("n_words"))
    like = counts.join(per_role, "rule_role").select(
        F.col("rule_role").alias("role"), "word",
        F.log((F.col("n") + SMOOTHING) / (F.col("n_words") + SMOOTHING * vocab)).alias("loglik"))
    unseen = per_role.select(F.col("rule_role").alias("role"),
                             F.log(F.lit(SMOOTHING) / (F.col("n_words") + SMOOTHING * vocab)).alias("unseen"))
    return priors.join(unseen, "role"), like


def predict(features: DataFrame, priors: DataFrame, like: DataFrame) -> DataFrame:
    """Every sheet with its most likely role and that role's log score.

    Only the model, a row per role and word, is sent to all tasks.
    """
    sw = features.select("path", "sheet_idx", F.explode("words").alias("word"))
    # Every (sheet, role) pair starts from the prior plus the unseen-word score of each word.
    roles = F.array(*[F.lit(r) for r in ROLES])
    sheet = ["path", "sheet_idx", "sheet_name", "rule_role", "held_out"]
    base = features.select(*sheet, F.size("words").alias("n_words"), F.explode(roles).alias("role"))
    base = base.join(F.broadcast(priors), "role").select(*sheet, "role", (F.col("prior") + F.col("n_words") * F.col("unseen")).alias("s0"),
                       "unseen")
    seen = (sw.join(F.broadcast(like), "word").groupBy("path", "sheet_idx", "role")
            .agg(F.sum("loglik").alias("ll"), F.count("*").alias("n_seen")))
    scored = base.join(seen, ["path", "sheet_idx", "role"], "left").select(
        *sheet, "role",
        (F.col("s0") + F.coalesce(F.col("ll") - F.col("n_seen") * F.col("unseen"), F.lit(0.0))).alias("score"))
    w = Window.partitionBy("path", "sheet_idx").orderBy(F.col("score").desc(), "role")
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("path", "sheet_idx", "sheet_name", "rule_role", F.col("role").alias("predicted_role"), "score", "held_out")


def sheet_role_classifier(frame: DataFrame) -> DataFrame:
    feats = materialize(sheet_features(frame))
    priors, like = train(feats)
    return predict(feats, priors, like)
