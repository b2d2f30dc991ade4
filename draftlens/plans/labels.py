"""Over / neutral / under labels on the history table, time splits and class balance.

Thresholds and percentile cut points are parameters; the defaults are the
ones the models were built with.  Percentile cut points fitted on training
years never see later years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.operators.evaluate import _classes_per_group, classification_report, confusion_matrix
from draftlens.operators.ranking import exact_quantiles

CLASSES = ["over", "neutral", "under"]
# Symmetric per-game thresholds by position group (others use the default).
THRESHOLDS = {"QB": 3.0}
DEFAULT_THRESHOLD = 2.0
# Percentile cut points (low, high) fitted on training years, by position group.
TRAIN_CUTS = {"QB": (0.25, 0.75), "RB": (0.30, 0.70), "WR": (0.20, 0.80), "TE": (0.20, 0.80)}
# Time splits by target year (inclusive ranges).
SPLITS = [("train", 2016, 2020), ("val", 2021, 2023), ("test", 2024, 2024)]
GAP = "per_game_perf_rel_expectations"


def split_of(year: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, lo, hi in reversed(SPLITS):
        expr = F.when(year.between(lo, hi), F.lit(name)).otherwise(expr)
    return expr


def _label(d: Column, lo: Column, hi: Column, over_first: bool = False) -> Column:
    if over_first:
        return (F.when(d.isNull() | hi.isNull() | lo.isNull(), F.lit(None).cast("string"))
                .when(d >= hi, "over").when(d <= lo, "under").otherwise("neutral"))
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d <= lo, "under").when(d >= hi, "over").otherwise("neutral"))


def threshold_of(group: Column) -> Column:
    expr = F.lit(DEFAULT_THRESHOLD)
    for g, th in THRESHOLDS.items():
        expr = F.when(group == g, F.lit(th)).otherwise(expr)
    return expr


def with_threshold_label(history: DataFrame, out: str = "label") -> DataFrame:
    d = F.col(GAP)
    th = threshold_of(F.col("pos_group"))
    lab = (F.when(d.isNull(), F.lit(None).cast("string"))
           .when(d >= th, "over").when(d <= -th, "under").otherwise("neutral"))
    return history.withColumn(out, lab).withColumn("split", split_of(F.col("merge_year")))


def label_threshold(history: DataFrame) -> DataFrame:
    df = with_threshold_label(history)
    return df.select("merge_year", "player_fixed", "pos_group", F.col(GAP).alias("d"), "split", "label")


def label_asymmetric(history: DataFrame, under: float = -2.0, over: float = 5.0,
                     group: str = "WR") -> DataFrame:
    d = F.col(GAP)
    lab = F.when(d <= under, "under").when(d >= over, "over").otherwise("neutral")
    return (history.where(F.col("pos_group") == group)
            .select("merge_year", "player_fixed", d.alias("d"),
                    split_of(F.col("merge_year")).alias("split"), lab.alias("label")))


def label_train_percentile(history: DataFrame) -> DataFrame:
    """Cut points per group from training years only, applied to every year."""
    qs = sorted({q for pair in TRAIN_CUTS.values() for q in pair})
    train = history.where(split_of(F.col("merge_year")) == "train")
    cuts = exact_quantiles(train, ["pos_group"], GAP, qs, "_q")
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for g, (ql, qh) in TRAIN_CUTS.items():
        lo = F.when(F.col("pos_group") == g, F.col("_q")[qs.index(ql)]).otherwise(lo)
        hi = F.when(F.col("pos_group") == g, F.col("_q")[qs.index(qh)]).otherwise(hi)
    cuts = cuts.select("pos_group", lo.alias("lo"), hi.alias("hi"))
    df = history.join(cuts, "pos_group", "left")
    return df.select("merge_year", "player_fixed", "pos_group", F.col(GAP).alias("d"), "lo", "hi",
                     _label(F.col(GAP), F.col("lo"), F.col("hi"), over_first=True).alias("label"))


def with_year_percentile_label(history: DataFrame, out: str = "label", low: float = 0.2,
                               high: float = 0.8, min_rows: int = 5) -> DataFrame:
    groups = ["pos_group", "merge_year"]
    cuts = (history.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
            .join(exact_quantiles(history, groups, GAP, [low, high], "_q"), groups, "left"))
    cuts = cuts.select("pos_group", "merge_year", "_n",
                       F.when(F.col("_n") >= min_rows, F.col("_q")[0]).alias("lo"),
                       F.when(F.col("_n") >= min_rows, F.col("_q")[1]).alias("hi"))
    df = history.join(cuts, ["pos_group", "merge_year"], "left")
    lab = F.when(F.col("_n") < min_rows, F.lit("neutral")).otherwise(
        _label(F.col(GAP), F.col("lo"), F.col("hi"), over_first=True))
    return df.withColumn(out, lab).drop("_n")


def label_year_percentile(history: DataFrame) -> DataFrame:
    df = with_year_percentile_label(history)
    return df.select("merge_year", "player_fixed", "pos_group", F.col(GAP).alias("d"), "lo", "hi",
                     "label")


def time_split_counts(labelled: DataFrame) -> DataFrame:
    counts = (labelled.where(F.col("split").isNotNull())
              .groupBy("pos_group", "split", "label").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("pos_group", "split").agg(F.sum("n").alias("_tot"))
    return (counts.join(totals, ["pos_group", "split"])
            .select("pos_group", "split", "label", "n", (F.col("n") / F.col("_tot")).alias("share")))


def class_weights(labelled: DataFrame) -> DataFrame:
    """Balanced weights n / (k * n_c) per group from training rows; 1.0 for an absent class."""
    train = labelled.where(F.col("split") == "train")
    per = train.groupBy("pos_group", "label").agg(F.count(F.lit(1)).alias("n_c"))
    tot = train.groupBy("pos_group").agg(F.count(F.lit(1)).alias("n"))
    grid = _classes_per_group(train, ["pos_group"], CLASSES, "label")
    df = grid.join(tot, "pos_group").join(per, ["pos_group", "label"], "left")
    n_c = F.coalesce(F.col("n_c"), F.lit(0)).cast("long")
    weight = F.when(n_c == 0, F.lit(1.0)).otherwise(F.col("n") / (F.lit(len(CLASSES)) * n_c))
    return df.select("pos_group", "label", F.col("n").cast("long"), n_c.alias("n_c"),
                     weight.cast("double").alias("weight"))


def _two_labels(history: DataFrame) -> DataFrame:
    df = with_threshold_label(history, out="actual")
    return with_year_percentile_label(df, out="predicted")


def label_agreement_matrix(history: DataFrame) -> DataFrame:
    return confusion_matrix(_two_labels(history), ["pos_group"], "actual", "predicted", CLASSES)


def label_agreement_report(history: DataFrame) -> DataFrame:
    return classification_report(_two_labels(history), ["pos_group"], "actual", "predicted", CLASSES)
