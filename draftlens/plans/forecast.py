"""Forecasts that are trained on earlier years only, for all years and positions at once.

Features count as their rank within the row's own year and position, which is
known before the season starts.  Random trees then sort all rows into leaves,
and one job counts the labels of each leaf by year.  The model for a year is
the sum of the counts of its training years, so a backtest over any number of
years reads the rows twice: to count and to score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.functions import nan_to_null
from draftlens.functions.random_trees import RandomTrees, leaf_chances
from draftlens.operators.evaluate import classification_report
from draftlens.plans.labels import CLASSES
from draftlens.plans.models import predicted_class

TREES, DEPTH, SEED = 300, 4, 42
#: Steps of a rank within a year, and the accuracy of their bounds.
STEPS, ACCURACY = 64, 10_000


@dataclass
class Forecast:
    """Counts by position and year, of a size that depends on those alone.

    ``features`` names the columns of each position; ``bounds`` and ``counts``
    hold the bounds of the ranks and the labels of each leaf by (position, year).
    """

    features: dict[str, list[str]]
    bounds: dict[tuple[str, int], np.ndarray]
    counts: dict[tuple[str, int], np.ndarray] = field(default_factory=dict)
    last_training_year: int | None = None

    def trees(self, position: str) -> RandomTrees:
        return RandomTrees(len(self.features[position]), TREES, DEPTH, SEED)

    def training_counts(self, position: str, year: int) -> np.ndarray:
        """Labels by leaf over all years before ``year``, and up to the last training year if there is one."""
        used = [n for (p, y), n in self.counts.items() if p == position and y < year and (self.last_training_year is None or y <= self.last_training_year)]
        return sum(used, np.zeros((self.trees(position).leaves_in_all, len(CLASSES)), np.int64))

    def groups(self, batch: pa.RecordBatch) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """(position, year, row numbers, leaves) of the rows of a batch."""
        position, year = np.array(batch["pos_group"].to_pylist()), batch["merge_year"].to_numpy()
        for p, y in sorted({*zip(position.tolist(), year.tolist())}):
            here = np.flatnonzero((position == p) & (year == y))
            ranks = np.full((len(here), len(self.features[p])), -1.0)
            for k, name in enumerate(self.features[p]):
                value = batch[name].to_numpy(zero_copy_only=False).astype(float)[here]
                seen, bounds = ~np.isnan(value), self.bounds[p, y][k]
                ranks[seen, k] = (np.searchsorted(bounds, value[seen], "left") + np.searchsorted(bounds, value[seen], "right")) / (2 * len(bounds))
            yield p, y, here, self.trees(p).leaves(ranks)


def _numbers(rows: DataFrame, features: dict[str, list[str]]) -> DataFrame:
    names = {name for used in features.values() for name in used}
    return rows.withColumns({name: nan_to_null(F.col(name).cast("double")) for name in names}).withColumn("merge_year", F.col("merge_year").cast("int"))


def fit_forecast(rows: DataFrame, features: dict[str, list[str]], last_training_year: int | None = None) -> Forecast:
    """Count the labels of all ``rows`` (pos_group, merge_year, label and features); rows without label don't count.

    ``rows`` is read twice, so it should be a written table.
    """
    rows = _numbers(rows.where(F.col("pos_group").isin(*features)), features)
    names = sorted({name for used in features.values() for name in used})
    shares = [k / STEPS for k in range(1, STEPS)]
    found = rows.groupBy("pos_group", "merge_year").agg(F.count("*"), *[F.percentile_approx(name, shares, ACCURACY).alias(name) for name in names]).collect()
    bounds = {(r["pos_group"], r["merge_year"]): np.array([r[name] or [0.0] * len(shares) for name in features[r["pos_group"]]]) for r in found}
    forecast = Forecast(features, bounds, last_training_year=last_training_year)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = np.array([CLASSES.index(x) for x in batch["label"].to_pylist()], np.int64)
            for position, year, here, leaves in forecast.groups(batch):
                cells, n = np.unique(leaves * len(CLASSES) + label[here, None], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([position] * len(cells)), pa.array([year] * len(cells), pa.int32()), pa.array(cells), pa.array(n)],
                                                 ["pos_group", "merge_year", "cell", "n"])

    labelled = rows.where(F.col("label").isin(*CLASSES)).select("pos_group", "merge_year", "label", *names)
    cells = (labelled.mapInArrow(count, "pos_group string, merge_year int, cell long, n long")
             .groupBy("pos_group", "merge_year", "cell").agg(F.sum("n").alias("n")).toPandas())
    for (position, year), part in cells.groupby(["pos_group", "merge_year"]):
        counts = np.zeros(forecast.trees(position).leaves_in_all * len(CLASSES), np.int64)
        counts[part["cell"]] = part["n"]
        forecast.counts[position, int(year)] = counts.reshape(-1, len(CLASSES))
    return forecast


def score_forecast(rows: DataFrame, forecast: Forecast) -> DataFrame:
    """Add ``n_train``, ``prob_<class>`` and ``predicted``: each row by the model of the years before its own.

    Without training rows, classes are equally likely.
    """
    names = [f"prob_{c}" for c in CLASSES]
    rows = _numbers(rows.where(F.col("pos_group").isin(*forecast.features)), forecast.features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            n_train, chances = np.zeros(len(batch), np.int64), np.zeros((len(batch), len(CLASSES)))
            for position, year, here, leaves in forecast.groups(batch):
                if (position, year) not in known:
                    counts = forecast.training_counts(position, year)
                    labels = counts.sum(axis=0) // TREES  # every tree holds every row once
                    known[position, year] = labels.sum(), leaf_chances(counts, labels)
                n_train[here], by_leaf = known[position, year]
                mean = by_leaf[leaves].mean(axis=1)
                chances[here] = mean / mean.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_train), *map(pa.array, chances.T.copy())], [*batch.schema.names, "n_train", *names])

    schema = StructType([*rows.schema.fields]).add("n_train", "long")
    for name in names:
        schema = schema.add(name, "double")
    return rows.mapInArrow(score, schema).withColumn("predicted", predicted_class())


def save_forecast(forecast: Forecast, folder: str, spark) -> None:
    """Write the models in a folder for each position, with their classes, features, trees and counts by year."""
    rows = [(p, year, CLASSES, forecast.features[p], TREES, DEPTH, SEED, forecast.last_training_year, counts.ravel().tolist())
            for (p, year), counts in forecast.counts.items()]
    spark.createDataFrame(rows, "pos_group string, merge_year int, classes array<string>, features array<string>, trees int, depth int, seed int, "
                                "last_training_year int, counts array<long>").write.partitionBy("pos_group").parquet(folder)


def yearly_report(scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each class by year and position, with averages."""
    return classification_report(scored.where("label is not null"), ["merge_year", "pos_group"], "label", "predicted", CLASSES)
