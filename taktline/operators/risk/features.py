"""Feature engineering, encoding and train/test splitting for the defect classifiers.

Every feature is a flag or comes from master data, so there are only a few thousand distinct
feature combinations (*patterns*) regardless of the number of operations. Statistics, training and
evaluation use the patterns and their counts, which hold the same information as the full data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.columns import is_true, map_values, seeded_hash
from taktline.functions.exact import scaled, to_wide_decimal
from taktline.functions.frames import create_local_dataframe
from taktline.functions.ordering import values_at_positions
from taktline.functions.parallel import run_concurrently
from taktline.operators.context import enrich_operations
from taktline.settings import TrainingSettings
from taktline.sources.folders import materialize
from taktline.sources.plant import Plant
from taktline.sources.schema import DOWNTIME

LABEL_COLUMN = "defect_occurred"
NUMERIC_FEATURES = (
    "downtime_occurred",
    "is_part_tied",
    "reliability_score",
    "part_complexity_score",
)
CATEGORICAL_FEATURES = ("station_type", "skill_level", "shift_name")
PATTERN_COLUMNS = (*CATEGORICAL_FEATURES, "part_category", *NUMERIC_FEATURES)


def had_downtime() -> Column:
    """Return 1 if an operation had downtime, otherwise 0."""
    return is_true(F.col(DOWNTIME) > 0).cast("int")


def build_feature_table(plant: Plant) -> DataFrame:
    """Build one row per operation with its id, date id, features and label.

    Missing supplier reliability defaults to 100 (fully reliable), and missing part complexity to 0.
    """
    flags = {
        "downtime_occurred": had_downtime(),
        "is_part_tied": F.col("part_category").isNotNull().cast("int"),
    }
    return (
        enrich_operations(plant, labeled=True)
        .withColumns(flags)
        .fillna({"reliability_score": 100.0, "part_complexity_score": 0})
        .select("operation_id", "date_id", *PATTERN_COLUMNS, LABEL_COLUMN)
    )


def compute_class_balance(labeled_df: DataFrame) -> DataFrame:
    """Return one row with the operation count and the fraction that had a defect."""
    return labeled_df.agg(
        F.count("*").alias("n_operations"), F.avg(LABEL_COLUMN).alias("positive_share")
    )


def is_before_cutoff(settings: TrainingSettings) -> Column:
    """Return whether an operation is dated before the training cutoff."""
    return is_true(F.col("date_id") < settings.cutoff_date_id)


def class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return the per-row weight that balances the two classes in the training set."""
    total = sum(class_sizes.values())
    weights = {label: total / (2 * size) for label, size in class_sizes.items() if size}
    return map_values(LABEL_COLUMN, weights).cast("double")


@dataclass(frozen=True)
class TrainTestSplit:
    """A predicate that selects the test set, and the training row count for each class."""

    is_test: Column
    class_sizes: Mapping[int, int]

    @classmethod
    def stratified(
        cls, labeled_df: DataFrame, settings: TrainingSettings
    ) -> TrainTestSplit:
        """Hold out exactly the test fraction of each class, taking the lowest id hashes.

        Only the cutoff hash is computed, so no rows are sorted or shuffled. Finding it scans
        ``labeled_df`` several times, so the input should be materialized.
        """
        id_hash = seeded_hash(settings.seed, "operation_id")
        class_sizes = dict(labeled_df.groupBy(LABEL_COLUMN).count().collect())
        test_share = Fraction(str(settings.test_share))
        half = Fraction(1, 2)
        test_sizes = {
            label: math.floor(size * test_share + half)
            for label, size in class_sizes.items()
        }

        def find_hash_cutoff(label: int) -> tuple[int, int]:
            class_df = labeled_df.filter(F.col(LABEL_COLUMN) == label)
            last_index = test_sizes[label] - 1
            return (
                label,
                values_at_positions(
                    class_df, id_hash, [last_index], -(2**63), 2**63 - 1
                )[last_index],
            )

        tasks = [
            partial(find_hash_cutoff, label)
            for label in class_sizes
            if test_sizes[label]
        ]
        hash_cutoffs = dict(run_concurrently(labeled_df.sparkSession, tasks))
        return cls(
            is_test=is_true(id_hash <= map_values(LABEL_COLUMN, hash_cutoffs)),
            class_sizes={
                label: size - test_sizes[label] for label, size in class_sizes.items()
            },
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """Emits numeric features, then one-hot encoded categoricals with the first level dropped."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureEncoder:
        """Collect the distinct levels of each categorical column, sorted by code point."""
        levels = df.agg(
            *(F.collect_set(name).alias(name) for name in CATEGORICAL_FEATURES)
        ).first()
        return cls({name: sorted(levels[name]) for name in CATEGORICAL_FEATURES})

    @property
    def names(self) -> list[str]:
        return [
            *NUMERIC_FEATURES,
            *(f"{name}_{level}" for name, level in self._indicated()),
        ]

    @property
    def columns(self) -> list[Column]:
        """The encoded feature columns. A null or unseen level is encoded as all zeros."""
        indicators = [
            F.col(name).eqNullSafe(level) for name, level in self._indicated()
        ]
        return [
            feature.cast("double")
            for feature in [*map(F.col, NUMERIC_FEATURES), *indicators]
        ]

    def _indicated(self) -> list[tuple[str, str]]:
        return [
            (name, level)
            for name in CATEGORICAL_FEATURES
            for level in self.levels[name][1:]
        ]


@dataclass(frozen=True)
class PatternCounts:
    """Operation counts (``n_rows``) grouped by pattern, label and ``is_train``."""

    counts: DataFrame
    encoder: FeatureEncoder
    class_sizes: Mapping[int, int]
    n_test: int

    @classmethod
    def count(cls, features_df: DataFrame, is_train: Column) -> PatternCounts:
        """Aggregate the feature table into pattern counts in a single pass."""
        grouped = features_df.groupBy(
            *PATTERN_COLUMNS, LABEL_COLUMN, is_train.alias("is_train")
        )
        counts_df = materialize(grouped.agg(F.count("*").alias("n_rows")))
        split_sizes = (
            counts_df.groupBy("is_train", LABEL_COLUMN).sum("n_rows").collect()
        )
        return cls(
            counts_df,
            FeatureEncoder.fit(counts_df),
            class_sizes={
                label: size for in_train, label, size in split_sizes if in_train
            },
            n_test=sum(size for in_train, _, size in split_sizes if not in_train),
        )

    @property
    def n_train(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def has_both_labels(self) -> bool:
        """Whether the training set contains both classes, as required to fit a classifier."""
        return len(self.class_sizes) == 2

    @property
    def train(self) -> DataFrame:
        """The training patterns, with ``weight`` set to row count times balanced class weight."""
        weight = F.col("n_rows") * class_weight(self.class_sizes)
        return self.counts.filter("is_train").withColumn("weight", weight)

    @property
    def test(self) -> DataFrame:
        return self.counts.filter(~F.col("is_train"))


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes features using the training set's mean and population standard deviation."""

    encoder: FeatureEncoder
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, patterns: PatternCounts) -> FeatureScaler:
        """Compute the scaling statistics. Requires at least one training row.

        The sums are exact integers, so a constant feature has a standard deviation of exactly 0,
        which is then replaced by 1.
        """
        aggregates = []
        for value in map(scaled, patterns.encoder.columns):
            total = to_wide_decimal(value) * F.col("n_rows")
            aggregates.append(F.struct(F.sum(total), F.sum(total * value)))
        n, means, stddevs = patterns.n_train, [], []
        for total, sum_squares in patterns.train.agg(*aggregates).first():
            means.append(int(total) / (100 * n))
            stddevs.append(
                math.sqrt(n * int(sum_squares) - int(total) ** 2) / (100 * n) or 1.0
            )
        return cls(patterns.encoder, means, stddevs)

    @property
    def columns(self) -> list[Column]:
        statistics = zip(self.encoder.columns, self.means, self.deviations, strict=True)
        return [(feature - mean) / stddev for feature, mean, stddev in statistics]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each feature's position, mean and standard deviation."""
        statistics = zip(self.encoder.names, self.means, self.deviations, strict=True)
        rows = [(position, *values) for position, values in enumerate(statistics)]
        schema = "position int, feature string, mean double, deviation double"
        return create_local_dataframe(spark, rows, schema)
