"""Class-balanced defect classifiers, fitted with MLlib on weighted feature patterns.

Both classes have equal weight in training, so scores rank operations but are not calibrated
defect rates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.frames import create_local_dataframe
from taktline.functions.joins import lookup
from taktline.operators.risk.features import (
    LABEL_COLUMN,
    PATTERN_COLUMNS,
    FeatureEncoder,
    PatternCounts,
    FeatureScaler,
)
from taktline.settings import TrainingSettings
from taktline.sources.folders import HadoopPath, materialize

PREDICTED_RISK_COLUMN = "predicted_risk"


@dataclass(frozen=True)
class UnfittedModel:
    """Placeholder model used when the training set is missing a class. All scores are null."""

    encoder: FeatureEncoder

    @property
    def importances(self) -> list[float]:
        return [0.0] * len(self.encoder.names)

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTED_RISK_COLUMN, F.lit(None).cast("double"))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression on standardized features."""

    scaler: FeatureScaler
    intercept: float
    coefficients: Sequence[float]

    @classmethod
    def fit(
        cls, patterns: PatternCounts, settings: TrainingSettings
    ) -> Logistic | UnfittedModel:
        """Fit the model by minimizing weighted log loss with L2 regularization.

        Each pattern carries the total weight of its rows, so the optimum is the same as on the
        full data.
        """
        if not patterns.has_both_labels:
            return UnfittedModel(patterns.encoder)
        scaler = FeatureScaler.fit(patterns)
        estimator = LogisticRegression(
            labelCol=LABEL_COLUMN,
            weightCol="weight",
            # MLlib regularizes the mean loss, and the balanced weights sum to the row count.
            regParam=settings.l2_strength / patterns.n_train,
            standardization=False,
            maxIter=settings.max_iterations,
            tol=1e-10,
        )
        model = estimator.fit(_with_feature_vector(patterns.train, scaler.columns))
        return cls(scaler, model.intercept, model.coefficients.toArray().tolist())

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each feature's coefficient and scaling statistics."""
        terms = [
            ("intercept", self.intercept),
            *zip(self.scaler.encoder.names, self.coefficients),
        ]
        coefficients_df = create_local_dataframe(
            spark, terms, "feature string, coefficient double"
        )
        return coefficients_df.join(self.scaler.describe(spark), "feature", "left")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted defect probability using a native column expression."""
        terms = zip(self.coefficients, self.scaler.columns, strict=True)
        log_odds = sum(
            (coefficient * feature for coefficient, feature in terms), self.intercept
        )
        return df.withColumn(PREDICTED_RISK_COLUMN, 1 / (1 + F.exp(-log_odds)))


@dataclass(frozen=True)
class ForestModel:
    """A random forest and the feature encoder it was trained with."""

    encoder: FeatureEncoder
    trees: RandomForestClassificationModel

    @classmethod
    def fit(
        cls, patterns: PatternCounts, settings: TrainingSettings
    ) -> ForestModel | UnfittedModel:
        """Fit the forest on patterns that carry the total weight of all training rows.

        Bootstrap sampling would include or exclude a pattern as a whole, so each pattern's weight
        is split into independently sampled slices: one per row for a rare pattern, or equal
        shares for a pattern with more rows than ``settings.draws_per_pattern``.
        """
        if not patterns.has_both_labels:
            return UnfittedModel(patterns.encoder)
        n_slices = F.least("n_rows", F.lit(settings.draws_per_pattern or None))
        reweighted_df = patterns.train.withColumn("weight", F.col("weight") / n_slices)
        slices_df = reweighted_df.withColumn(
            "slice", F.explode(F.sequence(F.lit(1), n_slices))
        )
        # Bootstrap sampling depends on partitioning and row order, so make both deterministic.
        slice_key = [*PATTERN_COLUMNS, LABEL_COLUMN, "slice"]
        partitioned_df = slices_df.repartition(settings.forest_tasks, *slice_key)
        sorted_df = partitioned_df.sortWithinPartitions(*slice_key)
        estimator = RandomForestClassifier(
            labelCol=LABEL_COLUMN,
            weightCol="weight",
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.split_candidates,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=settings.seed,
        )
        trees = estimator.fit(_with_feature_vector(sorted_df, patterns.encoder.columns))
        return cls(patterns.encoder, trees)

    @classmethod
    def load(cls, model_dir: HadoopPath) -> ForestModel:
        """Load a forest from a directory written by :meth:`save`."""
        encoder = FeatureEncoder(
            json.loads((model_dir / "features.json").read_text())["levels"]
        )
        reader = RandomForestClassificationModel.read().session(model_dir.spark)
        return cls(encoder, reader.load((model_dir / "trees").path))

    def save(self, model_dir: HadoopPath) -> None:
        """Save the forest to a new directory, writing feature metadata last as a success marker."""
        self.trees.write().session(model_dir.spark).save((model_dir / "trees").path)
        metadata = {"names": self.encoder.names, "levels": self.encoder.levels}
        (model_dir / "features.json").write_text(json.dumps(metadata, indent=2))

    @property
    def importances(self) -> list[float]:
        """The normalized impurity-based importance of each feature."""
        return self.trees.featureImportances.toArray().tolist()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted defect probability. For large inputs, see :func:`score_by_pattern`."""
        predictions_df = self.trees.transform(
            _with_feature_vector(df, self.encoder.columns)
        )
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias(PREDICTED_RISK_COLUMN)
        )


Model = Logistic | ForestModel | UnfittedModel


def score_by_pattern(model: Model, features_df: DataFrame) -> DataFrame:
    """Score each distinct pattern in a materialized feature table and join the scores back."""
    pattern = F.struct(*PATTERN_COLUMNS)
    scored_df = model.score(features_df.select(*PATTERN_COLUMNS).distinct())
    score_lookup_df = materialize(
        scored_df.select(pattern.alias("pattern"), PREDICTED_RISK_COLUMN)
    )
    keyed_df = features_df.withColumn("pattern", pattern)
    return lookup(keyed_df, score_lookup_df, ["pattern"], row_id="operation_id").drop(
        "pattern"
    )


def _with_feature_vector(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*columns)))
