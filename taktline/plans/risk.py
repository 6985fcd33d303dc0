"""Defect risk: rule-based scoring, classifier training and evaluation of both approaches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.frames import create_local_dataframe, union_all
from taktline.functions.parallel import run_concurrently
from taktline.operators import context
from taktline.operators.risk import evaluation, features, rule, tuning
from taktline.operators.risk.features import (
    LABEL_COLUMN,
    FeatureEncoder,
    PatternCounts,
    FeatureScaler,
    TrainTestSplit,
)
from taktline.operators.risk.models import (
    PREDICTED_RISK_COLUMN,
    ForestModel,
    Logistic,
    score_by_pattern,
)
from taktline.settings import DEFAULTS, Settings
from taktline.sources.folders import HadoopPath, materialize
from taktline.sources.plant import Plant
from taktline.sources.schema import OPERATIONS
from taktline.sources.workspace import Report, Workspace


def operation_context(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich operations with unit, worker, station, part and supplier data, preserving all rows."""
    return context.enrich_operations(Plant(spark, source, settings)).select(
        "operation_id",
        "unit_id",
        "model_id",
        "trim_id",
        "skill_level",
        "shift_name",
        "station_type",
        "downtime_minutes",
        "part_category",
        "part_id",
        "part_complexity_score",
        "primary_supplier_id",
        "reliability_score",
    )


def defect_risk_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute rule-based operation risk from skill, shift, downtime, supplier and complexity."""
    scored = rule.score_operations(Plant(spark, source, settings))
    table = Workspace(spark, output).table("operation_risk")
    return table.replace(scored.select("operation_id", "risk_score"))


def risk_score_curve(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the full precision-recall and ROC curves for the rule-based score."""
    scored = rule.score_operations(Plant(spark, source, settings), labeled=True)
    return evaluation.compute_threshold_curve(scored, rule.round_score())


def risk_score_metrics(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the rule-based score: ROC AUC, average precision and the best F1 threshold."""
    scored = rule.score_operations(Plant(spark, source, settings), labeled=True)
    return evaluation.compute_score_metrics(scored, rule.round_score())


def worker_defect_excess(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find workers with more defects than expected for their skill, shifts, downtime and parts."""
    return rule.compute_worker_excess_defects(Plant(spark, source, settings))


def defect_base_rate_calibration(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate the rule's base rate so the expected first-pass yield meets each benchmark."""
    return tuning.calibrate_base_rate(Plant(spark, source, settings))


def defect_factor_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate multipliers for skill, shift, station type and downtime from recorded defects.

    Reports the base rate, the multipliers and whether the fit converged, and returns the fitted
    rate of each factor combination.
    """
    fit = tuning.fit_factors(Plant(spark, source, settings))
    base_rate_row = (fit.base_rate, fit.converged)
    base_rate_df = create_local_dataframe(
        spark, [base_rate_row], "base_rate double, converged boolean"
    )
    Workspace(spark, output).save_reports(
        Report("defect_factor_multipliers", fit.multipliers, ["factor", "level"]),
        Report("defect_factor_base_rate", base_rate_df),
    )
    return fit.cells.orderBy(*tuning.FACTOR_COLUMNS)


def risk_feature_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the labeled features of every operation and report the class balance."""
    workspace = Workspace(spark, output)
    features_df = features.build_feature_table(Plant(spark, source, settings)).drop(
        "date_id"
    )
    written_df = workspace.table("risk_feature").replace(features_df)
    workspace.save_reports(
        Report("risk_label_balance", features.compute_class_balance(written_df))
    )
    return written_df


def risk_one_hot(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a numeric feature array per operation using drop-first one-hot encoding.

    Feature names are stored in array order under ``names`` in the ``features`` column metadata.
    """
    plant = Plant(spark, source, settings)
    encoder = FeatureEncoder.fit(context.with_workplace(plant.raw(OPERATIONS), plant))
    encoded = F.array(*encoder.columns).alias(
        "features", metadata={"names": encoder.names}
    )
    return features.build_feature_table(plant).select(
        "operation_id", encoded, LABEL_COLUMN
    )


def risk_stratified_split(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign operations to a train/test split stratified by label, with balanced class weights."""
    operations = context.label_operations(Plant(spark, source, settings))
    labeled = materialize(operations.select("operation_id", LABEL_COLUMN))
    split = TrainTestSplit.stratified(labeled, settings.training)
    return labeled.withColumns(
        {
            "is_test": split.is_test,
            "class_weight": features.class_weight(split.class_sizes),
        }
    )


def risk_standardize(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Standardize features with training statistics; write the means and standard deviations."""
    features_df, patterns = _split_by_date(Plant(spark, source, settings))
    scaled = F.lit(None).cast("array<double>")
    if patterns.n_train:
        scaler = FeatureScaler.fit(patterns)
        Workspace(spark, output).table("risk_feature_scale").replace(
            scaler.describe(spark)
        )
        scaled = F.array(*scaler.columns)
    return features_df.select(
        "operation_id", "is_train", scaled.alias("scaled_features")
    )


def risk_logistic_regression(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit logistic regression on pre-cutoff data, write coefficients, and score all operations."""
    features_df, patterns = _split_by_date(Plant(spark, source, settings))
    model = Logistic.fit(patterns, settings.training)
    if isinstance(model, Logistic):
        Workspace(spark, output).table("risk_logistic_term").replace(
            model.describe(spark)
        )
    return model.score(features_df).select(
        "operation_id", "is_train", LABEL_COLUMN, PREDICTED_RISK_COLUMN
    )


def risk_random_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a random forest on pre-cutoff data, save and reload it, and score later operations."""
    workspace = Workspace(spark, output)
    features_df, patterns = _split_by_date(Plant(spark, source, settings))
    model = ForestModel.fit(patterns, settings.training)
    if isinstance(model, ForestModel):
        model_dir = (workspace.models / "defect_forest").next_numbered()
        model.save(model_dir)
        model = ForestModel.load(model_dir)
    scored = score_by_pattern(model, features_df.filter(~F.col("is_train")))
    return workspace.table("forest_risk").replace(
        scored.select("operation_id", LABEL_COLUMN, PREDICTED_RISK_COLUMN)
    )


def defect_risk_training(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train both classifiers on a stratified split and compare them on the holdout set.

    Also reports their confusion matrices, the random forest's feature importances and the
    highest-risk combinations of station type and part category. If ``output`` is set, the forest
    is saved to a new numbered directory under ``models/stratified_forest``.
    """
    patterns = _split_by_label(Plant(spark, source, settings))
    fit_tasks = [
        partial(model_cls.fit, patterns, settings.training)
        for model_cls in (Logistic, ForestModel)
    ]
    logistic, forest = run_concurrently(spark, fit_tasks)
    workspace = Workspace(spark, output)
    if output and isinstance(forest, ForestModel):
        forest.save((workspace.models / "stratified_forest").next_numbered())
    forest_scores = materialize(forest.score(patterns.test))
    scores = {
        "Logistic Regression": logistic.score(patterns.test),
        "Random Forest": forest_scores,
    }

    def evaluate(name: str) -> DataFrame:
        return materialize(
            evaluation.compute_holdout_metrics(name, scores[name], patterns)
        )

    metrics = union_all(
        run_concurrently(spark, [partial(evaluate, name) for name in scores])
    )
    confusion_matrices = metrics.select(
        "model", "best_threshold", *evaluation.CONFUSION_MATRIX_COLUMNS
    )
    importances = evaluation.rank_feature_importances(spark, forest)
    combinations = evaluation.rank_risky_combinations(forest_scores)
    return workspace.save_reports(
        Report(
            "defect_model_comparison",
            metrics.drop(*evaluation.CONFUSION_MATRIX_COLUMNS),
            ["model"],
        ),
        Report("defect_model_confusion", confusion_matrices, ["model"]),
        Report("defect_feature_importance", importances, ["importance_rank"]),
        Report("high_risk_combinations", combinations, ["risk_rank"]),
    )[0]


def risk_feature_importance(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    model: str | None = None,
) -> DataFrame:
    """Rank features by random forest importance, using a saved ``model`` or training a new one."""
    if model:
        return evaluation.rank_feature_importances(
            spark, ForestModel.load(HadoopPath(spark, model))
        )
    patterns = _split_by_label(Plant(spark, source, settings))
    return evaluation.rank_feature_importances(
        spark, ForestModel.fit(patterns, settings.training)
    )


def risk_high_risk_combinations(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    model: str | None = None,
) -> DataFrame:
    """Rank station type and part category pairs by random forest risk score on the holdout set.

    To skip training, set ``model`` to a forest directory saved by :func:`defect_risk_training`.
    """
    patterns = _split_by_label(Plant(spark, source, settings))
    training_settings = settings.training
    forest = (
        ForestModel.load(HadoopPath(spark, model))
        if model
        else ForestModel.fit(patterns, training_settings)
    )
    return evaluation.rank_risky_combinations(forest.score(patterns.test))


def _split_by_date(plant: Plant) -> tuple[DataFrame, PatternCounts]:
    is_train = features.is_before_cutoff(plant.settings.training)
    flagged_df = features.build_feature_table(plant).withColumn("is_train", is_train)
    features_df = materialize(flagged_df.drop("date_id"))
    return features_df, PatternCounts.count(features_df, F.col("is_train"))


def _split_by_label(plant: Plant) -> PatternCounts:
    features_df = materialize(features.build_feature_table(plant).drop("date_id"))
    return PatternCounts.count(
        features_df,
        ~TrainTestSplit.stratified(features_df, plant.settings.training).is_test,
    )
