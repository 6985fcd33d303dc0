"""Evaluation metrics, feature importances and risk rankings for defect risk scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.columns import Operand, as_column
from taktline.functions.exact import rounded_ratio
from taktline.functions.frames import global_window, create_local_dataframe
from taktline.functions.ordering import with_running_totals
from taktline.operators.risk.features import LABEL_COLUMN, PatternCounts
from taktline.operators.risk.models import (
    PREDICTED_RISK_COLUMN,
    ForestModel,
    UnfittedModel,
)
from taktline.sources.folders import materialize

CONFUSION_MATRIX_COLUMNS = ("tp", "fp", "fn", "tn")


def compute_threshold_curve(
    df: DataFrame, score: Column | str, n_rows: Operand = 1
) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 at each distinct score threshold.

    ``n_rows`` is the number of operations each row represents. Null scores are excluded.
    """
    return _compute_cumulative_counts(df, score, n_rows).select(
        "threshold",
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        "precision",
        "recall",
        F.try_divide("fp", "all_fp").alias("false_positive_rate"),
        "f1",
    )


def compute_score_metrics(
    df: DataFrame, score: Column | str, n_rows: Operand = 1
) -> DataFrame:
    """Summarize :func:`compute_threshold_curve` in one row, all null unless both classes occur.

    ``pr_auc`` is the non-interpolated average precision. The best threshold maximizes F1, with
    ties going to the lowest threshold. It is selected and evaluated on the same data, so its
    metrics are optimistically biased.
    """
    positives, negatives, tp, fp = (
        F.col(name) for name in ("positives", "negatives", "tp", "fp")
    )
    all_positives = F.col("all_tp")
    all_negatives = F.col("all_fp")
    # For each negative, count the positives with a higher score. Ties count as half.
    roc_auc_term = negatives / all_negatives * (tp - positives / 2) / all_positives
    is_flagged = (F.col("threshold") >= 0.5).cast("int")
    tp_at_0_5 = F.sum(positives * is_flagged)
    flagged_at_0_5 = F.sum((positives + negatives) * is_flagged)
    threshold_metrics = F.struct(
        F.col("threshold").alias("best_threshold"),
        F.col("precision").alias("precision_at_best_f1"),
        F.col("recall").alias("recall_at_best_f1"),
        F.col("f1").alias("f1_at_best_threshold"),
        ((tp + all_negatives - fp) / (all_positives + all_negatives)).alias(
            "accuracy_at_best_threshold"
        ),
        tp,
        fp,
        (all_positives - tp).alias("fn"),
        (all_negatives - fp).alias("tn"),
    )
    return (
        _compute_cumulative_counts(df, score, n_rows)
        .filter((all_positives > 0) & (all_negatives > 0))
        .agg(
            F.sum(roc_auc_term).alias("roc_auc"),
            F.sum(positives / all_positives * F.col("precision")).alias("pr_auc"),
            F.when(flagged_at_0_5 == 0, 0.0)
            .otherwise(tp_at_0_5 / flagged_at_0_5)
            .alias("precision_at_0_5"),
            (tp_at_0_5 / F.sum(positives)).alias("recall_at_0_5"),
            F.max_by(threshold_metrics, F.struct("f1", -F.col("threshold"))).alias(
                "best"
            ),
        )
        .select("roc_auc", "pr_auc", "precision_at_0_5", "recall_at_0_5", "best.*")
    )


def compute_holdout_metrics(
    model_name: str, scored_test_df: DataFrame, patterns: PatternCounts
) -> DataFrame:
    """Return one row with a model's rounded metrics and confusion matrix on the test patterns."""
    metrics_df = compute_score_metrics(scored_test_df, PREDICTED_RISK_COLUMN, "n_rows")
    return metrics_df.select(
        F.lit(model_name).alias("model"),
        F.lit(patterns.n_train).cast("long").alias("n_train"),
        F.lit(patterns.n_test).cast("long").alias("n_test"),
        *[
            F.bround(metric, 4).alias(metric)
            for metric in metrics_df.drop(*CONFUSION_MATRIX_COLUMNS).columns
        ],
        *CONFUSION_MATRIX_COLUMNS,
    )


def rank_feature_importances(
    spark: SparkSession, forest: ForestModel | UnfittedModel
) -> DataFrame:
    """Rank the forest's features by impurity-based importance."""
    importances = zip(forest.encoder.names, forest.importances, strict=True)
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def rank_risky_combinations(scored_test_df: DataFrame) -> DataFrame:
    """Rank station type and part category pairs by mean predicted risk, with actual defect rates."""
    n_rows = F.col("n_rows")
    combinations_df = (
        scored_test_df.filter(F.col("is_part_tied") == 1)
        .groupBy("station_type", "part_category")
        .agg(
            (F.sum(n_rows * F.col(PREDICTED_RISK_COLUMN)) / F.sum(n_rows)).alias(
                "risk"
            ),
            F.sum(n_rows).alias("n_operations"),
            F.sum(n_rows * F.col(LABEL_COLUMN)).alias("n_defective"),
        )
    )
    return combinations_df.select(
        "station_type",
        "part_category",
        F.bround("risk", 4).alias("avg_predicted_risk"),
        "n_operations",
        rounded_ratio("n_defective", "n_operations", 4, half_even=True).alias(
            "actual_defect_rate"
        ),
        F.row_number()
        .over(global_window(F.desc("risk"), "station_type"))
        .alias("risk_rank"),
    )


def _compute_cumulative_counts(
    df: DataFrame, score: Column | str, n_rows: Operand
) -> DataFrame:
    """Count operations by label at each distinct score, and at or above it (``tp``, ``fp``)."""
    n_rows = as_column(n_rows)
    score_counts_df = df.groupBy(as_column(score).alias("threshold")).agg(
        F.sum(n_rows * F.col(LABEL_COLUMN)).alias("positives"),
        F.sum(n_rows * (1 - F.col(LABEL_COLUMN))).alias("negatives"),
    )
    cumulative_df = with_running_totals(
        materialize(score_counts_df).dropna(subset="threshold"),
        [-F.col("threshold")],
        {"tp": F.col("positives"), "fp": F.col("negatives")},
        grand_totals=True,
    )
    tp, fp = F.col("tp"), F.col("fp")
    return cumulative_df.withColumns(
        {
            "precision": tp / (tp + fp),
            "recall": F.try_divide(tp, "all_tp"),
            "f1": 2 * tp / (tp + fp + F.col("all_tp")),
        }
    )
