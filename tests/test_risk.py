"""Test the risk rule, classifiers and tuning against row-level NumPy reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from taktline import Plant, Workspace
from taktline.functions.frames import create_local_dataframe
from taktline.operators.risk import evaluation, features, rule
from taktline.operators.risk.features import LABEL_COLUMN
from taktline.operators.risk.models import PREDICTED_RISK_COLUMN, ForestModel
from taktline.operators.risk.tuning import FACTOR_COLUMNS
from taktline.plans import risk
from taktline.settings import DEFAULTS
from taktline.sources.csv_tables import read_csv
from taktline.sources.schema import (
    DEFECTS,
    OPERATIONS,
    PARTS,
    STATIONS,
    SUPPLIERS,
    UNITS,
    WORKERS,
)
from tests.comparison import assert_results_equal, connect, run_named_query
from tests.factory import make_messy_plant, make_row, values


def compute_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(margins) + 1) / 2))


@pytest.fixture(params=["messy_source", "small_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


def test_rule_score_is_product_of_risk_factors(spark, source_of):
    tables = {
        SUPPLIERS: [make_row(SUPPLIERS, reliability_score=60)],
        PARTS: [make_row(PARTS, complexity_score=10)],
        STATIONS: [
            make_row(STATIONS),
            make_row(STATIONS, 2, station_type="Quality Check"),
        ],
        WORKERS: [
            make_row(WORKERS, 1, skill_level="Junior"),
            make_row(WORKERS, 2, skill_level="Senior"),
        ],
        UNITS: [make_row(UNITS)],
        OPERATIONS: [
            make_row(OPERATIONS, 1, shift_name="Night", downtime=1),
            make_row(OPERATIONS, 2, shift_name="Morning", station_id=2, worker_id=2),
            make_row(OPERATIONS, 3, worker_id=99),
        ],
    }
    scores = dict(risk.defect_risk_score(spark, source_of(tables)).collect())
    assert scores == {1: approx(0.03456), 2: approx(0.000324), 3: None}


def test_score_metrics_match_known_values(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0), (None, 1)]
    scored_df = create_local_dataframe(
        spark, pairs, f"score double, {LABEL_COLUMN} int"
    )
    metrics = evaluation.compute_score_metrics(scored_df, "score").first()
    assert metrics == approx(
        (13 / 18, 34 / 45, 2 / 3, 2 / 3, 0.3, 0.6, 1, 0.75, 2 / 3, 3, 2, 0, 1)
    )
    assert set(
        evaluation.compute_score_metrics(
            scored_df.filter(f"{LABEL_COLUMN} = 1"), "score"
        ).first()
    ) == {None}


def test_f1_tie_selects_lowest_threshold(spark):
    groups = [(0.4, 1, 1), (0.3, 0, 2), (0.2, 1, 1)]
    scored_df = create_local_dataframe(
        spark, groups, f"s double, {LABEL_COLUMN} int, n int"
    )
    metrics = evaluation.compute_score_metrics(scored_df, "s", "n").first()
    assert (
        metrics.best_threshold,
        metrics.precision_at_0_5,
        metrics.recall_at_0_5,
    ) == (0.2, 0, 0)


def test_encoded_feature_names_are_stored_in_metadata(spark, small_source):
    encoded_df = risk.risk_one_hot(spark, small_source)
    names = encoded_df.schema["features"].metadata["names"]
    assert len(names) == len(encoded_df.first().features) == 17
    assert names[-3:] == [
        "skill_level_Senior",
        "shift_name_Morning",
        "shift_name_Night",
    ]


def test_stratified_split_uniformly_holds_out_20_percent_per_label(
    spark, medium_source, configure
):
    split_df = risk.risk_stratified_split(spark, medium_source)
    pdf = split_df.toPandas().sort_values("operation_id")
    for _, group in pdf.groupby(LABEL_COLUMN):
        assert group.is_test.sum() == round(len(group) / 5)
        assert group[~group.is_test].class_weight.sum() == approx(
            (~pdf.is_test).sum() / 2
        )
    test_fractions = [
        decile.mean() for decile in np.array_split(pdf.is_test.to_numpy(), 10)
    ]
    assert test_fractions == approx([0.2] * 10, abs=0.02)
    configure({"spark.sql.shuffle.partitions": "7"})
    assert_results_equal(risk.risk_stratified_split(spark, medium_source), split_df)


def test_stratified_split_handles_small_input(spark, source_of):
    operations = [make_row(OPERATIONS, key) for key in (-(2**63), 0, 1, 2, 2**63 - 1)]
    defects = [make_row(DEFECTS, key, operation_id=key % 2) for key in range(4)]
    source = source_of({OPERATIONS: operations * 2, DEFECTS: defects})
    split_df = risk.risk_stratified_split(spark, source)
    assert Counter(values(split_df, LABEL_COLUMN, "is_test", "class_weight")) == {
        (0, False, 1.0): 2,
        (0, True, 1.0): 1,
        (1, False, 1.0): 2,
    }


def test_logistic_regression_matches_row_level_newton_solution(
    spark, any_source, output
):
    scored_pdf = risk.risk_logistic_regression(spark, any_source, output).toPandas()
    pdf = (
        run_named_query(connect(any_source), "risk_standardize")
        .to_pandas()
        .merge(scored_pdf)
    )
    design = np.column_stack([np.ones(len(pdf)), np.stack(pdf.scaled_features)])
    x = design[pdf.is_train]
    y = pdf[LABEL_COLUMN][pdf.is_train].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * probabilities * (1 - probabilities)) @ x + penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (weights * (probabilities - y)) + penalty @ beta
        )
    assert len(pdf) == len(scored_pdf)
    assert pdf[PREDICTED_RISK_COLUMN].to_numpy() == approx(
        1 / (1 + np.exp(-design @ beta)), rel=1e-3
    )
    terms_df = Workspace(spark, output).table("risk_logistic_term").read()
    coefficients = [value for _, value in values(terms_df, "position", "coefficient")]
    assert coefficients == approx(beta, abs=1e-3)


def test_saved_forest_reproduces_scores_for_post_cutoff_operations(
    spark, medium_source, output
):
    scored_df = risk.risk_random_forest(spark, medium_source, output)
    pdf = scored_df.toPandas()
    assert (
        compute_roc_auc(
            pdf[PREDICTED_RISK_COLUMN].to_numpy(), pdf[LABEL_COLUMN].to_numpy()
        )
        > 0.62
    )

    forest = ForestModel.load(
        Workspace(spark, output).models / "defect_forest" / "00000001"
    )
    assert (forest.trees.getNumTrees, forest.trees.getMaxDepth()) == (200, 10)
    holdout_df = features.build_feature_table(Plant(spark, medium_source))
    holdout_df = holdout_df.filter(~features.is_before_cutoff(DEFAULTS.training))
    assert_results_equal(scored_df, forest.score(holdout_df).select(scored_df.columns))


def test_forest_is_independent_of_holdout_labels_and_partitioning(
    spark, source_of, configure
):
    tables = make_messy_plant(seed=1)
    baseline_df = risk.risk_random_forest(spark, source_of(tables)).drop(LABEL_COLUMN)
    scored_ids = values(baseline_df, "operation_id")
    tables[DEFECTS] += [
        make_row(DEFECTS, 1000 + key, operation_id=key) for key in scored_ids
    ]
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_results_equal(
        risk.risk_random_forest(spark, source_of(tables)).drop(LABEL_COLUMN),
        baseline_df,
    )


def test_models_return_null_scores_without_positive_training_labels(spark, source_of):
    operations = [make_row(OPERATIONS, 1), make_row(OPERATIONS, 2, date_id=None)]
    source = source_of(
        {OPERATIONS: operations, DEFECTS: [make_row(DEFECTS, operation_id=2)]}
    )
    assert values(
        risk.risk_logistic_regression(spark, source), PREDICTED_RISK_COLUMN
    ) == [None, None]
    assert risk.risk_random_forest(spark, source).collect() == [(2, 1, None)]

    defect_free_source = source_of(
        {OPERATIONS: [make_row(OPERATIONS, key) for key in range(10)]}
    )
    assert [
        model[1:]
        for model in risk.defect_risk_training(spark, defect_free_source).collect()
    ] == [(8, 2, *[None] * 9)] * 2
    combinations = risk.risk_high_risk_combinations(spark, defect_free_source).collect()
    assert combinations == [("Chassis Assembly", "Chassis", None, 2, 0.0, 1)]


def test_constant_features_have_zero_importance(spark, source_of):
    defects = [make_row(DEFECTS, key, operation_id=key) for key in range(5)]
    source = source_of(
        {OPERATIONS: [make_row(OPERATIONS, key) for key in range(20)], DEFECTS: defects}
    )
    assert (
        values(risk.risk_feature_importance(spark, source), "importance") == [0.0] * 4
    )
    assert values(
        risk.risk_logistic_regression(spark, source), PREDICTED_RISK_COLUMN
    ) == approx([0.5] * 20)


def test_training_beats_random_baseline_on_test_set_and_writes_reports(
    spark, medium_source, output
):
    models = risk.defect_risk_training(spark, medium_source, output).collect()
    test_df = risk.risk_stratified_split(spark, medium_source).filter("is_test")
    n_test = test_df.count()
    assert [model.model for model in models] == ["Logistic Regression", "Random Forest"]
    for model in models:
        assert model.n_test == n_test and model.roc_auc > 0.62
        assert all(0 <= metric <= 1 for metric in model[3:])

    def read_report(name: str) -> list:
        return read_csv(spark, f"{output}/reports/{name}").collect()

    assert [
        sum(map(int, model[2:])) for model in read_report("defect_model_confusion")
    ] == [n_test] * 2
    importances = [
        float(feature.importance)
        for feature in read_report("defect_feature_importance")
    ]
    assert sum(importances) == approx(1) and importances == sorted(
        importances, reverse=True
    )
    expected_df = (
        features.build_feature_table(Plant(spark, medium_source))
        .join(test_df, "operation_id", "left_semi")
        .filter("is_part_tied = 1")
        .groupBy("station_type")
        .agg(F.count("*"), F.avg(LABEL_COLUMN))
    )
    assert {
        row.station_type: (int(row.n_operations), float(row.actual_defect_rate))
        for row in read_report("high_risk_combinations")
    } == {
        station_type: (count, approx(rate, abs=5e-5))
        for station_type, count, rate in expected_df.collect()
    }


def test_forest_ranks_injected_signal_as_top_feature(spark, source_of):
    tables = make_messy_plant(seed=3)
    operations = tables[OPERATIONS]
    night_operation_ids = {
        row["operation_id"] for row in operations if row["shift_name"] == "Night"
    }
    tables[DEFECTS] = [
        make_row(DEFECTS, key, operation_id=key) for key in night_operation_ids
    ]
    top_feature = risk.risk_feature_importance(spark, source_of(tables)).first()
    assert (top_feature.feature, top_feature.importance_rank) == ("shift_name_Night", 1)


def test_calibration_finds_smallest_rate_reaching_target_yield(spark, any_source):
    targets = (1.0, 0.96, 0.9, 0.5, 0.3, 0.0)
    settings = DEFAULTS.override(risk_rule={"target_yields": targets})
    actual = risk.defect_base_rate_calibration(spark, any_source, settings).collect()
    plant = Plant(spark, any_source, DEFAULTS.override(risk_rule={"base_rate": 1e-6}))
    scored_df = rule.score_operations(plant).join(plant.units, "unit_id", "left_semi")
    factors_by_unit = defaultdict(list)
    for serial, score in scored_df.select("unit_id", "risk_score").dropna().collect():
        factors_by_unit[serial].append(score / 1e-6)

    def expected_yield(rate: float) -> float:
        risks = [
            np.minimum(rate * np.array(factors), 0.15)
            for factors in factors_by_unit.values()
        ]
        return np.mean([np.prod(1 - unit_risks) for unit_risks in risks])

    assert [row[:2] for row in actual] == [
        (target, len(factors_by_unit)) for target in targets
    ]
    assert (actual[0].base_rate, actual[-1].base_rate) == (0, None)
    for target, _, rate in actual[1:-1]:
        if expected_yield(1) > target:
            assert rate is None
        else:
            assert (
                expected_yield(rate * (1 + 1e-7))
                <= target
                < expected_yield(rate * (1 - 1e-7))
            )


def test_fitted_rates_are_multiplicative_and_match_marginal_totals(
    spark, any_source, output
):
    cells = risk.defect_factor_fit(spark, any_source, output).toPandas()
    pdf = run_named_query(connect(any_source), "risk_feature_table").to_pandas()
    counts = (
        pdf.groupby(list(FACTOR_COLUMNS))[LABEL_COLUMN]
        .agg(["size", "sum"])
        .reset_index()
    )
    assert cells.iloc[:, :6].to_numpy().tolist() == counts.to_numpy().tolist()
    for factor in FACTOR_COLUMNS:
        margins = cells.assign(fitted=cells.n_operations * cells.fitted_rate).groupby(
            factor
        )
        assert margins.fitted.sum().tolist() == approx(
            margins.n_defective.sum().tolist(), rel=1e-6
        )

    base_rate, converged = read_csv(
        spark, f"{output}/reports/defect_factor_base_rate"
    ).first()
    report_rows = read_csv(
        spark, f"{output}/reports/defect_factor_multipliers"
    ).collect()
    multipliers = {
        (factor, level): float(value) for factor, level, value in report_rows
    }
    assert converged == "true"
    for cell in cells.to_dict("records"):
        factors = [multipliers[factor, str(cell[factor])] for factor in FACTOR_COLUMNS]
        assert cell["fitted_rate"] == approx(float(base_rate) * np.prod(factors))


def test_saved_forest_trained_without_sample_limit_reproduces_reports(
    spark, small_source, output
):
    settings = DEFAULTS.override(training={"n_trees": 5, "draws_per_pattern": None})
    risk.defect_risk_training(spark, small_source, output, settings)
    model_path = f"{output}/models/stratified_forest/00000001"
    for query, report in (
        (risk.risk_feature_importance, "defect_feature_importance"),
        (risk.risk_high_risk_combinations, "high_risk_combinations"),
    ):
        actual_df = query(spark, small_source, model=model_path)
        assert_results_equal(
            actual_df, read_csv(spark, f"{output}/reports/{report}", actual_df.schema)
        )
