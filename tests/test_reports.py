"""Test error-prone reporting rules against hand-calculated values."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from taktline import Workspace
from taktline.plans import costing, line, quality
from taktline.sources.csv_tables import read_csv
from taktline.sources.schema import (
    ACTUAL_CYCLE_TIME,
    DEFECTS,
    OPERATIONS,
    PARTS,
    STATIONS,
    UNITS,
    USAGE,
)
from tests.comparison import connect
from tests.factory import make_row, values


def make_finished_cars(*cars: tuple[dict, dict, float]) -> dict:
    """Build one unit, operation and usage row per (unit fields, operation fields, cost) tuple."""
    tables = {UNITS: [], OPERATIONS: [], USAGE: []}
    for index, (unit_fields, operation_fields, cost) in enumerate(cars):
        serial = f"car-{index}"
        tables[UNITS].append(make_row(UNITS, serial, **unit_fields))
        tables[OPERATIONS].append(
            make_row(OPERATIONS, index, unit_id=serial, **operation_fields)
        )
        tables[USAGE].append(make_row(USAGE, index, unit_id=serial, total_cost=cost))
    return tables


def test_three_cars_are_finalized(spark, three_car_source):
    assert sorted(costing.unit_finalize(spark, three_car_source).collect()) == [
        (
            "car-1",
            20241230,
            approx(32 / 60),
            32,
            500,
            approx(185 / 6),
            0,
            530.83,
            "Pass",
            True,
        ),
        ("car-2", 20241230, approx(32 / 60), 58, 500, 32.5, 115, 647.5, "Rework", True),
        ("car-3", 20250101, 0.6, 481, 500, 32.5, 425, 957.5, "Fail", True),
    ]


def test_end_date_adds_one_day_per_extra_shift_capped_at_calendar_end(spark, source_of):
    cars = [
        ({}, {"actual": minutes}, 1)
        for minutes in (480, 480.01, 960, 961, None, -999, 1e12)
    ]
    finalized_df = costing.unit_finalize(spark, source_of(make_finished_cars(*cars)))
    end_dates = [
        end for _, end in values(finalized_df, "unit_id", "production_end_date_id")
    ]
    assert end_dates == [
        20241230,
        20241231,
        20241231,
        20250101,
        20241230,
        20241230,
        20260731,
    ]


def test_total_cost_rounds_half_to_even(spark, source_of):
    # At a wage of 20 and a burden of 2.5, 0.03 minutes cost 2.5 cents and 0.09 minutes cost 7.5.
    source = source_of(
        make_finished_cars(({}, {"actual": 0.03}, 1), ({}, {"actual": 0.09}, 1))
    )
    assert values(costing.unit_finalize(spark, source), "total_cost") == [1.02, 1.08]


def test_unfinished_units_are_written_to_separate_table(spark, source_of, output):
    tables = make_finished_cars(
        ({}, {}, 1), ({"production_start_date_id": 20250231}, {}, 1)
    )
    source = source_of(tables | {UNITS: [*tables[UNITS], make_row(UNITS, "idle")]})
    costing.unit_finalize(spark, source, output)
    unfinished_df = (
        Workspace(spark, output).table(costing.UNFINISHED_UNITS_TABLE).read()
    )
    assert values(unfinished_df, "unit_id", "lacks") == [
        ("car-1", "start date"),
        ("idle", "operations, material"),
    ]
    assert values(costing.vw_unit_summary(spark, source), "unit_id") == ["car-0"]
    assert read_csv(spark, f"{output}/reports/unit_qc_status").collect() == [
        ("Pass", "3")
    ]


def test_cost_report_averages_groups_and_weighted_report_averages_units(
    spark, source_of
):
    red = ({}, {"actual": 0}, 100)
    blue = ({"color_name": "Blue"}, {"actual": 0}, 200)
    source = source_of(make_finished_cars(red, red, red, blue))
    columns = ("n_units", "avg_total_cost")
    assert values(costing.cost_report(spark, source), *columns) == [(2, 150.0)]
    assert values(costing.cost_by_model_trim_weighted(spark, source), *columns) == [
        (4, 125.0)
    ]
    assert costing.unit_cost_profile(spark, source).first() == (
        4,
        125,
        50,
        100,
        100,
        100,
        125,
        200,
    )


def test_cost_profile_stddev_is_null_for_single_unit(spark, source_of):
    profile_df = costing.unit_cost_profile(
        spark, source_of(make_finished_cars(({}, {"actual": 0}, 7)))
    )
    assert profile_df.first() == (1, 7, None, 7, 7, 7, 7, 7)


def test_oee_of_three_cars(spark, three_car_source):
    daily_df = line.vw_oee_daily(spark, three_car_source)
    assert values(daily_df, "full_date", "station_id", *daily_df.columns[-4:]) == [
        (date(2024, 12, 30), 1, 0.8, 1.0, 0.5, 0.4),
        (date(2024, 12, 30), 2, 0.6, 0.8333, 0.5, 0.25),
        (date(2024, 12, 31), 1, 0.0632, 0.6667, 0.0, 0.0),
        (date(2024, 12, 31), 2, 1.0, 1.6667, 1.0, 1.6667),
    ]
    # The second mean is exactly 0.95835 before rounding.
    worst_df = line.oee_worst_stations(spark, three_car_source).select(
        "station_name", "avg_oee"
    )
    assert worst_df.collect() == [("Bay 1", 0.2), ("Bay 2", 0.9584)]


def test_oee_is_null_for_zero_cycle_time_and_quality_can_be_negative(spark, source_of):
    operations = [
        make_row(OPERATIONS, 1, actual=0, downtime=5),
        make_row(OPERATIONS, 2, actual=0, date_id=20241231),
    ]
    defects = [
        make_row(DEFECTS, 1),
        make_row(DEFECTS, 2),
        make_row(DEFECTS, 3, detected_date_id=20250101),
    ]
    daily_df = line.vw_oee_daily(
        spark, source_of({OPERATIONS: operations, DEFECTS: defects})
    )
    assert values(daily_df, *daily_df.columns[-4:]) == [
        (None, None, 1.0, None),
        (0.0, None, -1.0, None),
    ]


@pytest.mark.parametrize(
    ("minutes", "n_flagged"),
    [
        ([22], 0),
        ([20.02, 20.04, 20.06], 0),
        ([20, 20, 20.2, 22], 1),
        ([18, 20, 20, None], 0),
    ],
)
def test_bottleneck_is_strictly_above_median_plus_stddev(
    spark, source_of, minutes, n_flagged
):
    stations = [make_row(STATIONS, key) for key in range(len(minutes))]
    operations = [
        make_row(OPERATIONS, key, station_id=key, actual=m)
        for key, m in enumerate(minutes)
    ]
    summary_df = line.labor_time_report(
        spark, source_of({STATIONS: stations, OPERATIONS: operations})
    )
    flags = [station.is_bottleneck for station in summary_df.collect()]
    assert flags == [True] * n_flagged + [False] * (len(minutes) - n_flagged)


def test_pareto_accumulates_ties_by_row_and_excludes_parts_past_threshold(
    spark, source_of, output
):
    parts = [make_row(PARTS, key, part_name=name) for key, name in enumerate("dcaB")]
    defective_part_ids = [0] * 5 + [1] * 3 + [2, 3, None, 99]
    defects = [
        make_row(DEFECTS, key, part_id=part)
        for key, part in enumerate(defective_part_ids)
    ]
    ranking_df = quality.defect_report(
        spark, source_of({PARTS: parts, DEFECTS: defects}), output
    )
    assert ranking_df.select(
        "part_name", "cum_pct", "is_top_80pct_contributor"
    ).collect() == [
        ("d", 50.0, True),
        ("c", 80.0, True),
        ("B", 90.0, False),
        ("a", 100.0, False),
    ]
    assert read_csv(spark, f"{output}/reports/defect_pareto_headline").collect() == [
        ("2", "4")
    ]


def test_standard_repair_costs_of_three_cars(spark, three_car_source):
    costs_df = quality.rework_costing(spark, three_car_source)
    assert sorted(costs_df.collect()) == [(1, 112.5, 0), (2, 2.5, 0), (3, 425, 0)]


def test_complex_functional_part_shifts_severity_distribution(spark, source_of):
    tables = {
        STATIONS: [make_row(STATIONS, station_type="Safety Systems")],
        PARTS: [make_row(PARTS, complexity_score=10)],
        DEFECTS: [make_row(DEFECTS)],
    }
    profile = quality.defect_severity_profile(spark, source_of(tables)).first()
    assert profile == (1, "functional", approx(0.44), approx(0.385), approx(0.175))


def test_color_change_increases_downtime_risk_only_at_paint_station(
    spark, three_car_source
):
    changes_df = line.color_changeover(spark, three_car_source).filter("color_changed")
    assert values(changes_df, "operation_id") == [3, 4]
    risks = sorted(line.downtime_risk(spark, three_car_source).collect())
    probabilities = [risk.downtime_probability for risk in risks]
    assert probabilities == approx([0.045, 0.03, 0.045, 0.85, 0.045, 0.03])


def test_containment_window_includes_seven_days_before_and_after(spark, source_of):
    start_dates = [20241230, 20241222, 20241223, 20241230, 20250106, 20250107]
    tables = make_finished_cars(
        *[({"production_start_date_id": start}, {}, 1) for start in start_dates]
    )
    tables[USAGE].append(make_row(USAGE, 10, unit_id="car-3"))
    tables[USAGE].append(make_row(USAGE, 11, unit_id="car-0", supplier_id=2))
    tables[DEFECTS] = [
        make_row(DEFECTS, unit_id="car-0", severity="critical"),
        make_row(DEFECTS, 2),
    ]
    suspects_df = quality.defect_containment(spark, source_of(tables))
    assert values(suspects_df, "defect_id", "supplier_id", "n_suspect_units") == [
        (1, 1, 3),
        (1, 2, 0),
    ]


@pytest.fixture(params=["messy_source", "medium_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


def test_approximate_quantiles_are_within_rank_error_bound(spark, any_source):
    groups = connect(any_source).sql(
        f"""SELECT station_id, date_id // 10000, date_id // 100 % 100, list_sort(list({ACTUAL_CYCLE_TIME}))
        FROM (SELECT DISTINCT * FROM fact_station_operation) JOIN dim_workstation USING (station_id)
        WHERE {ACTUAL_CYCLE_TIME} IS NOT NULL AND date_id BETWEEN 20240731 AND 20260731
          AND try_strptime(date_id::VARCHAR, '%Y%m%d') IS NOT NULL
        GROUP BY ALL"""
    )
    cycle_times = {group[:3]: group[3] for group in groups.fetchall()}
    actual = line.cycle_time_quantiles_approx(spark, any_source).collect()
    assert {group[:3]: group[3] for group in actual} == {
        k: len(v) for k, v in cycle_times.items()
    }
    for group in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), group[4:], strict=True):
            ranks = [
                rank
                for rank, value in enumerate(cycle_times[group[:3]], 1)
                if value == quantile
            ]
            rank_error = min(
                abs(rank - probability * group.n_operations) for rank in ranks
            )
            assert rank_error <= 0.001 * group.n_operations + 1


def test_approximate_reach_is_close_to_exact_distinct_count(spark, any_source):
    counts = connect(any_source).sql("""SELECT scope[:-4], id, count(DISTINCT unit_id)
        FROM (UNPIVOT fact_material_usage ON supplier_id, part_id INTO NAME scope VALUE id)
        WHERE unit_id IS NOT NULL
        GROUP BY ALL""")
    exact = {(scope, key): count for scope, key, count in counts.fetchall()}
    estimates = quality.supplier_reach_approx(spark, any_source).collect()
    assert {(scope, key): count for scope, key, count in estimates} == approx(
        exact, 0.05, abs=2
    )
