"""Tests against hand-calculated results covering ties, nulls and boundary values for each rule."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from taktline import Workspace
from taktline.catalog import get_plans_by_name
from taktline.operators.loading import ConstraintViolation
from taktline.sources.csv_tables import read_csv
from taktline.sources.schema import (
    BOM,
    DEFECTS,
    OPERATIONS,
    ORDERS,
    PARTS,
    STATIONS,
    SUPPLIERS,
    TRIMS,
    UNITS,
    USAGE,
    WORKERS,
    TableSpec,
)
from tests.factory import (
    DEFAULT_DATE_ID,
    Tables,
    make_row,
    three_cars,
    values,
    write_plant,
)

PLANS = get_plans_by_name()


class Example(NamedTuple):
    tables: Tables
    columns: str
    expected: list[tuple]
    where: str = "true"


def rows(table: TableSpec, columns: str, *records: tuple) -> Tables:
    """Build a table of valid rows with column overrides. Keys start at 1 unless overridden."""
    row_overrides = [
        dict(zip(columns.split(), record, strict=True)) for record in records
    ]
    return {
        table: [
            make_row(table, **({table.key: n} | overrides))
            for n, overrides in enumerate(row_overrides, 1)
        ]
    }


# Four parts: two from one supplier, one from another and one with no supplier.
SUPPLIER_TABLES = (
    rows(
        SUPPLIERS, "supplier_name reliability_score", ("A", 90), ("B", 60), ("C", None)
    )
    | rows(
        PARTS,
        "part_name primary_supplier_id complexity_score",
        *[("axle", 1, 5), ("Brace", 1, 5), ("Cam", 2, 5), ("Duct", None, 9)],
    )
    | rows(DEFECTS, "part_id", *[(part,) for part in (1, 2, 2, 3, 3, 3, 4, 99, None)])
    | rows(
        USAGE,
        "part_id supplier_id quantity_used unit_id",
        *[
            (1, 1, 7, "car-1"),
            (2, 2, 1, "car-1"),
            (3, 2, 1, "CAR-1"),
            *[(4, 2, 1, None)] * 64,
        ],
    )
)
SIX_STATION_TABLES = rows(
    STATIONS,
    "station_name station_sequence_order",
    *[(f"Bay {n}", n) for n in range(1, 7)],
) | rows(OPERATIONS, "station_id actual", *enumerate([19, 22, 21, 30, 20, 20.01], 1))
INCONSISTENT_TABLES = (
    rows(ORDERS, "color_name", ("Red",), (None,))
    | rows(
        UNITS,
        "unit_id order_id model_id production_start_date_id",
        *[
            ("car-1", 1, 1, DEFAULT_DATE_ID),
            ("car-2", 1, 2, DEFAULT_DATE_ID - 1),
            ("car-3", 2, 2, None),
        ],
    )
    | rows(
        OPERATIONS,
        "date_id downtime downtime_reason",
        (DEFAULT_DATE_ID, 0, ""),
        (0, 5, ""),
        (None, None, ""),
    )
    | rows(
        DEFECTS,
        "operation_id unit_id part_id",
        (1, "car-1", 1),
        (2, "car-2", 1),
        (9, "x", None),
    )
    | rows(
        USAGE,
        "quantity_used unit_cost_at_time total_cost",
        (3, 0.1, 0.3),
        (3, 0.1, 0.29),
    )
)

EXAMPLES = {
    "production_control_totals": Example(
        three_cars() | {ORDERS: [make_row(ORDERS, planned_quantity=3)] * 2},
        "n_orders planned_units n_downtime_events downtime_pct defect_pct material_spend",
        [(1, 3, 3, 50, 50, 1500)],
    ),
    # 7% of 101.50 is 7.105, which rounds half-even to 7.10.
    "trim_price_ladder": Example(
        rows(TRIMS, "trim_id base_price", (9, 999), (4, 101.5)),
        "ladder_id trim_name price_premium",
        [(1, "Base", 0), (2, "Comfort", 7.10), (3, "Luxury", 14.21)],
    ),
    "station_capacity": Example(
        rows(STATIONS, "standard", (7.99,), (9.6,), (18,), (18.01,)),
        "cycle_minutes max_capacity_per_shift exceeds_takt",
        [(8, 60, False), (9.6, 50, False), (18, 26, False), (18.01, 26, True)],
    ),
    "station_part_lookup": Example(
        rows(
            PARTS,
            "part_category unit_cost",
            *[("Chassis", c) for c in (5, 5, 4)],
            ("Engine", 9),
        )
        | rows(BOM, "part_id quantity_required", (3, 9), (2, 0), (1, 1), (4, 1)),
        "part_category part_id",
        [("Chassis", 2)],
    ),
    "model_mix_ramp": Example(
        rows(
            TRIMS,
            "model_id engine_type",
            (1, "Electric"),
            (2, "Petrol"),
            (3, "electric"),
        )
        | rows(ORDERS, "model_id planned_quantity", (1, 2), (2, 3), (3, 1), (3, -5)),
        "model_id planned_share",
        [(1, 0.1), (1, 0.3), (2, 0.525), (2, 0.675), (3, 0.175), (3, 0.225)],
        where="date_id IN (20240731, 20260731)",
    ),
    "material_reconciliation": Example(
        {UNITS: [make_row(UNITS)]}
        | rows(BOM, "part_id quantity_required", (1, 1), (2, 1), (2, 1), (3, 1), (4, 1))
        | rows(
            USAGE,
            "part_id quantity_used",
            (1, 1),
            (2, 1),
            (3, 1),
            (3, -1),
            (4, 2),
            (5, 1),
        ),
        "part_id planned_quantity booked_quantity finding",
        [
            (2, 2, 1, "short"),
            (3, 1, 0, "missing"),
            (4, 1, 2, "excess"),
            (5, 0, 1, "unplanned"),
        ],
    ),
    "order_fulfilment": Example(
        three_cars() | rows(ORDERS, "planned_quantity", (2,), (1,), (0,)),
        "order_id n_passed total_cost lead_days fulfilment",
        [
            (1, 1, 2135.83, 2, "over"),
            (2, 0, 0, None, "not_started"),
            (3, 0, 0, None, "invalid"),
        ],
    ),
    "surrogate_keys": Example(
        rows(
            OPERATIONS,
            "unit_id station_id",
            (None, 1),
            ("a", 99),
            ("a", 1),
            ("a", 1),
            ("Z", 1),
        ),
        "operation_id operation_key",
        [(1, 5), (2, 4), (3, 2), (4, 3), (5, 1)],
    ),
    # A variance of 0.01 on 20 minutes is 0.05%, which rounds half-even to 0.0%.
    "labor_top_bottlenecks": Example(
        SIX_STATION_TABLES,
        "station_name variance_pct",
        [("Bay 2", 10), ("Bay 3", 5), ("Bay 4", 50), ("Bay 5", 0), ("Bay 6", 0)],
    ),
    "labor_skill_summary": Example(
        rows(WORKERS, "skill_level", (None,))
        | rows(OPERATIONS, "worker_id actual", (1, 20), (1, 19.99), (1, None), (99, 5)),
        "skill_level n_operations avg_actual_cycle_time avg_variance_minutes",
        [(None, 3, 20.0, -0.01)],
    ),
    "skill_adjusted_cycle_time": Example(
        rows(WORKERS, "skill_level", ("Junior",), ("Senior",), ("mid",))
        | rows(OPERATIONS, "worker_id standard", (1, 10.3), (2, 10.15), (3, 10)),
        "operation_id expected_minutes gap_minutes",
        [(1, 11.84, 8.16), (2, 9.14, 10.86), (3, None, None)],
    ),
    # Daily totals are rounded to one decimal place before being summed.
    "downtime_trend": Example(
        rows(
            OPERATIONS,
            "date_id downtime",
            (DEFAULT_DATE_ID, 0.05),
            (DEFAULT_DATE_ID + 1, 0.05),
            (20250101, None),
        ),
        "month n_operations n_downtime_events total_downtime_minutes",
        [(1, 1, 0, None), (12, 2, 2, 0.2)],
    ),
    "paint_changeover_loss": Example(
        three_cars()
        | rows(
            OPERATIONS,
            "unit_id station_id downtime downtime_reason",
            *[
                ("car-1", 2, 9, "Changeover"),
                ("car-2", 2, 16, "Changeover"),
                ("car-3", 2, 5, "x"),
            ],
        ),
        "prev_color_name color_name n_changeover_stops minutes_per_operation",
        [("Blue", "Blue", 0, 0), ("Red", "Blue", 1, 16)],
    ),
    # Daily OEE is 0.8 x 1 x 0.5 and 0.0632 x 0.6667 x 0 for Bay 1; 0.25 and 10 / 6 for Bay 2.
    "oee_report": Example(
        three_cars(),
        "station_id n_ops avg_availability avg_performance avg_quality avg_oee",
        [(1, 3, 0.4316, 0.8334, 0.25, 0.2), (2, 3, 0.8, 1.25, 0.75, 0.9584)],
    ),
    "oee_station_ranking": Example(
        SIX_STATION_TABLES
        | rows(
            OPERATIONS,
            "station_id actual standard",
            *[(1, 20, 17), (2, 20, 17), (3, 20, 16), (4, 0, 1)],
        ),
        "station_id oee_rank line_oee meets_target",
        [(1, 1, 0.8333, True), (2, 1, 0.8333, True), (3, 3, 0.8333, False)]
        + [(4, None, 0.8333, False)],
    ),
    "oee_loss_breakdown": Example(
        SIX_STATION_TABLES
        | rows(
            OPERATIONS,
            "station_id actual downtime downtime_reason",
            *[(1, 50, 30, "changeover"), (2, 50, 29, "Changeover"), (3, 19, -4, None)],
        )
        | rows(DEFECTS, "operation_id", (2,)),
        "station_id changeover_minutes other_stop_minutes speed_loss_minutes main_loss",
        [
            (1, 0, 30, 30, "availability"),
            (2, 29, 0, 30, "performance"),
            (3, 0, 0, -1, None),
        ],
    ),
    "cost_matrix": Example(
        three_cars()
        | rows(TRIMS, "trim_name", ("Base",), ("Fleet",))
        | rows(UNITS, "unit_id trim_id", ("car-1", 2), ("car-2", 1), ("car-3", 1)),
        "base_cost comfort_cost all_trims_cost n_units",
        [(802.5, None, 2135.83 / 3, 3)],
    ),
    "cost_component_split": Example(
        three_cars(),
        "total_labor_cost total_cost pct_material_cost pct_labor_cost pct_rework_cost",
        [(95.83, 2135.83, 70.23, 4.49, 25.28)],
    ),
    "first_pass_yield": Example(
        three_cars()
        | rows(
            DEFECTS,
            "unit_id resolution",
            ("car-1", "accepted_with_deviation"),
            ("car-2", "scrap"),
        ),
        "final_qc_status n_units pct_units",
        [("Fail", 1, 100 / 3), ("Pass", 2, 200 / 3), ("Rework", 0, 0)],
    ),
    "top_defect_parts": Example(
        rows(PARTS, "part_name", *zip("aBCDEzz"))
        | rows(DEFECTS, "part_id rework_cost", *enumerate([9, None, 1, 1, 1, 2, 3], 1)),
        "part_name n_defects total_rework_cost",
        [("B", 1, None), ("C", 1, 1), ("D", 1, 1), ("E", 1, 1), ("z", 2, 5)],
    ),
    "defect_severity_trend": Example(
        rows(
            DEFECTS,
            "severity station_id",
            ("major", 1),
            ("Major", 1),
            (None, 1),
            ("major", 99),
        ),
        "severity n_defects pct_of_month",
        [("major", 1, 100 / 3), ("unknown", 2, 200 / 3)],
    ),
    "defect_resolution_profile": Example(
        rows(
            DEFECTS,
            "severity resolution",
            ("major", "scrap"),
            ("major", None),
            ("MAJOR", "scrap"),
        ),
        "resolution expected_defects actual_defects",
        [("accepted_with_deviation", 0.1, 0), ("rework", 1.74, 0), ("scrap", 0.16, 1)],
        where="n_severity > 0",
    ),
    # One defect in 64 installations is 15.625 per 1,000.
    "defect_rate_by_supplier": Example(
        SUPPLIER_TABLES,
        "part_id part_name supplier_name defect_rate_per_1000_installs",
        [(1, "axle", "A", 1000), (2, "Brace", "A", 2000), (3, "Cam", "B", 3000)]
        + [(4, None, None, 15.62), (99, None, None, None)],
    ),
    "defect_driver_correlation": Example(
        SUPPLIER_TABLES,
        "driver n_parts correlation",
        [("complexity_score", 3, None), ("reliability_score", 3, -0.866)],
    ),
    "supplier_scorecard": Example(
        SUPPLIER_TABLES,
        "supplier_name spend n_second_source n_defective defective_per_1000",
        [("A", 400, 0, 1, 1000), ("B", 26400, 1, 1, 1000 / 66), ("C", 0, 0, 0, None)],
    ),
    "rolled_throughput_yield": Example(
        three_cars(),
        "station_id n_defective station_yield rolled_yield",
        [(1, 2, 1 / 3, 1 / 3), (2, 1, 2 / 3, 2 / 9)],
    ),
    # Downtime doubles the risk score, so the workers' scores have a 5:4 ratio.
    "worker_defect_excess": Example(
        three_cars(),
        "worker_id n_defective expected_defective excess_ratio",
        [(1, 2, 5 / 3, 1.2), (2, 1, 4 / 3, 0.75)],
    ),
    # On days 152 and 153 the axle costs 407.50 and 407.55, and the brace 101.87 and 101.89.
    "cost_variance_report": Example(
        three_cars() | {BOM: [make_row(BOM)]},
        "planned_material_cost price_variance quantity_variance standard_labor_cost time_variance",
        [(1222.55, -28.18, 305.63, 87.5, 8.33)],
    ),
    "material_requirements_plan": Example(
        rows(BOM, "part_id quantity_required", (1, 1), (1, 2), (99, 1), (98, 0))
        | rows(
            ORDERS,
            "order_date_id planned_quantity",
            (DEFAULT_DATE_ID, 1),
            (DEFAULT_DATE_ID + 1, 2),
            (DEFAULT_DATE_ID, 0),
            (0, 5),
        ),
        "part_id n_orders required_quantity planned_spend purchase_by_date",
        [(1, 2, 9, 3667.8, date(2024, 12, 20)), (99, 2, 3, None, None)],
    ),
    "check_finalized_units": Example(
        rows(UNITS, "unit_id production_start_date_id", ("car-1", 0))
        | rows(OPERATIONS, "actual", (5,), (-5,))
        | rows(USAGE, "total_cost", (-0.01,)),
        "column_name rule_name bad_value",
        [
            ("production_end_date_id", "not_null", None),
            ("total_cost", "non_negative", -0.01),
        ]
        + [("total_material_cost", "non_negative", -0.01)],
    ),
    "check_fact_consistency": Example(
        INCONSISTENT_TABLES,
        "rule_name n_checked n_violations",
        [("defect_date", 2, 0), ("defect_part", 2, 1), ("defect_unit", 2, 1)]
        + [("operation_date", 2, 1), ("stop_reason", 2, 1), ("unit_as_ordered", 2, 1)]
        + [("unit_date", 2, 1), ("unit_model", 3, 2), ("usage_total", 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_example(name: str, source: str) -> list[tuple]:
        _, columns, _, predicate = EXAMPLES[name]
        return values(PLANS[name](spark, source).filter(predicate), *columns.split())

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                run_example,
                name,
                write_plant(tmp_path_factory.mktemp(name), example.tables),
            )
            for name, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_matches_expected_rows(results, name):
    assert results[name].result() == [
        tuple(
            pytest.approx(value, 1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in EXAMPLES[name].expected
    ]


def test_auxiliary_reports_are_written_in_display_order(spark, source_of, output):
    def read_report(report: str, *columns: str) -> list[str]:
        return list(
            map(
                " ".join,
                read_csv(spark, f"{output}/reports/{report}")[columns].collect(),
            )
        )

    source = source_of(
        SIX_STATION_TABLES | SUPPLIER_TABLES | {UNITS: [make_row(UNITS)]}
    )
    for job in (
        "labor_time_report",
        "defect_report",
        "risk_feature_table",
        "material_usage_build",
    ):
        PLANS[job](spark, source, output)
    assert read_report("labor_time_top_stations", "station_name") == [
        f"Bay {n}" for n in (4, 2, 3, 5, 6)
    ]
    assert read_report(
        "labor_time_skill_summary", "skill_level", "avg_actual_cycle_time"
    ) == ["Mid 22.0"]
    top_parts = read_report("defect_leading_parts", "part_name", "n_defects")
    assert top_parts == ["Cam 3", "Brace 2", "Duct 1", "axle 1"]
    assert read_report("risk_label_balance", "n_operations", "positive_share") == [
        f"6 {1 / 6}"
    ]
    assert read_report("planned_material_spend", "material_spend") == ["407.5"]
    PLANS["warehouse_load"](spark, source, output)
    table_names = read_report("warehouse_tables", "table_name")
    assert len(table_names) == 12 and table_names[:2] == [
        "bridge_model_trim_bom",
        "dim_date",
    ]


def test_feature_scale_table_stores_mean_and_population_stddev(
    spark, three_car_source, output
):
    PLANS["risk_standardize"](spark, three_car_source, output)
    scaling_stats = Workspace(spark, output).table("risk_feature_scale").read()
    assert values(scaling_stats, "position", "feature", "mean", "deviation") == [
        (0, "downtime_occurred", 0.5, 0.5),
        (1, "is_part_tied", 0.5, 0.5),
        (2, "reliability_score", 100.0, 1.0),
        (3, "part_complexity_score", 0.5, 0.5),
        (4, "station_type_Painting", 0.5, 0.5),
    ]


def test_strict_finalized_unit_check_raises_only_on_violations(
    spark, source_of, three_car_source
):
    assert PLANS["check_finalized_units"](
        spark, three_car_source, strict=True
    ).isEmpty()
    with pytest.raises(ConstraintViolation, match="in 5 places"):
        PLANS["check_finalized_units"](
            spark, source_of({UNITS: [make_row(UNITS)]}), strict=True
        )
