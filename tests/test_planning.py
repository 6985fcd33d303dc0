"""Test planning jobs with arbitrary assignments against brute-force results and invariants."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from taktline import Plant, Workspace
from taktline.operators.orders import OPTION_COLUMNS
from taktline.plans import planning
from taktline.settings import DEFAULTS
from taktline.sources.csv_tables import read_csv
from taktline.sources.schema import BOM, ORDERS, PARTS, STATIONS, TRIMS, UNITS, WORKERS
from tests.comparison import assert_results_equal
from tests.factory import make_messy_plant, make_row, values


@pytest.fixture(params=["messy_source", "medium_source"])
def plant(spark, request):
    return Plant(spark, request.getfixturevalue(request.param))


def test_calendar_uses_configured_range_and_iso_weeks(spark, source_of, output):
    date_range = {"first_day": date(2024, 12, 29), "last_day": date(2024, 12, 30)}
    settings = DEFAULTS.override(calendar=date_range)
    calendar_df = planning.dimension_build(spark, source_of({}), output, settings)
    assert sorted(calendar_df.collect()) == [
        (20241229, date(2024, 12, 29), 2024, 4, 12, "December", 52, "Sunday", 1),
        (20241230, date(2024, 12, 30), 2024, 4, 12, "December", 1, "Monday", 0),
    ]
    table_names = Workspace(spark, output).table_names()
    assert table_names == ["dim_date", "dim_station_capacity", "dim_trim_price"]


def test_higher_trim_boms_include_lower_trim_parts(spark, source_of):
    categories = list(DEFAULTS.product.core_quotas)
    parts = [
        make_row(PARTS, key, part_category=categories[key % 7]) for key in range(40)
    ]
    trims = [
        make_row(
            TRIMS,
            10 * model + level,
            model_id=model,
            trim_name=name,
            engine_type=engine,
        )
        for model, engine in enumerate(["Petrol", "Electric", "Petrol"])
        for level, name in enumerate(["Base", "Comfort", "Luxury"])
    ]
    bom_df = planning.bom_build(spark, source_of({PARTS: parts, TRIMS: trims}))
    slots = defaultdict(set)
    for trim, category, slot, part in values(
        bom_df, "trim_id", "part_category", "slot", "part_id"
    ):
        assert categories[part % 7] == category
        slots[trim].add((slot, part))
    part_counts = [
        len({part for _, part in assignments}) for assignments in slots.values()
    ]
    assert part_counts == [15, 17, 21, 16, 18, 22, 15, 17, 21]
    assert slots[0] < slots[1] < slots[2] and slots[0] != slots[20]
    assert values(bom_df, "bom_id") == list(range(1, sum(part_counts) + 1))


def test_quotas_are_capped_by_available_parts(spark, plant):
    product = plant.settings.product
    trims = plant.trims.collect()
    available_parts = Counter(values(plant.parts, "part_category"))
    expected = []
    for trim in trims:
        electric_quotas = (
            product.electric_quotas if trim.engine_type == "Electric" else {}
        )
        quotas = Counter({**product.core_quotas, **electric_quotas})
        for other_trim in trims:
            if (
                other_trim.model_id == trim.model_id
                and other_trim.trim_id <= trim.trim_id
            ):
                quotas.update(product.trim_extras.get(other_trim.trim_name, {}))
        for category, quota in (quotas & available_parts).items():
            expected += [(trim.trim_id, category, slot + 1) for slot in range(quota)]
    bom_df = planning.bom_build(spark, plant.folder)
    assert values(bom_df, "trim_id", "part_category", "slot") == sorted(expected)


def test_target_is_split_into_lots_with_remainder_last(spark, source_of, output):
    # A Monday in June has factor 1. On the Saturday, 10 units scale to exactly 3.5 and 1 rounds to 0.
    demand = {20250602: 10, 20250607: 10, 20250608: 1}
    orders = [
        make_row(ORDERS, day, order_date_id=day, planned_quantity=n)
        for day, n in demand.items()
    ]
    lots_df = planning.production_order_plan(spark, source_of({ORDERS: orders}), output)
    assert values(lots_df, "plan_order_id", "lot_no", "planned_quantity") == [
        (1, 1, 4),
        (2, 2, 4),
        (3, 3, 2),
        (4, 1, 4),
    ]
    assert read_csv(spark, f"{output}/reports/planned_units").first()[0] == "14"


def test_orders_explode_into_units_with_consecutive_serials_and_shift_shares(
    spark, plant
):
    expected = []
    for order in sorted(plant.orders.collect(), key=lambda order: order.order_id):
        attributes = [order[name] for name in ("model_id", "trim_id", *OPTION_COLUMNS)]
        for number in range(1, (order.planned_quantity or 0) + 1):
            serial = f"JP-{len(expected) + 1:07d}"
            expected.append(
                (
                    serial,
                    order.order_id,
                    number,
                    *attributes,
                    *[order.order_date_id] * 2,
                )
            )
    units_df = planning.order_unit_explosion(spark, plant.folder)
    assert values(units_df, *units_df.columns[:-1]) == expected
    shares = {
        shift: n / len(expected)
        for shift, n in Counter(values(units_df, "shift_name")).items()
    }
    assert shares == pytest.approx(
        DEFAULTS.planning.shift_shares, abs=2 / math.sqrt(len(expected))
    )


def test_routing_assigns_pool_worker_to_every_unit_and_station(spark, plant, output):
    staffing = values(plant.workers, "default_station_id", "worker_id")
    stations = values(plant.stations, "station_sequence_order", "station_id")
    pools = {
        station: {worker for key, worker in staffing if key == station}
        for _, station in stations
    }
    units = values(plant.units, "unit_id", "shift_name", "production_start_date_id")
    routing_df = planning.routing_plan(spark, plant.folder, output)
    operations = [(*unit, station) for unit in units for _, station in stations]
    assert values(
        routing_df, "operation_id", "unit_id", "shift_name", "date_id", "station_id"
    ) == [
        (operation_id, *operation)
        for operation_id, operation in enumerate(operations, 1)
    ]

    workloads = defaultdict(Counter)
    for station, pool_size, worker in values(
        routing_df, "station_id", "pool_size", "worker_id"
    ):
        workloads[station, pool_size][worker] += 1
    for (station, pool_size), workload in workloads.items():
        pool = pools[station] or {worker for _, worker in staffing}
        assert workload.keys() == pool and pool_size == len(pool)
        assert max(workload.values()) - min(workload.values()) <= 1
    reported = values(
        read_csv(spark, f"{output}/reports/unstaffed_stations"), "station_id"
    )
    assert (
        {int(station) for station in reported}
        == {key for key in pools if not pools[key]}
        != set()
    )


def test_routing_without_workers_or_stations(spark, source_of):
    unstaffed_df = planning.routing_plan(
        spark, source_of({UNITS: [make_row(UNITS)], WORKERS: []})
    )
    assert values(unstaffed_df, "operation_id", "worker_id", "pool_size") == [
        (1, None, 0)
    ]
    assert planning.routing_plan(
        spark, source_of({UNITS: [make_row(UNITS)], STATIONS: []})
    ).isEmpty()


@pytest.mark.parametrize("name", ["bom_build", "order_unit_explosion", "routing_plan"])
def test_assignments_do_not_depend_on_row_order(
    spark, messy_source, source_of, configure, name
):
    baseline_df = getattr(planning, name)(spark, messy_source)
    reversed_source = source_of(
        {table: rows[::-1] for table, rows in make_messy_plant(seed=1).items()}
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_results_equal(getattr(planning, name)(spark, reversed_source), baseline_df)


def test_inflation_does_not_compound(spark, source_of):
    tables = {
        PARTS: [make_row(PARTS, unit_cost=100)],
        BOM: [make_row(BOM, quantity_required=2)],
        UNITS: [make_row(UNITS, production_start_date_id=20260731)],
    }
    usage_df = planning.material_usage_build(spark, source_of(tables))
    assert values(usage_df, "unit_cost_at_time", "total_cost") == [(109.0, 218.0)]
