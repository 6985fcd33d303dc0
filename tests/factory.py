"""Factories for small plant test datasets. All names, serial numbers and figures are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from taktline.settings import DEFAULTS
from taktline.sources.normalized import FACT_FILES, MASTER_FILES
from taktline.sources.schema import (
    ACTUAL_CYCLE_TIME,
    ALLOWED_VALUES,
    BOM,
    DEFECTS,
    DELIVERED_FILES,
    DOWNTIME,
    MEASURES,
    OPERATIONS,
    ORDERS,
    PARTS,
    STANDARD_CYCLE_TIME,
    STATIONS,
    SUPPLIERS,
    TRIMS,
    UNITS,
    USAGE,
    WORKERS,
    TableSpec,
)

Tables = Mapping[TableSpec, Sequence[dict]]

DEFAULT_DATE_ID = 20241230
NOON = datetime(2024, 12, 30, 12)
_DEFAULT_CAR_OPTIONS = ("Red", "Solid", "Cloth", "Grey")
# One valid row for each table; together they satisfy every constraint.
_DEFAULT_ROWS = {
    TRIMS: (
        1,
        "Base",
        1,
        "Alder",
        "Sedan",
        "Petrol",
        "Manual",
        "FWD",
        20000.0,
        20.0,
        400.0,
    ),
    SUPPLIERS: (1, "Acme", "Norway", 100.0, 10, date(2020, 1, 1)),
    PARTS: (1, "Axle", "Chassis", 1, 400.0, 1),
    STATIONS: (1, "Bay 1", 1, "Chassis Assembly", 20.0),
    WORKERS: (1, "Worker", "Mid", date(2020, 1, 1), 1, 20.0),
    BOM: (1, 1, 1, 1, 1),
    ORDERS: (1, 1, 1, *_DEFAULT_CAR_OPTIONS, DEFAULT_DATE_ID, 1, "Low"),
    UNITS: ("car-1", 1, 1, 1, *_DEFAULT_CAR_OPTIONS, DEFAULT_DATE_ID, "Evening"),
    OPERATIONS: (
        1,
        "car-1",
        1,
        1,
        "Evening",
        DEFAULT_DATE_ID,
        20.0,
        20.0,
        0.0,
        None,
        NOON,
    ),
    DEFECTS: (
        1,
        1,
        "car-1",
        1,
        1,
        "assembly",
        "minor",
        DEFAULT_DATE_ID,
        "rework",
        10.0,
        30.0,
        NOON,
    ),
    USAGE: (1, "car-1", 1, 1, 1, 400.0, 400.0),
    DELIVERED_FILES: (1, OPERATIONS.name, NOON, None),
}
_COLUMN_ALIASES = {
    "actual": ACTUAL_CYCLE_TIME,
    "standard": STANDARD_CYCLE_TIME,
    "downtime": DOWNTIME,
}

# A synthetic one-car plant, with options and shifts normalized into separate dimension tables.
NORMALIZED_FILES = {
    "dim_date": """date_id,full_date,year,quarter,month,month_name,week,day_of_week,is_weekend
20241230,2024-12-30,2024,4,12,December,1,Monday,False
20250102,2025-01-02,2025,1,1,January,1,Thursday,0""",
    "dim_car_model": """model_id,model_name,segment,engine_type,transmission_type,drivetrain,\
base_price,standard_labor_hours,standard_cycle_time_minutes
1,Alder,Sedan,Petrol,Manual,FWD,20000,20,400""",
    "dim_trim_level": "trim_id,model_id,trim_name,price_premium\n5,1,Base,100.5",
    "dim_color": "color_id,color_name,color_type,price_premium\n2,Red,Solid,50",
    "dim_upholstery": "upholstery_id,material,color,price_premium\n3,Cloth,Grey,0",
    "dim_shift": "shift_id,shift_name,start_time,end_time\n4,Night,22:00,06:00",
    "dim_supplier": """supplier_id,supplier_name,country,reliability_score,avg_lead_time_days,\
contract_start_date
1,"Acme, Inc.",Norway,90.5,10,2020-01-01""",
    "dim_part": """part_id,part_name,part_category,primary_supplier_id,unit_cost,complexity_score
1,Axle,Chassis,1,400.0,3""",
    "dim_workstation": """station_id,station_name,station_sequence_order,station_type,\
standard_cycle_time_minutes,max_capacity_per_shift
1,Bay 1,1,Chassis Assembly,24.0,20""",
    "dim_worker": """worker_id,worker_name,skill_level,hire_date,default_station_id,hourly_wage
1,Worker,Mid,2020-01-01,1,20.0""",
    "bridge_model_trim_bom": "bom_id,model_id,trim_id,part_id,quantity_required\n1,1,5,1,1",
    "fact_production_order": """order_id,model_id,trim_id,color_id,upholstery_id,order_date_id,\
planned_quantity,priority_level
1,1,5,2,3,20241230,1,Low""",
    "fact_production_unit": f"""unit_id,order_id,model_id,trim_id,color_id,upholstery_id,\
production_start_date_id,production_end_date_id,shift_id,final_qc_status,{",".join(MEASURES)}
car-1,1,1,5,2,3,20241230,20241230,4,Pass,1.01,560,400,50.02,12.5,462.51
car-2,1,1,5,99,3,20241230,20241230,4,Pass,0,0,0,0,0,0""",
    "fact_station_operation": """operation_id,unit_id,station_id,worker_id,shift_id,date_id,\
actual_cycle_time_minutes,standard_cycle_time_minutes,downtime_minutes,downtime_reason
1,car-1,1,1,4,20241230,30.0,24.0,0.0,
2,car-1,1,1,4,20241230,30.0,24.0,500.0,Machine Failure
3,car-2,1,1,4,20241230,30.0,24.0,0.0,""",
    "fact_defect": """defect_id,operation_id,unit_id,part_id,station_id,defect_type,severity,\
detected_date_id,resolution,rework_cost,rework_time_minutes
1,1,car-1,1.0,1,assembly,minor,20241230,rework,12.5,30.0""",
    "fact_material_usage": """usage_id,unit_id,part_id,supplier_id,quantity_used,\
unit_cost_at_time,total_cost
1,car-1,1,1,1,400.0,400.0""",
}


def make_row(table: TableSpec, key=None, **overrides) -> dict:
    """Return the table's valid default row, with optional key and column overrides."""
    defaults = dict(zip(table.columns, _DEFAULT_ROWS[table], strict=True))
    overrides = {
        _COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides | ({} if key is None else {table.key: key})


def csv_text(table: TableSpec, rows: Iterable[dict]) -> str:
    """Serialize rows as unquoted CSV, so a comma or quote in a value produces a malformed line."""
    lines = [table.data_columns]
    lines += [
        ["" if r[name] is None else str(r[name]) for name in lines[0]] for r in rows
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def make_delivery(
    file_id: int, table: TableSpec, content: Iterable[dict] | str | None, hour=0
) -> dict:
    """Build a delivered-file record from rows or raw CSV text."""
    text = (
        content
        if content is None or isinstance(content, str)
        else csv_text(table, content)
    )
    delivered_at = NOON + timedelta(hours=hour)
    return make_row(
        DELIVERED_FILES,
        file_id,
        table_name=table.name,
        delivered_at=delivered_at,
        csv_text=text,
    )


def write_rows(path: Path, table: TableSpec, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_plant(folder: Path, tables: Tables) -> str:
    """Write all raw tables. Master tables default to one valid row and fact tables to no rows."""
    for table in _DEFAULT_ROWS:
        default_rows = (
            [] if table.is_fact or table == DELIVERED_FILES else [make_row(table)]
        )
        write_rows(
            folder / f"{table.name}.parquet", table, tables.get(table, default_rows)
        )
    for table in (MASTER_FILES, FACT_FILES):
        write_rows(folder / f"{table.name}.parquet", table, [])
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or, for a single column, scalars."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def three_cars() -> Tables:
    """Build a plant with two stations and three cars, small enough to verify every metric by hand."""
    operation_times = [(22, 0), (10, 0), (18, 10), (14, 16), (30, 445), (6, 0)]
    date_ids = [DEFAULT_DATE_ID, DEFAULT_DATE_ID, 20241231]
    return {
        STATIONS: [
            make_row(STATIONS),
            make_row(
                STATIONS,
                2,
                station_name="Bay 2",
                station_sequence_order=2,
                station_type="Painting",
            ),
        ],
        WORKERS: [
            make_row(WORKERS),
            make_row(WORKERS, 2, default_station_id=2, hourly_wage=30.0),
        ],
        PARTS: [
            make_row(PARTS),
            make_row(PARTS, 2, part_name="Brace", unit_cost=100.0),
        ],
        BOM: [make_row(BOM), make_row(BOM, 2, part_id=2)],
        ORDERS: [make_row(ORDERS, planned_quantity=3)],
        UNITS: [
            make_row(
                UNITS,
                f"car-{n + 1}",
                color_name=color,
                production_start_date_id=date_ids[n],
            )
            for n, color in enumerate(["Red", "Blue", "Blue"])
        ],
        OPERATIONS: [
            make_row(
                OPERATIONS,
                n + 1,
                unit_id=f"car-{n // 2 + 1}",
                station_id=n % 2 + 1,
                worker_id=n % 2 + 1,
                date_id=date_ids[n // 2],
                actual=actual,
                standard=[20, 10][n % 2],
                downtime=downtime,
            )
            for n, (actual, downtime) in enumerate(operation_times)
        ],
        DEFECTS: [
            make_row(DEFECTS, 1, operation_id=3, unit_id="car-2", rework_cost=112.5),
            make_row(DEFECTS, 2, operation_id=4, unit_id="car-2", rework_cost=2.5)
            | {
                "station_id": 2,
                "part_id": None,
                "resolution": "accepted_with_deviation",
            },
            make_row(DEFECTS, 3, operation_id=5, unit_id="car-3", rework_cost=425.0)
            | {
                "detected_date_id": date_ids[2],
                "resolution": "scrap",
                "rework_time_minutes": 60,
            },
        ],
        USAGE: [
            make_row(
                USAGE,
                n,
                unit_id=f"car-{n // 2 + 1}",
                part_id=n % 2 + 1,
                total_cost=cost,
            )
            for n, cost in enumerate([400, 100] * 3)
        ],
    }


def make_messy_plant(seed: int) -> Tables:
    """Generate random, low-cardinality plant data with many ties, nulls, zeros and orphaned keys."""
    rng = random.Random(seed)

    def generate_rows(
        table: TableSpec, keys: Iterable, **choices: tuple[Sequence, Sequence]
    ) -> list[dict]:
        """Sample each column from its typical values or, occasionally, from its edge cases."""
        rows = []
        for key in keys:
            pools = {
                name: edge_cases if edge_cases and rng.random() < 0.12 else typical
                for name, (typical, edge_cases) in choices.items()
            }
            rows.append(
                make_row(
                    table,
                    key,
                    **{name: rng.choice(pool) for name, pool in pools.items()},
                )
            )
        if table.is_fact:
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        rng.shuffle(rows)
        return rows

    def id_choices(count: int) -> tuple[Sequence, Sequence]:
        return range(1, count + 1), [None, 999]

    def enum_choices(name: str) -> tuple[Sequence, Sequence]:
        misspelled = [ALLOWED_VALUES[name][0] + " ", ALLOWED_VALUES[name][-1].upper()]
        return ALLOWED_VALUES[name], [
            None,
            "",
            *misspelled,
            'free text,\n"on two lines"',
        ]

    names = [
        "Alder",
        "alder",
        "Öl, kalt",
        'say "hi"',
        " padded ",
        "two\nlines",
        "～",
        "😀",
        "",
    ]
    unit_ids = [f"car-{n}" for n in range(40)] + [
        "CAR-1",
        "car-1 ",
        "～",
        "😀",
        "test-body",
    ]
    unit_id_choices = (unit_ids + ["test-body"] * 20, [None, "stranger"])
    # Daylight saving time starts on the last typical date in the test session's time zone.
    date_choices = (
        [
            20240731,
            20241229,
            20241230,
            20250101,
            20260301,
            20260730,
            20260731,
            20250309,
        ],
        [None, 0, -1, 20250231, 20241301, 20250100, 20240730, 20260801, 2**31 - 1],
    )
    duration_choices = (
        [0.05, 0.1, 7.25, 10, 12.5, 19.99, 240],
        [None, 0, -10, -0.05, 480, 99999.99],
    )
    cost_choices = ([0.01, 0.5, 12.25, 100, 999.99], [None, 0, -12.25])
    start = datetime(2025, 3, 2, 2, 30)
    received_at_choices = (
        [
            start + timedelta(hours=hours)
            for hours in (0, 1, 167, 168, 169, 336, 900, 1100)
        ],
        [
            start + timedelta(hours=168, microseconds=1),
            start + timedelta(microseconds=999),
        ],
    )
    car_choices = {
        "model_id": id_choices(2),
        "trim_id": id_choices(6),
        "color_name": (["Red", "red", "Blue"], [None, ""]),
        "color_type": enum_choices("color_type"),
    }
    operation_choices = {
        "unit_id": unit_id_choices,
        "station_id": id_choices(14),
        "worker_id": id_choices(20),
        "shift_name": enum_choices("shift_name"),
        "date_id": date_choices,
        "actual": duration_choices,
        "standard": duration_choices,
        "downtime": ([0, 0, 0, 0.05, 10, 240], [None, -10]),
        "downtime_reason": enum_choices("downtime_reason"),
        "received_at": received_at_choices,
    }
    defect_choices = {
        "operation_id": ([*range(1, 600), *[7] * 200], [None, 9999]),
        "unit_id": unit_id_choices,
        "part_id": id_choices(8),
        "station_id": id_choices(14),
        "defect_type": enum_choices("defect_type"),
        "severity": enum_choices("severity"),
        "detected_date_id": date_choices,
        "resolution": enum_choices("resolution"),
        "rework_cost": cost_choices,
        "rework_time_minutes": duration_choices,
        "received_at": received_at_choices,
    }
    files = []
    for file_id in range(40):
        table, choices = rng.choice(
            [(OPERATIONS, operation_choices), (DEFECTS, defect_choices)]
        )
        keys = rng.sample(
            [*range(1, 12), *range(700, 740)], rng.choice([0, 1, 1, 1, 2, 9])
        )
        malformed_suffix = rng.choice(["", "", "", "\r\n\n", 'a,"b\n', "1,2\n"])
        text = csv_text(table, generate_rows(table, keys, **choices)) + malformed_suffix
        files.append(make_delivery(file_id, table, text, hour=rng.randrange(3)))

    station_types = [*DEFAULTS.quality.defect_types, "Painting", "Painting"]
    tables = {
        TRIMS: generate_rows(
            TRIMS,
            range(1, 7),
            trim_name=(["Base", "Comfort", "Luxury"], ["Fleet", "base"]),
            model_id=([1, 2], [3]),
            model_name=(names, []),
            engine_type=(["Petrol", "Petrol", "Electric"], ["electric"]),
            base_price=([23451.25, 31263.5, 100.5], [0.0]),
        ),
        SUPPLIERS: generate_rows(
            SUPPLIERS,
            range(1, 7),
            supplier_name=(names, []),
            reliability_score=([60, 77.77, 100], [None, 104.5, 300, -900]),
        ),
        PARTS: generate_rows(
            PARTS,
            range(1, 25),
            part_name=(names, []),
            part_category=(list(DEFAULTS.product.core_quotas), ["chassis"]),
            primary_supplier_id=id_choices(6),
            unit_cost=(cost_choices[0], [0.0]),
            complexity_score=(range(1, 11), [0, 40]),
        ),
        STATIONS: generate_rows(
            STATIONS,
            range(1, 15),
            station_name=([f"Bay {n}" for n in range(60)], names),
            station_sequence_order=(range(1, 40), [-1, 100]),
            station_type=(station_types, ["painting"]),
            standard=([7.4, 9.6, 18, 19.2, 24.5], [0.0]),
        ),
        WORKERS: generate_rows(
            WORKERS,
            range(1, 21),
            skill_level=enum_choices("skill_level"),
            default_station_id=id_choices(10),
            hourly_wage=([12, 24, 19.99], [None, -1]),
        ),
        BOM: generate_rows(
            BOM,
            range(1, 80),
            model_id=([1, 2], [999]),
            trim_id=(range(1, 6), [999]),
            part_id=(range(1, 25), [999]),
            quantity_required=([1, 2], [0, -1]),
        ),
        ORDERS: generate_rows(
            ORDERS,
            range(1, 30),
            **car_choices,
            order_date_id=date_choices,
            planned_quantity=([1, 2, 3, 10], [None, 0, -2, 130]),
            priority_level=enum_choices("priority_level"),
        ),
        UNITS: generate_rows(
            UNITS,
            [*unit_ids, "idle"],
            **car_choices,
            order_id=id_choices(25),
            production_start_date_id=date_choices,
            shift_name=enum_choices("shift_name"),
        ),
        OPERATIONS: generate_rows(OPERATIONS, range(1, 600), **operation_choices),
        DEFECTS: generate_rows(DEFECTS, range(1, 150), **defect_choices),
        USAGE: generate_rows(
            USAGE,
            range(1, 400),
            unit_id=unit_id_choices,
            part_id=id_choices(10),
            supplier_id=id_choices(3),
            quantity_used=([1, 2], [None, 0, -1]),
            total_cost=cost_choices,
        ),
        DELIVERED_FILES: files,
    }
    return {
        table: [*rows, *_make_high_risk_car().get(table, [])]
        for table, rows in tables.items()
    }


def _make_high_risk_car() -> Tables:
    """Build a valid car with high-risk operations, which the random data might otherwise lack."""
    trim_keys = {"model_id": 500, "trim_id": 500}
    operation = {
        "unit_id": "risky",
        "station_id": 500,
        "worker_id": 500,
        "shift_name": "Night",
    }
    return {
        TRIMS: [make_row(TRIMS, **trim_keys)],
        SUPPLIERS: [make_row(SUPPLIERS, 500, reliability_score=60)],
        PARTS: [make_row(PARTS, 500, primary_supplier_id=500, complexity_score=10)],
        STATIONS: [
            make_row(STATIONS, 500, station_name="Bay 500", station_sequence_order=50)
        ],
        WORKERS: [make_row(WORKERS, 500, skill_level="Junior", default_station_id=500)],
        BOM: [make_row(BOM, 500, part_id=500, **trim_keys)],
        ORDERS: [make_row(ORDERS, 500, **trim_keys)],
        UNITS: [make_row(UNITS, "risky", order_id=500, **trim_keys)],
        OPERATIONS: [
            make_row(OPERATIONS, 5000 + n, downtime=n, **operation) for n in range(3)
        ]
        * 3,
    }
