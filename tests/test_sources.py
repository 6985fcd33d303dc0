"""Tests for reading plant tables from CSV and the normalized layout, and for writing CSV."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from taktline import Plant, Workspace
from taktline.functions.frames import create_local_dataframe
from taktline.operators.loading import ConstraintViolation
from taktline.plans.dashboard import full_rebuild
from taktline.plans.warehouse import csv_table_export, warehouse_load
from taktline.sources.csv_tables import read_csv, read_csv_table, write_csv
from taktline.sources.schema import DEFECTS, OPERATIONS, PLANT_TABLES, UNITS, USAGE
from taktline.sources.tables import RAW_LINE, REJECTION_REASON
from tests.comparison import assert_results_equal
from tests.factory import NORMALIZED_FILES, values


def test_csv_round_trip_preserves_strings_and_numbers(spark, output):
    # Synthetic strings covering common CSV parsing edge cases.
    texts = [
        "a,b",
        '"',
        'x"y',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\r",
        " pad ",
        " ",
        "\t",
        "\\",
        '\\"',
    ]
    texts += ["#1", "Düse 治具 😀", "null", "", None, "x" * 100_000]
    numbers = [
        0.1,
        -0.0001,
        123456789.12,
        1 / 3,
        None,
        0.0,
        1e-5 / 3,
        1e300,
        1e16 / 3,
    ] * 2
    df = create_local_dataframe(
        spark, zip(texts, numbers, texts), "first string, x double, last string"
    )
    write_csv(df, output)
    assert_results_equal(read_csv(spark, output, df.schema), df)


def test_csv_writes_amounts_and_rates_without_scientific_notation(spark, output):
    numbers = {
        28856991.76: "28856991.76",
        -1.2e7: "-12000000.0",
        0.0005: "0.0005",
        100.0: "100.0",
    }
    write_csv(
        create_local_dataframe(spark, numbers.items(), "`x.y` double, text string"),
        output,
    )
    assert all(number == text for number, text in read_csv(spark, output).collect())


def test_exported_tables_can_be_read_as_source(spark, messy_source, output):
    csv_table_export(spark, messy_source, output)
    exported_plant = Plant(spark, Workspace(spark, output).tables.path)
    for table in PLANT_TABLES:
        assert_results_equal(
            exported_plant.raw(table), Plant(spark, messy_source).raw(table)
        )


def test_columns_are_resolved_by_name_and_cast_to_schema(spark, tmp_path):
    file = tmp_path / "rows.csv"
    file.write_text("note,part_id,operation_id\r\nx,12.0,9007199254740993\r\ny,,2\r\n")
    defects, operations = (
        read_csv_table(spark, str(file), t) for t in (DEFECTS, OPERATIONS)
    )
    assert values(defects, "operation_id", "part_id") == [
        (2, None),
        (9007199254740993, 12),
    ]
    assert values(operations, "downtime_minutes", "unit_id") == [(0.0, None)] * 2


def test_unparseable_value_raises_instead_of_becoming_null(spark, tmp_path):
    (tmp_path / "fact_defect.csv").write_text("defect_id,part_id\n1,12.5\n")
    with pytest.raises(
        PySparkException, match="fact_defect: part_id: unreadable: 1,12.5"
    ):
        Plant(spark, str(tmp_path)).raw(DEFECTS).select("defect_id").collect()


def test_file_and_directory_paths_return_same_rows(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('defect_id,severity\n1,"two\nlines"\n')
    for path in (tmp_path, tmp_path / "rows.csv"):
        assert values(read_csv_table(spark, str(path), DEFECTS), "severity") == [
            "two\nlines"
        ]
        assert read_csv_table(spark, str(path), DEFECTS, line_breaks=False).count() == 2


def test_load_quarantines_malformed_records(spark, three_car_source, output):
    # Synthetic malformed records: a decimal comma, missing fields and a non-numeric quantity.
    expected_rejections = {
        "7,car-1,1,1,1,10,50,10.50": "line: field count",
        "8,car-1,1": "line: field count",
        "9,car-1,1,1,two,10.5,10.5": "quantity_used: unreadable",
    }
    csv_table_export(spark, three_car_source, output)
    lines = [
        ",".join(USAGE.columns),
        *expected_rejections,
        *["10,car-1,1,1,1,10.5,10.5"] * 3,
    ]
    Path(output, "tables", f"{USAGE.name}.csv", "more.csv").write_text("\n".join(lines))
    with pytest.raises(ConstraintViolation, match=f"3 in {USAGE.name}"):
        warehouse_load(spark, f"{output}/tables", output, strict=True)
    assert (USAGE.name, 12, 2, 3, 7) in warehouse_load(
        spark, f"{output}/tables", output
    ).collect()
    quarantine_df = Workspace(spark, output).plant_table(USAGE).quarantine()
    assert {
        line.strip(): reason
        for line, reason in values(quarantine_df, RAW_LINE, REJECTION_REASON)
    } == expected_rejections


def test_normalized_layout_runs_end_to_end(spark, tmp_path):
    for name, text in NORMALIZED_FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)
    units = Plant(spark, str(tmp_path)).units
    assert values(units, "unit_id", "color_name", "upholstery_color", "shift_name") == [
        ("car-1", "Red", "Grey", "Night"),
        ("car-2", None, "Grey", "Night"),
    ]
    assert full_rebuild(spark, str(tmp_path)).collect() == [
        (2024, 12, 1, 462.5, 1, 50.0, 0.0429)
    ]

    colors_csv = (
        NORMALIZED_FILES["dim_color"]
        + "\n2,Red,Solid,0\n99,Tan,Solid,0\n99,Blue,Solid,0"
    )
    (tmp_path / "dim_color.csv").write_text(colors_csv)
    assert values(Plant(spark, str(tmp_path)).raw(UNITS), "color_name") == [None, "Red"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_defect"):
        Plant(spark, str(tmp_path)).raw(DEFECTS)
    with pytest.raises(LookupError, match="fact_defect"):
        Plant(spark).raw(DEFECTS)
