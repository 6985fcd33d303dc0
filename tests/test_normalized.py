"""Tests for loading, auditing and pricing with the normalized schema. Malformed lines are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from math import ceil

import pyarrow.parquet as pq
import pytest

from taktline import Workspace
from taktline.operators.loading import ConstraintViolation
from taktline.plans.normalized import (
    normalized_load,
    option_margin_report,
    stored_unit_audit,
)
from taktline.sources import normalized, schema
from taktline.sources.deliveries import parse_large_files
from taktline.sources.folders import HadoopPath
from taktline.sources.schema import ACTUAL_CYCLE_TIME, DOWNTIME, MEASURES
from taktline.sources.tables import RAW_LINE, REJECTION_REASON
from tests.factory import NORMALIZED_FILES, values

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",]*'


def reference_split_fields(line: str) -> list[str] | None:
    raw_fields = re.findall(f"({_FIELD_PATTERN}),", line + ",")
    unquoted = [
        text[1:-1].replace('""', '"') if text[:1] == '"' else text
        for text in raw_fields
    ]
    return unquoted if ",".join(raw_fields) == line else None


def reference_parse_value(column: str, data_type: str, text: str):
    text = (
        {"True": "1", "False": "0"}.get(text, text) if column == "is_weekend" else text
    )
    if not text or data_type == "string":
        return text or None
    if data_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return date.fromisoformat(text)
    limit = {"int": 2**31, "bigint": 2**63, "double": 2**1024}.get(data_type, 0)
    number_pattern = (
        r"-?[0-9]+(\.[0-9]+)?" if data_type == "double" else r"-?[0-9]+(\.0)?"
    )
    if not (re.fullmatch(number_pattern, text) and -limit <= Fraction(text) < limit):
        raise ValueError(text)
    return Fraction(text)


def is_valid_row(table, row: dict, loaded_tables: dict) -> bool:
    for column, value in row.items():
        if value is None:
            is_valid = column == "downtime_reason" or (table, column) == (
                normalized.DEFECTS,
                "part_id",
            )
        elif (
            table == normalized.UNITS
            and column in MEASURES
            or column in schema.NON_NEGATIVE_COLUMNS
        ):
            is_valid = value >= 0
        elif column in schema.VALUE_RANGES:
            is_valid = (
                schema.VALUE_RANGES[column][0]
                <= value
                <= schema.VALUE_RANGES[column][1]
            )
        elif column in schema.ALLOWED_VALUES:
            is_valid = column == "shift_name" or value in schema.ALLOWED_VALUES[column]
        elif column.endswith("_id") and column != table.key:
            is_valid = value in loaded_tables["_".join(column.split("_")[-2:])]
        else:
            is_valid = column not in schema.POSITIVE_COLUMNS or value > 0
        if not is_valid:
            return False
    return True


@pytest.fixture(scope="module")
def plain_load(small_source) -> tuple[list[tuple], dict[str, dict]]:
    """Load the sample plant in pure Python and return the load counts and rows by primary key."""
    file_specs = (normalized.MASTER_FILES, normalized.FACT_FILES)
    file_tables = [
        pq.read_table(f"{small_source}/{table.name}.parquet") for table in file_specs
    ]
    files = [file for table in file_tables for file in table.to_pylist()]
    counts, loaded_tables = [], {}
    for table in normalized.TABLES:
        n_lines, row_counts = 0, Counter()
        for file in sorted(files, key=lambda file: file["file_id"]):
            header, *lines = re.split(r"\r?\n", file["csv_text"])
            for line in filter(None, lines if file["table_name"] == table.name else ()):
                n_lines += 1
                try:
                    pairs = list(
                        zip(
                            reference_split_fields(header),
                            reference_split_fields(line),
                            strict=True,
                        )
                    )
                    raw_values = defaultdict(str, [(DOWNTIME, "0"), *reversed(pairs)])
                    column_types = [
                        (field.name, field.dataType.simpleString())
                        for field in table.schema
                    ]
                    row_counts[
                        tuple(
                            reference_parse_value(column, data_type, raw_values[column])
                            for column, data_type in column_types
                        )
                    ] += 1
                except (TypeError, ValueError):
                    continue
        first_row_by_key = {}
        for row in (
            dict(zip(table.columns, parsed_values)) for parsed_values in row_counts
        ):
            if is_valid_row(table, row, loaded_tables):
                first_row_by_key.setdefault(row[table.key], row)
        unique_index, loaded_tables[table.key] = {}, {}
        for key, row in sorted(first_row_by_key.items()):
            unique_keys = [
                (columns, *(row[column] for column in columns))
                for columns in table.further_keys
            ]
            if all(
                [
                    unique_index.setdefault(unique_key, key) == key
                    for unique_key in unique_keys
                ]
            ):
                loaded_tables[table.key][key] = row
        n_parsed = row_counts.total()
        n_distinct = len(row_counts)
        n_loaded = len(loaded_tables[table.key])
        dropped_counts = (
            n_lines - n_parsed,
            n_parsed - n_distinct,
            n_distinct - n_loaded,
        )
        counts.append((table.name, n_lines, *dropped_counts, n_loaded))
    return sorted(counts), loaded_tables


@pytest.fixture(scope="module")
def sample_load(spark, small_source, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("normalized"))
    return (
        normalized_load(spark.newSession(), small_source, output),
        f"{output}/warehouse",
    )


def test_load_counts_match_reference(sample_load, plain_load):
    assert values(sample_load[0], *sample_load[0].columns) == plain_load[0]


def test_audit_matches_reference(spark, sample_load, plain_load):
    loaded_tables = plain_load[1]
    facts = defaultdict(list)
    expected = []
    for key in ("operation_id", "usage_id", "defect_id"):
        for row in loaded_tables[key].values():
            facts[key, row["unit_id"]].append(row)
    date_ids = sorted(loaded_tables["date_id"])
    for unit_id, unit in loaded_tables["unit_id"].items():
        operations, parts, defects = (
            facts[key, unit_id] for key in ("operation_id", "usage_id", "defect_id")
        )
        minutes = sum(op[ACTUAL_CYCLE_TIME] + op[DOWNTIME] for op in operations)
        wages = sum(
            op[ACTUAL_CYCLE_TIME]
            * loaded_tables["worker_id"][op["worker_id"]]["hourly_wage"]
            for op in operations
        )
        costs = [
            sum(part["total_cost"] for part in parts) if parts else None,
            wages / 24 if operations else None,
            sum(defect["rework_cost"] for defect in defects),
        ]
        durations = (
            [sum(op[ACTUAL_CYCLE_TIME] for op in operations) / 60, minutes]
            if operations
            else [None, None]
        )
        totals = [*durations, *costs, None if None in costs else round(sum(costs), 2)]
        for measure, total in zip(MEASURES, totals, strict=True):
            if total is None or abs(total - unit[measure]) > Fraction(1, 100):
                stored_and_recomputed = float(unit[measure]), total and float(total)
                expected.append((unit_id, measure, *stored_and_recomputed, None, None))
        start_index = date_ids.index(unit["production_start_date_id"])
        end_date_id = date_ids[
            min(start_index + max(ceil(minutes / 480) - 1, 0), len(date_ids) - 1)
        ]
        if end_date_id != (stored_end_date_id := unit["production_end_date_id"]):
            expected.append(
                (
                    unit_id,
                    "production_end_date_id",
                    stored_end_date_id,
                    end_date_id,
                    None,
                    None,
                )
            )
        resolutions = {defect["resolution"] for defect in defects}
        status = (
            "Fail"
            if "scrap" in resolutions
            else "Rework" if "rework" in resolutions else "Pass"
        )
        if status != unit["final_qc_status"]:
            expected.append(
                (
                    unit_id,
                    "final_qc_status",
                    None,
                    None,
                    unit["final_qc_status"],
                    status,
                )
            )
    findings_df = stored_unit_audit(spark, sample_load[1])
    assert expected and values(findings_df, *findings_df.columns) == sorted(expected)


def test_margin_report_covers_all_loaded_units(spark, sample_load, plain_load):
    units = plain_load[1]["unit_id"].values()
    margins_df = option_margin_report(spark, sample_load[1])
    assert sum(values(margins_df, "n_units")) == len(units)
    expected_cost = float(sum(unit["total_cost"] for unit in units))
    assert sum(values(margins_df, "total_cost")) == pytest.approx(
        expected_cost, rel=1e-12
    )


def test_csv_directory_matches_hand_computed_results(spark, tmp_path, output):
    session = spark.newSession()
    source = tmp_path / "plant"
    extra_lines = {
        "dim_color": "\n2,Blue,Solid,0\n2.0,Red,Solid,50.00\n7,Red,Pearl,0\n8,Tan,Solid,-1\n9,x",
        "dim_date": "\n20250231,2025-02-31,2025,1,2,February,9,Monday,0",
    }
    source.mkdir()
    for table_name, text in NORMALIZED_FILES.items():
        (source / f"{table_name}.csv").write_text(
            text + extra_lines.get(table_name, "")
        )
    with pytest.raises(ConstraintViolation, match="4 in dim_color"):
        normalized_load(session, str(source), output, strict=True)
    assert Workspace(spark, output).table_names() == []

    assert ("dim_color", 6, 1, 1, 3, 1) in normalized_load(
        session, str(source), output
    ).collect()
    quarantine_df = Workspace(spark, output).table("dim_color").quarantine()
    assert values(quarantine_df, "color_name", RAW_LINE, REJECTION_REASON) == [
        (None, "9,x", "line: field count"),
        ("Blue", None, "color_id: unique"),
        ("Red", None, "color_name: unique"),
        ("Tan", None, "price_premium: non_negative"),
    ]
    assert len(session.catalog.listTables()) >= 16 + 5
    summary_df = session.table("vw_unit_summary")
    units = values(summary_df, "color_name", "total_cost", "production_end_date")
    assert units == [("Red", 462.51, date(2024, 12, 30))]
    assert values(session.table("vw_oee_daily"), "n_ops", "n_defects") == [(2, 1)]

    # The unit spent 560 minutes on the line, so production ends on the next date in dim_date.
    findings_df = stored_unit_audit(spark, f"{output}/warehouse")
    columns = ("column_name", "stored_value", "recomputed_value", "recomputed_status")
    assert values(findings_df, *columns) == [
        ("final_qc_status", None, None, "Rework"),
        ("production_end_date_id", 20241230, 20250102, None),
        ("total_labor_cost", 50.02, 50.0, None),
    ]
    margin = option_margin_report(spark, str(source)).first()
    assert margin[4:9] == ("Alder", "Base", "Red", "Cloth", "Grey")
    assert margin[9:14] == (20150.5, 1, 462.51, 0, 19687.99)
    assert margin.margin_pct == pytest.approx(100 * 19687.99 / 20150.5)


def test_splitting_large_files_preserves_headers_and_line_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = "".join(f"{color_id},x\r\n" for color_id in range(1000))
    (tmp_path / "a.csv").write_bytes(f"color_id,color_name\r\n{lines}\r\n".encode())
    (tmp_path / "b.csv").write_text("color_name,color_id\ny,1000")
    parsed_df = parse_large_files(HadoopPath(spark, str(tmp_path)), normalized.COLORS)
    sorted_rows = (
        parsed_df.orderBy("file_id", "line_no")
        .select("color_id", "color_name")
        .collect()
    )
    assert sorted_rows == [*((color_id, "x") for color_id in range(1000)), (1000, "y")]
    assert parse_large_files(
        HadoopPath(spark, f"{tmp_path}/none"), normalized.COLORS
    ).isEmpty()
