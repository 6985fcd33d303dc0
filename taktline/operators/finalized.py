"""The warehouse's finalized units table and its staleness checks.

Each table version records the input table versions and settings it was built from. Jobs that
change operations or defects also record the affected unit IDs, so that only those units need to
be finalized again.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import scaled, to_wide_decimal
from taktline.operators import units
from taktline.sources.plant import Plant
from taktline.sources.schema import DEFECTS, OPERATIONS, UNITS, USAGE, WORKERS
from taktline.sources.tables import WriteMode, Table
from taktline.sources.workspace import Workspace

FINALIZED_UNITS = "finalized_unit"
PENDING_UNITS = "pending_unit"

_INPUT_TABLES = (UNITS, OPERATIONS, DEFECTS, USAGE, WORKERS)
_TRACKED = "tracked"
# Operations and defects are merged concurrently, but the pending table supports only one writer.
_PENDING_LOCK = threading.Lock()


def finalized_units(plant: Plant) -> DataFrame:
    """Return all units with their measures, from storage if up to date and recomputed otherwise."""
    if (booked_df := plant.booked_units) is not None:
        exact_labor = (
            to_wide_decimal(scaled("total_labor_cost")) * units.LABOR_UNITS_PER_CENT
        )
        derived_columns = {
            "is_final": F.lit(True),
            units.EXACT_LABOR_COLUMN: exact_labor,
        }
        return booked_df.withColumns(derived_columns).select(*units.FINALIZED_COLUMNS)
    table = plant.stored_table(FINALIZED_UNITS, "unit_id")
    if (
        table
        and (current_versions := get_input_versions(plant))
        and current_versions == _read_recorded_input_versions(table)
    ):
        return table.read()
    return units.finalize(plant)


def get_input_versions(plant: Plant) -> dict[str, str]:
    """Return the settings and the latest version of each input table.

    The result is empty if the plant has been altered or any input is missing from the warehouse.
    """
    tables = [plant.stored_table(spec.name) for spec in _INPUT_TABLES]
    if not (plant.is_unaltered and all(tables)):
        return {}
    settings = plant.settings
    versions = {table.folder.name: table.changes()[-1].folder.name for table in tables}
    return versions | {
        "settings": repr((settings.calendar, settings.line, settings.costing))
    }


def publish(
    table: Table, df: DataFrame, mode: WriteMode, input_versions: dict[str, str]
) -> None:
    """Publish finalized units along with their lineage from :func:`get_input_versions`."""
    version = table.stage(df, mode)
    (version.folder / "_basis.json").write_text(json.dumps(input_versions))
    version.publish()
    table.compact_if_due()


def has_untracked_changes(table: Table, warehouse: Plant) -> bool:
    """Return whether the settings or inputs changed without the affected units being recorded."""
    recorded_versions = _read_recorded_input_versions(table)
    current_versions = get_input_versions(warehouse)
    if recorded_versions.get("settings") != current_versions.get("settings"):
        return True
    return any(
        version.folder.name > recorded_versions[spec.name] and version.label != _TRACKED
        for spec in (_INPUT_TABLES if current_versions else ())
        for version in warehouse.stored_table(spec.name).changes()
    )


def write_tracked_facts(
    workspace: Workspace, table: Table, df: DataFrame, mode: WriteMode
) -> DataFrame:
    """Append or upsert operations or defects, marking the affected units as pending first.

    Both current and previous unit IDs count as affected. Returns the rows as read back from the
    written files.
    """
    version = table.stage(df, mode, _TRACKED)
    changed_df = version.written()
    if not changed_df.isEmpty():
        unit_id_columns = [
            name
            for name in ("unit_id", "previous_unit_id")
            if name in changed_df.columns
        ]
        affected_units_df = changed_df.select(
            F.explode(F.array(*unit_id_columns)).alias("unit_id")
        )
        with _PENDING_LOCK:
            workspace.table(PENDING_UNITS).append(affected_units_df.dropna().distinct())
        version.publish()
        table.compact_if_due()
    return changed_df


def _read_recorded_input_versions(table: Table) -> dict[str, str]:
    metadata_path = table.changes()[-1].folder / "_basis.json"
    return json.loads(metadata_path.read_text()) if metadata_path.exists() else {}
