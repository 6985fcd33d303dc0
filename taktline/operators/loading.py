"""Atomic loading of a set of related tables into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from taktline.functions.columns import or_zero
from taktline.functions.frames import create_local_dataframe
from taktline.functions.joins import is_small
from taktline.functions.layout import PartitionLayout
from taktline.functions.parallel import run_concurrently
from taktline.operators import screening
from taktline.settings import CalendarSettings
from taktline.sources.schema import ForeignKey, TableSpec
from taktline.sources.tables import (
    N_COPIES,
    RAW_LINE,
    REJECTION_REASON,
    WriteMode,
    TableVersion,
)
from taktline.sources.workspace import Workspace

_COUNT_COLUMNS = ("n_rows", "n_malformed", "n_repeated", "n_rejected", "n_loaded")


class ConstraintViolation(Exception):
    """Raised in strict mode when rows violate a constraint."""


@dataclass(frozen=True)
class StagedLoad:
    """Validated tables that have been staged but are not yet visible to readers."""

    workspace: Workspace
    versions: Mapping[TableSpec, TableVersion]
    counts: Mapping[TableSpec, Row]

    @classmethod
    def write(
        cls,
        workspace: Workspace,
        tables: Mapping[TableSpec, Sequence[ForeignKey]],
        inputs: Mapping[TableSpec, DataFrame],
        calendar: CalendarSettings | None = None,
    ) -> StagedLoad:
        """Validate and stage the tables in dependency order, independent ones concurrently.

        Date IDs are validated against ``calendar``, unless the calendar is itself being loaded.
        Resolving key conflicts costs an extra shuffle that a feed's fact tables rarely need, so
        they are first staged without it. The load is rerun only if the counts show duplicate keys.
        """
        specs_to_resolve = {
            t
            for t in tables
            if not t.is_fact or screening.POSITION_COLUMN in inputs[t].columns
        }
        versions: dict[TableSpec, TableVersion] = {}
        valid_dfs: dict[TableSpec, DataFrame] = {}
        layout_tasks = [
            partial(screening.key_layout, inputs[spec], spec) for spec in tables
        ]
        layouts = dict(
            zip(tables, run_concurrently(workspace.spark, layout_tasks), strict=True)
        )

        def stage_table(spec: TableSpec) -> None:
            parent_dfs = {
                fk: valid_dfs[fk.parent] for fk in tables[spec] if fk.parent in tables
            }
            df = screening.validate_rows(
                inputs[spec], spec, parent_dfs, calendar, layouts[spec]
            )
            if spec in specs_to_resolve:
                df = screening.resolve_key_conflicts(df, spec)
            versions[spec] = workspace.plant_table(spec).stage(df, WriteMode.REPLACE)
            valid_dfs[spec] = workspace.plant_table(spec).read(versions[spec])

        dependencies = {
            spec: {fk.parent for fk in foreign_keys} & tables.keys()
            for spec, foreign_keys in tables.items()
        }
        while True:
            sorter = TopologicalSorter(dependencies)
            sorter.prepare()
            while ready_specs := sorter.get_ready():
                run_concurrently(
                    workspace.spark,
                    [partial(stage_table, spec) for spec in ready_specs],
                )
                sorter.done(*ready_specs)
            count_tasks = [
                partial(
                    _count_staged_rows,
                    t,
                    versions[t],
                    layouts[t],
                    t in specs_to_resolve,
                )
                for t in tables
            ]
            counts = dict(
                zip(tables, run_concurrently(workspace.spark, count_tasks), strict=True)
            )
            specs_with_conflicts = {
                spec for spec, row in counts.items() if row.n_keys < row.n_loaded
            }
            if not specs_with_conflicts:
                return cls(workspace, versions, counts)
            specs_to_resolve |= specs_with_conflicts

    def summary(self, *, strict: bool) -> DataFrame:
        """Return each table's row counts by load outcome.

        With ``strict``, raise :class:`ConstraintViolation` if any row is malformed or rejected.
        """
        invalid_counts = {
            spec.name: row.n_malformed + row.n_rejected
            for spec, row in self.counts.items()
        }
        if strict and any(invalid_counts.values()):
            details = ", ".join(
                f"{count} in {name}" for name, count in invalid_counts.items() if count
            )
            raise ConstraintViolation(f"rows break the constraints: {details}")
        rows = [
            (spec.name, *row[: len(_COUNT_COLUMNS)])
            for spec, row in self.counts.items()
        ]
        schema = ", ".join(
            ["table_name string", *(f"{name} long" for name in _COUNT_COLUMNS)]
        )
        return create_local_dataframe(self.workspace.spark, rows, schema)

    def publish(self, *extra_versions: TableVersion) -> None:
        """Replace the warehouse contents with the staged tables and any ``extra_versions``."""
        self.workspace.reset([*self.versions.values(), *extra_versions])


def _count_staged_rows(
    table: TableSpec, version: TableVersion, layout: PartitionLayout, is_settled: bool
) -> Row:
    """Count rows by load outcome, and distinct loaded keys, from the staged files.

    No key has more staged rows than input rows, so the input's ``layout`` still bounds task size.
    """
    n_copies = F.col(N_COPIES)
    is_parsed = F.col(RAW_LINE).isNull()
    is_loaded = F.col(REJECTION_REASON).isNull()
    count_exprs = (
        F.sum(n_copies),
        F.sum(F.when(~is_parsed, n_copies)),
        F.sum(F.when(is_parsed, n_copies - 1)),
        F.count_if(is_parsed & ~is_loaded),
        F.count_if(is_loaded),
    )
    staged_df = version.written()
    loaded_key = F.when(is_loaded, F.col(table.key))
    if is_settled:
        n_keys = F.count(loaded_key)
    elif is_small(staged_df):
        n_keys = F.count_distinct(loaded_key)
    else:
        keys_df = staged_df.select(loaded_key.alias(table.key)).dropna()
        distinct_keys_df = layout.aggregate(keys_df, lambda df: df.distinct())
        n_keys = F.lit(distinct_keys_df.count())
    return (
        staged_df.agg(*map(or_zero, (*count_exprs, n_keys)))
        .toDF(*_COUNT_COLUMNS, "n_keys")
        .first()
    )
