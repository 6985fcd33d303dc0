"""Data quality checks for the warehouse constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taktline.functions.columns import fingerprint, or_zero
from taktline.functions.frames import (
    aggregate_to_rows,
    create_local_dataframe,
    union_all,
)
from taktline.functions.layout import PartitionLayout
from taktline.operators.dimensions import calendar_days
from taktline.sources import schema
from taktline.sources.plant import Plant
from taktline.sources.schema import DATES, PLANT_TABLES, TableSpec, get_foreign_keys


@dataclass(frozen=True)
class Rule:
    """A constraint on a single column. Null values violate only ``not_null``."""

    column: str
    name: str
    is_broken: Column

    @property
    def label(self) -> Column:
        column = F.lit(self.column)
        name = F.lit(self.name)
        return F.struct(column.alias("column_name"), name.alias("rule_name"))


def get_row_rules(table: TableSpec) -> list[Rule]:
    """Return the row-level validation rules for the table."""
    rules = []
    for name in table.columns:
        value = F.col(name)
        if (table.name, name) not in schema.NULLABLE_COLUMNS:
            rules.append(Rule(name, "not_null", value.isNull()))
        if name in schema.POSITIVE_COLUMNS and name not in table.may_be_zero:
            rules.append(Rule(name, "positive", value <= 0))
        if name in schema.NON_NEGATIVE_COLUMNS or name in table.may_be_zero:
            rules.append(Rule(name, "non_negative", value < 0))
        if name in schema.VALUE_RANGES:
            rules.append(
                Rule(name, "range", ~value.between(*schema.VALUE_RANGES[name]))
            )
        if name in schema.ALLOWED_VALUES and name not in table.free_text:
            rules.append(
                Rule(name, "allowed", ~value.isin(*schema.ALLOWED_VALUES[name]))
            )
    return rules


def describe_violations(rules: Iterable[Rule]) -> Column:
    """The rules that a row breaks, as in ``unit_id: not_null; severity: allowed``; else null."""
    description = F.concat_ws(
        "; ", *[F.when(r.is_broken, f"{r.column}: {r.name}") for r in rules]
    )
    return F.nullif(description, F.lit(""))


def find_row_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return each row once per rule it violates, adding ``column_name`` and ``rule_name``."""
    rules = get_row_rules(table)
    violated_rules = F.array(*[F.when(rule.is_broken, rule.label) for rule in rules])
    has_violation = reduce(or_, [rule.is_broken for rule in rules])
    return df.filter(has_violation).select(
        F.inline(F.array_compact(violated_rules)), "*"
    )


def list_violations(plant: Plant) -> DataFrame:
    """List the distinct rule violations, with the row key and invalid value cast to strings."""

    def list_table_violations(table: TableSpec) -> DataFrame:
        map_entries = [
            (F.lit(name), F.col(name).cast("string")) for name in table.columns
        ]
        values_by_column = F.create_map(
            *[item for entry in map_entries for item in entry]
        )
        return find_row_violations(plant.raw(table), table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("key_value"),
            "column_name",
            "rule_name",
            values_by_column[F.col("column_name")].alias("value"),
        )

    return union_all(list_table_violations(table) for table in PLANT_TABLES).distinct()


def count_violations(plant: Plant) -> DataFrame:
    """Count the stored rows that violate each rule, scanning each table once."""

    def count_by_rule(table: TableSpec) -> DataFrame:
        aggregates = [
            {
                "table_name": table.name,
                "column_name": rule.column,
                "rule_name": rule.name,
                "n_violations": F.count_if(rule.is_broken),
            }
            for rule in get_row_rules(table)
        ]
        return aggregate_to_rows(plant.raw(table), aggregates)

    return union_all(count_by_rule(table) for table in PLANT_TABLES)


def find_duplicate_keys(plant: Plant) -> DataFrame:
    """Find keys shared by multiple stored rows. ``n_distinct_rows`` is 1 for exact duplicates."""

    def find_duplicates(table: TableSpec, key: tuple[str, ...]) -> DataFrame:
        def count_by_key(df: DataFrame) -> DataFrame:
            aggregates = F.sum("count").alias("n_rows"), F.count("*").alias(
                "n_distinct_rows"
            )
            return df.groupBy(*key, "content").count().groupBy(*key).agg(*aggregates)

        row_hash = fingerprint(table.columns).alias("content")
        keyed_rows = plant.raw(table).dropna(subset=key)
        return (
            PartitionLayout.of(keyed_rows, *key)
            .aggregate(keyed_rows.select(*key, row_hash), count_by_key)
            .filter(F.col("n_rows") > 1)
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(",".join(key)).alias("key_name"),
                F.concat_ws(",", *key).alias("key_value"),
                "n_rows",
                "n_distinct_rows",
            )
        )

    return union_all(
        find_duplicates(table, key)
        for table in PLANT_TABLES
        for key in table.unique_keys
    )


def count_orphans(plant: Plant) -> DataFrame:
    """Count orphaned stored rows and distinct orphaned values for each foreign key.

    Child values are pre-aggregated, so a hot key contributes only one row to the join.
    All relations share that join, with a numeric id identifying each parent column.
    """
    relations = [
        (table, key) for table in PLANT_TABLES for key in get_foreign_keys(table)
    ]
    targets = list(
        dict.fromkeys((key.parent, key.parent_column) for _, key in relations)
    )

    def select_foreign_keys(table: TableSpec) -> DataFrame:
        tagged_keys = [
            F.struct(
                F.lit(relation_id).alias("relation"),
                F.lit(targets.index((key.parent, key.parent_column))).alias("target"),
                *_normalize_key(table, key.column),
            )
            for relation_id, (child, key) in enumerate(relations)
            if child == table
        ]
        return plant.raw(table).select(F.inline(F.array(*tagged_keys))).dropna()

    def select_parent_keys(target_id: int, table: TableSpec, column: str) -> DataFrame:
        df = calendar_days(plant) if table == DATES else plant.raw(table)
        return df.select(
            F.lit(target_id).alias("target"), *_normalize_key(table, column)
        )

    join_keys = ["target", "id", "serial"]
    children = union_all(
        select_foreign_keys(table) for table in PLANT_TABLES if get_foreign_keys(table)
    )
    parents = union_all(
        select_parent_keys(target_id, *target)
        for target_id, target in enumerate(targets)
    )
    distinct_parents = PartitionLayout.of(parents, *join_keys).aggregate(
        parents, lambda df: df.distinct()
    )
    is_orphan = F.col("has_parent").isNull()
    counts = (
        children.groupBy("relation", *join_keys)
        .count()
        .join(distinct_parents.withColumn("has_parent", F.lit(True)), join_keys, "left")
        .groupBy("relation")
        .agg(
            F.sum("count").alias("n_checked"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("n_orphan_rows"),
            F.count_if(is_orphan).alias("n_orphan_values"),
        )
    )
    relation_names = create_local_dataframe(
        plant.spark,
        [
            (relation_id, table.name, key.column)
            for relation_id, (table, key) in enumerate(relations)
        ],
        "relation int, table_name string, column_name string",
    )
    filled_counts = [or_zero(name).alias(name) for name in counts.columns[1:]]
    return relation_names.join(counts, "relation", "left").select(
        "table_name", "column_name", *filled_counts
    )


def _normalize_key(table: TableSpec, column: str) -> list[Column]:
    """Normalize a numeric or string key to ``(id, serial)``, with a constant in the unused field."""
    if isinstance(table.schema[column].dataType, StringType):
        return [F.lit(0).cast("long").alias("id"), F.col(column).alias("serial")]
    return [F.col(column).cast("long").alias("id"), F.lit("").alias("serial")]
