"""The five reporting views, which analysts query by name and the dashboard imports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taktline.operators import costs, defects, labor, oee, units
from taktline.operators.dimensions import calendar_days
from taktline.operators.finalized import finalized_units
from taktline.operators.tallies import build_operation_tallies
from taktline.sources import normalized
from taktline.sources.plant import Plant
from taktline.sources.schema import DATES, DEFECTS, OPERATIONS, PLANT_TABLES, UNITS

VIEW_NAMES = (
    "vw_unit_summary",
    "vw_station_performance",
    "vw_defect_pareto",
    "vw_cost_breakdown",
    "vw_oee_daily",
)


def build_reporting_views(
    plant: Plant, finalized: DataFrame, tallies: DataFrame
) -> dict[str, DataFrame]:
    """Build the reporting views, keyed by name, from the finalized cars and operation tallies."""
    cars = units.get_finished_cars(plant, finalized)
    views = (
        cars.drop(units.EXACT_LABOR_COLUMN),
        labor.aggregate_station_days(plant, tallies),
        defects.enrich_defects(plant),
        costs.cost_breakdown(cars),
        oee.compute_daily_oee(plant, tallies),
    )
    return dict(zip(VIEW_NAMES, views, strict=True))


def register_catalog(plant: Plant) -> dict[str, DataFrame]:
    """Register the tables, calendar and reporting views as session temp views, and return them.

    Fact tables are deduplicated, operations and defects include ``month_id``, and cars include
    their measures. Tables from a warehouse with the normalized schema are registered as loaded.
    """
    finalized = finalized_units(plant)
    catalog = {table.name: plant.distinct(table) for table in PLANT_TABLES}
    catalog |= {table.name: plant.by_month(table) for table in (OPERATIONS, DEFECTS)}
    catalog[DATES.name] = calendar_days(plant)
    catalog[UNITS.name] = finalized.drop(units.EXACT_LABOR_COLUMN)
    if plant.supplied_calendar is not None:
        catalog |= {
            t.name: plant.stored_table(t.name, t.key).read() for t in normalized.TABLES
        }
    catalog |= build_reporting_views(plant, finalized, build_operation_tallies(plant))
    for name, df in catalog.items():
        df.createOrReplaceTempView(name)
    return catalog
