"""Filter facts to the reporting scope: rows with a known station and a date in the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taktline.functions.dates import to_calendar_date, date_attributes
from taktline.sources.plant import Plant
from taktline.sources.schema import STANDARD_CYCLE_TIME

STATION_COLUMNS = ("station_id", "station_name", "station_type")


def filter_to_scope(
    rows: DataFrame, plant: Plant, date_id: str = "date_id"
) -> DataFrame:
    """Keep in-scope rows and add station attributes, ``full_date`` and date attributes.

    Accepts either fact rows or aggregates by station and date id, which are cheaper to process.
    """
    dated_df = with_day(rows, plant, date_id).dropna(subset="full_date")
    return dated_df.join(plant.stations.drop(STANDARD_CYCLE_TIME), "station_id")


def with_day(
    rows: DataFrame, plant: Plant, date_id: str, prefix: str = ""
) -> DataFrame:
    """Add prefixed calendar columns for a date id, or nulls if it is not in the calendar."""
    if (calendar_df := plant.supplied_calendar) is not None:
        prefixed_df = calendar_df.toDF(
            date_id, *(prefix + name for name in calendar_df.columns[1:])
        )
        return rows.join(prefixed_df, date_id, "left")
    date_column = f"{prefix}full_date"
    dated_df = rows.withColumn(
        date_column, to_calendar_date(date_id, plant.settings.calendar)
    )
    return dated_df.withColumns(
        {prefix + name: value for name, value in date_attributes(date_column).items()}
    )
