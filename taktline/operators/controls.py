"""Row counts and control totals for reconciling runs or copies of the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import fingerprint, or_zero
from taktline.functions.dates import to_calendar_date
from taktline.functions.exact import exact_sum, to_wide_decimal
from taktline.functions.frames import union_all
from taktline.settings import CalendarSettings
from taktline.sources.plant import Plant
from taktline.sources.schema import DOWNTIME


def count_table_rows(
    tables: Mapping[str, DataFrame], column: str = "n_rows"
) -> DataFrame:
    """Return the row count of each named table, including empty tables."""
    # One uncounted placeholder row per table lets a single aggregation cover empty tables too.
    spark = next(iter(tables.values())).sparkSession
    placeholders = spark.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    tagged_tables = [
        df.select(F.lit(name).alias("table_name"), F.lit(True).alias("is_row"))
        for name, df in tables.items()
    ]
    return (
        union_all([placeholders, *tagged_tables])
        .groupBy("table_name")
        .agg(F.count("is_row").alias(column))
    )


def checksum(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and an order-independent sum of row hashes."""
    hash_sum = F.sum(to_wide_decimal(fingerprint(df.columns)))
    return df.agg(F.count("*").alias("n_rows"), hash_sum.alias("checksum"))


def control_totals(plant: Plant) -> DataFrame:
    """Return a single row of totals over all deduplicated fact tables, including invalid rows."""
    n_rows = F.count("*")
    table_totals = union_all(
        [
            plant.orders.agg(
                n_rows.alias("n_orders"),
                F.sum("planned_quantity").alias("planned_units"),
            ),
            plant.units.agg(n_rows.alias("n_units")),
            plant.operations.agg(
                n_rows.alias("n_operations"),
                F.count_if(F.col(DOWNTIME) > 0).alias("n_downtime_events"),
            ),
            plant.defects.agg(n_rows.alias("n_defects")),
            plant.usage.agg(
                n_rows.alias("n_usage_rows"),
                exact_sum("total_cost").alias("material_spend"),
            ),
        ]
    )
    totals = table_totals.agg(
        *[or_zero(F.max(name)).alias(name) for name in table_totals.columns]
    )
    return totals.select(
        "n_orders",
        "planned_units",
        "n_units",
        "n_operations",
        "n_downtime_events",
        F.try_divide(100 * F.col("n_downtime_events"), "n_operations").alias(
            "downtime_pct"
        ),
        "n_defects",
        F.try_divide(100 * F.col("n_defects"), "n_operations").alias("defect_pct"),
        "n_usage_rows",
        "material_spend",
    )


def summarize_arrivals(
    accepted: DataFrame, quarantined: DataFrame, calendar: CalendarSettings
) -> DataFrame:
    """Count accepted, quarantined and late-arriving operations per received date.

    An accepted operation is late if it was received more than one day after its event date.
    """
    received_date = F.col("received_at").cast("date")
    is_late = F.datediff(received_date, to_calendar_date("date_id", calendar)) > 1
    outcomes = [
        accepted.select(
            "received_at", F.lit(True).alias("is_accepted"), is_late.alias("is_late")
        ),
        quarantined.select("received_at", F.lit(False).alias("is_accepted")),
    ]
    return (
        union_all(outcomes)
        .groupBy(received_date.alias("received_date"))
        .agg(
            F.count_if("is_accepted").alias("n_accepted"),
            F.count_if(~F.col("is_accepted")).alias("n_quarantined"),
            F.count_if("is_late").alias("n_late"),
        )
    )
