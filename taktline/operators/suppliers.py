"""Supplier quality metrics and containment analysis for defective deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import to_calendar_date
from taktline.functions.exact import exact_sum, rounded_ratio
from taktline.functions.frames import aggregate_to_rows
from taktline.functions.joins import lookup
from taktline.sources.plant import Plant
from taktline.sources.schema import DEFECTS, USAGE

_INSTALLATION_KEYS = ["unit_id", "part_id"]
# Relative standard deviation for approx_count_distinct; a 5% error is about five sigma.
_REACH_RELATIVE_ERROR = 0.01


def compute_part_defect_rates(plant: Plant) -> DataFrame:
    """Return defects per 1,000 installations and the primary supplier for each part with defects.

    Each usage row counts as one installation, regardless of quantity or supplier.
    """
    defect_counts = plant.defects.groupBy("part_id").agg(
        F.count("*").alias("n_defects")
    )
    installation_counts = plant.usage.groupBy("part_id").agg(
        F.count("*").alias("n_installations")
    )
    parts = plant.parts.join(
        plant.suppliers, F.col("primary_supplier_id") == F.col("supplier_id")
    )
    rate = rounded_ratio(
        1000 * F.col("n_defects"), "n_installations", 2, half_even=True
    )
    return (
        defect_counts.dropna(subset="part_id")
        .join(installation_counts, "part_id", "left")
        .join(parts, "part_id", "left")
        .select(
            "part_id",
            "part_name",
            "part_category",
            "supplier_name",
            "reliability_score",
            "complexity_score",
            "n_installations",
            "n_defects",
            rate.alias("defect_rate_per_1000_installs"),
        )
    )


def compute_defect_rate_correlations(defect_rates: DataFrame) -> DataFrame:
    """Return the Pearson correlation of part defect rates with reliability and with complexity.

    Expects the output of :func:`compute_part_defect_rates`.
    """
    rows = []
    for score_column in ("reliability_score", "complexity_score"):
        pair = (F.col(score_column), F.col("defect_rate_per_1000_installs"))
        x, y = (
            F.when(pair[0].isNotNull() & pair[1].isNotNull(), column) for column in pair
        )
        # If either column is constant, the built-in corr fails or divides by floating-point noise.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = F.when(
            both_vary, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
        )
        rows.append(
            {
                "driver": score_column,
                "n_parts": F.count(x),
                "correlation": F.round(correlation, 3),
            }
        )
    return aggregate_to_rows(defect_rates, rows)


def build_scorecard(plant: Plant) -> DataFrame:
    """Return spend, second-source installations and defective installations for every supplier."""
    defect_keys = plant.raw(DEFECTS).select(*_INSTALLATION_KEYS).dropna().distinct()
    usage = lookup(
        plant.distinct(USAGE, *_INSTALLATION_KEYS, "supplier_id", "total_cost"),
        defect_keys.withColumn("is_faulty", F.lit(True)),
        _INSTALLATION_KEYS,
        row_id="usage_id",
        sample_from=plant.raw(USAGE),
    )
    is_second_source = F.col("primary_supplier_id") != F.col("supplier_id")
    supplier_totals = (
        usage.join(plant.parts, "part_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_installations"),
            exact_sum("total_cost").alias("spend"),
            F.count_if(is_second_source).alias("n_second_source"),
            F.count("is_faulty").alias("n_defective"),
        )
    )
    rate = F.try_divide(1000 * F.col("n_defective"), "n_installations")
    return (
        plant.suppliers.select("supplier_id", "supplier_name", "reliability_score")
        .join(supplier_totals, "supplier_id", "left")
        .fillna(0, supplier_totals.columns[1:])
        .withColumn("defective_per_1000", rate)
    )


def compute_containment(plant: Plant) -> DataFrame:
    """For each critical defect, count the other cars with the same part and supplier.

    Only cars started within ``containment_days`` before or after the defective car count. To avoid
    a self-join, cars are counted per part, supplier and start date, then summed over a range window.
    """
    part_supplier_keys = ["part_id", "supplier_id"]
    window_days = plant.settings.quality.containment_days
    start_date = to_calendar_date("production_start_date_id", plant.settings.calendar)
    cars = plant.units.select("unit_id", start_date.alias("start_date")).dropna()
    installations = (
        plant.raw(USAGE)
        .select("unit_id", *part_supplier_keys)
        .dropna()
        .distinct()
        .join(cars, "unit_id")
    )
    date_window = Window.partitionBy(*part_supplier_keys).orderBy(
        F.unix_date("start_date")
    )
    range_window = date_window.rangeBetween(-window_days, window_days)
    suspect_counts = (
        installations.groupBy(*part_supplier_keys, "start_date")
        .count()
        .select(
            *part_supplier_keys,
            "start_date",
            (F.sum("count").over(range_window) - 1).alias("n_suspect_units"),
        )
    )

    critical_plant = plant.narrowed(
        DEFECTS, lambda df: df.filter(F.col("severity") == "critical")
    )
    defect_keys = critical_plant.raw(DEFECTS).select(*_INSTALLATION_KEYS)
    exposure = installations.join(defect_keys.distinct(), _INSTALLATION_KEYS).join(
        suspect_counts, [*part_supplier_keys, "start_date"]
    )
    matched = lookup(
        critical_plant.defects,
        exposure,
        _INSTALLATION_KEYS,
        row_id="defect_id",
        sample_from=defect_keys,
        how="inner",
    )
    return matched.select(
        "defect_id", "supplier_id", *_INSTALLATION_KEYS, "start_date", "n_suspect_units"
    )


def estimate_reach(plant: Plant) -> DataFrame:
    """Estimate the number of distinct cars per supplier and per part.

    HyperLogLog sketches ignore duplicates, so usage is scanned once and only sketches are shuffled.
    """
    scope_columns = [
        F.col("supplier_id").alias("supplier"),
        F.col("part_id").alias("part"),
    ]
    return (
        plant.raw(USAGE)
        .unpivot("unit_id", scope_columns, "scope", "scope_id")
        .dropna()
        .groupBy("scope", "scope_id")
        .agg(
            F.approx_count_distinct("unit_id", _REACH_RELATIVE_ERROR).alias(
                "approx_units"
            )
        )
    )
