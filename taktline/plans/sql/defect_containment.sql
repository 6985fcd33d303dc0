-- uses: distinct_defects, distinct_units, calendar
WITH fittings AS (
    SELECT DISTINCT unit_id, part_id, supplier_id, full_date AS start_date
    FROM fact_material_usage
    JOIN distinct_units USING (unit_id)
    JOIN calendar ON date_id = production_start_date_id
    WHERE part_id IS NOT NULL AND supplier_id IS NOT NULL
)
SELECT defect_id, supplier_id, unit_id, part_id, start_date,
       (SELECT count(*)
        FROM fittings other
        WHERE other.part_id = f.part_id AND other.supplier_id = f.supplier_id
          AND other.unit_id <> f.unit_id AND abs(other.start_date - f.start_date) <= 7
       ) AS n_suspect_units
FROM distinct_defects JOIN fittings f USING (unit_id, part_id)
WHERE severity = 'critical'
