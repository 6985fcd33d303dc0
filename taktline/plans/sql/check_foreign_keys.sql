-- uses: stored_values, calendar
-- Holds as long as no table is empty.
WITH parents(parent_table, parent_column) AS (
    VALUES ('dim_model_trim', 'model_id'), ('dim_model_trim', 'trim_id'),
           ('dim_supplier', 'supplier_id'), ('dim_part', 'part_id'),
           ('dim_workstation', 'station_id'), ('dim_worker', 'worker_id'),
           ('fact_production_order', 'order_id'), ('fact_production_unit', 'unit_id'),
           ('fact_station_operation', 'operation_id'), ('calendar', 'date_id')
), ids AS (
    SELECT *
    FROM stored_values JOIN parents ON regexp_extract(column_name, '[a-z]+_id$') = parent_column
), known AS (
    SELECT parent_column, value, true AS is_known FROM ids WHERE table_name = parent_table
    UNION
    SELECT 'date_id', date_id::VARCHAR, true FROM calendar
)
SELECT table_name, column_name,
       count(value) AS n_checked,
       count(value) FILTER (is_known IS NULL) AS n_orphan_rows,
       count(DISTINCT value) FILTER (is_known IS NULL) AS n_orphan_values
FROM ids LEFT JOIN known USING (parent_column, value)
WHERE table_name <> parent_table
GROUP BY ALL
