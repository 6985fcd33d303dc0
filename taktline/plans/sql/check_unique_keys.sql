-- uses: stored_rows
WITH keyed AS (
    SELECT *, json_keys(entries)[1:1] AS names FROM stored_rows
    UNION ALL
    SELECT *
    FROM stored_rows
    JOIN (VALUES ('dim_supplier', ['supplier_name']),
                 ('dim_workstation', ['station_name']),
                 ('dim_workstation', ['station_sequence_order']),
                 ('dim_model_trim', ['model_id', 'trim_name']),
                 ('bridge_model_trim_bom', ['trim_id', 'part_id']))
        AS further(table_name, names) USING (table_name)
)
SELECT table_name,
       array_to_string(names, ',') AS key_name,
       concat_ws(',', entries ->> names[1], entries ->> names[2]) AS key_value,
       count(*) AS n_rows,
       count(DISTINCT entries) AS n_distinct_rows
FROM keyed
GROUP BY 1, 2, 3
HAVING count(*) > 1
