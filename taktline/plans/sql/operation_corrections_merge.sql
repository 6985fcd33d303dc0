-- uses: operation_lines
WITH stored AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM fact_station_operation
), winners AS (
    SELECT * EXCLUDE (line_no, is_malformed, is_valid, delivered_at)
    FROM operation_lines
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY operation_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
), differing AS (
    SELECT * EXCLUDE (file_id) FROM winners EXCEPT SELECT * FROM stored
)
SELECT * EXCLUDE (file_id),
       CASE WHEN operation_id NOT IN (SELECT operation_id FROM stored) THEN 'inserted'
            WHEN operation_id IN (SELECT operation_id FROM differing) THEN 'updated'
            ELSE 'unchanged' END AS merge_action,
       file_id AS source_file_id
FROM winners
UNION ALL
SELECT *, 'unchanged', NULL FROM stored WHERE operation_id NOT IN (SELECT operation_id FROM winners)
