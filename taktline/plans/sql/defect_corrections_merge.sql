-- uses: delivered_lines
WITH stored AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM fact_defect
), winners AS (
    SELECT field['defect_id']::BIGINT AS defect_id,
           field['operation_id']::BIGINT AS operation_id,
           field['unit_id'] AS unit_id,
           field['part_id']::BIGINT AS part_id,
           field['station_id']::BIGINT AS station_id,
           field['defect_type'] AS defect_type,
           field['severity'] AS severity,
           field['detected_date_id']::INT AS detected_date_id,
           field['resolution'] AS resolution,
           field['rework_cost']::DOUBLE AS rework_cost,
           field['rework_time_minutes']::DOUBLE AS rework_time_minutes
    FROM delivered_lines
    WHERE table_name = 'fact_defect'
      AND defect_id IS NOT NULL AND operation_id IS NOT NULL AND unit_id IS NOT NULL
      AND station_id IS NOT NULL AND detected_date_id IS NOT NULL
      AND defect_type IN ('dimensional', 'cosmetic', 'assembly', 'electrical', 'functional')
      AND severity IN ('minor', 'major', 'critical')
      AND resolution IN ('rework', 'scrap', 'accepted_with_deviation')
      AND rework_cost >= 0 AND rework_time_minutes >= 0
    QUALIFY row_number() OVER (
        PARTITION BY defect_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
), differing AS (
    SELECT * FROM winners EXCEPT SELECT * FROM stored
)
SELECT *,
       CASE WHEN defect_id NOT IN (SELECT defect_id FROM stored) THEN 'inserted'
            WHEN defect_id IN (SELECT defect_id FROM differing) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM winners
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE defect_id NOT IN (SELECT defect_id FROM winners)
