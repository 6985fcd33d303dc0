-- uses: line_operations, operation_labels
SELECT *,
       product(station_yield) OVER (
           PARTITION BY year, month ORDER BY station_sequence_order, station_id) AS rolled_yield
FROM (SELECT year, month, station_id, station_sequence_order,
             count(*) AS n_operations,
             sum(defect_occurred)::BIGINT AS n_defective,
             1 - sum(defect_occurred) / count(*) AS station_yield
      FROM line_operations JOIN operation_labels USING (operation_id)
      GROUP BY ALL)
