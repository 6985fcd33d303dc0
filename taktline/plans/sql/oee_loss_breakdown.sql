-- uses: line_operations, distinct_defects
WITH lost AS (
    SELECT station_id, year, month,
           sum(if(downtime > 0, downtime, 0)) AS stops,
           sum(if(downtime > 0 AND downtime_reason = 'Machine Failure', downtime, 0)) AS failure,
           sum(if(downtime > 0 AND downtime_reason = 'Material Shortage', downtime, 0)) AS shortage,
           sum(if(downtime > 0 AND downtime_reason = 'Changeover', downtime, 0)) AS changeover,
           coalesce(sum(actual - standard), 0) AS speed,
           coalesce(sum(rework), 0) AS rework
    FROM line_operations
    LEFT JOIN (SELECT operation_id, sum(rework) AS rework FROM distinct_defects GROUP BY ALL)
        USING (operation_id)
    GROUP BY ALL
)
SELECT station_id, year, month,
       failure / 100 AS failure_minutes,
       shortage / 100 AS shortage_minutes,
       changeover / 100 AS changeover_minutes,
       (stops - failure - shortage - changeover) / 100 AS other_stop_minutes,
       speed / 100 AS speed_loss_minutes,
       rework / 100 AS rework_minutes,
       CASE WHEN stops <= 0 AND speed <= 0 AND rework <= 0 THEN NULL
            WHEN stops >= speed AND stops >= rework THEN 'availability'
            WHEN speed >= rework THEN 'performance'
            ELSE 'quality' END AS main_loss
FROM lost
