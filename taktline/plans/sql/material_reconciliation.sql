-- uses: distinct_units, distinct_usage
WITH planned AS (
    SELECT unit_id, part_id, sum(quantity_required) AS required
    FROM distinct_units JOIN bridge_model_trim_bom USING (model_id, trim_id)
    GROUP BY ALL
), booked AS (
    SELECT unit_id, part_id, sum(quantity_used) AS used, sum(cents) AS cents
    FROM distinct_usage
    WHERE part_id IS NOT NULL AND unit_id IN (SELECT unit_id FROM distinct_units)
    GROUP BY ALL
)
SELECT unit_id, part_id,
       coalesce(required, 0)::BIGINT AS planned_quantity,
       coalesce(used, 0)::BIGINT AS booked_quantity,
       coalesce(cents, 0) / 100 AS booked_cost,
       CASE WHEN planned_quantity = 0 THEN 'unplanned'
            WHEN booked_quantity = 0 THEN 'missing'
            WHEN booked_quantity < planned_quantity THEN 'short'
            ELSE 'excess' END AS finding
FROM planned FULL JOIN booked USING (unit_id, part_id)
WHERE planned_quantity <> booked_quantity
