-- uses: distinct_orders, calendar
WITH ordered AS (
    SELECT date_id, model_id, sum(planned_quantity) AS units
    FROM distinct_orders JOIN calendar ON date_id = order_date_id
    WHERE planned_quantity > 0
    GROUP BY ALL
), models AS (
    SELECT model_id,
           bool_or(engine_type = 'Electric') AS is_electric,
           (SELECT coalesce(sum(units), 0) FROM ordered o WHERE o.model_id = t.model_id)
               AS popularity
    FROM dim_model_trim t
    GROUP BY model_id
), model_days AS (
    SELECT *, unnest((SELECT list(date_id) FROM calendar)) AS date_id
    FROM (SELECT *, popularity / nullif(sum(popularity) OVER (PARTITION BY is_electric), 0) AS part
          FROM models)
)
SELECT date_id, model_id, is_electric,
       part * if(is_electric, ramp, 1 - ramp) AS planned_share,
       coalesce(units, 0)::BIGINT AS ordered_units
FROM model_days
JOIN (SELECT date_id, 0.1 + 0.2 * ((full_date - DATE '2024-07-31') / 730) AS ramp FROM calendar)
    USING (date_id)
LEFT JOIN ordered USING (date_id, model_id)
