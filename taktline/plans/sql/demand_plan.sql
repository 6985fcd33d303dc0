-- uses: distinct_orders, calendar
SELECT order_date_id,
       sum(planned_quantity)::BIGINT AS base_demand,
       round_even(base_demand
                  * [95, 95, 110, 110, 110, 100, 80, 80, 105, 110, 105, 90][month]
                  * if(is_weekend = 1, 35, 100) / 10000, 0)::BIGINT AS daily_target
FROM distinct_orders JOIN calendar ON date_id = order_date_id
WHERE planned_quantity > 0
GROUP BY order_date_id, month, is_weekend
HAVING daily_target > 0
