SELECT row_number() OVER (ORDER BY model_id, percent) AS ladder_id,
       model_id, model_name, level AS trim_name, base_price,
       round_even((base_price * 100)::BIGINT * percent / 100, 0) / 100 AS price_premium
FROM (SELECT *, unnest(['Base', 'Comfort', 'Luxury']) AS level, unnest([0, 7, 14]) AS percent
      FROM dim_model_trim
      WHERE trim_id IN (SELECT min(trim_id) FROM dim_model_trim GROUP BY model_id))
