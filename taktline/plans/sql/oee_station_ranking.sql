-- uses: oee_points
WITH stations AS (
    SELECT station_id, station_name, round(sum(oee) / count(oee)) / 10000 AS avg_oee
    FROM oee_points
    GROUP BY ALL
)
SELECT *,
       if(avg_oee IS NULL, NULL,
          (SELECT 1 + count(*) FROM stations better WHERE better.avg_oee > s.avg_oee))::INT
           AS oee_rank,
       (SELECT round(sum(oee) / count(oee)) / 10000 FROM oee_points) AS line_oee,
       coalesce(avg_oee >= 0.85, false) AS meets_target
FROM stations s
