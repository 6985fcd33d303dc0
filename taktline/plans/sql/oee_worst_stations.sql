-- uses: oee_points
SELECT station_name, station_type,
       round(sum(oee) / count(oee)) / 10000 AS avg_oee,
       round(sum(availability) / count(availability)) / 10000 AS avg_availability,
       round(sum(performance) / count(performance)) / 10000 AS avg_performance,
       round(sum(quality) / count(quality)) / 10000 AS avg_quality
FROM oee_points
GROUP BY ALL
ORDER BY avg_oee NULLS FIRST, station_name, station_type
LIMIT 5
