-- uses: oee_points
SELECT year, month, month_name,
       round(sum(availability) / count(availability)) / 10000 AS avg_availability,
       round(sum(performance) / count(performance)) / 10000 AS avg_performance,
       round(sum(quality) / count(quality)) / 10000 AS avg_quality,
       round(sum(oee) / count(oee)) / 10000 AS avg_oee
FROM oee_points
GROUP BY ALL
