-- Cost and minutes are also given as whole hundredths.
SELECT DISTINCT *,
       (rework_cost * 100)::BIGINT AS cents,
       (rework_time_minutes * 100)::BIGINT AS rework
FROM fact_defect
