-- uses: rule_outcomes
-- Holds as long as no table is empty.
SELECT table_name, column_name, rule_name, count(*) FILTER (is_broken) AS n_violations
FROM rule_outcomes
GROUP BY ALL
