-- uses: rule_outcomes
SELECT DISTINCT table_name, key_value, column_name, rule_name, value
FROM rule_outcomes
WHERE is_broken
