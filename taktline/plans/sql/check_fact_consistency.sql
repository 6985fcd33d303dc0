-- uses: fact_verdicts
SELECT rule_name, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_violations
FROM (SELECT unnest(['unit_model', 'unit_as_ordered', 'unit_date', 'operation_date', 'stop_reason',
                     'defect_unit', 'defect_date', 'defect_part', 'usage_total']) AS rule_name)
LEFT JOIN fact_verdicts USING (rule_name)
GROUP BY rule_name
