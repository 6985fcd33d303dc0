-- uses: fact_verdicts
SELECT rule_name, table_name, key_value FROM fact_verdicts WHERE NOT holds
