-- uses: operation_lines
SELECT * EXCLUDE (is_valid, delivered_at) FROM operation_lines
