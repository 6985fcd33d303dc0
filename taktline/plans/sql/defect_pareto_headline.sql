-- uses: defect_report
SELECT count(*) FILTER (is_top_80pct_contributor) AS n_flagged_parts, count(*) AS n_parts
FROM defect_report
