-- uses: finalized_units
SELECT final_qc_status, count(*) AS n_units FROM finalized_units GROUP BY final_qc_status
