-- uses: vw_oee_daily
SELECT station_id, full_date, n_ops, n_defects, availability, performance, quality, oee
FROM vw_oee_daily
