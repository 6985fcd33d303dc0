-- uses: finalized_units
SELECT count(total_cost) AS n_units,
       sum(total_cents) / (100 * count(total_cents)) AS mean_cost,
       stddev_samp(total_cost) AS std_cost,
       min(total_cost) AS min_cost,
       quantile_cont(total_cents, 0.25) / 100 AS p25_cost,
       quantile_cont(total_cents, 0.5) / 100 AS p50_cost,
       quantile_cont(total_cents, 0.75) / 100 AS p75_cost,
       max(total_cost) AS max_cost
FROM finalized_units
