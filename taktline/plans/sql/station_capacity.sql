SELECT station_id,
       printf('%s - Station %02d', station_type, station_sequence_order) AS station_label,
       3 * 480 / 80 AS takt_minutes,
       greatest(standard_cycle_time_minutes, 8) AS cycle_minutes,
       (48000 // (cycle_minutes * 100)::BIGINT)::INT AS max_capacity_per_shift,
       cycle_minutes > takt_minutes AS exceeds_takt
FROM dim_workstation
