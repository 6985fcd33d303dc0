-- uses: calendar
-- Each part's price on each day, in cents.
SELECT part_id, date_id, full_date,
       round_even((unit_cost * 100)::BIGINT
                  * (365000 + 45 * (full_date - DATE '2024-07-31')) / 365000, 0)::BIGINT AS price
FROM dim_part, calendar
