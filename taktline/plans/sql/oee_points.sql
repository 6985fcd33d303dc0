-- uses: vw_oee_daily
-- The daily ratios as whole ten-thousandths.
SELECT * REPLACE ((availability * 10000)::BIGINT AS availability,
                  (performance * 10000)::BIGINT AS performance,
                  (quality * 10000)::BIGINT AS quality,
                  (oee * 10000)::BIGINT AS oee)
FROM vw_oee_daily
