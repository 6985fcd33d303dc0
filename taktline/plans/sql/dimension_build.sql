-- uses: calendar
SELECT * FROM calendar
