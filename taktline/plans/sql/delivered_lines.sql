-- Each data line of a delivered file, with its fields by column name; no fields if malformed.
WITH lines AS (
    SELECT file_id, table_name, delivered_at,
           generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line
    FROM (SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS texts
          FROM raw_csv_file)
), split AS (
    SELECT *,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted,
           array_to_string(quoted, ',') = line AS is_well_quoted,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN quoted]
               AS fields
    FROM lines
), cells AS (
    SELECT l.file_id, l.table_name, l.delivered_at, l.line_no,
           l.is_well_quoted AND h.is_well_quoted AND len(l.fields) = len(h.fields) AS has_shape,
           unnest(if(l.table_name = 'fact_defect',
                     ['defect_id', 'operation_id', 'unit_id', 'part_id', 'station_id',
                      'defect_type', 'severity', 'detected_date_id', 'resolution', 'rework_cost',
                      'rework_time_minutes'],
                     ['operation_id', 'unit_id', 'station_id', 'worker_id', 'shift_name', 'date_id',
                      'actual_cycle_time_minutes', 'standard_cycle_time_minutes',
                      'downtime_minutes', 'downtime_reason'])) AS name,
           l.fields, h.fields AS header
    FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line <> ''
), texts AS (
    SELECT *,
           if(name = 'downtime_minutes' AND NOT list_contains(header, name),
              '0', nullif(fields[list_position(header, name)], '')) AS text,
           CASE WHEN text IS NULL OR name = 'unit_id' THEN true
                WHEN name LIKE '%_id' THEN regexp_full_match(text, '-?[0-9]+(\.0)?')
                    AND if(name LIKE '%date_id', TRY_CAST(text AS INT), TRY_CAST(text AS BIGINT))
                        IS NOT NULL
                WHEN name LIKE '%minutes' OR name LIKE '%cost' THEN
                    regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                    AND isfinite(TRY_CAST(text AS DOUBLE))
                ELSE true END AS is_readable
    FROM cells
)
SELECT file_id, table_name, delivered_at, line_no,
       if(bool_and(coalesce(has_shape AND is_readable, false)),
          map_from_entries(list((name, text))), NULL) AS field
FROM texts
GROUP BY file_id, table_name, delivered_at, line_no
