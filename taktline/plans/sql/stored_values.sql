-- uses: stored_rows
-- Every value of every stored row as text, beside the row's key.
SELECT table_name, texts[1] AS key_value, unnest(names) AS column_name, unnest(texts) AS value
FROM (SELECT table_name, json_keys(entries) AS names, json_extract_string(entries, '$.*') AS texts
      FROM stored_rows)
