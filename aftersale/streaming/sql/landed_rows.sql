-- A row per record, with the values that fit their columns in the map `v`.
SELECT feed, v, is_rescued: line_id IN (SELECT line_id FROM ${landed_problems}), source_file: file_name
FROM ${landed_records}
JOIN (SELECT line_id, v: map(list(column_name), list(if(fits, text, NULL))) FROM ${landed_values} GROUP BY line_id)
    USING (line_id)
