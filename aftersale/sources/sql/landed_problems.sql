-- Everything in the records that their feed's columns cannot hold.
WITH declared AS (SELECT feed, names: list(column_name) FROM ${declared_columns} GROUP BY feed),
    records AS (SELECT * FROM ${landed_records} JOIN declared USING (feed))
SELECT line_id, feed, field_name: NULL::VARCHAR, problem: 'malformed', raw_value: line_text
FROM records
WHERE if(is_csv, len(fields) <> len(names), object IS NULL)
UNION ALL
SELECT line_id, feed, name, 'unknown_field', object ->> name
FROM (SELECT *, name: unnest(json_keys(object)) FROM records)
WHERE name NOT IN names
UNION ALL
SELECT line_id, feed, column_name, 'wrong_type', text FROM ${landed_values} WHERE text IS NOT NULL AND NOT fits
