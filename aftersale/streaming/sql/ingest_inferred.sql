WITH records AS (SELECT * FROM ${landed_records}), fields AS (
    SELECT feed, column_name: header[position], text: fields[position], bare: true
    FROM (SELECT *, position: generate_subscripts(header, 1) FROM records)
    UNION ALL
    SELECT feed, name, object ->> name, json_type(object -> name) NOT IN ('VARCHAR', 'ARRAY', 'OBJECT')
    FROM (SELECT *, name: unnest(json_keys(object)) FROM records)
)
SELECT feed, column_name,
    value_kind: CASE
        WHEN NOT bool_and(bare) THEN 'text'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'number'
        WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
        ELSE 'text'
    END,
    filled_rows: count(text)
FROM fields
WHERE column_name IS NOT NULL
GROUP BY feed, column_name
