-- Every declared column of every record: its text, and whether that is written like a value of the column's type.
SELECT line_id, feed, column_name, text: if(is_csv, fields[position], object ->> column_name),
    fits: CASE column_type
        WHEN 'DOUBLE' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN 'BIGINT' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'INTEGER' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN 'DATE' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
        WHEN 'BOOLEAN' THEN lower(text) IN ('true', 'false')
        ELSE true
    END
FROM ${landed_records} JOIN ${declared_columns} USING (feed)
