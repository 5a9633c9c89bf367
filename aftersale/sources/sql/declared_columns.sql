-- The columns of each feed are those of its raw table, without the load columns.
SELECT feed, column_name, column_type, position
FROM (
    SELECT feed: table_name[5:], column_name, column_type: data_type, position: ordinal_position
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
)
WHERE column_name NOT IN ('source_file', 'file_mod_time', 'ingested_at')
