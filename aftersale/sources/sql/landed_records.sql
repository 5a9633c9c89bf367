-- Every record of the nine feeds. A CSV record has `fields` and its file's `header`; a whole JSON object is `object`.
WITH lines AS (
    SELECT *, is_csv: feed IN ('customers', 'products', 'return_policy'),
        fields: if(is_csv, [
            nullif(if(field[1] = '"', replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ], NULL)
    FROM landing_lines
    WHERE regexp_matches(line_text, '\S') AND feed IN (SELECT feed FROM ${declared_columns})
)
SELECT *, header: first_value(fields) OVER in_file,
    object: if(NOT is_csv AND json_valid(line_text) AND regexp_matches(line_text, '^\s*\{'), line_text, NULL)
FROM lines
WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY line_id)
QUALIFY NOT is_csv OR row_number() OVER in_file > 1
