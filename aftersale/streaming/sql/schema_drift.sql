SELECT feed, field_name, problem, row_count: count(*), file_count: count(DISTINCT file_name),
    first_file: min(file_name), last_file: max(file_name)
FROM ${landed_problems} JOIN landing_lines USING (line_id, feed)
GROUP BY ALL
