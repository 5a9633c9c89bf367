SELECT feed, source_file, row_count: count(*), rescued_count: count(*) FILTER (is_rescued)
FROM ${landed_rows}
GROUP BY ALL
