SELECT * EXCLUDE (source_file, file_mod_time, ingested_at), field_count: 11 FROM raw_returns
