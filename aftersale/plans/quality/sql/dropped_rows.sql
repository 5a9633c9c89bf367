-- The columns of quarantined_rows except the record itself, whose JSON layout is open.
SELECT table_name, record_id, failed_rules: [name FOR name IN map_keys(verdicts) IF NOT verdicts[name]],
    source_file, ingested_at
FROM ${rule_verdicts}
WHERE list_contains(map_values(verdicts), false)
