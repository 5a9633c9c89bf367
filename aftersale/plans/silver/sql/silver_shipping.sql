SELECT * EXCLUDE (source_file, file_mod_time, ingested_at) REPLACE (
        try_cast(estimated_delivery AS DATE) AS estimated_delivery,
        try_cast(last_update AS TIMESTAMP) AS last_update
    ),
    (try_cast(estimated_delivery AS DATE) < DATE '2026-04-17' AND status <> 'delivered') IS TRUE AS is_delayed,
    ingested_at
FROM raw_shipping_tracking
WHERE tracking_id IS NOT NULL
