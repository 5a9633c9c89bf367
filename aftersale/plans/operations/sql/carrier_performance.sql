WITH parcels AS (
    SELECT carrier, leg, start_month: date_trunc('month', started_at)::TIMESTAMP, tracking_id,
        delivered: count(*) FILTER (status = 'delivered') > 0, late: bool_or(is_delayed),
        days: min(days_in_transit) FILTER (status = 'delivered' AND days_in_transit >= 0)
    FROM ${shipment_transit_days}
    GROUP BY ALL
)
SELECT carrier, leg, start_month, parcels: count(*), delivered_parcels: count(*) FILTER (delivered),
    delayed_parcels: count(*) FILTER (late AND NOT delivered), delayed_pct: 100 * delayed_parcels / count(*),
    avg_days_to_deliver: avg(days)
FROM parcels
GROUP BY carrier, leg, start_month
