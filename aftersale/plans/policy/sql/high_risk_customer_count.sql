SELECT high_risk_customers: count(*) FILTER (abuse_risk_level = 'high_risk'),
    medium_risk_customers: count(*) FILTER (abuse_risk_level = 'medium_risk'),
    low_risk_customers: count(*) FILTER (abuse_risk_level = 'low_risk')
FROM ${abuse_signals}
