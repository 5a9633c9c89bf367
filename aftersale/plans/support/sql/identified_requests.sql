-- Each support request, once for every customer that it names.
SELECT request_id, customer_id, intent, quoted: trim(record_ref, ' '), words: lower(trim(search_text, ' ')),
    period_start, period_end
FROM support_requests JOIN ${find_customer} USING (request_id)
WHERE customer_id IS NOT NULL
