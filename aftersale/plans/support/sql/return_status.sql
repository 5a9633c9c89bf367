SELECT request_id, customer_id, return_id, product_name, return_status, return_status_description, return_carrier,
    return_tracking_number, return_shipment_status, return_estimated_arrival, return_shipment_delayed
FROM ${identified_requests} JOIN ${customer_returns} USING (customer_id)
WHERE intent = 'return_status' AND return_id = quoted
