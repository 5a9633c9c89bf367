SELECT invoice_id, order_id, invoice_number, is_valid: regexp_full_match(invoice_number, 'INV-[0-9]{4}-[0-9]+') IS TRUE
FROM ${silver_invoices}
