"""Data dictionary for published columns. A column's description applies to every table unless it is overridden."""

from pyspark.sql.types import StructField, StructType

from aftersale import codes

COLUMN_DESCRIPTIONS = {
    # Ingestion metadata
    "_rescued_data": "JSON list of what did not fit the schema (field_name, problem, raw_value); null if all did",
    "source_file": "File that delivered the row",
    "file_mod_time": "When that file was last written",
    "ingested_at": "Start of the run that loaded the row",
    # Customers
    "customer_id": "Internal id of the customer account",
    "customer_name": "Name on the account",
    "email": "Email address in lower case, without outer spaces",
    "phone": "Phone number as delivered, unmasked",
    "phone_masked": "Last four characters of the phone number, behind a mask",
    "shipping_address": "Where the customer's parcels go",
    "billing_address": "Where the customer's invoices go",
    "signup_date": "Day the account was opened",
    "loyalty_tier": "Level in the loyalty programme",
    "region": "Sales region of the account",
    # Products
    "product_id": "Internal id of the product",
    "product_name": "Name of the product in the catalog",
    "category": "Category of the product",
    "product_category": "Category of the product",
    "subcategory": "Kind of product within its category",
    "brand": "Brand of the product",
    "price": "List price in dollars",
    "sku": "Stock code of the product",
    "return_window_days": "Days after the order in which a return is accepted",
    "is_returnable": "Whether the product is taken back at all; null counts as yes",
    # Orders
    "order_id": "Number of the order",
    "order_date": "When the order was placed",
    "order_status": f"One of {', '.join(codes.ORDER_STATUSES)}",
    "total_amount": "Dollars charged for the order, with tax and shipping",
    "order_total": "Dollars charged for the order, with tax and shipping",
    "shipping_cost": "Dollars charged for shipping the order",
    "tax_amount": "Dollars of tax on the order",
    "channel": "Where the order was placed, such as web, app or phone",
    "order_channel": "Where the order was placed, such as web, app or phone",
    "days_since_order": "Calendar days from the order to the day of the refresh",
    "item_count": "Number of lines, not units, in the order; null without lines",
    "items_total": "Sum of the order's line totals",
    # Order lines
    "order_item_id": "Internal id of the order line",
    "quantity": "Units bought on the line",
    "unit_price": "Dollars per unit when it was bought",
    "discount_amount": "Dollars off the whole line",
    "line_total": "Quantity times unit price, less the discount",
    "item_status": "Status of the line, usually that of its order",
    # Invoices
    "invoice_id": "Internal id of the invoice",
    "invoice_number": "Number printed on the invoice",
    "invoice_date": "When the invoice was issued",
    "subtotal": "Dollars invoiced before tax and shipping",
    "invoice_subtotal": "Dollars invoiced before tax and shipping",
    "tax": "Dollars of tax on the whole invoice",
    "invoice_tax": "Dollars of tax on the whole invoice",
    "shipping": "Dollars of shipping on the whole invoice",
    "invoice_shipping": "Dollars of shipping on the whole invoice",
    "total": "Dollars due for the whole invoice",
    "invoice_total": "Dollars due for the whole invoice",
    "due_date": "Last day to pay the invoice",
    "invoice_due_date": "Last day to pay the invoice",
    "pdf_url": "Where the invoice document is kept",
    "invoice_pdf_url": "Where the invoice document is kept",
    "is_overdue": "Whether the due date has passed, even if the invoice is paid",
    # Payments
    "payment_id": "Internal id of the payment attempt or refund",
    "payment_method": "How the payment was made",
    "payment_status": f"One of {', '.join(codes.PAYMENT_STATUSES)}",
    "transaction_ref": "The payment provider's number for the transaction",
    "amount": "Dollars paid or refunded",
    "payment_amount": "Dollars of the invoice's latest completed or pending payment",
    "paid_at": "When the money moved; usually null while pending or after a failure",
    # Returns
    "return_id": "Number of the return",
    "return_reason": f"The customer's reason, usually one of {', '.join(codes.REASON_LABELS)}",
    "reason_label": "The reason in words",
    "return_status": f"One of {', '.join(codes.RETURN_STATUSES)}",
    "return_status_description": "The return's status in words for the customer",
    "refund_amount": "Dollars to refund; usually 0 for a rejected return",
    "refund_method": "How the refund is paid out",
    "requested_at": "When the customer asked to return the line",
    "completed_at": "When the return was refunded or rejected",
    "days_in_process": "Days from the request to its completion, or to the refresh while it is open",
    "returned_quantity": "Units bought on the returned line",
    "original_price": "Dollars per unit on the returned line",
    "original_line_total": "Total of the returned line",
    # Refunds
    "refund_payment_status": "Set to refunded once a refund was paid on the order, else null",
    "refund_processed_at": "When the order's latest refund was paid",
    "refund_transaction_ref": "The payment provider's number for the order's latest refund",
    "refund_timeline_message": "What happens next with the refund, in words for the customer",
    "original_payment_method": "Method of the order's latest completed payment",
    "original_payment_amount": "Dollars of the order's latest completed payment",
    # Shipments
    "tracking_id": "Internal id of the parcel",
    "carrier": "Company that carries the parcel",
    "tracking_number": "The carrier's number for the parcel",
    "estimated_delivery": "Day the carrier expects to deliver",
    "last_update": "When the carrier last reported on the parcel",
    "is_delayed": "Whether the expected day has passed without a delivery",
    "return_carrier": "Company that carries the return parcel",
    "return_tracking_number": "The carrier's number for the return parcel",
    "return_shipment_status": "Last reported status of the return parcel",
    "return_estimated_arrival": "Day the return parcel is expected at the warehouse",
    "return_shipment_delayed": "Whether the return parcel is past its expected day",
    # Return policy
    "restocking_fee_pct": "Percent of the line total that the shop keeps",
    "conditions_text": "Conditions of a return, as shown to customers",
    "is_final_sale": "Whether the category is excluded from returns",
    "reason_code": "Return reason that a house rule is about",
    # Eligibility
    "is_product_returnable": "Whether the product is taken back at all",
    "is_eligible_for_return": "Whether the line can be returned on the day of the refresh",
    "eligibility_reason": "Why the line can or cannot be returned, in words for the customer",
    "days_remaining_to_return": "Days left in the return window; 0 on its last day and afterwards",
    "estimated_refund_amount": "Dollars that a return of the line would bring, eligible or not",
    # Return patterns
    "current_return_window": "Return window of the products, in days",
    "return_month": "Month in which the returns were requested",
    "total_returns": "Number of distinct returns",
    "total_orders_in_category": "Number of distinct orders with one of these returns",
    "return_rate_pct": "Returns per 100 returned orders; not a rate against sales, and usually 100 or more",
    "defective_returns": "Returns of defective goods",
    "wrong_item_returns": "Returns of goods that were not ordered",
    "not_as_described_returns": "Returns of goods that differ from their description",
    "changed_mind_returns": "Returns of goods that are no longer wanted",
    "size_fit_returns": "Returns of goods that do not fit",
    "late_arrival_returns": "Returns of goods that came too late",
    "total_refund_cost": "Sum of the refund amounts",
    "avg_refund_amount": "Mean refund amount, rejected returns included",
    "avg_item_value": "Mean total of the returned lines",
    "avg_processing_days": "Mean days in process, open returns included",
    "rejection_rate_pct": "Percent of the returns that were rejected",
    # Return abuse
    "total_orders": "Number of the customer's distinct orders, cancelled ones included",
    "personal_return_rate_pct": "Returns per 100 orders of the customer",
    "total_refund_value": "Sum of the refund amounts on the customer's orders",
    "changed_mind_count": "The customer's returns of goods that were no longer wanted",
    "abuse_risk_level": "high_risk above 50 returns per 100 orders, medium_risk above 30, else low_risk",
}

_SHIPPING_COLUMN_DESCRIPTIONS = {
    "status": "Last status reported by the carrier",
    "return_id": "The return that the parcel brings back; null on outbound parcels",
}

# Overrides, keyed by "<table>" or "<layer>.<table>".
COLUMN_DESCRIPTION_OVERRIDES = {
    "bronze.customers": {"email": "Email address as delivered"},
    "orders": {"status": COLUMN_DESCRIPTIONS["order_status"]},
    "return_policy": {
        "product_category": f"Category that the rule is for, or {codes.DEFAULT_POLICY_CATEGORY} for a house rule"
    },
    "shipping": _SHIPPING_COLUMN_DESCRIPTIONS,
    "shipping_tracking": _SHIPPING_COLUMN_DESCRIPTIONS,
}


def with_comments(layer: str, table_name: str, schema: StructType) -> StructType:
    """Return the schema with each column's description attached as comment metadata."""
    descriptions = (
        COLUMN_DESCRIPTIONS
        | COLUMN_DESCRIPTION_OVERRIDES.get(table_name, {})
        | COLUMN_DESCRIPTION_OVERRIDES.get(f"{layer}.{table_name}", {})
    )
    metadata = {
        name: {"comment": description} for name, description in descriptions.items()
    }
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=metadata.get(field.name))
            for field in schema
        ]
    )
