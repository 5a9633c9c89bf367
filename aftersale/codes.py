"""Status and reason codes with their customer-facing messages."""

ORDER_STATUSES = ("placed", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
RETURN_STATUSES = (
    "requested",
    "approved",
    "shipped_back",
    "received",
    "refund_processed",
    "rejected",
)
CLOSED_RETURN_STATUSES = ("refund_processed", "rejected")

# Category value that marks the default policy for each return reason.
DEFAULT_POLICY_CATEGORY = "ALL"

# Return reason codes and their labels.
REASON_LABELS = {
    "DEFECTIVE": "Product arrived defective or damaged",
    "WRONG_ITEM": "Wrong item was shipped",
    "NOT_AS_DESCRIBED": "Product does not match description",
    "CHANGED_MIND": "Customer changed their mind",
    "SIZE_FIT": "Size or fit issue",
    "ARRIVED_LATE": "Item arrived after expected date",
}

# Customer-facing description of each return status.
RETURN_STATUS_DESCRIPTIONS = {
    "requested": "Return request under review",
    "approved": "Return approved, awaiting shipment",
    "shipped_back": "Return in transit",
    "received": "Item received, refund processing (2-5 business days)",
    "refund_processed": "Refund completed",
    "rejected": "Return request rejected",
}

# Refund timeline messages, keyed by return status, or by refund method once the item has been received.
REFUND_MESSAGES_BY_STATUS = {
    "requested": "Your return request is being reviewed (1-2 business days)",
    "approved": "Please ship the item back using the prepaid label",
    "shipped_back": "Waiting to receive your return - refund will process after inspection",
    "refund_processed": "Refund complete",
}
REFUND_MESSAGES_BY_METHOD = {
    "credit_card": "Refund will appear on your card in 5-10 business days",
    "store_credit": "Store credit will be applied within 24 hours",
    "wallet": "Refund will appear in your account in 2-3 business days",
    "original_payment": "Refund will appear in your account in 2-3 business days",
}
DEFAULT_REFUND_MESSAGE = "Contact support for details"

# Return eligibility reasons for an order line.
ELIGIBLE = "Eligible for return"
FINAL_SALE = "Item is a final sale and cannot be returned"
NOT_RETURNABLE = "This product category is non-returnable"
WINDOW_EXPIRED = "Return window of %s days has expired"
ALREADY_RETURNED = "A return has already been submitted for this item"

# Regex patterns for customer-facing reference numbers.
ORDER_NUMBER_PATTERN = r"ORD-\d+"
RETURN_NUMBER_PATTERN = r"RET-\d+"
INVOICE_NUMBER_PATTERN = r"INV-\d{4}-\d+"
