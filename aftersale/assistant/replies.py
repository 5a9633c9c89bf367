"""Reply templates for each lookup's result rows. Replies omit internal IDs and any phrase with a null value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from aftersale.functions.display import (
    format_date,
    format_money,
    concat_phrase,
    join_sentences,
)

UNKNOWN_CUSTOMER = "Please tell us the email address or customer id of your account, so that we can look this up."
UNCLEAR_QUESTION = (
    "We could not tell what you need, so a colleague will get back to you."
)

UNRESOLVED_REPLIES = {
    "unknown_customer": UNKNOWN_CUSTOMER,
    "ambiguous_customer": "Several accounts match. Please tell us your customer id, or an email address only you use.",
    "unclear_question": UNCLEAR_QUESTION,
}

NO_RESULTS_REPLIES = {
    "recent_orders": "We found no orders for that time.",
    "last_order_eligibility": "We found no such product in your shipped orders.",
    "eligible_items": "None of your items can be returned at the moment.",
    "return_status": "We found no such return in your account.",
    "rejected_returns": "None of your returns was rejected.",
    "returned_products": "You have not returned anything.",
    "refund_lookup": "We found no returns or refunds in your account.",
    "invoice_lookup": "We found no invoice with that number in your account.",
    "order_payment_status": "We found no order with that number in your account.",
    "invoices_in_period": "We found no invoices for that time.",
}


def _product_name() -> Column:
    return coalesce("product_name", lit("Your item"))


def _format_payment_status() -> Column:
    status = col("payment_status")
    return (
        when(status == "completed", "Your payment went through.")
        .when(status == "pending", "Your payment is pending.")
        .otherwise("We have no payment for it.")
    )


def _format_overdue_notice() -> Column:
    """Return whether to show the overdue notice. ``is_overdue`` is date-based only, so exclude paid invoices."""
    is_unpaid = ~col("payment_status").eqNullSafe("completed")
    return col("is_overdue") & is_unpaid


def _format_eligible_item() -> Column:
    return join_sentences(
        concat_phrase(
            _product_name(), " from order ", col("order_id"), " can be returned."
        ),
        concat_phrase("Days left: ", col("days_remaining_to_return"), "."),
        concat_phrase(
            "The refund would be about ", format_money("estimated_refund_amount"), "."
        ),
    )


def _format_recent_order() -> Column:
    return join_sentences(
        concat_phrase(col("recency"), "."),
        concat_phrase(
            "Order ",
            col("order_id"),
            " of ",
            format_date("order_date"),
            " was ",
            col("order_status"),
            ".",
        ),
        concat_phrase("Its total is ", format_money("order_total"), "."),
        _format_payment_status(),
    )


def _format_eligibility() -> Column:
    ineligible_message = concat_phrase(
        _product_name(), " from order ", col("order_id"), " cannot be returned."
    )
    return when(col("is_eligible_for_return"), _format_eligible_item()).otherwise(
        join_sentences(
            ineligible_message, concat_phrase(col("eligibility_reason"), ".")
        )
    )


def _format_return_status() -> Column:
    is_in_transit = col("return_shipment_status") != "delivered"
    return join_sentences(
        concat_phrase(
            _product_name(),
            ", return ",
            col("return_id"),
            ": ",
            col("return_status_description"),
            ".",
        ),
        concat_phrase(
            "The parcel is ",
            col("return_tracking_number"),
            " with ",
            col("return_carrier"),
            ".",
        ),
        when(
            is_in_transit,
            concat_phrase(
                "Its estimated arrival is ",
                format_date("return_estimated_arrival"),
                ".",
            ),
        ),
        when(col("return_shipment_delayed"), "It is running late."),
    )


def _format_rejection() -> Column:
    return join_sentences(
        concat_phrase(
            _product_name(),
            ", return ",
            col("return_id"),
            ": the request was rejected.",
        ),
        concat_phrase("That was on ", format_date("completed_at"), "."),
        concat_phrase(
            "The reason given for the return was: ", col("reason_label"), "."
        ),
    )


def _format_returned_product() -> Column:
    count = col("return_count")
    return join_sentences(
        concat_phrase(
            _product_name(),
            ": ",
            count,
            when(count == 1, " return.").otherwise(" returns."),
        ),
        concat_phrase(
            "The latest request was on ", format_date("last_requested_at"), "."
        ),
    )


def _format_refund() -> Column:
    status = col("return_status")
    return join_sentences(
        concat_phrase(
            _product_name(),
            ", return ",
            col("return_id"),
            ": ",
            col("refund_timeline_message"),
            ".",
        ),
        when(
            status != "rejected",
            concat_phrase("The amount is ", format_money("refund_amount"), "."),
        ),
        when(
            status == "refund_processed",
            concat_phrase("It was paid on ", format_date("refund_processed_at"), "."),
        ),
    )


def _format_invoice_line() -> Column:
    return join_sentences(
        concat_phrase("Invoice ", col("invoice_number"), ":"),
        concat_phrase(
            col("quantity"),
            " x ",
            _product_name(),
            " for ",
            format_money("line_total"),
            ".",
        ),
        when(
            col("discount_amount") > 0,
            concat_phrase("That includes ", format_money("discount_amount"), " off."),
        ),
        concat_phrase("The whole invoice is ", format_money("invoice_total"), "."),
        _format_payment_status(),
        when(
            _format_overdue_notice(),
            concat_phrase("It was due on ", format_date("due_date"), "."),
        ),
        concat_phrase("Your copy: ", col("pdf_url")),
    )


def _format_order_payment() -> Column:
    return join_sentences(
        concat_phrase("Order ", col("order_id"), ":"),
        _format_payment_status(),
        concat_phrase(
            "It was ",
            format_money("payment_amount"),
            " on ",
            format_date("paid_at"),
            ".",
        ),
        concat_phrase("The transaction is ", col("transaction_ref"), "."),
    )


def _format_invoice() -> Column:
    return join_sentences(
        coalesce(concat_phrase("Invoice ", col("invoice_number")), lit("One invoice")),
        concat_phrase("is from ", format_date("invoice_date"), "."),
        concat_phrase("Its total is ", format_money("invoice_total"), "."),
        _format_payment_status(),
        when(
            _format_overdue_notice(),
            concat_phrase("It was due on ", format_date("invoice_due_date"), "."),
        ),
        concat_phrase("Your copy: ", col("invoice_pdf_url")),
    )


def _format_spend() -> Column:
    order_count = col("total_orders")
    noun = when(order_count == 1, " order.").otherwise(" orders.")
    start = format_date("period_start")
    end = format_date("period_end")
    period_labels = [
        concat_phrase("Since ", start, " and before ", end),
        concat_phrase("Since ", start),
        concat_phrase("Before ", end),
    ]
    period = coalesce(*period_labels, lit("Last month"))
    return concat_phrase(
        period, " you spent ", format_money("total_revenue"), " in ", order_count, noun
    )


REPLY_FORMATTERS: dict[str, Callable[[], Column]] = {
    "recent_orders": _format_recent_order,
    "last_order_eligibility": _format_eligibility,
    "eligible_items": _format_eligible_item,
    "return_status": _format_return_status,
    "rejected_returns": _format_rejection,
    "returned_products": _format_returned_product,
    "refund_lookup": _format_refund,
    "invoice_lookup": _format_invoice_line,
    "order_payment_status": _format_order_payment,
    "invoices_in_period": _format_invoice,
    "spend_last_month": _format_spend,
}
