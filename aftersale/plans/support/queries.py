"""Reports that answer the ``support_requests`` table in a data directory, one per intent."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.plans.support.identify import match_customers_keep_unmatched
from aftersale.plans.support.lookups import answer_requests
from aftersale.plans.support.presentation import format_invoice_lines
from aftersale.shop import open_shop
from aftersale.sources.extract import read_input


def _answer_intent(spark: SparkSession, data_dir: str, intent: str) -> DataFrame:
    return answer_requests(
        read_input(spark, data_dir, "support_requests"),
        open_shop(spark, data_dir),
        intent,
    )


def find_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each support request to customers by email or id, with nulls for unmatched requests."""
    requests = read_input(spark, data_dir, "support_requests").select(
        "request_id", "customer_ref"
    )
    return match_customers_keep_unmatched(
        requests, open_shop(spark, data_dir).silver["customers"]
    ).drop("customer_ref")


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recent orders request, look up the customer's orders from the last six months, ranked latest first."""
    return _answer_intent(spark, data_dir, "recent_orders")


def last_order_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product request, look up return eligibility in the customer's latest order containing the product."""
    return _answer_intent(spark, data_dir, "last_order_eligibility")


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each eligible items request, look up the order lines that the customer can still return."""
    return _answer_intent(spark, data_dir, "eligible_items")


def return_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each return status request, look up the return's status and shipment tracking."""
    return _answer_intent(spark, data_dir, "return_status")


def rejected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request about a rejection, look up the customer's rejected returns."""
    return _answer_intent(spark, data_dir, "rejected_returns")


def returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each return history request, look up the products that the customer has asked to return."""
    return _answer_intent(spark, data_dir, "returned_products")


def refund_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request about a refund, look up the status of all the customer's refunds."""
    return _answer_intent(spark, data_dir, "refund_lookup")


def invoice_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each invoice request, look up the line items, payment status, due date and PDF URL."""
    return _answer_intent(spark, data_dir, "invoice_lookup")


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request about an order's payment, look up the payment status."""
    return _answer_intent(spark, data_dir, "order_payment_status")


def invoices_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each invoice history request, look up the customer's invoices dated in the requested period."""
    return _answer_intent(spark, data_dir, "invoices_in_period")


def spend_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each spending request, compute the customer's order count and total for the previous calendar month."""
    return _answer_intent(spark, data_dir, "spend_last_month")


def format_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all invoice lines for customers: drop internal ids, add currency symbols and spell out dates."""
    return format_invoice_lines(open_shop(spark, data_dir).gold["invoice_details"])
