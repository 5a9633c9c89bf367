"""Schemas of the shop's nine source feeds and their bronze tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

# Metadata columns appended to every feed in the bronze layer.
INGESTION_METADATA_COLUMNS = {
    "_rescued_data": "string",
    "source_file": "string",
    "file_mod_time": "timestamp",
    "ingested_at": "timestamp",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


@dataclass(frozen=True)
class Feed:
    """A feed's declared schema. CSV fields are matched by position and JSON fields by name."""

    name: str
    file_format: Literal["csv", "json"]
    comment: str
    schema: str

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def bronze_schema(self) -> str:
        return to_ddl(self.columns | INGESTION_METADATA_COLUMNS)


_FEEDS = (
    Feed(
        "customers",
        "csv",
        "Every delivered version of every customer profile",
        "customer_id string, customer_name string, email string, phone string, shipping_address string, "
        "billing_address string, signup_date date, loyalty_tier string, region string",
    ),
    Feed(
        "products",
        "csv",
        "Catalog entries as delivered",
        "product_id string, product_name string, category string, subcategory string, brand string, price double, "
        "sku string, return_window_days int, is_returnable boolean",
    ),
    Feed(
        "orders",
        "json",
        "Orders as delivered",
        "order_id string, customer_id string, order_date string, status string, total_amount double, "
        "shipping_cost double, tax_amount double, channel string",
    ),
    Feed(
        "order_items",
        "json",
        "Order lines as delivered",
        "order_item_id string, order_id string, product_id string, quantity bigint, unit_price double, "
        "discount_amount double, item_status string",
    ),
    Feed(
        "invoices",
        "json",
        "Invoices as delivered",
        "invoice_id string, order_id string, customer_id string, invoice_number string, invoice_date string, "
        "subtotal double, tax double, shipping double, total double, due_date string, pdf_url string",
    ),
    Feed(
        "payments",
        "json",
        "Payment attempts and refunds as delivered",
        "payment_id string, invoice_id string, order_id string, payment_method string, payment_status string, "
        "transaction_ref string, amount double, paid_at string",
    ),
    Feed(
        "returns",
        "json",
        "Requests to return an order line, as delivered",
        "return_id string, order_id string, customer_id string, order_item_id string, product_id string, "
        "return_reason string, return_status string, refund_amount double, refund_method string, "
        "requested_at string, completed_at string",
    ),
    Feed(
        "return_policy",
        "csv",
        "Return rules per category, and house rules per reason under the category ALL",
        "product_category string, return_window_days int, restocking_fee_pct int, conditions_text string, "
        "is_final_sale boolean, reason_code string, reason_label string",
    ),
    Feed(
        "shipping_tracking",
        "json",
        "Outbound and return parcels as delivered",
        "tracking_id string, order_id string, return_id string, carrier string, tracking_number string, "
        "status string, estimated_delivery string, last_update string",
    ),
)

FEEDS = {feed.name: feed for feed in _FEEDS}
CSV_FEEDS = [feed.name for feed in _FEEDS if feed.file_format == "csv"]
JSON_FEEDS = [feed.name for feed in _FEEDS if feed.file_format == "json"]
