"""Customer-facing formatting: drop internal ids, add currency symbols and spell out dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, StructField, TimestampType

from aftersale.functions.display import format_date, format_money

# Order, return and invoice numbers stay visible because customers use them in support requests.
INTERNAL_ID_COLUMNS = (
    "customer_id",
    "product_id",
    "order_item_id",
    "invoice_id",
    "payment_id",
    "tracking_id",
)

INVOICE_LINE_COLUMNS = """
    invoice_number invoice_date due_date customer_name
    product_name quantity unit_price discount_amount line_total invoice_total payment_status
""".split()


def format_columns(df: DataFrame) -> DataFrame:
    """Format a customer-facing gold table or lookup result for display. Assumes all decimals with scale 2 are currency."""
    return df.select(
        *(
            _format_column(field).alias(field.name)
            for field in df.schema
            if field.name not in INTERNAL_ID_COLUMNS
        )
    )


def format_invoice_lines(invoice_details: DataFrame) -> DataFrame:
    return format_columns(invoice_details.select(INVOICE_LINE_COLUMNS))


def _format_column(field: StructField) -> Column:
    match field.dataType:
        case DecimalType(scale=2):
            return format_money(field.name)
        case DateType() | TimestampType():
            return format_date(field.name)
        case _:
            return col(field.name)
