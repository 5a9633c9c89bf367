"""Return eligibility of each order item as of today, with the reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, greatest, lit, when

from aftersale import codes
from aftersale.functions.arithmetic import coalesce_zero
from aftersale.functions.convert import to_money
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import select_columns
from aftersale.tables import Tables

DEFAULT_WINDOW_DAYS = 30

LINE_COLUMNS = """
    customer_id customer_name order_id order_date days_since_order
    order_item_id product_id product_name category sku quantity line_total return_window_days
""".split()


def return_eligibility(silver: Tables) -> DataFrame:
    """Check each item of a shipped or delivered order against its product's returnable flag and return window.

    The window starts on the order date and includes its last day. It never expires if the window or order date is null.
    """
    shipped_orders = silver["orders"].filter("status IN ('shipped', 'delivered')")
    order_items = (
        join_lookup(
            shipped_orders,
            select_columns(silver["customers"], "customer_id", "customer_name"),
            "customer_id",
        )
        .join(silver["order_items"], "order_id")
        .join(silver["products"], "product_id")
        .withColumn("is_product_returnable", coalesce("is_returnable", lit(True)))
    )
    return order_items.select(
        *LINE_COLUMNS,
        "is_product_returnable",
        *_eligibility_columns(_product_ineligibility_reason(), col("line_total")),
    )


def apply_return_policy(
    eligibility: DataFrame,
    policy: DataFrame,
    returns: DataFrame,
    default_window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Judge the rows of ``return_eligibility`` again, under each policy row of their category.

    The policy can declare a final sale, fills in a missing window and takes its fee off the refund. A line that already
    has a return, other than a rejected one, cannot be returned again.
    """
    policy_terms = select_columns(
        policy,
        "restocking_fee_pct",
        "is_final_sale",
        category="product_category",
        policy_window="return_window_days",
        return_conditions="conditions_text",
    )
    returned_items = (
        returns.filter("return_status <> 'rejected'")
        .groupBy("order_item_id")
        .agg(lit(True).alias("returned"))
    )
    order_items = (
        join_lookup(eligibility, returned_items, "order_item_id", "left")
        .join(policy_terms, "category", "left")
        .withColumns(
            {
                "return_window_days": coalesce(
                    "return_window_days", "policy_window", lit(default_window_days)
                ),
                "restocking_fee_pct": coalesce_zero("restocking_fee_pct"),
                "is_final_sale": coalesce("is_final_sale", lit(False)),
            }
        )
    )
    ineligibility_reason = coalesce(
        when(col("is_final_sale"), codes.FINAL_SALE),
        _product_ineligibility_reason(),
        when(col("returned"), codes.ALREADY_RETURNED),
    )
    refund_amount = to_money(
        col("line_total")
        * (100 - col("restocking_fee_pct").cast("decimal(10,0)"))
        / 100,
        12,
    )
    return order_items.select(
        *LINE_COLUMNS,
        "restocking_fee_pct",
        "is_product_returnable",
        "is_final_sale",
        "return_conditions",
        *_eligibility_columns(ineligibility_reason, refund_amount),
    )


def _days_remaining() -> Column:
    return col("return_window_days").cast("bigint") - col("days_since_order")


def _product_ineligibility_reason() -> Column:
    expired_message = format_string(codes.WINDOW_EXPIRED, "return_window_days")
    return when(~col("is_product_returnable"), codes.NOT_RETURNABLE).when(
        _days_remaining() < 0, expired_message
    )


def _eligibility_columns(
    ineligibility_reason: Column, refund_amount: Column
) -> list[Column]:
    """Build the eligibility columns, deriving the flag and the reason from one expression to keep them consistent."""
    return [
        ineligibility_reason.isNull().alias("is_eligible_for_return"),
        coalesce(ineligibility_reason, lit(codes.ELIGIBLE)).alias("eligibility_reason"),
        greatest(_days_remaining(), lit(0))
        .try_cast("int")
        .alias("days_remaining_to_return"),
        refund_amount.alias("estimated_refund_amount"),
    ]
