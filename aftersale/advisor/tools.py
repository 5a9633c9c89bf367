"""Product category lookups for analysts and agents preparing a policy.

``category`` is either a single name, applied as a scan filter, or a single-column DataFrame of names for a batch
lookup.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, dense_rank, desc, desc_nulls_last

from aftersale.operators.joins import semi_join
from aftersale.operators.ranking import top_n_per_group
from aftersale.plans.gold.abuse import abuse_signals_extended
from aftersale.shop import Shop
from aftersale.sources.feeds import FEEDS

TOP_RETURNERS = 20


def get_return_analysis(shop: Shop, category: str | DataFrame) -> DataFrame:
    """Get the category's return analysis, with months ranked newest first in ``month_rank``."""
    recency_window = Window.partitionBy("product_category").orderBy(
        desc_nulls_last("return_month")
    )
    analysis = _filter_by_category(
        shop.gold["return_analysis"], "product_category", category
    )
    return analysis.withColumn("month_rank", dense_rank().over(recency_window))


def get_abuse_signals(
    shop: Shop, category: str | DataFrame, count: int = TOP_RETURNERS
) -> DataFrame:
    """Get the top ``count`` customers by return rate (``rate_rank``) whose most-returned category is ``category``."""
    signals = _filter_by_category(
        abuse_signals_extended(shop.silver), "most_returned_category", category
    )
    order_by = [desc("personal_return_rate_pct"), asc("customer_id")]
    return top_n_per_group(
        signals, "most_returned_category", order_by, count, "rate_rank"
    )


def get_current_policy(shop: Shop, category: str | DataFrame) -> DataFrame:
    """Get all bronze policy rows that match the category exactly, with no fallback to the default policy."""
    policy = shop.bronze["return_policy"].select(*FEEDS["return_policy"].columns)
    return _filter_by_category(policy, "product_category", category)


def register_sql_functions(shop: Shop) -> None:
    """Register the lookups as SQL table functions, e.g. ``SELECT * FROM get_current_policy('Clothing')``."""
    policy_categories = shop.bronze["return_policy"].select("product_category")
    categories = shop.silver["products"].select("category").union(policy_categories)
    tools = (
        (get_return_analysis, "product_category", "month_rank"),
        (get_abuse_signals, "most_returned_category", "rate_rank"),
        (get_current_policy, "product_category", "reason_code"),
    )
    for tool, category_column, order_by in tools:
        tool(shop, categories).createOrReplaceTempView(f"{tool.__name__}_rows")
        categories.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {tool.__name__}(category STRING) RETURNS TABLE "
            f"RETURN SELECT * FROM {tool.__name__}_rows WHERE {category_column} = category ORDER BY {order_by}"
        )


def _filter_by_category(
    df: DataFrame, column: str, category: str | DataFrame
) -> DataFrame:
    if isinstance(category, str):
        return df.filter(col(column) == category)
    return semi_join(df, category.toDF(column), column).select(df.columns)
