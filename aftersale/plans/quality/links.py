"""Referential integrity checks for silver tables. Violations cause gold joins to drop or duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from aftersale.operators.shapes import union_by_name
from aftersale.plans.silver.tables import SILVER_TABLES
from aftersale.tables import Tables

# Child tables by parent table. Each foreign key column has the same name as the parent's key.
CHILD_TABLES = {
    "customers": ("orders", "invoices", "returns"),
    "products": ("order_items", "returns"),
    "orders": ("order_items", "invoices", "payments", "returns"),
    "order_items": ("returns",),
    "invoices": ("payments",),
    "returns": ("shipping",),
}

# Conditions that classify a foreign key value by its number of matching parent rows.
OUTCOME_CONDITIONS = {
    "row_count": "true",
    "null_rows": "id IS NULL",
    "orphan_rows": "id IS NOT NULL AND parents = 0",
    "matched_rows": "id IS NOT NULL AND parents = 1",
    "multiplied_rows": "id IS NOT NULL AND parents > 1",
}


def check_referential_integrity(silver: Tables) -> DataFrame:
    """For each foreign key, count child rows with a null key, no parent, one parent or multiple parents."""
    return union_by_name(
        _check_foreign_keys(parent, children, silver)
        for parent, children in CHILD_TABLES.items()
    )


def _check_foreign_keys(
    parent: str, children: Sequence[str], silver: Tables
) -> DataFrame:
    """Check all foreign keys to ``parent`` by aggregating a union of keys, which avoids join skew from hot keys."""
    key = SILVER_TABLES[parent].key
    all_keys = union_by_name(
        silver[name].selectExpr(f"{key} AS id", f"'{name}' AS used_in")
        for name in (parent, *children)
    )
    key_counts = all_keys.groupBy("id").agg(
        count_if(col("used_in") == parent).alias("parents"),
        *(count_if(col("used_in") == child).alias(child) for child in children),
    )
    child_summaries = (
        struct(
            lit(child).alias("table_name"),
            lit(key).alias("column_name"),
            *(
                expr(f"coalesce(sum({child}) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in OUTCOME_CONDITIONS.items()
            ),
        )
        for child in children
    )
    return key_counts.agg(array(*child_summaries).alias("links")).select(
        inline("links")
    )
