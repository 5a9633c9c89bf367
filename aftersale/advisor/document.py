"""Render a draft policy as a Markdown document."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from aftersale.functions.display import (
    format_date,
    format_money,
    concat_phrase,
    join_sentences,
)
from aftersale.functions.periods import as_of_timestamp


def render_policy_document(effective_date: datetime) -> Column:
    """Return a column expression that renders each assessed draft as Markdown."""
    category = col("product_category")
    new_window = col("new_window")
    new_fee = col("new_fee")
    savings_column = "estimated_cost_savings"
    sections = {
        "Scope": concat_phrase(
            "These terms cover all ",
            category,
            " products ordered from ",
            format_date(as_of_timestamp(effective_date)),
            ".",
        ),
        "Return window": when(
            col("final_sale"), "These products are a final sale."
        ).otherwise(
            concat_phrase(
                "You can ask for a return up to ", new_window, " days after your order."
            )
        ),
        "Condition of the goods": coalesce(
            "conditions_text", lit("Send the goods back complete and clean.")
        ),
        "How to return": concat_phrase(
            "Ask for the return, wait for our approval, and ship the goods with our label."
        ),
        "Refunds": concat_phrase(
            "Once we have the goods, we refund to your original payment, your wallet or store credit."
        ),
        "Restocking fee": when(new_fee == 0, "There is no restocking fee.").otherwise(
            concat_phrase(
                "If you changed your mind or the size is wrong, we keep ",
                new_fee,
                "% of the price.",
            )
        ),
        "Exceptions": concat_phrase(
            "We always take back faulty, wrong, misdescribed or late goods, without a fee."
        ),
        "Fair use": concat_phrase(
            "If an account returns unusually much, we may look at its requests one by one."
        ),
        "Questions": concat_phrase(
            "Write to us with your email address or customer id, and we will look up your order."
        ),
        "What changes": join_sentences(
            _describe_term_change("window", col("window"), new_window, " days"),
            _describe_term_change("fee", col("fee"), new_fee, "%"),
            col("rationale"),
            when(
                col(savings_column) > 0,
                concat_phrase(
                    "These terms would have saved up to ",
                    format_money(savings_column),
                    ".",
                ),
            ),
        ),
    }
    rendered_sections = (
        concat_phrase(f"## {heading}\n\n", text) for heading, text in sections.items()
    )
    return concat_ws(
        "\n\n", concat_phrase("# Return policy: ", category), *rendered_sections
    )


def _describe_term_change(term: str, old: Column, new: Column, unit: str) -> Column:
    unchanged_text = concat_phrase(f"The {term} stays at ", new)
    changed_text = concat_phrase(f"The {term} goes from ", old, f"{unit} to ", new)
    return concat_phrase(
        when(old == new, unchanged_text).otherwise(changed_text), f"{unit}."
    )
