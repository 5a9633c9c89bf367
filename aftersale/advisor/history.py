"""Persist every policy proposal with a snapshot of its supporting data and its review status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from aftersale.functions.convert import to_money
from aftersale.operators.joins import join_lookup
from aftersale.operators.latest import get_earliest_per_key, get_latest_per_key
from aftersale.operators.shapes import empty_dataframe, select_columns, union_by_name
from aftersale.plans.policy.report import get_current_policy
from aftersale.sources.warehouse import Warehouse

LAYER = "policy"
AUTOMATIC_AUTHOR = "supervisor_agent"
DECISIONS = ("approved", "rejected", "implemented")

SCHEMAS = {
    "policy_history": """
        policy_id string, product_category string, proposed_at timestamp, proposed_by string,
        current_return_window_days int, current_restocking_fee_pct decimal(5,2), current_is_final_sale boolean,
        proposed_return_window_days int, proposed_restocking_fee_pct decimal(5,2), proposed_is_final_sale boolean,
        rationale string, supporting_data string,
        estimated_return_reduction_pct decimal(5,2), estimated_cost_savings decimal(12,2),
        estimated_customer_impact string,
        status string, reviewed_by string, reviewed_at timestamp, policy_document_url string
    """,
    "policy_decisions": "policy_id string, entered_at timestamp, entry_id bigint, author string, review_status string",
}
COMMENTS = {
    "policy_history": "A row per proposal to change a return policy, with its evidence and its present status",
    "policy_decisions": "The latest decision on each proposal, whether or not the proposal has been logged yet",
}


def deduplicate_proposals(entries: DataFrame) -> DataFrame:
    """Return the earliest proposal for each ``policy_id`` from a log of proposals and reviews."""
    earliest_proposals = get_earliest_per_key(
        entries.filter("entry_kind = 'proposal'"),
        "policy_id",
        ["entered_at", "entry_id"],
    )
    return earliest_proposals.withColumns(
        {
            "proposed_at": col("entered_at"),
            "proposed_by": coalesce("author", lit(AUTOMATIC_AUTHOR)),
            "proposed_restocking_fee_pct": col("proposed_restocking_fee_pct").try_cast(
                "decimal(5,2)"
            ),
            "estimated_return_reduction_pct": col(
                "estimated_return_reduction_pct"
            ).try_cast("decimal(5,2)"),
            "estimated_cost_savings": to_money("estimated_cost_savings", 12),
        }
    )


def with_evidence(
    proposals: DataFrame, policy: DataFrame, report: DataFrame
) -> DataFrame:
    """Add the current terms for each proposal's category, and the category's report as JSON."""
    term_aliases = {
        f"current_{name}": name
        for name in ("return_window_days", "restocking_fee_pct", "is_final_sale")
    }
    current_terms = select_columns(
        get_current_policy(policy), "product_category", **term_aliases
    ).withColumn(
        "current_restocking_fee_pct",
        col("current_restocking_fee_pct").try_cast("decimal(5,2)"),
    )
    report_json = to_json(struct(*report.columns), {"ignoreNullFields": "false"})
    evidence = report.select("product_category", report_json.alias("supporting_data"))
    return join_lookup(
        join_lookup(proposals, current_terms, "product_category", "left"),
        evidence,
        "product_category",
        "left",
    )


class PolicyHistory:
    """Persistent policy history. Writes are idempotent, and proposals and reviews may arrive in any order.

    The history grows by only a few rows per category per month, so each update rewrites both tables as one release.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self, table: str = "policy_history") -> DataFrame:
        """Read a table from the current release, or return an empty DataFrame if there is no release yet."""
        release = self.warehouse.releases(LAYER).current()
        return (
            empty_dataframe(self.warehouse.spark, SCHEMAS[table])
            if release is None
            else release[table]
        )

    def log(self, proposals: DataFrame) -> None:
        """Append the proposals whose ``policy_id`` is new, filling missing columns with null."""
        existing_proposals = self.read()
        new_proposals = proposals.join(
            existing_proposals.select("policy_id"), "policy_id", "left_anti"
        )
        self._store(
            union_by_name([existing_proposals, new_proposals]).select(
                existing_proposals.columns
            ),
            self.read("policy_decisions"),
        )

    def merge_reviews(self, entries: DataFrame) -> None:
        """Upsert each proposal's latest decision and update its status. Late-arriving older decisions are ignored."""
        existing_decisions = self.read("policy_decisions")
        incoming_decisions = entries.filter(
            (col("entry_kind") == "review") & col("review_status").isin(*DECISIONS)
        )
        all_decisions = existing_decisions.union(
            incoming_decisions.select(existing_decisions.columns)
        )
        self._store(
            self.read(),
            get_latest_per_key(all_decisions, "policy_id", ["entered_at", "entry_id"]),
        )

    def _store(self, proposals: DataFrame, decisions: DataFrame) -> None:
        review_columns = {
            "status": coalesce("review_status", lit("proposed")),
            "reviewed_by": col("author"),
            "reviewed_at": col("entered_at"),
        }
        history = (
            proposals.join(decisions, "policy_id", "left")
            .withColumns(review_columns)
            .select(proposals.columns)
        )
        release = self.warehouse.releases(LAYER).draft()
        release.write({"policy_history": history, "policy_decisions": decisions}).seal()
        self.warehouse.publish(LAYER, release, COMMENTS)
