"""Verify that every report expressible in plain SQL matches its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from aftersale.reports import REPORTS
from aftersale.specs import list_spec_names, load_spec_sql
from tests.builders import physical_plan
from tests.compare import assert_matches_sql

# Reports with a JSON column that their SQL spec omits, mapped to (spec name, excluded column).
REPORTS_WITH_PARTIAL_SPEC = {
    "quarantined_rows": ("dropped_rows", "record"),
    "log_policy_proposals": ("logged_proposals", "supporting_data"),
}
REPORTS_WITH_SPEC = [
    name
    for name in REPORTS
    if name in list_spec_names() or name in REPORTS_WITH_PARTIAL_SPEC
]

# These reports return rows or write tables even when the input is empty.
NON_EMPTY_REPORTS = """
    expectation_counts validate_references query_metrics publish_metric_views changed_mind_vs_defective
    high_risk_customer_count rejection_trend recent_orders linked_account_abuse export_csv export_jsonl
    refresh_all ingest_inferred log_policy_proposals merge_policy_reviews
""".split()


def check(spark, name, data_dir):
    spec_name, *excluded_columns = REPORTS_WITH_PARTIAL_SPEC.get(name, [name])
    result_df = REPORTS[name](spark, data_dir).drop(*excluded_columns)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", physical_plan(result_df)
    )
    return assert_matches_sql(result_df, load_spec_sql(spec_name), data_dir)


@pytest.fixture(scope="module")
def start_checks(spark, request):
    """Run all selected cases of a test concurrently. Run serially, these small queries leave most cores idle."""
    pool = ThreadPoolExecutor(4)

    def submit_checks(test_func, data_dir):
        report_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ]
        return {
            name: pool.submit(check, spark, name, str(data_dir))
            for name in report_names
        }

    yield submit_checks
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(start_checks, sample_dir):
    return start_checks(test_on_the_sample_extract, sample_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SPEC)
def test_on_the_sample_extract(on_sample, name):
    assert on_sample[name].result() > 0
