"""Trial runs of the jobs against a data directory. Each writes to an isolated warehouse and reports on its output."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.jobs.metric_views import publish_views, get_published_views
from aftersale.jobs.profile_history import store_profile_history
from aftersale.operators.expectations import filter_valid
from aftersale.plans.metrics.definitions import METRIC_VIEWS
from aftersale.plans.metrics.summaries import compute_grand_totals
from aftersale.plans.quality.checks import EMAIL_FORMAT_RULE, check_emails
from aftersale.plans.quality.drops import reconcile_silver
from aftersale.shop import get_as_of_time, open_shop
from aftersale.sources.extract import read_bronze, read_input
from aftersale.sources.landing import write_landing_files
from aftersale.sources.warehouse import Warehouse
from aftersale.streaming.ingest import load_bronze


def publish_metric_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four metric views and validate the stored definitions by computing each measure's grand total."""
    warehouse = Warehouse.for_trial(spark)
    publish_views(warehouse, METRIC_VIEWS.values())
    return compute_grand_totals(
        get_published_views(warehouse).values(), open_shop(spark, data_dir).gold
    )


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers with a well-formed email and return the validation result for every customer."""
    customers_df = open_shop(spark, data_dir).silver["customers"]
    warehouse = Warehouse.for_trial(spark)
    mailing_release = (
        warehouse.releases("mailing")
        .draft()
        .write({"customers": filter_valid(customers_df, [EMAIL_FORMAT_RULE])})
        .seal()
    )
    warehouse.publish(
        "mailing",
        mailing_release,
        {"customers": "The customers whose email address is well formed"},
    )
    return check_emails(customers_df)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's profile versions with their validity periods and order counts."""
    return store_profile_history(open_shop(spark, data_dir), Warehouse.for_trial(spark))
