from types import SimpleNamespace

import pytest

from aftersale import configure, open_shop
from aftersale.session import checkpoint, run_concurrently, get_shared_dir
from tests.builders import values


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_checkpoint_uses_reliable_storage(spark):
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


def test_configure_preserves_session_tuning_but_overrides_time_zone(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "9",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_extract_reports_read_as_of_date_from_config(spark, sample_dir, settings):
    def get_max_order_age():
        return values(
            open_shop(spark, sample_dir).silver["orders"], "days_since_order"
        )[-1]

    baseline_age = get_max_order_age()
    settings({"spark.aftersale.asOf": "2026-04-27"})
    assert get_max_order_age() == baseline_age + 10


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(ValueError):
        run_concurrently(
            spark, lambda name: finished.append(int(name)), ["not a number", "1", "2"]
        )
    assert sorted(finished) == [1, 2]
