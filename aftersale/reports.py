"""Registry of built-in reports and jobs by name. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aftersale.advisor import queries as advisor
from aftersale.assistant import queries as assistant
from aftersale.jobs import queries as jobs
from aftersale.learning import queries as learning
from aftersale.plans.gold import queries as gold
from aftersale.plans.metrics import queries as metrics
from aftersale.plans.operations import queries as operations
from aftersale.plans.policy import queries as policy
from aftersale.plans.quality import queries as quality
from aftersale.plans.silver import queries as silver
from aftersale.plans.support import queries as support
from aftersale.sources import queries as sources
from aftersale.streaming import queries as streaming

Report = Callable[[SparkSession, str], DataFrame]

_INGESTION_MODULES = (sources, streaming, jobs)
_PLAN_MODULES = (silver, gold, quality, operations, metrics, support, policy)
_ADVISORY_MODULES = (advisor, assistant, learning)

REPORTS: dict[str, Report] = {
    name: function
    for module in (*_INGESTION_MODULES, *_PLAN_MODULES, *_ADVISORY_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
