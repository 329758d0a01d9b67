"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from vitalshift.plans.cohorts import jobs as cohorts
from vitalshift.plans.daily import jobs as daily
from vitalshift.plans.dashboard import jobs as dashboard
from vitalshift.plans.detection import jobs as detection
from vitalshift.plans.learning import jobs as learning
from vitalshift.plans.refresh import jobs as refresh
from vitalshift.plans.runs import jobs as runs
from vitalshift.plans.staging import jobs as staging
from vitalshift.plans.training import jobs as training


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
