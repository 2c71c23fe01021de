"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfit.plans import (
    evaluation,
    exploration,
    features,
    keyless,
    loading,
    modelling,
    selection,
    serving,
    streams,
    study,
)

JOB_MODULES = (
    loading,
    exploration,
    features,
    modelling,
    keyless,
    selection,
    study,
    evaluation,
    serving,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
