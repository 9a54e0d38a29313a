"""Catalog of built-in jobs, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from millwatch.plans import inputs, machines, models, scoring, streams, training

type Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (inputs, scoring, machines, models, training, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
