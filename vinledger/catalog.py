"""Query registry, built from the public functions of each package's `queries` module.

Every query returns a DataFrame. The common arguments are:

    spark    the SparkSession.
    source   the input table directory, or a `Tables` instance to read the tables or the
             ledger from another source.
    out_dir  the store directory, for queries that persist tables, models or checkpoints;
             defaults to a scratch directory kept for the lifetime of the application.
    runs_dir the store of the daily runs, for queries that read their published outputs.
    window   the run date and the length of the release window.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "feed",
    "ledger",
    "consent",
    "sales",
    "monitoring",
    "matching",
    "streaming",
    "sketches",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (import_module(f"vinledger.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
