"""Discover jobs and load their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from eventshare import plans

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions of a ``jobs`` module, in definition order."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all subpackages, keyed by name."""
    packages = (
        module_info.name
        for module_info in iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{package}.jobs") for package in packages
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs from ``definitions.sql`` to make a query self-contained."""
    definitions = (resources.files(plans) / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}\nSELECT * FROM (\n{query}\n)"


def load_expected_sql(job: Job) -> str | None:
    """Load the DuckDB reference query for a job run with default arguments, or None if absent."""
    sql_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    return (
        with_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
