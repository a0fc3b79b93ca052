"""Look up queries by name and load their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from noonhouse import plans, streaming

Query = Callable[..., DataFrame]


def find_query(name: str) -> Query:
    """Return the named function whose only required parameters are ``(spark, source_dir)``."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            query = getattr(import_module(module.name), name, None)
            if inspect.isfunction(query) and _get_required_params(query) == [
                "spark",
                "source_dir",
            ]:
                return query
    raise ValueError(f"no query is named {name!r}")


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def load_query_sql(query: Query) -> str:
    """Load a query's DuckDB SQL from its package. The SQL expects views named after the feeds."""
    package = inspect.getmodule(query).__package__
    return (
        resources.files(package)
        .joinpath(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
