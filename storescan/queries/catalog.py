"""Look up built-in queries by name and parse their options from strings."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from storescan.queries import crawl, learned, products, registry, stores, tools

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (crawl, registry, stores, tools, products, learned)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}

_OPTION_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda value: tuple(value.split(",")),
}


def get_query_options(name: str) -> dict[str, object]:
    """Return the query options that can be parsed from strings, mapped to their defaults."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _OPTION_PARSERS
    }


def parse_query_options(
    name: str, raw_options: Mapping[str, str], **shared_options: object
) -> dict[str, object]:
    """Build a query's kwargs from the parsed `raw_options` and any `shared_options` it accepts."""
    defaults = get_query_options(name)
    if unknown_options := sorted(raw_options.keys() - defaults.keys()):
        raise ValueError(
            f"{name} has no option {', '.join(unknown_options)}; it has {list(defaults)}"
        )
    parameters = inspect.signature(QUERIES[name]).parameters
    options = {key: value for key, value in shared_options.items() if key in parameters}
    return options | {
        key: _OPTION_PARSERS[type(defaults[key])](raw_value)
        for key, raw_value in raw_options.items()
    }


def describe(name: str) -> str:
    """Return a one-line description with the query's name, docstring summary and options."""
    summary = inspect.getdoc(QUERIES[name]).splitlines()[0]
    options = ", ".join(get_query_options(name))
    return f"{name}: {summary}" + (f" [{options}]" if options else "")
