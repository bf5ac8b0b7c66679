"""Registry of all named queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trendloom.plans import (
    insights,
    loads,
    networks,
    predictions,
    rankings,
    streams,
    tables,
    trends,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        tables,
        rankings,
        insights,
        trends,
        networks,
        predictions,
        loads,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
