"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadlens.plans import (
    deliveries,
    evaluation,
    features,
    preparation,
    requests,
    scoring,
    searches,
    streams,
    training,
)

TOPICS = (
    preparation,
    deliveries,
    features,
    requests,
    evaluation,
    searches,
    training,
    scoring,
    streams,
)

# Every public function defined in a topic module is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
