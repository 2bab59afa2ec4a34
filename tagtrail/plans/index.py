"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtrail.plans.browsing import queries as browsing
from tagtrail.plans.catalog import queries as catalog
from tagtrail.plans.customers import queries as customers
from tagtrail.plans.demand import queries as demand
from tagtrail.plans.enrichment import queries as enrichment
from tagtrail.plans.events import queries as events
from tagtrail.plans.logs import queries as logs
from tagtrail.plans.routing import queries as routing
from tagtrail.plans.topics import queries as topics

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        enrichment,
        routing,
        topics,
        events,
        catalog,
        logs,
        demand,
        customers,
        browsing,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
