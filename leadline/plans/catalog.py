"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadline.plans import (
    changelogs,
    contacts,
    lead_streams,
    leads,
    lookups,
    payloads,
    predictions,
    stores,
    traffic,
    word_streams,
    words,
)

QUERY_MODULES = (
    words,
    word_streams,
    payloads,
    contacts,
    lookups,
    leads,
    lead_streams,
    changelogs,
    stores,
    traffic,
    predictions,
)


def queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
