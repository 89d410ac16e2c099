"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from namesieve.plans import (
    attribution,
    blind_spots,
    curation,
    detectors,
    discovery,
    extracts,
    hand_edits,
    keys,
    learning,
    moderation,
    profiles,
    reports,
    screens,
    tagged_runs,
    word_lists,
)

_MODULES = (
    *(screens, detectors, extracts, word_lists, curation, attribution, reports),
    *(
        discovery,
        blind_spots,
        keys,
        tagged_runs,
        moderation,
        learning,
        hand_edits,
        profiles,
    ),
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
