"""Quarantine rejected records with their rejection reason instead of silently dropping them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from kerbside.sources.tables import Table

log = logging.getLogger(__name__)


def quarantine_rejects(rejects: DataFrame, table: Table) -> dict[str, int]:
    """Overwrite ``table`` with this run's rejected rows, then log and return the row count per ``reason``."""
    table.overwrite(rejects)
    counts = dict(sorted(table.read().groupBy("reason").count().collect()))
    if counts:
        log.warning("set aside in %s: %s", table.folder.path, counts)
    return counts
