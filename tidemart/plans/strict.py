"""Strict type validation: skip the page views build if any duration cannot be cast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tidemart.plans.build import build
from tidemart.plans.project import PAGE_VIEWS
from tidemart.plans.targets import AUDIT
from tidemart.plans.warehouse import Warehouse
from tidemart.quality.payloads import find_invalid_durations
from tidemart.sources.raw import RawZone

logger = logging.getLogger(__name__)


def build_page_views_strict(warehouse: Warehouse, raw: RawZone) -> DataFrame:
    """Save and return the pending durations that cannot be cast; build only if there are none."""
    audit_table = warehouse.table(AUDIT, "unusable_durations")
    audit_table.replace(
        find_invalid_durations(PAGE_VIEWS.spread(PAGE_VIEWS.pending(warehouse, raw)))
    )
    invalid_df = audit_table.read()
    if invalid_df.isEmpty():
        build(warehouse, raw, select=PAGE_VIEWS.name)
    else:
        logger.warning(
            "%s was not built; see the durations in %s",
            PAGE_VIEWS.name,
            audit_table.path,
        )
    return invalid_df
