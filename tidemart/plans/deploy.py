"""Branch deployment: the build that CI runs after a merge."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from tidemart.plans.build import BuildReport, Project, build, refresh_modified
from tidemart.plans.project import MODELS
from tidemart.plans.targets import BRANCH_TARGETS
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.raw import RawZone

logger = logging.getLogger(__name__)

ALL, MODIFIED = SCOPES = ("all", "modified")


def deploy(
    branch: str,
    root: str,
    raw_zones: Mapping[str, RawZone],
    select: str = "",
    full_refresh: bool = False,
    gated: bool = False,
    scope: str = ALL,
    project: Project = MODELS,
) -> BuildReport | None:
    """Build the project for the branch's target, or return None if the branch has no target.

    ``raw_zones`` maps each database to its raw zone; a target reads only its own. The
    ``modified`` scope selects tables automatically: it fully refreshes only the tables whose
    revision in ``project`` differs from the stored revision, plus their downstream tables.
    """
    if scope not in SCOPES or (scope == MODIFIED and select):
        raise ValueError(f"the scope is {ALL!r}, or {MODIFIED!r} without a selection")
    target = BRANCH_TARGETS.get(branch)
    if target is None:
        logger.info("branch %s is not deployed anywhere", branch)
        return None
    raw = raw_zones[target.database]
    warehouse = Warehouse(raw.spark, root, target)
    raw = raw.with_log(warehouse.log)
    if scope == MODIFIED:
        return refresh_modified(warehouse, raw, gated, project)
    return build(warehouse, raw, select, full_refresh, gated, project=project)
