"""The project's model and check definitions. Register a model here to include it in builds."""

from __future__ import annotations

from tidemart.functions.deals import BUCKETS, STAGE_WEIGHTS
from tidemart.governance.tags import AMOUNT
from tidemart.marts import revenue, tag_demo
from tidemart.operators.merge import content_changed
from tidemart.plans.models import IncrementalModel, MartModel, Model
from tidemart.quality.checks import AcceptedValues, Check, NotNull, Relationship, Unique
from tidemart.sources.raw import (
    LOADED_AT,
    RAW_ACCOUNTS,
    RAW_OPPORTUNITIES,
    RAW_PAGE_VIEWS,
    SYNCED_AT,
)
from tidemart.staging import accounts, opportunities, page_views
from tidemart.storage.buckets import TableLayout


def build_key_checks(table: str, key: str) -> tuple[Check, ...]:
    """Return the not-null and uniqueness checks for a primary key."""
    return NotNull(table, key), Unique(table, key)


SOURCES = {
    table.name: table for table in (RAW_ACCOUNTS, RAW_OPPORTUNITIES, RAW_PAGE_VIEWS)
}
SOURCE_CHECKS = (
    *build_key_checks(RAW_ACCOUNTS.name, accounts.KEY),
    *build_key_checks(RAW_OPPORTUNITIES.name, opportunities.KEY),
)

ACCOUNTS = IncrementalModel(
    name="accounts",
    pipeline="revenue",
    source=RAW_ACCOUNTS,
    key=accounts.KEY,
    stamp=SYNCED_AT,
    transform=accounts.stage_accounts,
    checks=build_key_checks("accounts", accounts.KEY),
)

OPPORTUNITIES = IncrementalModel(
    name="opportunities",
    pipeline="revenue",
    source=RAW_OPPORTUNITIES,
    key=opportunities.KEY,
    stamp=SYNCED_AT,
    transform=opportunities.stage_opportunities,
    tags={"amount": AMOUNT},
    checks=(
        *build_key_checks("opportunities", opportunities.KEY),
        Relationship("opportunities", "account_id", ACCOUNTS.name, accounts.KEY),
        AcceptedValues("opportunities", "stage_name", tuple(STAGE_WEIGHTS)),
    ),
)

PAGE_VIEWS = IncrementalModel(
    name="page_views",
    pipeline="product_usage",
    source=RAW_PAGE_VIEWS,
    key=page_views.KEY,
    stamp=LOADED_AT,
    transform=page_views.stage_page_views,
    replace_when=content_changed(page_views.CONTENT_COLUMNS),
    layout=TableLayout(stamp=LOADED_AT),
    checks=build_key_checks("page_views", page_views.KEY),
)

REVENUE_MART = MartModel(
    name="revops_pipeline",
    pipeline="revenue",
    inputs=(OPPORTUNITIES, ACCOUNTS),
    transform=lambda spark, *inputs: revenue.build_revenue_mart(*inputs),
    contract=revenue.CONTRACT,
    tags=revenue.TAGS,
    public=True,
    checks=(
        *build_key_checks("revops_pipeline", opportunities.KEY),
        AcceptedValues("revops_pipeline", "pipeline_stage_bucket", BUCKETS),
    ),
)

TAG_DEMO = MartModel(
    name="tag_demo",
    pipeline="tag_demo",
    transform=tag_demo.tag_demo,
    tags=tag_demo.TAGS,
)

MODELS: dict[str, Model] = {
    model.name: model
    for model in (ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS, REVENUE_MART, TAG_DEMO)
}

# Selects the revenue mart and its upstream models.
CRM_TABLES = f"{ACCOUNTS.name} {OPPORTUNITIES.name} {REVENUE_MART.name}"
