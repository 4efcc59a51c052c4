"""Model types for the two materialization strategies: incremental merge and full rebuild."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from inspect import signature
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemart.governance.tags import Tag, with_tags
from tidemart.operators.latest import all_not_null_sql
from tidemart.operators.merge import ReplaceRule, merge_into, drop_deleted
from tidemart.operators.spread import (
    KeyCounts,
    count_keys,
    find_hot_keys,
    has_hot_key,
    repartition_if_small,
)
from tidemart.operators.watermark import get_high_watermark, filter_after_watermark
from tidemart.plans.targets import MARTS, STAGING
from tidemart.plans.warehouse import Warehouse
from tidemart.quality.checks import Check
from tidemart.quality.contracts import enforce_contract
from tidemart.sources.raw import RawTable, RawZone
from tidemart.storage.buckets import BucketSpec, TableLayout
from tidemart.storage.table import Table


@dataclass(frozen=True, kw_only=True)
class Model(ABC):
    """A table definition, including its column tags and data quality checks.

    A model depends only on models in its own ``pipeline``, so pipelines are built concurrently.
    Increment ``revision`` whenever a logic change should also apply to existing rows.
    """

    name: str
    layer: str
    pipeline: str
    revision: int = 1
    tags: Mapping[str, Tag] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()

    @property
    @abstractmethod
    def depends_on(self) -> tuple[str, ...]:
        """The names of the upstream raw tables and models."""

    @property
    def step(self) -> int:
        """The model's depth in the dependency graph; 0 if it has no upstream models."""
        return 0

    @abstractmethod
    def run(
        self, warehouse: Warehouse, raw: RawZone, full_refresh: bool = False
    ) -> None:
        """Bring the stored table up to date."""

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table that stores this model."""
        return warehouse.table(self.layer, self.name)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the model's published table."""
        return self.table(warehouse).read()

    def is_outdated(self, warehouse: Warehouse) -> bool:
        """Return whether the table is missing or its last full build used a different revision."""
        version = self.table(warehouse).version()
        return not version.number or version.revision != self.revision

    def tagged(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Apply the model's column tags if the target is governed.

        Tags are published with the data, so a governed table is never visible without them.
        """
        return with_tags(df, self.tags if warehouse.target.governed else {})


class PendingBatch(NamedTuple):
    """The source rows for a run. If ``watermark`` is None, the batch is the entire source.

    Providing precomputed ``counts`` avoids an extra scan of the rows.
    """

    rows: DataFrame
    watermark: datetime | None
    counts: KeyCounts | None = None


@dataclass(frozen=True, kw_only=True)
class IncrementalModel(Model):
    """A model that is fully built on its first run, then merges source rows after its watermark.

    A merge never reprocesses old rows, so changing ``transform`` requires a full refresh.

    A ``transform`` that preserves the source key should accept ``partitions`` and pass it to
    ``get_latest_per_key``. Rows are then shuffled only once, directly into the table's buckets.
    If it also accepts ``hot_keys`` for ``deduplicate_hot_keys``, a full build deduplicates just
    those keys before that shuffle.
    """

    layer: str = STAGING
    source: RawTable
    key: str
    stamp: str
    transform: Callable[..., DataFrame]
    replace_when: ReplaceRule | None = None
    lookback: timedelta | None = None
    layout: TableLayout = TableLayout()

    @property
    def depends_on(self) -> tuple[str, ...]:
        return (self.source.name,)

    def watermark(self, warehouse: Warehouse) -> datetime:
        """Return the high watermark: the maximum value of the table's ``stamp`` column."""
        return get_high_watermark(self.table(warehouse), self.stamp)

    def pending(
        self, warehouse: Warehouse, raw: RawZone, full_refresh: bool = False
    ) -> PendingBatch:
        """Return the source batch for the next run, read with the target's role."""
        raw = raw.as_role(warehouse.target.role)
        if full_refresh or not self.table(warehouse).version().folders:
            df, watermark = raw.history(self.source), None
        else:
            watermark = self.watermark(warehouse)
            df = filter_after_watermark(
                raw.feed(self.source), self.stamp, watermark, self.lookback
            )
        return PendingBatch(df, watermark)

    def spread(self, pending: PendingBatch) -> DataFrame:
        """Return the pending rows, repartitioning JSON sources as needed for parallel parsing."""
        if not self.source.holds_json:
            return pending.rows
        return repartition_if_small(pending.rows, bunched=pending.watermark is not None)

    def reduces_in(
        self, buckets: BucketSpec, source_df: DataFrame, counts: KeyCounts | None = None
    ) -> bool:
        """Return whether rows can be shuffled into their buckets before deduplication.

        ``transform`` must accept ``partitions``, and there must be no hot key to cause skew.
        """
        accepts_partitions = "partitions" in signature(self.transform).parameters
        return accepts_partitions and not has_hot_key(
            source_df, self.key, buckets.count, counts
        )

    def _build_options(self, buckets: BucketSpec, pending: PendingBatch) -> dict:
        """Return the ``transform`` kwargs to deduplicate a full load per bucket, if supported."""
        if self.reduces_in(buckets, pending.rows, pending.counts):
            return {"partitions": buckets.count}
        if "hot_keys" not in signature(self.transform).parameters:
            return {}
        hot_keys = find_hot_keys(pending.rows, self.key, buckets.count)
        return {"partitions": buckets.count, "hot_keys": hot_keys}

    def load(self, warehouse: Warehouse, pending: PendingBatch) -> None:
        """Merge an incremental batch, or overwrite the table if the batch has no watermark."""
        if pending.watermark is not None:
            self.merge(warehouse, pending.rows, pending.counts)
            return
        buckets = BucketSpec.sized_for(pending.rows, [self.key], self.layout)
        options = self._build_options(buckets, pending)
        staged_df = self.transform(self.spread(pending), **options)
        tagged_df = self.tagged(drop_deleted(staged_df), warehouse)
        layout = replace(self.layout, buckets=buckets.count) if options else self.layout
        self.table(warehouse).replace(tagged_df, [self.key], self.revision, layout)

    def merge(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        counts: KeyCounts | None = None,
    ) -> None:
        """Transform the source rows and merge them into the table, ignoring the watermark.

        New rows are concentrated in a few files. Repartitioning by bucket before the transform
        lets one shuffle both parallelize it across all cores and co-partition the batch with
        the existing rows.
        """
        table = self.table(warehouse)
        key_cols = [self.key]
        keys_df = None
        existing_buckets = table.version().buckets
        buckets = existing_buckets or BucketSpec.sized_for(
            source_df, key_cols, self.layout
        )
        if existing_buckets and existing_buckets.stamp and self.replace_when:
            # This merge also needs the row count, so count rows and detect hot keys in one pass.
            counts = counts or count_keys(source_df, self.key)
        if self.reduces_in(buckets, source_df, counts):
            keyed_df = source_df.filter(all_not_null_sql(key_cols))
            keys_df = keyed_df.select(key_cols)
            source_df = keyed_df.repartition(buckets.count, *key_cols)
        elif self.source.holds_json:
            source_df = repartition_if_small(source_df, bunched=True)
        batch_df = self.tagged(self.transform(source_df), warehouse)
        keyed_row_count = counts.keyed if counts else None
        merge_into(
            table,
            batch_df,
            key_cols,
            self.replace_when,
            self.layout,
            keys_df,
            keyed_row_count,
        )

    def run(
        self, warehouse: Warehouse, raw: RawZone, full_refresh: bool = False
    ) -> None:
        self.load(warehouse, self.pending(warehouse, raw, full_refresh))


@dataclass(frozen=True, kw_only=True)
class MartModel(Model):
    """A model rebuilt from its stored input tables on every run by ``transform(spark, *inputs)``.

    Only a ``public`` mart can be read by other teams.
    """

    layer: str = MARTS
    inputs: tuple[Model, ...] = ()
    transform: Callable[..., DataFrame]
    contract: Mapping[str, str] | None = None
    public: bool = False

    @property
    def depends_on(self) -> tuple[str, ...]:
        return tuple(model.name for model in self.inputs)

    @property
    def step(self) -> int:
        return max((model.step + 1 for model in self.inputs), default=0)

    def conformed(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Enforce the schema contract and its column order, if one is set, then apply tags."""
        return self.tagged(
            enforce_contract(df, self.contract) if self.contract else df, warehouse
        )

    def publish(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Overwrite the table. The previous version stays readable until the write completes."""
        self.table(warehouse).replace(
            self.conformed(df, warehouse), revision=self.revision
        )

    def run(
        self, warehouse: Warehouse, raw: RawZone, full_refresh: bool = False
    ) -> None:
        input_dfs = [model.read(warehouse) for model in self.inputs]
        self.publish(warehouse, self.transform(warehouse.spark, *input_dfs))
