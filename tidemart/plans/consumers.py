"""Access control for downstream teams, which read public marts and write only to their own schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemart.governance.masking import mask_for_role
from tidemart.plans.models import MartModel
from tidemart.plans.project import MODELS
from tidemart.plans.warehouse import Warehouse
from tidemart.storage.table import Table


@dataclass(frozen=True)
class Consumer:
    """A downstream team that belongs to a business ``domain`` and reads as ``role``."""

    warehouse: Warehouse
    domain: str
    role: str

    def __post_init__(self) -> None:
        if not self.domain.isidentifier():
            raise ValueError(f"{self.domain!r} cannot be part of a schema name")
        if any(model.layer == self.schema for model in MODELS.values()):
            raise PermissionError(f"schema {self.schema} belongs to the project")

    @property
    def schema(self) -> str:
        return f"MARTS_{self.domain.upper()}"

    def read(self, name: str) -> DataFrame:
        """Read a public mart, masked for the consumer's role."""
        model = MODELS.get(name)
        if not (isinstance(model, MartModel) and model.public):
            raise PermissionError(f"{name} is not a public table")
        return mask_for_role(model.read(self.warehouse), self.role)

    def table(self, name: str) -> Table:
        """Return a table in the consumer's own schema."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        return self.warehouse.table(self.schema, name)
