"""Detection of untagged columns derived from tagged data.

Casts and arithmetic drop a column's tag, so a new measure is visible to every role until it is
explicitly tagged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemart.governance.masking import READER, mask_for_role
from tidemart.governance.tags import get_tags
from tidemart.operators.compare import count_column_differences


def audit_tag_coverage(
    published_df: DataFrame,
    transform: Callable[..., DataFrame],
    inputs: Sequence[DataFrame],
    key: str,
) -> DataFrame:
    """Count the rows of each published column that depend on tagged input, and flag ``leaks``.

    ``published_df`` is the result of applying ``transform`` to ``inputs``. The transform is rerun
    on masked inputs; any value that differs reveals information about a masked value.
    """
    masked_df = transform(*(mask_for_role(df, READER) for df in inputs))
    is_tagged = col("column_name").isin(*get_tags(published_df.schema))
    return (
        count_column_differences(published_df, masked_df, key)
        .select("column_name", col("differing_rows").alias("dependent_rows"))
        .withColumn("tagged", is_tagged)
        .withColumn("leaks", expr("dependent_rows > 0 AND NOT tagged"))
    )
