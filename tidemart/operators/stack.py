"""Union same-schema DataFrames from multiple sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_col: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all ``sources``, prepending a ``label_col`` column with each row's source name."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
