"""Joins for skewed keys and for lookup tables split across multiple DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, skewed on ``join_keys``, to ``lookup_df``, which has few rows per key.

    Adaptive query execution broadcasts ``lookup_df`` if it is small at runtime, and otherwise
    splits skewed partitions across tasks. Splitting requires both sides to come directly from a
    shuffle, which is not the case if ``lookup_df`` was just aggregated or is bucketed on the key.
    Adding the key's hash to the join forces that shuffle, and lets the sort compare numbers
    instead of long IDs.
    """
    key_hash = xxhash64(*join_keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how
    )
    return joined.drop("_key_hash")


def lookup_join_parts(
    df: DataFrame, parts: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to the union of ``parts``, which have the same columns and disjoint keys.

    Spark shuffles a union for a join even if every part is bucketed on the join key. Joining the
    parts one at a time avoids the shuffle, provided that ``df`` has the same bucketing.
    """
    value_cols = [name for name in parts[0].columns if name not in join_keys]
    aliases = [f"_part_{i}" for i in range(len(parts))]
    for alias, part in zip(aliases, parts):
        df = df.join(
            part.select(*join_keys, struct(*value_cols).alias(alias)),
            list(join_keys),
            "left",
        )
    return df.withColumns({name: coalesce(*aliases)[name] for name in value_cols}).drop(
        *aliases
    )
