"""Classification tags, stored in column metadata so that they persist with the table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

_METADATA_KEY = "classification"


class Tag(NamedTuple):
    """A sensitive data category and the subcategory that determines which roles may see it."""

    name: str
    value: str


# Financial data tags: deal amounts and annual recurring revenue.
AMOUNT = Tag("PII_FINANCIAL", "amount")
ARR = Tag("PII_FINANCIAL", "arr")


def get_tags(schema: StructType) -> dict[str, Tag]:
    """Return the tag of each tagged column, keyed by column name."""
    return {
        field.name: Tag(**field.metadata[_METADATA_KEY])
        for field in schema
        if _METADATA_KEY in field.metadata
    }


def with_tags(df: DataFrame, tags: Mapping[str, Tag]) -> DataFrame:
    """Replace all column tags on ``df`` with ``tags``.

    Casts and arithmetic drop a tag while a plain rename preserves it, so every table sets its
    tags explicitly as the last step before it is written.
    """
    for name in tags.keys() | get_tags(df.schema).keys():
        metadata = dict(df.schema[name].metadata)
        metadata.pop(_METADATA_KEY, None)
        if name in tags:
            metadata[_METADATA_KEY] = tags[name]._asdict()
        df = df.withMetadata(name, metadata)
    return df


def tagged(column: Column, tag: Tag) -> Column:
    """Attach a tag to a column expression. The tag is preserved when the column is aliased."""
    return column.alias(tag.value, metadata={_METADATA_KEY: tag._asdict()})


def tag_catalog(df: DataFrame) -> DataFrame:
    """Return one row per tagged column with its tag and non-null value count."""
    entries = [
        struct(
            lit(column).alias("column_name"),
            lit(tag.name).alias("tag_name"),
            lit(tag.value).alias("tag_value"),
            count(column).alias("protected_values"),
        )
        for column, tag in get_tags(df.schema).items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
