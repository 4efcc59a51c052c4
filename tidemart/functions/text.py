"""Normalisation of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper


def clean_label(text: Column | str) -> Column:
    """Trim and upper-case a label, so ``'  negotiation '`` becomes ``'NEGOTIATION'``.

    Only U+0020 is trimmed. Tabs and no-break spaces are kept so that data quality checks flag them.
    """
    return upper(trim(text))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or all spaces."""
    return trim(text) == ""
