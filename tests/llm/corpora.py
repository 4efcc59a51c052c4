"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemart.llm.languages import PROFILES

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row words spans span items start count fingerprint family kept n_words n_removed
host path rule wrapper ids number score digest anchor toxic _key_hash a.b""".split()


def generate_prose(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate sentences and lines that mix a language's common words with random ones."""
    rng = random.Random(str(seed))
    profile = next(profile for profile in PROFILES if profile.lang == lang)

    def sample_word() -> str:
        if rng.random() < sum(profile.word_shares):
            return rng.choices(profile.words, profile.word_shares)[0]
        return "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(4, 9)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 6, 2], k=n_words)
    pairs = zip([". ", *separators], separators)
    return "".join(
        (sample_word().capitalize() if "." in a else sample_word()) + b
        for a, b in pairs
    ).strip()


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls, blanks, multibyte text, a very long text, and duplicate rows and IDs."""
    duplicate_text = generate_prose("twice", 70)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "É\u00a0É ΑΣ.b İ 日本 🙂\x00",
        generate_prose("long", 30_000),
    ]
    return [
        *enumerate(texts, first_id),
        (None, generate_prose("no id", 70)),
        (None, None),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 10, generate_prose("same id", 70)),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows`` and append ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(column_types, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    )
    extra_cols = (
        lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in column_types
    )
    return df.repartition(3).select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
