"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of corpus
tables. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm.decontamination import drop_contaminated
from tidemart.llm.jobs import read_table, with_checksums
from tidemart.llm.packing import pack_documents
from tidemart.llm.quality import drop_low_quality
from tidemart.llm.repeats import remove_repeats
from tidemart.llm.simhash import drop_near_duplicates
from tidemart.operators.spread import repartition_if_small
from tidemart.storage.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or match no known language profile."""
    return drop_low_quality(repartition_if_small(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(repartition_if_small(docs))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeats(repartition_if_small(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, as text around a question may leak its answer."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1024 tokens."""
    return with_checksums(pack_documents(repartition_if_small(docs)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared cluster storage."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
