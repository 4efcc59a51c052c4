"""Run every job on adversarial input: a third of the texts are duplicates, others are malformed."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import generate_prose, table
from tidemart.llm import jobs

# Deliberately malformed: invalid UTF-8, one very long word, and one word repeated many times.
TEXTS = [
    b"caf\xe9 \xff\xfe " + generate_prose("bytes", 60).encode(),
    b"x" * 300_000,
    b"ha " * 30_000,
    b"ha " * 100,
    b"\n" * 100_000,
    *(generate_prose(n, 80).encode() for n in range(55)),
    *[generate_prose("hot", 80).encode()] * 30,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("hostile")
    docs = table(spark, enumerate(TEXTS), doc_id=pa.int64(), text=pa.binary())
    docs = docs.withColumn("text", col("text").cast("string"))
    tables = {
        "documents": docs,
        "labels": docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"),
        "benchmark": docs.filter("doc_id IN (0, 3)").selectExpr(
            "doc_id AS item_id", "text"
        ),
        "pages": docs.selectExpr(
            "doc_id AS page_id", "'x://a.net/es/' AS url", "text AS html"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_verdicts,
        jobs.license_matches,
        jobs.token_shard_checksums,
        jobs.packing_plan,
        jobs.page_articles,
        jobs.url_verdicts,
        jobs.toxicity_scores,
        jobs.benchmark_overlap,
        jobs.repeated_passages,
        jobs.near_duplicate_groups,
    ],
)
def test_job_preserves_all_input_ids(spark, folder, job):
    assert {row[0] for row in job(spark, folder).collect()} == set(range(len(TEXTS)))
